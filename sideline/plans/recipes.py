"""Whole prediction jobs: train on earlier seasons, predict later ones, grade against the line.

Each recipe trains on the same-game differentials of games before a cutoff
and predicts the matchups (earlier-week form differentials) of games from
the cutoff on, so holdout scores (same-game) and forward scores (form) are
reported separately.  Metrics come back as (recipe, metric, value, n) rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.ladder import pick_side, prob_to_spread
from sideline.learn import gram
from sideline.learn import pipelines as pl
from sideline.learn.selection import elimination_paths, lasso_margin_model, lasso_sweep
from sideline.learn.stored import LinearModel, all_null
from sideline.operators import decisions as dec
from sideline.operators import form as form_ops
from sideline.operators import matchups as mu
from sideline.operators import scaling
from sideline.operators import splits as sp
from sideline.operators import team_games as tg
from sideline.operators import weeks as wk
from sideline.plans import game_jobs as gj
from sideline.plans import model_jobs as mj
from sideline.schema import DIFF_OF_STAT, DIFFS, EFF8, GAME_KEY, YARDS_OF_STAT
from sideline.storage import cut_lineage

METRIC_SCHEMA = "recipe string, metric string, value double, n bigint"


def _metrics(spark, recipe, items) -> DataFrame:
    rows = [(recipe, m, None if v is None else float(v), None if n is None else int(n))
            for m, v, n in items]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def forward_matchups(spark, data_dir, cutoff: str, min_week: int = 5, max_week: int | None = 21,
                     drop_unknown: bool = True, diff_of_stat=DIFF_OF_STAT) -> DataFrame:
    """Matchups from the cutoff on, with outcome columns when the game is gradable.

    Adds ``covered``/``push`` from the cover grading (NULL when the game has
    no line or score) and ``win``; matchups with no form at all are dropped
    unless ``drop_unknown`` is false.  ``diff_of_stat`` names the form stat of each differential.
    """
    w = gj.stored_weeks(spark, data_dir)
    form = form_ops.team_form(tg.team_games(w), wk.last_weeks(w), [s for _, s in diff_of_stat])
    m = mu.matchup_features(w, form, min_week, diff_of_stat)
    m = m.filter(F.col("game_date") >= F.lit(cutoff).cast("date"))
    if max_week is not None:
        m = m.filter(F.col("week") <= max_week)
    if drop_unknown:
        m = m.filter(~all_null(DIFFS))
    covers = dec.cover_outcomes(w).select(*GAME_KEY, "covered", "push")
    m = m.join(covers, list(GAME_KEY), "left").withColumn(
        "win", F.when(F.col("played") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
                      (F.col("home_score") > F.col("away_score")).cast("int")))
    return cut_lineage(m)


def _grade(df: DataFrame, spread: str):
    """(hit_rate, graded, pushes, home_picks) of picks against the line on gradable games."""
    g = df.filter(F.col("covered").isNotNull())
    pick = pick_side(F.col(spread), F.col("home_line"))
    row = g.agg(F.count(F.lit(1)).alias("n"),
                F.sum((pick == F.col("covered")).cast("int")).alias("hits"),
                F.count_if(F.col("push")).alias("pushes"),
                F.count_if(pick == 1).alias("home_picks")).collect()[0]
    n = row["n"]
    return (row["hits"] / n if n else None), n, row["pushes"], row["home_picks"]


def _accuracy(df: DataFrame, pred: str, label: str):
    row = df.filter(F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(pred) == F.col(label).cast("double")).cast("double")).alias("acc")).collect()[0]
    return row["acc"], row["n"]


def _r2(df: DataFrame, pred: str, label: str):
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum((F.col(label) - F.col(pred)) ** 2).alias("sse"),
                 F.var_pop(F.col(label).cast("double")).alias("v")).collect()[0]
    if not row["n"] or not row["v"]:
        return None, row["n"]
    return 1 - row["sse"] / (row["v"] * row["n"]), row["n"]


def _training(spark, data_dir, cutoff, seed):
    return cut_lineage(sp.holdout_split(gj.training_differentials(spark, data_dir, cutoff), 0.2, seed))


def winner_recipe(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF,
                  seed: int = 42, rounds: int = 10) -> DataFrame:
    """Linear SVM for winners: holdout accuracy, forward accuracy, learning curve."""
    name = "winner"
    data = _training(spark, data_dir, cutoff, seed)
    train = data.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return _metrics(spark, name, [("holdout_accuracy", None, 0), ("forward_accuracy", None, 0),
                                      ("test_mean_at_100", None, 0)])
    model = pl.fit_scaled(train, EFF8, pl.linear_svm())
    hold, n_hold = _accuracy(model.transform(data.filter(F.col("split") == "test")), "prediction", "win")
    fwd_rows = forward_matchups(spark, data_dir, cutoff)
    fwd, n_fwd = _accuracy(model.transform(fwd_rows), "prediction", "win")
    curve = mj.learning_curve(spark, data_dir, rounds, seed, sizes=(1.0,), cutoff=cutoff).collect()
    tm = curve[0]["test_mean"] if curve else None
    n_curve = data.count() - int(round(curve[0]["n_train"])) if curve and curve[0]["n_train"] else 0
    return _metrics(spark, name, [("holdout_accuracy", hold, n_hold), ("forward_accuracy", fwd, n_fwd),
                                  ("test_mean_at_100", tm, n_curve)])


def lasso_spread_recipe(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF,
                        seed: int = 42) -> DataFrame:
    """Sweep the Lasso margin model on the tuning season, report on the later seasons."""
    name = "lasso_spread"
    t = cut_lineage(gj.training_differentials(spark, data_dir, cutoff))
    fwd = forward_matchups(spark, data_dir, cutoff, drop_unknown=False)
    tune_season = mj.tuning_season(fwd, cutoff)
    tuning = fwd.filter((F.col("season") == tune_season) & F.col("covered").isNotNull())
    report = fwd.filter(F.col("season") > tune_season)
    sweep = lasso_sweep(t, tuning, EFF8, mj.SWEEP_ALPHAS)
    best = next(r for r in sweep if r[3])
    best_alpha, tune_rate = best[0], best[2]
    pred, _ = lasso_margin_model(t, EFF8, best_alpha)
    if pred is None:
        rate, n, pushes = None, report.filter(F.col("covered").isNotNull()).count(), None
        r2, n_hold = None, 0
    else:
        rate, n, pushes, _ = _grade(report.withColumn("pm", pred), "pm")
        split = sp.holdout_split(t, 0.2, seed)
        tr = split.filter(F.col("split") == "train")
        p2, _ = lasso_margin_model(tr, EFF8, best_alpha)
        te = split.filter(F.col("split") == "test")
        r2, n_hold = _r2(te.withColumn("p", p2), "p", "margin") if p2 is not None else (None, 0)
    return _metrics(spark, name, [("best_alpha", best_alpha, best[1]), ("tuning_hit_rate", tune_rate, best[1]),
                                  ("report_hit_rate", rate, n), ("holdout_r2", r2, n_hold),
                                  ("pushes", pushes, n)])


def walk_forward_backtest(spark: SparkSession, data_dir: str, c: float = 0.003, parallelism: int = 4) -> DataFrame:
    """Before each season the win model learns from all earlier ones; its picks of that season are graded.

    One row per season whose earlier games hold both outcomes.  The driver keeps each season's
    coefficients, and one pass over the matchups applies the model of a game's own season.
    """
    w, form = gj._form_parts(spark, data_dir)
    t = cut_lineage(mu.training_differentials(w, "9999-12-31"))

    def fit(season: int):
        train = t.filter(F.col("game_date") < F.lit(f"{season}-08-01").cast("date"))
        n, classes = train.agg(F.count(F.lit(1)), F.count_distinct("win")).first()
        if classes < 2:
            return None
        fitted = pl.fit_scaled(train, DIFFS, pl.logistic(c, n)).stages[-1]
        scale = scaling.fit_scaler(train, DIFFS).rows()
        terms = tuple((f, float(b), m, s) for (f, m, s), b in zip(scale, fitted.coefficients.toArray()))
        return season, n, LinearModel(season, "logistic", None, float(fitted.intercept), terms)

    seasons = [r["season"] for r in w.select("season").distinct().orderBy("season").collect()]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = [m for m in pool.map(fit, seasons) if m is not None]
    learned = spark.createDataFrame([(s, n) for s, n, _ in models], "season int, train_games bigint")
    prob = F.lit(None).cast("double")
    for season, _, model in models:
        prob = F.when(F.col("season") == season, model.probability()).otherwise(prob)
    # Stored, because the ladder reads the probability once per threshold.
    scored = cut_lineage(mu.matchup_features(w, form).filter(~all_null(DIFFS))
                         .select("season", *GAME_KEY, "home_line", prob.alias("prob")))
    m = scored.withColumn("spread", prob_to_spread(F.col("prob")))
    graded = m.join(dec.cover_outcomes(w).select(*GAME_KEY, "covered", "push"), list(GAME_KEY)) \
        .withColumn("pick", pick_side(F.col("spread"), F.col("home_line"))).filter(F.col("pick").isNotNull())
    sums = graded.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("push")).alias("pushes"),
        F.count_if(F.col("pick") == 1).alias("home_picks"), F.count_if(F.col("pick") == F.col("covered")).alias("hits"))
    return learned.join(sums, "season", "left").fillna(0).withColumn(
        "hit_rate", F.try_divide(F.col("hits").cast("double"), F.col("games")))


def _spread_metrics(fwd: DataFrame, prob_col: str):
    scored = fwd.withColumn("spread", prob_to_spread(F.col(prob_col)))
    return _grade(scored, "spread")


def forest_recipe(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF,
                  seed: int = 42, trees: int = 500) -> DataFrame:
    """Regression forest on the win label; its output as P(home win) through the ladder."""
    name = "forest"
    data = _training(spark, data_dir, cutoff, seed)
    train = data.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return _metrics(spark, name, [("holdout_r2", None, 0), ("hit_rate", None, 0),
                                      ("pushes", None, 0), ("home_picks", None, 0)])
    model = pl.fit_scaled(train, DIFFS, pl.forest(trees, seed))
    r2, n_hold = _r2(model.transform(data.filter(F.col("split") == "test")), "prediction", "win")
    fwd = model.transform(forward_matchups(spark, data_dir, cutoff))
    rate, n, pushes, home = _spread_metrics(fwd, "prediction")
    return _metrics(spark, name, [("holdout_r2", r2, n_hold), ("hit_rate", rate, n),
                                  ("pushes", pushes, n), ("home_picks", home, n)])


def neural_classifier_recipe(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF,
                             seed: int = 42, steps: int = 1000) -> DataFrame:
    """Neural classifier: P(class 1) through the ladder, picks graded against the line."""
    name = "neural_classifier"
    games = gj.stored_games(spark, data_dir)
    data = cut_lineage(sp.holdout_split(mj.raw_yard_differentials(games, cutoff), 0.2, seed))
    train = data.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return _metrics(spark, name, [("holdout_accuracy", None, 0), ("hit_rate", None, 0),
                                      ("pushes", None, 0)])
    from sideline.learn import mlp
    scaler = scaling.fit_scaler(train, EFF8)
    params = mlp.train_classifier(train.withColumn("x", F.array(*[scaler.column(f) for f in EFF8])),
                                  "x", "win", steps=steps, seed=seed)
    prob = mlp.predict_column(params, [scaler.column(f) for f in EFF8], "logistic")
    test = data.filter(F.col("split") == "test").withColumn(
        "prediction", (prob >= 0.5).cast("double"))
    hold, n_hold = _accuracy(test, "prediction", "win")
    fwd = forward_matchups(spark, data_dir, cutoff, diff_of_stat=YARDS_OF_STAT).withColumn("p1", prob)
    rate, n, pushes, _ = _spread_metrics(fwd, "p1")
    return _metrics(spark, name, [("holdout_accuracy", hold, n_hold), ("hit_rate", rate, n),
                                  ("pushes", pushes, n)])


def neural_regressor_recipe(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF,
                            seed: int = 42, steps: int = 500) -> DataFrame:
    """Neural regressor on the win label, min-max rescaled, through the ladder."""
    from sideline.learn import mlp
    from sideline.plans.scoring_jobs import minmax_rescale
    name = "neural_regressor"
    games = gj.stored_games(spark, data_dir)
    data = cut_lineage(sp.holdout_split(mj.raw_yard_differentials(games, cutoff), 0.2, seed))
    train = data.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        return _metrics(spark, name, [("hit_rate", None, 0), ("mse", None, 0), ("pushes", None, 0)])
    scaler = scaling.fit_scaler(train, EFF8)
    params = mlp.train_regressor(train.withColumn("x", F.array(*[scaler.column(f) for f in EFF8])),
                                 "x", "win", steps=steps, seed=seed)
    fwd = forward_matchups(spark, data_dir, cutoff, diff_of_stat=YARDS_OF_STAT)
    raw = fwd.withColumn("raw", mlp.predict_column(params, [scaler.column(f) for f in EFF8]))
    scaled = minmax_rescale(raw, "raw", "p")
    rate, n, pushes, _ = _spread_metrics(scaled, "p")
    row = scaled.filter(F.col("win").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("win") - F.col("p")) ** 2).alias("mse")).collect()[0]
    return _metrics(spark, name, [("hit_rate", rate, n), ("mse", row["mse"], row["n"]),
                                  ("pushes", pushes, n)])


def logistic_selection_recipe(spark: SparkSession, data_dir: str, cutoff: str = "2016-08-01",
                              min_week: int = 4) -> DataFrame:
    """Feature count and C chosen by tuning-season hit rate; picks for the later seasons.

    For each C one backward elimination (nine features down to one) yields
    the model of every feature count; all (count, C) candidates are graded
    on the tuning season and the best is applied to the report seasons.
    """
    t = cut_lineage(gj.training_differentials(spark, data_dir, cutoff))
    scaler = scaling.fit_scaler(t, DIFFS)
    data = cut_lineage(scaler.transform(t, ["win"]))
    fwd = forward_matchups(spark, data_dir, cutoff, min_week=min_week, max_week=None,
                           drop_unknown=False)
    z = fwd.select("*", *[scaler.column(f).alias(f"{f}_z") for f in DIFFS])
    tune = mj.tuning_season(fwd, cutoff)
    schema = ("league string, game_date date, home_team string, away_team string, keep int, "
              "c double, predicted_spread double, pick int")
    if data.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    tuning = z.filter((F.col("season") == tune) & F.col("covered").isNotNull())

    paths = elimination_paths(data, DIFFS, mj.SWEEP_ALPHAS)

    def prob_expr(feats, coefs, icpt):
        s = F.lit(icpt)
        for f, b in zip(feats, coefs):
            s = s + F.lit(b) * F.col(f"{f}_z")
        return 1 / (1 + F.exp(-s))

    cands = []
    for c, models in paths.items():
        for keep in range(1, len(DIFFS)):
            feats, coefs, icpt = models[keep]
            cands.append((keep, c, feats, coefs, icpt))
    # Every candidate's probability becomes a row (a linear expansion, no join),
    # so one ladder expression and one grouped aggregate grade them all.
    long = tuning.select("home_line", "covered", F.inline(F.array(*[
        F.struct(F.lit(i).alias("cand"), prob_expr(*cand[2:]).alias("p"))
        for i, cand in enumerate(cands)])))
    spread = prob_to_spread(F.col("p"))
    hits = long.withColumn("spread", spread).groupBy("cand").agg(
        F.sum((pick_side(F.col("spread"), F.col("home_line")) == F.col("covered")).cast("int"))
        .alias("hits")).collect()
    hit_of = {r["cand"]: r["hits"] or 0 for r in hits}
    # Grid order: keep 1..8 outer, C inner; the earliest wins ties.
    order = sorted(range(len(cands)), key=lambda i: (cands[i][0], mj.SWEEP_ALPHAS.index(cands[i][1])))
    best = max(order, key=lambda i: (hit_of.get(i, 0), -order.index(i)))
    keep, c, feats, coefs, icpt = cands[best]
    report = z.filter(F.col("season") > tune).withColumn("p", prob_expr(feats, coefs, icpt)) \
        .withColumn("predicted_spread", prob_to_spread(F.col("p")))
    return report.select("league", "game_date", "home_team", "away_team",
                         F.lit(keep).cast("int").alias("keep"), F.lit(float(c)).alias("c"),
                         "predicted_spread",
                         pick_side(F.col("predicted_spread"), F.col("home_line")).alias("pick"))


TOTAL_STATS = ("rush_att", "total_yds", "pass_att", "sacks", "sack_yds", "third_rate", "turnovers")


def totals_recipe(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF, min_week: int = 5) -> DataFrame:
    """Over or under: total points predicted from both teams' form, picked against the total line and graded.

    A ridge regression learns the points of a game from both teams' summed stats in games
    before ``cutoff``; later games are predicted from the teams' earlier weeks.  Without
    games to learn from, predictions and picks are NULL.
    """
    w = gj.stored_weeks(spark, data_dir)
    points = F.col("home_score") + F.col("away_score")
    day = F.lit(cutoff).cast("date")
    train = w.filter(F.col("played") & (F.col("game_date") < day) & points.isNotNull()).select(
        points.alias("points"), *[(F.col(f"home_{s}") + F.col(f"away_{s}")).cast("double").alias(s) for s in TOTAL_STATS])
    scaler = scaling.fit_scaler(train, TOTAL_STATS)
    # A missing stat counts as the mean.
    z = [F.coalesce((F.col(s) - F.lit(m)) / F.lit(d), F.lit(0.0)) for s, m, d in scaler.rows()]
    stats = gram.stats_by(train, z, F.col("points")).get(None)
    predicted = gram.linear_column(z, *gram.ridge_from_stats(stats, 1.0)) if stats else F.lit(None).cast("double")

    form = form_ops.team_form(tg.team_games(w), wk.last_weeks(w), TOTAL_STATS)
    later = w.filter((F.col("game_date") >= day) & (F.col("week") >= min_week)).withColumn("total_points", points)
    m = mu.with_both_forms(later, form, TOTAL_STATS).select(
        *[f"g.{c}" for c in ("league", "season", "week", *GAME_KEY[1:], "total_line", "total_points")],
        *[(F.col(f"h.{s}") + F.col(f"a.{s}")).alias(s) for s in TOTAL_STATS])
    line = F.col("total_line")
    return m.filter(~all_null(TOTAL_STATS)).withColumn("predicted_total", predicted).select(
        "league", "season", "week", *GAME_KEY[1:], "total_line", "predicted_total",
        (F.col("predicted_total") > line).cast("int").alias("pick_over"), "total_points",
        (F.col("total_points") > line).cast("int").alias("went_over"),
        (F.col("total_points") == line).alias("push")) \
        .withColumn("hit", (F.col("pick_over") == F.col("went_over")).cast("int"))


def model_search_recipe(spark: SparkSession, data_dir: str, cutoff: str = mj.SEARCH_CUTOFF,
                        min_week: int = 4, max_week: int = 21, seed: int = 42) -> DataFrame:
    """Search pipelines on volume differentials, then pick the season's games with the winner.

    The winner (saved by the search) predicts the away-minus-home margin
    from the teams' earlier-week volume form; a predicted margin above the
    line picks the away side.  Picks are graded where the game is gradable.
    """
    from pyspark.ml import PipelineModel
    from sideline.schema import VOL8, VOL_OF_STAT
    schema = ("league string, game_date date, home_team string, away_team string, week int, "
              "predicted_margin double, home_line double, pick int, covered int, hit int, "
              "pipeline string, model_path string")
    w = gj.stored_weeks(spark, data_dir)
    board = mj.model_search(spark, data_dir, cutoff, seed=seed, games=w)
    best = board.filter("best").collect()
    if not best:
        return spark.createDataFrame([], schema)
    winner = best[0]
    model = PipelineModel.load(winner["model_path"])
    form = form_ops.team_form(tg.team_games(w), wk.last_weeks(w), [s for _, s in VOL_OF_STAT])
    m = mu.matchup_features(w, form, min_week, VOL_OF_STAT) \
        .filter((F.col("game_date") >= F.lit(cutoff).cast("date")) & (F.col("week") <= max_week))
    m = m.fillna(0.0, subset=list(VOL8))
    covers = dec.cover_outcomes(w).select(*GAME_KEY, "covered")
    scored = model.transform(m).join(covers, list(GAME_KEY), "left")
    pick = pick_side(F.col("prediction"), F.col("home_line"))
    return scored.select(
        "league", "game_date", "home_team", "away_team", "week",
        F.col("prediction").alias("predicted_margin"), "home_line", pick.alias("pick"), "covered",
        (pick == F.col("covered")).cast("int").alias("hit"),
        F.lit(winner["pipeline"]).alias("pipeline"), F.lit(winner["model_path"]).alias("model_path"))
