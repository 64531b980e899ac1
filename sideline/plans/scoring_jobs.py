"""Jobs that grade games and apply stored models: covers, spreads, picks, backtests."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.ladder import least_probability, pick_side, prob_to_spread
from sideline.learn.stored import all_null, load_linear_model
from sideline.operators import decisions as dec
from sideline.operators import form as form_ops
from sideline.operators import matchups as mu
from sideline.operators import scaling
from sideline.operators import splits as sp
from sideline.operators import team_games as tg
from sideline.operators import weeks as wk
from sideline.plans import game_jobs as gj
from sideline.plans.feed_jobs import closing_lines, ingest_crawled_games
from sideline.schema import DIFFS, GAME_KEY
from sideline.sources import market as mk
from sideline.storage import cut_lineage, read_table, run_folder

DEFAULT_MODEL = 101


def cover_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.cover_outcomes(gj.games(spark, data_dir))


def _scored(model, matchups: DataFrame, date_filter: bool, keep=()) -> DataFrame:
    m = matchups
    if date_filter:
        m = m.filter(F.col("game_date") > F.lit(model.trained_through))
    m = m.filter(~all_null(DIFFS))
    return m.select(
        F.lit(model.model_id).cast("bigint").alias("model_id"), "league", "season", "game_date",
        "home_team", "away_team", "week", "home_line", *keep,
        model.raw_score().alias("raw_score"), model.probability().alias("prob_home_win"))


def score_saved_model(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Stored linear model applied to every matchup after its training cutoff."""
    model = load_linear_model(read_table(spark, data_dir, "saved_models"), model_id)
    s = _scored(model, gj.matchup_features(spark, data_dir), True)
    return s.drop("home_line")


def ladder_spreads(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    s = score_saved_model(spark, data_dir, model_id).filter(F.col("prob_home_win").isNotNull())
    return s.select("model_id", "league", "game_date", "home_team", "away_team", "prob_home_win",
                    prob_to_spread(F.col("prob_home_win")).alias("predicted_spread"))


BACKTEST_COLUMNS = ("model_id", "league", "season", "game_date", "home_team", "away_team", "home_line",
                    "prob_home_win", "predicted_spread", "pick", "covered", "push", "hit")


def backtest_saved_model(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every played, gradable game after the model's cutoff, picked and graded."""
    return _graded_picks(spark, data_dir, model_id).select(*BACKTEST_COLUMNS)


def _graded_picks(spark: SparkSession, data_dir: str, model_id: int) -> DataFrame:
    """The backtest's rows with the game's ``margin``."""
    model = load_linear_model(read_table(spark, data_dir, "saved_models"), model_id)
    w, form = gj._form_parts(spark, data_dir)
    s = _scored(model, mu.matchup_features(w, form), True) \
        .filter(F.col("prob_home_win").isNotNull()) \
        .select("model_id", "league", "season", "game_date", "home_team", "away_team",
                "prob_home_win", prob_to_spread(F.col("prob_home_win")).alias("predicted_spread"))
    covers = dec.cover_outcomes(w).select(*GAME_KEY, "home_line", "margin", "covered", "push")
    j = s.join(covers, list(GAME_KEY))
    pick = pick_side(F.col("predicted_spread"), F.col("home_line"))
    return j.select("*", pick.alias("pick"), (pick == F.col("covered")).cast("int").alias("hit"))


def closing_line_value(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Each backtest pick against every book's closing line.

    ``line_value`` is how many points better the line of the pick was for the picked side, and
    ``hit_close`` grades the same pick against the closing line.
    """
    closing = closing_lines(spark, data_dir).filter(F.col("home_line").isNotNull()) \
        .select(*GAME_KEY, "book", F.col("home_line").alias("closing_line"))
    j = _graded_picks(spark, data_dir, model_id).join(closing, list(GAME_KEY))
    gain = F.col("home_line") - F.col("closing_line")
    covered = (F.col("closing_line") > F.col("margin")).cast("int")
    return j.select("model_id", "league", "season", "game_date", "home_team", "away_team", "book", "pick",
                    "home_line", "closing_line",
                    F.when(F.col("pick") == 1, gain).otherwise(-gain).alias("line_value"),
                    covered.alias("covered_close"),
                    (F.col("closing_line") == F.col("margin")).alias("push_close"),
                    (F.col("pick") == covered).cast("int").alias("hit_close"))


def refit_spread_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often favourites of each line win, smoothed to rise with the line, beside the fixed ladder."""
    sizes = cut_lineage(dec.favourite_wins(dec.cover_outcomes(gj.games(spark, data_dir))))
    if sizes.isEmpty():
        fitted = sizes.withColumn("fitted_rate", F.lit(None).cast("double"))
    else:
        rising = IsotonicRegression(featuresCol="size", labelCol="win_rate", weightCol="games",
                                    predictionCol="fitted_rate")
        fitted = rising.fit(sizes).transform(sizes)
    return fitted.withColumn("ladder_rate", least_probability(F.col("size")))


def backtest_summary(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    b = backtest_saved_model(spark, data_dir, model_id)
    s = dec.hit_summary(b, ("league", "season"), ("model_id",))
    return s.select("model_id", "league", "season", "games", "hits", "pushes", "home_picks",
                    "hit_rate")


def current_week(weeks: DataFrame) -> DataFrame:
    """The games of each league's latest week."""
    latest_season = weeks.groupBy("league").agg(F.max("season").alias("season"))
    return wk.latest_week_games(weeks.join(latest_season, ["league", "season"], "left_semi"))


def weekly_pick_sheet(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                      out_dir: str | None = None) -> DataFrame:
    """Picks for each league's latest week, written to storage and read back."""
    model = load_linear_model(read_table(spark, data_dir, "saved_models"), model_id)
    w, form = gj._form_parts(spark, data_dir)
    s = _scored(model, mu.matchup_features(current_week(w), form, None), False)
    spread = prob_to_spread(F.col("prob_home_win"))
    sheet = s.select("league", "season", "week", "game_date", "home_team", "away_team",
                     "home_line", "prob_home_win", spread.alias("predicted_spread"),
                     pick_side(spread, F.col("home_line")).alias("pick"))
    out = out_dir or run_folder(spark, "pick_sheet")
    sheet.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def crawl_to_picks(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL,
                   out_dir: str | None = None) -> DataFrame:
    """The weekly run from stored pages: games, form, predictions of the latest week and picks.

    Picks go against the median closing line of the books, or the line on the game's page where
    no book has one.  Only quotes of the days on which that week is played are read on.
    """
    model = load_linear_model(read_table(spark, data_dir, "saved_models"), model_id)
    games = ingest_crawled_games(spark, data_dir)
    w = cut_lineage(wk.with_weeks(games, read_table(spark, data_dir, "week_overrides")))
    form = form_ops.team_form(tg.team_games(w), wk.last_weeks(w))
    week = cut_lineage(current_week(w))
    s = _scored(model, mu.matchup_features(week, form, None), False)

    days = week.select("league", "game_date").distinct()
    quotes = read_table(spark, data_dir, "market_lines").join(days, ["league", "game_date"], "left_semi")
    books = mk.consensus_lines(mk.closing_lines(mk.clean_lines(quotes, week))).select(*GAME_KEY, "consensus_line")
    source = F.when(F.col("consensus_line").isNotNull(), "books").when(F.col("home_line").isNotNull(), "page")
    sheet = s.withColumn("predicted_spread", prob_to_spread(F.col("prob_home_win"))) \
        .join(books, list(GAME_KEY), "left") \
        .withColumn("line", F.coalesce("consensus_line", "home_line")) \
        .select("league", "season", "week", *GAME_KEY[1:], "prob_home_win", "predicted_spread", "line",
                source.alias("line_source"), pick_side(F.col("predicted_spread"), F.col("line")).alias("pick"))
    out = out_dir or run_folder(spark, "crawl_picks")
    sheet.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def minmax_scores(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    s = score_saved_model(spark, data_dir, model_id)
    return minmax_rescale(s, "raw_score", "scaled").select(
        "model_id", "league", "game_date", "home_team", "away_team", "raw_score", "scaled")


def minmax_rescale(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over the whole batch; NULL when max equals min.

    The batch min and max are one global aggregate read to the driver.
    """
    df = cut_lineage(df)
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi is None or hi == lo:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


def saved_model_metrics(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Accuracy, MSE and R2 of a stored model's probabilities on played games after its cutoff."""
    model = load_linear_model(read_table(spark, data_dir, "saved_models"), model_id)
    s = _scored(model, gj.matchup_features(spark, data_dir), True, ["played", "home_score", "away_score"])
    s = s.filter(F.col("played") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()) \
        .withColumn("y", (F.col("home_score") > F.col("away_score")).cast("double"))
    return probability_metrics(s, "prob_home_win", "y", ["model_id"])


def probability_metrics(df: DataFrame, prob: str, y: str, keys) -> DataFrame:
    """n, accuracy at 0.5, MSE and R2 (1 - SSE/SST, NULL when SST is 0) in one aggregate."""
    p, t = F.col(prob), F.col(y)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((p >= 0.5).cast("double") == t).cast("double")).alias("accuracy"),
        F.avg((t - p) * (t - p)).alias("mse"),
        F.sum((t - p) * (t - p)).alias("sse"),
        F.sum(t).alias("sy"), F.sum(t * t).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return agg.select(*keys, "n", "accuracy", "mse",
                      F.when(sst > 1e-12, 1 - F.col("sse") / sst).alias("r2"))


def standardize_features(spark: SparkSession, data_dir: str, cutoff: str = gj.DEFAULT_CUTOFF) -> DataFrame:
    """Matchup differentials from the cutoff on, z-scored with a fit on earlier games."""
    scaler = scaling.fit_scaler(gj.training_differentials(spark, data_dir, cutoff), DIFFS)
    m = gj.matchup_features(spark, data_dir).filter(F.col("game_date") >= F.lit(cutoff).cast("date"))
    return scaler.transform(m, ["league", "season", "game_date", "home_team", "away_team"])


def holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                  seed: int = 42) -> DataFrame:
    t = gj.training_differentials(spark, data_dir)
    return sp.holdout_split(t, test_fraction, seed).select(*GAME_KEY, "split")


def resample_splits(spark: SparkSession, data_dir: str, scheme: str = "all", n: int = 10,
                    k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffle rounds, k folds and stratified k folds of the training games."""
    t = cut_lineage(gj.training_differentials(spark, data_dir))
    parts = []
    if scheme in ("all", "shuffle"):
        parts.append(sp.shuffle_rounds(t, n, 0.2, seed))
    if scheme in ("all", "kfold"):
        parts.append(sp.fold_rounds(sp.kfold_ids(t, k, seed), "kfold", k))
    if scheme in ("all", "stratified"):
        parts.append(sp.fold_rounds(sp.stratified_fold_ids(t, "win", k, seed), "stratified", k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
