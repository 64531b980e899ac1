"""Past weekly runs replayed from what was known then, and the bets they would have led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sideline.functions.ladder import pick_side, prob_to_spread
from sideline.learn.stored import all_null, load_linear_model
from sideline.operators import form as form_ops
from sideline.operators import matchups as mu
from sideline.operators import team_games as tg
from sideline.operators import weeks as wk
from sideline.operators.versions import RUN_LEAGUE, games_at_exports
from sideline.plans import game_jobs as gj
from sideline.plans.feed_jobs import all_game_keys
from sideline.plans.scoring_jobs import DEFAULT_MODEL
from sideline.schema import DIFFS, GAME_KEY
from sideline.sources import market as mk
from sideline.storage import cut_lineage, read_table

REPLAY_COLUMNS = ("model_id", "exported_at", "league", "season", "week", "game_date", "home_team", "away_team",
                  "home_line", "prob_home_win", "predicted_spread", "pick", "home_score", "away_score", "covered", "hit")


def replay_weekly_picks(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """At every past export, the stored model's picks for the games that were still to come.

    Weeks, form and lines are those that the league's exports up to then give; only the scores that
    grade a pick are the final ones.  All runs are worked out together: a league as one export
    knew it takes the place of a league.
    """
    model = load_linear_model(read_table(spark, data_dir, "saved_models"), model_id)
    known = cut_lineage(games_at_exports(read_table(spark, data_dir, "game_rows")))
    runs = known.select(RUN_LEAGUE, "league", "season", "exported_at").distinct()
    pinned = read_table(spark, data_dir, "week_overrides").join(runs, ["league", "season"]) \
        .select(F.col(RUN_LEAGUE).alias("league"), "season", "game_date", "week")
    as_league = known.drop("league", "exported_at").withColumnRenamed(RUN_LEAGUE, "league")
    w = cut_lineage(wk.with_weeks(as_league, pinned))
    form = form_ops.team_form(tg.team_games(w), wk.last_weeks(w))

    day = F.to_date(F.substring_index("league", "@", -1))
    coming = w.filter(~F.col("played") & (F.col("game_date") > day) & (F.col("game_date") > F.lit(model.trained_through)))
    scored = cut_lineage(mu.matchup_features(coming, form, None).filter(~all_null(DIFFS)).select(
        F.col("league").alias(RUN_LEAGUE), "season", "week", *GAME_KEY[1:], "home_line",
        model.probability().alias("prob_home_win")))
    picks = scored.withColumn("predicted_spread", prob_to_spread(F.col("prob_home_win"))) \
        .withColumn("pick", pick_side(F.col("predicted_spread"), F.col("home_line"))) \
        .join(runs, [RUN_LEAGUE, "season"])
    final = gj.games(spark, data_dir).select(*GAME_KEY, "home_score", "away_score")
    covered = (F.col("home_score") + F.col("home_line") > F.col("away_score")).cast("int")
    return picks.join(final, list(GAME_KEY), "left").withColumn("covered", covered).select(
        F.lit(model_id).cast("bigint").alias("model_id"), *REPLAY_COLUMNS[1:-1],
        (F.col("pick") == F.col("covered")).cast("int").alias("hit"))


def standing_quotes(clean: DataFrame, games: DataFrame) -> DataFrame:
    """Each book's latest quote (book, line_id, home_line) for ``games`` (with ``exported_at``) that had arrived by then."""
    arrived = (F.col("posted_at") <= F.col("exported_at")) & (F.col("received_at") <= F.col("exported_at"))
    quotes = clean.filter(F.col("matched") & F.col("home_line").isNotNull()) \
        .select(*GAME_KEY, "book", "line_id", "home_line", "posted_at", "received_at")
    last = F.max(F.struct("posted_at", "line_id", "home_line")).alias("last")
    return quotes.join(games.select(*GAME_KEY, "exported_at"), list(GAME_KEY)).filter(arrived) \
        .groupBy(*GAME_KEY, "book").agg(last).select(*GAME_KEY, "book", "last.line_id", "last.home_line")


def settled_bets(picks: DataFrame, quotes: DataFrame) -> DataFrame:
    """One bet per game, at the book whose line is farthest from the forecast, with its profit on a stake of 11."""
    apart = F.abs(F.col("home_line") - F.col("predicted_spread"))
    games = picks.select(*GAME_KEY, "exported_at", "predicted_spread", "home_score", "away_score")
    best = games.join(quotes, list(GAME_KEY)).groupBy(*GAME_KEY, "exported_at", "predicted_spread", "home_score", "away_score") \
        .agg(F.min(F.struct((-apart).alias("near"), "book", "line_id", "home_line")).alias("q")) \
        .select("*", "q.book", "q.line_id", "q.home_line").drop("q")
    result = F.col("home_score") + F.col("home_line") - F.col("away_score")
    pick = pick_side(F.col("predicted_spread"), F.col("home_line"))
    profit = F.when(result == 0, 0).when((result > 0) == (pick == 1), 10).otherwise(-11)
    return best.withColumn("pick", pick).withColumn("profit", profit.cast("bigint"))


def with_balance(bets: DataFrame) -> DataFrame:
    """``bets`` with the balance after their day and how far it lies below its highest value so far.

    Profits are summed per day first, so the running sums see one row per day.
    """
    days = bets.groupBy("game_date").agg(F.sum("profit").alias("profit"))
    until = Window.orderBy("game_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("game_date", F.sum("profit").over(until).alias("balance"))
    highest = F.greatest(F.max("balance").over(until), F.lit(0))
    return bets.join(running.withColumn("drawdown", highest - F.col("balance")), "game_date")


def bet_ledger(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Every forecast game bet at the best line then on offer, with profit, balance and drawdown."""
    replay = replay_weekly_picks(spark, data_dir, model_id).filter(
        "home_score is not null and away_score is not null and predicted_spread is not null")
    latest = F.max(F.struct("exported_at", "predicted_spread", "home_score", "away_score")).alias("last")
    picks = cut_lineage(replay.groupBy(*GAME_KEY).agg(latest).select(*GAME_KEY, "last.*"))
    days = picks.select("league", "game_date").distinct()
    quotes = read_table(spark, data_dir, "market_lines").join(days, ["league", "game_date"], "left_semi")
    games = all_game_keys(spark, data_dir).join(days, ["league", "game_date"], "left_semi")
    bets = cut_lineage(settled_bets(picks, standing_quotes(mk.clean_lines(quotes, games), picks)))
    return with_balance(bets).select(*GAME_KEY, "exported_at", "book", "line_id", "home_line", "predicted_spread",
                                     "pick", "profit", "balance", "drawdown")
