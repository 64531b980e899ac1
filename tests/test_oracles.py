"""Spark jobs against the DuckDB reference SQL over the same tables."""

import pytest

from compare import duck, same_rows
from sideline.plans import file_jobs, game_jobs, profile_jobs, scoring_jobs
from sideline.plans import sql as ref

JOBS = {
    "ingest_game_exports": game_jobs.ingest_game_exports,
    "export_row_rejects": game_jobs.export_row_rejects,
    "season_weeks": game_jobs.season_weeks,
    "latest_week_games": game_jobs.latest_week_games,
    "season_date_span": game_jobs.season_date_span,
    "distinct_teams": game_jobs.distinct_teams,
    "team_games": game_jobs.team_games,
    "team_form": game_jobs.team_form,
    "team_means_at_week": game_jobs.team_means_at_week,
    "matchup_features": game_jobs.matchup_features,
    "training_differentials": game_jobs.training_differentials,
    "cover_outcomes": scoring_jobs.cover_outcomes,
    "chronological_games": game_jobs.chronological_games,
    "score_saved_model": scoring_jobs.score_saved_model,
    "ladder_spreads": scoring_jobs.ladder_spreads,
    "backtest_saved_model": scoring_jobs.backtest_saved_model,
    "backtest_summary": scoring_jobs.backtest_summary,
    "scan_labeled_matrix": file_jobs.scan_labeled_matrix,
    "correlation_matrix": profile_jobs.correlation_matrix,
    "shape_moments": profile_jobs.shape_moments,
    "histograms": profile_jobs.histograms,
    "column_levels": profile_jobs.column_levels,
    "minmax_scores": scoring_jobs.minmax_scores,
    "saved_model_metrics": scoring_jobs.saved_model_metrics,
    "standardize_features": scoring_jobs.standardize_features,
    "weekly_pick_sheet": scoring_jobs.weekly_pick_sheet,
}

# Profiles are of the training rows, which the smallest scales do not have.
BIG = ["correlation_matrix", "shape_moments", "histograms", "training_differentials",
       "ladder_spreads", "standardize_features", "column_levels", "weekly_pick_sheet"]

ODD = ["ingest_game_exports", "export_row_rejects", "season_weeks", "team_form",
       "matchup_features", "backtest_saved_model", "scan_labeled_matrix", "column_levels"]


def _check(spark, data_dir, name, tol=1e-9):
    con = duck(data_dir)
    df = JOBS[name](spark, data_dir)
    expected = con.execute(ref.oracle(name)).fetchall()
    cols = [c[0] for c in con.description]
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected, tol=tol)
    assert ok, msg


def test_every_reference_query_has_a_job():
    assert set(JOBS) == set(ref.FINAL)


@pytest.mark.parametrize("name", sorted(ref.FINAL))
def test_matches_reference(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


@pytest.mark.parametrize("name", BIG)
def test_matches_reference_at_larger_scale(spark, big_dir, name):
    _check(spark, big_dir, name, tol=1e-7)


def test_training_rows_with_an_earlier_season_cutoff(spark, big_dir):
    con = duck(big_dir)
    df = game_jobs.training_differentials(spark, big_dir, cutoff="2014-08-01")
    expected = con.execute(ref.oracle("training_differentials", cutoff="2014-08-01")).fetchall()
    assert len(expected) > 0
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg


def test_other_stored_model(spark, small_dir):
    con = duck(small_dir)
    df = scoring_jobs.backtest_saved_model(spark, small_dir, model_id=102)
    expected = con.execute(ref.oracle("backtest_saved_model", model_id=102)).fetchall()
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg
