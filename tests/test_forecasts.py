"""Score forecasts and window studies against plain NumPy versions."""

import numpy as np
import pytest

from sideline.plans import forecast_jobs, game_jobs
from sideline.schema import DIFFS


def plain_points(games, week, home, away, penalty):
    """Forecast points of one game from a dense least-squares problem over all earlier games."""
    rows = games[(games.week < week) & games.played & games.home_score.notna() & games.away_score.notna()]
    teams = sorted({*rows.home_team, *rows.away_team, home, away})
    n, at = len(teams), {t: k for k, t in enumerate(teams)}
    x, y = [], []
    for r in rows.itertuples():
        for team, opponent, points, at_home in ((r.home_team, r.away_team, r.home_score, 1), (r.away_team, r.home_team, r.away_score, 0)):
            line = np.zeros(2 + 2 * n)
            line[[0, 1]] = 1, at_home
            line[2 + at[team]], line[2 + n + at[opponent]] = 1, -1
            x.append(line)
            y.append(points)
    ridge = np.sqrt(penalty) * np.eye(2 + 2 * n)[2:]
    b = np.linalg.lstsq(np.vstack([*x, ridge]), np.concatenate([y, np.zeros(2 * n)]), rcond=None)[0]
    return (b[0] + b[1] + b[2 + at[home]] - b[2 + n + at[away]], b[0] + b[2 + at[away]] - b[2 + n + at[home]])


def test_forecast_equals_least_squares_over_earlier_games(spark, small_dir):
    found = forecast_jobs.points_forecast(spark, small_dir).toPandas()
    games = game_jobs.stored_weeks(spark, small_dir).toPandas()
    assert len(found) == (games.week >= 5).sum()
    for r in found.sample(12, random_state=1).itertuples():
        season = games[(games.league == r.league) & (games.season == r.season)]
        assert np.allclose((r.home_points, r.away_points), plain_points(season, r.week, r.home_team, r.away_team, 10.0))
        game = season[(season.game_date == r.game_date) & (season.home_team == r.home_team)].iloc[0]
        assert np.isclose(r.predicted_spread, r.away_points - r.home_points)
        if not np.isnan(game.home_line):
            assert r.pick == int(r.predicted_spread <= game.home_line)
        if not np.isnan(game.total_line):
            assert r.pick_over == int(r.home_points + r.away_points > game.total_line)


def test_window_models_are_the_best_of_their_windows(spark, small_dir):
    found = forecast_jobs.training_window_study(spark, small_dir).toPandas()
    train = game_jobs.training_differentials(spark, small_dir, "9999-12-31").toPandas()
    tests = game_jobs.matchup_features(spark, small_dir).toPandas()
    tests = tests[tests.played & tests.home_score.notna() & tests.away_score.notna() & tests[list(DIFFS)].notna().any(axis=1)]
    first, last = train.season.min(), tests.season.max()
    assert {(r.season, r.years) for r in found.itertuples()} == {
        (s, y) for s in set(tests.season) for y in range(1, last - first + 1) if s - y >= first}
    for r in found.itertuples():
        own = train[(train.season < r.season) & (train.season >= r.season - r.years)]
        test = tests[tests.season == r.season]
        x = own[list(DIFFS)].to_numpy(float)
        mean, sd = x.mean(axis=0), x.std(axis=0)
        z = np.column_stack([np.ones(len(x)), (x - mean) / sd])
        new = np.column_stack([np.ones(len(test)), (test[list(DIFFS)].fillna(0).to_numpy(float) - mean) / sd])
        ridge = np.diag([0.0] + [1.0] * len(DIFFS))
        b, y = np.zeros(len(DIFFS) + 1), own.win.to_numpy(float)
        for _ in range(50):
            p = 1 / (1 + np.exp(-z @ b))
            b -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge / 0.003, z.T @ (p - y) + ridge @ b / 0.003)
        win = (test.home_score > test.away_score).to_numpy(float)
        p = 1 / (1 + np.exp(-new @ b))
        margin = (test.away_score - test.home_score).to_numpy(float)
        m = new @ np.linalg.solve(z.T @ z + ridge, z.T @ own.margin.to_numpy(float))
        assert (r.train_games, r.games) == (len(own), len(test))
        assert r.mse == pytest.approx(((p - win) ** 2).mean()) and r.accuracy == pytest.approx(((p >= 0.5) == win).mean())
        assert r.margin_r2 == pytest.approx(1 - ((margin - m) ** 2).sum() / ((margin - margin.mean()) ** 2).sum())
