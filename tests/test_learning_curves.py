"""Learning curves of estimators with scores of their own (games made up for the tests)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.learn import pipelines, selection

SIZES = (0.2, 1.0)


@pytest.fixture(scope="module")
def games(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 2))
    margin = 3 * x[:, 0] - x[:, 1] + rng.normal(size=600)
    rows = [("lg", dt.date(2015, 1, 1) + dt.timedelta(days=k), f"h{k}", "a", *map(float, x[k]), float(margin[k]),
             int(margin[k] > 0)) for k in range(600)]
    return spark.createDataFrame(rows, "league string, game_date date, home_team string, away_team string, "
                                       "a double, b double, margin double, win int")


def test_a_regressor_is_scored_by_r2(games):
    fitted = selection.curve_points(games, ["a", "b"], "margin", lambda: pipelines.lasso(0.01), 1, SIZES,
                                    score=selection.r2_score)
    solved = selection.least_squares_curve(games, ["a", "b"], "margin", 0.01, 1, SIZES)
    for one, other in zip(fitted, solved):
        assert one[:2] == other[:2] and np.allclose(one[2:], other[2:], atol=0.01)


def test_a_classifier_is_scored_by_any_aggregate(games):
    def wrong(prediction, label):
        return F.avg((prediction != label).cast("double"))

    runs = [selection.curve_points(games, ["a", "b"], "win", pipelines.linear_svm, 1, SIZES, score=score)
            for score in (selection.accuracy_score, wrong)]
    for right, wrong_share in zip(*runs):
        assert right[4] > 0.8 and np.allclose([right[2] + wrong_share[2], right[4] + wrong_share[4]], 1)


def test_subsets_with_one_label_are_not_fitted(games):
    won = games.filter("win = 1")
    assert [p[2:] for p in selection.curve_points(won, ["a"], "win", pipelines.linear_svm, 1, SIZES)] == [(None,) * 4] * 2
    assert selection.curve_points(games.limit(0), ["a"], "win", pipelines.linear_svm, 1, (1.0,))[0][1] == 0
