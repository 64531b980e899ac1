"""Edge cases of profiles, page parsing, CSV hand-off and minibatch training (rows made up for the tests)."""

import numpy as np
from pyspark.sql import functions as F

from sideline.learn import mlp
from sideline.operators import profile
from sideline.plans import file_jobs, game_jobs, model_jobs, recipes
from sideline.schema import EFF8, YARDS_OF_STAT
from sideline.sources import files, pages
from sideline.storage import run_folder


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.5, 5.0), (4.0, None, 5.0)],
                               "a double, b double, c double")
    r = {(x["a"], x["b"]): x["r"] for x in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(r["a", "b"] - np.corrcoef([1, 2, 3], [2, 4.5, 5.5])[0, 1]) < 1e-9
    assert r["a", "c"] is None and r["c", "c"] is None and abs(r["a", "a"] - 1) < 1e-9
    ranked = profile.target_correlations(df, ["b", "c"], "a").orderBy("rank").collect()
    assert [x["feature"] for x in ranked] == ["b", "c"] and ranked[1]["r"] is None


def test_comments_behind_inner_elements(spark):
    long = "<p>x</p>" * 2000
    cases = {"<div>t</div><!-- a --></div>": "a", "<div><div>t</div><b>u</b></div>v<!--b--></div>": "b",
             "<div><!-- c --></div></div>": "c", "<div>t</div></div><!-- outside -->": "", f"{long}</div><!-- no -->": "",
             f"<div>{long}</div><!-- d --></div>": "d", "<div>cut off": ""}
    df = spark.createDataFrame([(f'<div id="all_game_info">{k}', v) for k, v in cases.items()], "html string, want string")
    found = df.select("want", pages._comment_text(pages._comment_in(F.col("html"), "all_game_info")).alias("got"))
    assert all(r["got"] == r["want"] for r in found.collect())


def test_csv_keeps_every_character(spark):
    df = spark.createDataFrame([("A ", 1), (" B", 2), ("", 3), (None, 4), ('say "hi", twice', 5), ("two\nlines", 6)],
                               "name string, n int")
    path = run_folder(spark, "csv")
    files.write_csv(df, path, header=True)
    files.assert_same_rows(df, files.read_csv_by_name(spark, path, {"name": "string", "n": "int"}))


def test_csv_folders_by_season_come_back_whole(spark):
    df = spark.createDataFrame([("A", 2015, None), ("B", 2016, 1.5), ("", 2016, 0.0), (None, None, 2.0)],
                               "home_team string, season int, home_line double")
    path = run_folder(spark, "csv-folders")
    files.write_csv(df, path, header=True, partition_by=["season"])
    types = {"home_team": "string", "season": "int", "home_line": "double"}
    files.assert_same_rows(df, files.read_csv_by_name(spark, path, types))


def test_exported_games_come_back_whole(spark, small_dir):
    back = file_jobs.export_games_csv(spark, small_dir)
    assert back.count() == game_jobs.ingest_game_exports(spark, small_dir).count()


def test_minibatches_do_not_depend_on_partitions(spark):
    df = spark.range(1000).select(F.array(F.col("id").cast("double")).alias("x"), (F.col("id") % 2).alias("y"))
    for rows in (150, 2500):
        draws = [mlp.drawn_rows(df.repartition(parts), "x", "y", rows, 7).orderBy("place").collect() for parts in (1, 9)]
        assert draws[0] == draws[1] and rows <= len(draws[0]) <= 1.2 * rows + 200
        times = np.bincount([int(r["x"][0]) for r in draws[0][:rows]], minlength=1000)
        assert times.max() - times.min() <= 1
    weights = [mlp.train_classifier(df.repartition(parts), "x", "y", (4,), steps=20, batch=10) for parts in (1, 9)]
    assert all(np.array_equal(a, b) for a, b in zip(*weights))


def test_networks_need_few_jobs(spark):
    """Both fits learn a curved function with one job for very many steps."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    df = spark.createDataFrame([(a.tolist(), b) for a, b in zip(x, y.tolist())], "x array<double>, y double").repartition(5)
    sc = spark.sparkContext
    for name, train, loss, args in (("batches", mlp.train_classifier, "logistic", {"steps": 1000, "lr": 0.05}),
                                    ("all-rows", mlp.train_regressor, "squared", {"steps": 500})):
        sc.setJobGroup(name, name)
        params = train(df, "x", "y", (30, 30), **args)
        jobs = len(sc.statusTracker().getJobIdsForGroup(name))
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert jobs <= 60
        assert ((mlp.predict_array(params, x, loss) > 0.5) == (y > 0.5)).mean() > 0.93


def test_networks_score_the_features_they_learn(spark, big_dir):
    train = model_jobs.raw_yard_differentials(game_jobs.stored_games(spark, big_dir))
    score = recipes.forward_matchups(spark, big_dir, "2015-08-01", diff_of_stat=YARDS_OF_STAT)
    learned, scored = (df.agg(*[F.stddev(c).alias(c) for c in EFF8]).first() for df in (train, score))
    # Means over several games vary less than single games, but in the same unit.
    assert all(0.1 < scored[c] / learned[c] < 1.2 for c in EFF8)


def test_tuning_season_comes_from_the_data(spark, small_dir):
    sweep = model_jobs.tuning_season(game_jobs.stored_games(spark, small_dir), "2015-08-01")
    assert sweep == 2016
