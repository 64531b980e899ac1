"""Distribution profiles of a feature table: the numbers behind the usual charts.

Every profile is a Spark aggregate over the whole table.  Where a statistic
needs per-column constants (a histogram's edges), those are one global
aggregate of bounded size (two numbers per column) read to the driver.
Wide tables are unpivoted with ``stack``-style ``inline`` so each profile is a
single grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.operators.levels import column_sketches, sketched_levels
from sideline.operators.ranking import global_positions


def _both(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """(a, b, n, r) for every ordered pair, Pearson over pairwise-complete rows.

    One aggregate gives every column's deviation and every pair's covariance, which is all
    that a table without NULLs needs.  With NULLs, each pair has rows of its own, and a second
    aggregate works them out.  r is NULL with fewer than two rows or a constant column.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    x = [F.col(c).cast("double") for c in cols]
    one = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(x)],
                 *[F.covar_pop(x[i], x[j]).alias(f"c_{i}_{j}") for i, j in pairs]).first()
    if any(one[f"n_{i}"] < one["n"] for i in range(len(cols))):
        one = df.agg(*[F.count_if(_both(cols[i], cols[j])).alias(f"n_{i}_{j}") for i, j in pairs],
                     *[_correlation(cols[i], cols[j]).alias(f"r_{i}_{j}") for i, j in pairs]).first()
        found = {(i, j): (one[f"n_{i}_{j}"], one[f"r_{i}_{j}"]) for i, j in pairs}
    else:
        found = {}
        for i, j in pairs:
            deviations = (one[f"s_{i}"] or 0.0) * (one[f"s_{j}"] or 0.0)
            r = one[f"c_{i}_{j}"] / deviations if deviations > 0 else None
            found[i, j] = one["n"], None if r is None or math.isnan(r) else max(-1.0, min(1.0, r))
    rows = [(cols[a], cols[b], n, r if n >= 2 else None) for (i, j), (n, r) in found.items() for a, b in {(i, j), (j, i)}]
    return df.sparkSession.createDataFrame(rows, "a string, b string, n bigint, r double")


def _correlation(a: str, b: str) -> Column:
    """Pearson's r over the rows that have both values; NULL if either is constant there."""
    x = F.when(_both(a, b), F.col(a).cast("double"))
    y = F.when(_both(a, b), F.col(b).cast("double"))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(r.isNotNull() & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def target_correlations(df: DataFrame, features, target: str) -> DataFrame:
    """Features ranked by |r| with ``target``, ties by name, NULL r last."""
    one = df.agg(*[_correlation(f, target).alias(f)
                   for f in features])
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.when(~F.isnan(F.col(f)), F.col(f)).alias("r"))
        for f in features])))
    rows = rows.withColumn("abs_r", F.abs("r"))
    # At most one row per feature: a window over that handful of rows.
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("feature"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def _unpivot(df: DataFrame, cols, value="value", name="column") -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])))


def shape_moments(df: DataFrame, cols) -> DataFrame:
    """n, mean, bias-corrected skewness and excess kurtosis of each column.

    Spark's ``skewness``/``kurtosis`` are the population g1 and excess g2
    (computed with stable running moments); the sample corrections are
    applied on top.
    """
    long = _unpivot(df, cols).filter(F.col("value").isNotNull())
    agg = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.var_pop("value").alias("m2"), F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"))
    n = F.col("n").cast("double")
    ok = F.col("m2") > 0
    skew = F.when(ok & (n >= 3), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok & (n >= 4), ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select("column", "n", "mean", skew.alias("skewness"), kurt.alias("kurtosis"))


def normal_qq(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """(i, p, theoretical, sample, slope, intercept) for a normal quantile plot.

    Sample quantiles interpolate between order statistics at 1 + p(n - 1).
    Exact positions come from a distributed ranking, and only the rows at
    the at most 2m needed positions are kept; the m normal quantiles are
    constants of the plot.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    # A row id breaks ties, so one very common value still spreads over ranges.
    vals = vals.withColumn("_t", F.monotonically_increasing_id())
    ranked = global_positions(vals, [F.col("v"), F.col("_t")], "pos")
    n = ranked.count()
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "i int, p double, theoretical double, sample double, "
                                         "slope double, intercept double")
    nd = NormalDist()
    grid = []
    for i in range(1, points + 1):
        p = (i - 0.5) / points
        h = p * (n - 1)  # 0-based position
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        grid.append((i, p, nd.inv_cdf(p), lo, hi, h - lo))
    g = spark.createDataFrame(grid, "i int, p double, theoretical double, lo long, hi long, frac double")
    need = ranked.join(F.broadcast(g.select(F.explode(F.array("lo", "hi")).alias("pos")).distinct()),
                       "pos")
    at_lo = need.select(F.col("pos").alias("lo"), F.col("v").alias("v_lo"))
    at_hi = need.select(F.col("pos").alias("hi"), F.col("v").alias("v_hi"))
    q = g.join(at_lo, "lo").join(at_hi, "hi") \
        .select("i", "p", "theoretical",
                (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("sample"))
    q = q.checkpoint(eager=True)
    fit = q.agg(F.regr_slope("sample", "theoretical").alias("slope"),
                F.regr_intercept("sample", "theoretical").alias("intercept")).collect()[0]
    return q.select("i", "p", "theoretical", "sample",
                    F.lit(fit["slope"]).cast("double").alias("slope"),
                    F.lit(fit["intercept"]).cast("double").alias("intercept"))


def column_ranges(df: DataFrame, cols) -> dict:
    """{column: (min, max)} over non-NULL values: one bounded aggregate."""
    row = df.agg(*[x for c in cols for x in (F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                                             F.max(F.col(c).cast("double")).alias(f"hi_{c}"))]).collect()[0]
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def bin_of(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin 1..bins; the maximum goes in the last bin; width 0 gives bin 1."""
    if lo is None:
        return F.lit(None).cast("int")
    width = (hi - lo) / bins
    if width == 0:
        return F.when(x.isNotNull(), F.lit(1))
    b = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.when(x.isNotNull(), F.least(F.greatest(b, F.lit(1)), F.lit(bins)))


def histograms(df: DataFrame, cols, bins: int = 10) -> DataFrame:
    """(column, bin, low, high, count) with empty bins included."""
    spark = df.sparkSession
    ranges = column_ranges(df, cols)
    binned = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), bin_of(F.col(c).cast("double"), *ranges[c], bins).alias("bin"))
        for c in cols]))).filter(F.col("bin").isNotNull())
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None:
            continue
        width = (hi - lo) / bins
        for b in range(1, bins + 1):
            edges.append((c, b, lo + (b - 1) * width, lo + b * width if b < bins else hi))
    grid = spark.createDataFrame(edges, "column string, bin int, low double, high double")
    return grid.join(counts, ["column", "bin"], "left") \
        .select("column", "bin", "low", "high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def pair_grid(df: DataFrame, cols, bins: int = 10) -> DataFrame:
    """(a, b, bin_a, bin_b, count) for each pair a < b by name, counts > 0."""
    ranges = column_ranges(df, cols)
    binned = df.select(*[bin_of(F.col(c).cast("double"), *ranges[c], bins).alias(c) for c in cols])
    names = sorted(cols)
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("bin_a"),
                      F.col(b).alias("bin_b"))
             for i, a in enumerate(names) for b in names[i + 1:]]
    exploded = binned.select(F.inline(F.array(*pairs))) \
        .filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return exploded.groupBy("a", "b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


def density_by_group(df: DataFrame, var: str, groups, points: int = 100) -> DataFrame:
    """(groups, point, x, density): Gaussian kernel density of ``var`` per group on one grid from 0 to max(var).

    Values are first reduced to (group, value, count), so repeated values
    cost one kernel term each; each distinct value then contributes to the
    ``points`` grid cells through an ``explode``, and the sums are a grouped
    aggregate.  Bandwidth: sample deviation * n^(-1/5) per group; groups with
    fewer than two values or a constant one give no rows, nor does any group
    if the maximum is not above 0.
    """
    base = df.select(*groups, F.col(var).cast("double").alias("v")).filter(F.col("v").isNotNull())
    top = base.agg(F.max("v")).collect()[0][0]
    top = 0.0 if top is None else float(top)
    stats = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s")) \
        .filter((F.col("n") >= 2) & (F.col("s") > 0) & F.lit(top > 0))
    stats = stats.select("n", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
                         *[F.col(g).alias(f"of_{g}") for g in groups])
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups])
    distinct = base.groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("c"))
    grid = distinct.join(stats, same).select(
        *groups, "v", "c", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    last = points - 1
    x = F.when(F.col("point") == last, F.lit(top)).otherwise(F.col("point") * F.lit(top / max(last, 1)))
    z = (x - F.col("v")) / F.col("h")
    term = F.col("c") * F.exp(-z * z / 2) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return grid.groupBy(*groups, "point").agg(F.first(x).alias("x"), F.sum(term).alias("density"))


def density_by_class(df: DataFrame, var: str, label: str, points: int = 100) -> DataFrame:
    """(label, x, density): :func:`density_by_group` for the classes of ``label``."""
    return density_by_group(df.filter(F.col(label).isNotNull()), var, [label], points).drop("point")


def _resampled(n: Column, keys: list) -> Column:
    """How often ``n`` equal rows occur in a bootstrap resample: Poisson(n), drawn from a hash of ``keys``.

    A normal deviate with the Cornish-Fisher correction for skewness, which is
    within one percent of the Poisson probabilities even for a single row.
    """
    u, v = [(F.pmod(F.xxhash64(*keys, F.lit(k)), F.lit(1 << 30)) + 1) / F.lit(float(1 << 30)) for k in (1, 2)]
    z = F.sqrt(-2 * F.log(u)) * F.cos(F.lit(2 * math.pi) * v)
    return F.greatest(F.lit(0.0), F.round(n + F.sqrt(n) * z + (z * z - 1) / 6))


def category_means(df: DataFrame, groups, target: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """(groups, n, mean, lo, hi): exact mean and a 95% bootstrap interval per group.

    Rows are first counted per group and value, and each replicate draws how often
    every value occurs, so the work grows with distinct values and not with rows.  The
    replicate numbered -1 holds the counts themselves and gives n and mean.
    """
    y = F.col(target).cast("double")
    counts = df.select(*groups, y.alias("y")).filter(F.col("y").isNotNull()) \
        .groupBy(*groups, "y").agg(F.count(F.lit(1)).cast("double").alias("c"))
    reps = counts.select("*", F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("rep"))
    keys = [*[F.col(g) for g in groups], F.col("y"), F.col("rep"), F.lit(seed)]
    weight = F.when(F.col("rep") < 0, F.col("c")).otherwise(_resampled(F.col("c"), keys))
    sums = reps.select(*groups, "rep", "y", weight.alias("w")).groupBy(*groups, "rep").agg(
        F.sum("w").alias("w"), F.try_divide(F.sum(F.col("w") * F.col("y")), F.sum("w")).alias("m"))
    drawn, exact = F.when(F.col("rep") >= 0, F.col("m")), F.col("rep") < 0
    out = sums.groupBy(*groups).agg(
        F.max(F.when(exact, F.col("w"))).cast("long").alias("n"), F.max(F.when(exact, F.col("m"))).alias("mean"),
        F.percentile(drawn, F.lit(0.025)).alias("lo"), F.percentile(drawn, F.lit(0.975)).alias("hi"))
    return out.select(*groups, "n", "mean", F.least("lo", "mean").alias("lo"), F.greatest("hi", "mean").alias("hi"))


def column_levels(df: DataFrame, dtypes: dict) -> DataFrame:
    """(variable, levels, dtype, rank): exact distinct non-NULL values per column.

    Columns are unpivoted to (variable, text), de-duplicated with a grouped
    aggregate (partial map-side), then counted; no per-column distinct
    aggregate is expanded.
    """
    cols = list(dtypes)
    # Adding 0.0 makes -0.0 the same value as 0.0.
    values = {c: F.col(c) + 0.0 if t in ("double", "float") else F.col(c) for c, t in dtypes.items()}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), v.cast("string").alias("v")) for c, v in values.items()])))
    distinct = long.filter(F.col("v").isNotNull()).select("variable", "v").distinct()
    counts = distinct.groupBy("variable").agg(F.count(F.lit(1)).alias("levels"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c, dtypes[c]) for c in cols], "variable string, dtype string")
    out = names.join(counts, "variable", "left").select(
        "variable", F.coalesce("levels", F.lit(0)).cast("bigint").alias("levels"), "dtype")
    # One row per column: a window over that bounded handful of rows.
    return out.withColumn("rank", F.row_number().over(Window.orderBy("levels", "variable")).cast("int"))


def approx_levels(df: DataFrame, table: str) -> DataFrame:
    """(table, variable, levels): distinct non-NULL values per column from sketches, exact for small counts."""
    return sketched_levels(column_sketches(df, df.columns)).select(F.lit(table).alias("table"), "variable", "levels")
