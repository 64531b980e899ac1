"""CSV hand-off files and the exported training matrix.

CSV is how the games leave for other tools, so every writer here has a
reader that binds columns by header name (or by a fixed position list for
headerless files) and restores the types, and a check that the read-back
rows equal the rows written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.parsing import nan_to_null
from sideline.operators.dedupe import one_per_key

CSV_OPTIONS = {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "nullValue": "", "escape": "\"", "quoteAll": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# What the reader gives for a quoted empty string; without it, that would come back as NULL.
EMPTY = "\u0001"
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": EMPTY, "multiLine": "true"}


def write_csv(df: DataFrame, path: str, header: bool, partition_by=None) -> None:
    w = df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", "\"\"").option("header", header)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def _text(column: str) -> Column:
    """A column read as text; folder columns arrive typed by Spark."""
    text = F.col(column).cast("string")
    return F.when(text == EMPTY, "").otherwise(text)


def read_csv_by_name(spark: SparkSession, path: str, types: dict) -> DataFrame:
    """Read header CSV as text, bind each column by its header name, restore types."""
    raw = spark.read.options(**READ_OPTIONS).option("header", True) \
        .option("inferSchema", False).option("recursiveFileLookup", False).csv(path)
    return raw.select(*[_text(c).try_cast(t).alias(c) for c, t in types.items()])


def read_csv_positional(spark: SparkSession, path: str, types: dict) -> DataFrame:
    """Read headerless CSV whose columns are, in order, the keys of ``types``."""
    schema = ", ".join(f"`{c}` string" for c in types)
    raw = spark.read.options(**READ_OPTIONS).option("header", False).schema(schema).csv(path)
    return raw.select(*[_text(c).try_cast(t).alias(c) for c, t in types.items()])


def assert_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise unless both hold the same multiset of rows (two anti-differences)."""
    cols = expected.columns
    a = actual.select(*cols)
    missing = expected.exceptAll(a).limit(1).count()
    extra = a.exceptAll(expected).limit(1).count()
    if missing or extra:
        raise AssertionError(f"round trip differs: {missing} row(s) lost, {extra} row(s) added")


def scan_labeled_matrix(matrix: DataFrame, id_col: str = "row_id", label: str = "class") -> DataFrame:
    """(row_id, features, label): every other column is a feature, in table order.

    Redelivered copies share a row id and are identical, so one is kept;
    NaN features become NULL and rows are never dropped for missing values.
    """
    feats = [c for c in matrix.columns if c not in (id_col, label)]
    arr = F.array(*[nan_to_null(F.col(c).cast("double")) for c in feats])
    return one_per_key(matrix, [id_col]).select(
        F.col(id_col).alias("row_id"), arr.alias("features"), F.col(label).cast("double").alias("label"))
