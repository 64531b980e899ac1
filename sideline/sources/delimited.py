"""Folders of delimited text files whose separators and column orders differ.

Files with the same separator and header line form a layout and are read together, by
Spark's CSV source with the layout's own column names, so fields are bound by name.  A
record with too few or too many fields is kept whole as text beside its file, and none of its
values reach a column.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.storage import cut_lineage

#: Quotes inside a field are doubled; fields may hold separators and line breaks.
OPTIONS = {"header": "true", "multiLine": "true", "quote": "\"", "escape": "\"", "mode": "PERMISSIVE",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
BROKEN = "_broken"


def file_layouts(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> dict[tuple[str, tuple[str, ...]], list[str]]:
    """Paths for each separator and list of column names; ``files`` has the paths for each separator.

    Only the first line of every file comes to the driver, which also keeps the list of files.
    A header is a single line.
    """
    layouts: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for separator, paths in files.items():
        lines = (spark.read.text(list(paths)).filter(F.col("_metadata.file_block_start") == 0)
                 .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("n")))
        for header, found in lines.groupBy("file").agg(F.min_by("value", "n").alias("header")) \
                .groupBy("header").agg(F.sort_array(F.collect_list("file"))).collect():
            names = tuple(next(csv.reader([header.lstrip("\ufeff")], delimiter=separator), ()))
            layouts.setdefault((separator, names), []).extend(found)
    return layouts


def scan_files(spark: SparkSession, files: Mapping[str, Sequence[str]], columns: Sequence[str]) -> DataFrame:
    """Every record of ``files`` (paths for each separator): ``file``, ``broken`` and ``columns`` as text.

    ``broken`` is NULL for a sound record; of one whose number of fields differs from its
    file's header it is the record's text, and the columns are NULL.  Columns that a file
    lacks are NULL, others are left out.  An empty field is NULL, as is a quoted one.  The files are
    parsed once, into the shared checkpoint folder.
    """
    parts = []
    for (separator, names), paths in sorted(file_layouts(spark, files).items()):
        # Names are matched by position here, so that odd or repeated headers cannot clash.
        schema = ", ".join([f"c{k} string" for k in range(len(names))] + [f"{BROKEN} string"])
        rows = spark.read.options(**OPTIONS, sep=separator, columnNameOfCorruptRecord=BROKEN).schema(schema).csv(paths)
        sound = F.col(BROKEN).isNull()
        parts.append(rows.select(
            F.col("_metadata.file_path").alias("file"), F.col(BROKEN).alias("broken"),
            *[F.when(sound, F.col(f"c{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c)
              for c in columns]))
    if not parts:
        text = ", ".join(f"`{c}` string" for c in ("file", "broken", *columns))
        return spark.createDataFrame([], text)
    return cut_lineage(reduce(DataFrame.unionByName, parts))


def sound_records(scanned: DataFrame) -> DataFrame:
    return scanned.filter("broken is null").drop("broken")


def broken_records(scanned: DataFrame) -> DataFrame:
    """file and text of every record that was set aside."""
    return scanned.filter("broken is not null").select("file", F.col("broken").alias("text"))


def matrix_columns(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> list[str]:
    """The column names of ``files`` in the order in which they first appear."""
    names = [n for _, layout in sorted(file_layouts(spark, files)) for n in layout]
    return list(dict.fromkeys(names))
