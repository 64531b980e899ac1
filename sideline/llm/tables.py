"""Shared steps: stored intermediate tables and broadcasts behind a size check."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.storage import run_folder

#: Whitespace that separates words and is stripped from lines: space, tab, \n, \v, \f, \r.
SPACES = "\t\n\x0b\f\r "
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a few small columns that every executor can hold as a hash table.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later passes read the written columns instead of repeating the work, and
    a lost executor costs at most the tasks it was running.  Spark reads up to 4096 rows of
    a row group at once, so rows of many megabytes need groups of few rows: ``group_rows``.
    """
    path = run_folder(df.sparkSession, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows, else left to a shuffled join.

    ``df`` should be stored or cheap, as its rows are counted first.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def packed_rows(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) in a struct ``row``, and the text if it isn't there."""
    keep = keep or docs.columns
    row = F.struct(*[docs[c] for c in keep]).alias("row")
    return docs.select(row) if "text" in keep else docs.select(row, "text")


def batch_texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of ``packed_rows``."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("row").field("text")
