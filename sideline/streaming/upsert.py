"""Upserting micro-batches into a Parquet table partitioned by one column.

Each batch is reduced to its best row per key (the maximum of a ranking
struct), then merged with the stored rows of only the partitions the batch
touches, and those partitions are rewritten with dynamic partition
overwrite.  The merge keeps, per key, the row with the highest rank, so it
is idempotent and order-free: replaying a batch after a restart, a
redelivered file or a late, older row never changes a newer stored row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.storage import cut_lineage

RANK_PREFIX = "_rank_"


def best_per_key(df: DataFrame, key, rank) -> DataFrame:
    """One row per ``key``: the one with the largest ``rank`` tuple (map-side combined)."""
    payload = [c for c in df.columns if c not in key and c not in rank]
    best = F.max(F.struct(*[F.col(r) for r in rank], *[F.col(c) for c in payload])).alias("_b")
    return df.groupBy(*key).agg(best).select(
        *key, *[F.col("_b")[c].alias(c) for c in list(rank) + payload]).select(*df.columns)


def read_if_exists(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_batch(batch: DataFrame, table: str, key, rank, partition: str,
                log: str | None = None, epoch: int | None = None) -> None:
    """Merge ``batch`` into the table at ``table`` (rank columns are stored with the rows).

    With ``log``, the batch's best rows are first written to
    ``<log>/batch=<epoch>`` (replaced on a replay of the same batch), so the
    table can always be rebuilt from the log with :func:`rebuild_table`,
    even if a crash interrupts a partition rewrite.
    """
    spark = batch.sparkSession
    best = cut_lineage(best_per_key(batch, key, rank))
    if log is not None:
        best.write.mode("overwrite").parquet(f"{log}/batch={epoch}")
    touched = [r[0] for r in best.select(partition).distinct().collect()]
    if not touched:
        return
    stored = read_if_exists(spark, table)
    if stored is not None:
        old = stored.filter(F.col(partition).isin(touched)).select(*best.columns)
        best = cut_lineage(best_per_key(old.unionByName(best), key, rank))
    (best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table))


def rebuild_table(spark, log: str, table: str, key, rank, partition: str) -> None:
    """Recompute the whole table from the batch log (the highest-ranked row per key)."""
    rows = spark.read.parquet(log).drop("batch")
    best = cut_lineage(best_per_key(rows, key, rank))
    (best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(table))


def run_to_end(stream: DataFrame, on_batch, checkpoint: str, name: str):
    """Process everything available now through ``on_batch(df, epoch)``, then stop.

    Source offsets and batch ids are tracked in ``checkpoint``, so a stopped
    query restarted with the same checkpoint resumes after the last
    committed batch.
    """
    q = (stream.writeStream.queryName(name).foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
