"""Small sets of candidates that are compared exhaustively, each within one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.tables import stored


def distinct_nodes(nodes: DataFrame, name: str) -> DataFrame:
    """``node`` and ``blocks`` of ``nodes``, stored; of nodes with the same members, one.

    ``nodes`` has node, n (its members), mark (a hash of all of them) and blocks (how many
    parts it is too large by).
    """
    return stored(nodes.groupBy("mark", "n", "blocks").agg(F.min("node").alias("node")).select("node", "blocks"), name)


def leaf_members(members: DataFrame, nodes: DataFrame, hub: bool = False) -> DataFrame:
    """``leaf``, ``id`` and ``block`` of everything that is to be compared, from ``members`` (node, id).

    A node of several blocks becomes one leaf for each pair of blocks, so no leaf is larger
    than two.  With ``hub``, only for the pairs that hold the first block.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))
    several = (F.col("blocks") > 1) & (F.col("block") == 0) if hub else F.col("blocks") > 1
    return in_leaves(members.join(nodes, "node").withColumn("block", own)
                     .withColumn("other", F.explode(F.when(several, others).otherwise(F.array(F.lit(0))))))


def in_leaves(rows: DataFrame) -> DataFrame:
    """``leaf``, ``id`` and ``block`` of ``rows`` (node, id, block, other): a leaf for each pair of blocks."""
    return rows.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("leaf"),
                       "id", "block")


def leaf_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each leaf together; ``batches`` are sorted by ``leaf``, which may go on in the next one."""
    current, parts = None, []
    for batch in batches:
        leaves = batch.column("leaf").to_numpy()
        start = 0
        for end in [*((leaves[1:] != leaves[:-1]).nonzero()[0] + 1).tolist(), len(leaves)]:
            if start == end:
                continue
            if leaves[start] != current and parts:
                yield pa.Table.from_batches(parts)
                parts = []
            current = leaves[start]
            parts.append(batch.slice(start, end - start))
            start = end
    if parts:
        yield pa.Table.from_batches(parts)
