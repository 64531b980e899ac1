"""Shards of nearly equal bytes that never split a group of equal texts.

Texts are dealt by hash into a fixed number of ordered groups, so equal texts
share one.  The smallest shard capacity that fits the groups, in order, into the
wanted number of shards is found by binary search with a greedy check, and the
groups are cut there.  Only one sum per group reaches the driver, whatever
the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.tables import stored

#: Ordered groups that texts are dealt into, and so the sums that reach the driver.
GROUPS = 1 << 16


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """First group of every shard after the first, filling each up to ``capacity``.

    ``ends`` are running sums of the group sizes.  None if it takes more than ``shards``.
    """
    cuts, start = [], 0
    for _ in range(shards):
        used = int(ends[start - 1]) if start else 0
        start = int(np.searchsorted(ends, used + capacity, side="right"))
        if start >= len(ends):
            return cuts
        cuts.append(start)
    return None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts of ordered ``sizes`` into at most ``shards`` runs whose largest sum is smallest."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(ends, low, shards) or []


def plan_shards(sizes: np.ndarray, shards: int) -> tuple[list[int], list[int]]:
    """Groups with a shard of their own, and the cuts between the shards of all others.

    A group of more than an equal share (one text with very many copies) can't be
    split.  Such groups come first in the order and fill shards 0, 1, ... alone,
    so that the rest stays even.
    """
    rest, alone = sizes.astype(np.int64).copy(), []
    while len(alone) < shards - 1:
        largest = int(rest.argmax())
        if rest[largest] * (shards - len(alone)) <= rest.sum():
            break
        alone.append(largest)
        rest[largest] = 0
    return alone, minimax_cuts(rest, shards - len(alone))


def text_group(text: Column) -> Column:
    """The ordered group of a text; NULL counts as an empty text."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(GROUPS)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus 8 for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_column(sizes: DataFrame, group: Column, shards: int) -> Column:
    """The shard of each row, from its ``group`` and the stored ``sizes`` (group, size) of all rows."""
    sums = np.zeros(GROUPS, dtype=np.int64)
    for row in sizes.groupBy("group").agg(F.sum("size").alias("size")).collect():
        sums[row["group"]] = row["size"]
    alone, cuts = plan_shards(sums, shards)
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (group >= cut).cast("int")
    for k, own in enumerate(alone):
        shard = F.when(group == own, k).otherwise(shard)
    return shard


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``shards`` - 1; equal texts share a shard.

    An empty table gives an empty result.  An existing column ``shard`` is replaced.
    """
    sizes = docs.select(text_group(docs["text"]).alias("group"), text_bytes(docs["text"]).alias("size"))
    return docs.withColumn("shard", shard_column(sizes, text_group(docs["text"]), shards))


def shard_layout(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``slot`` numbers the documents of a shard from 0 without gaps.  Rows are
    counted per input part and shard, so no task ever orders a whole shard.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    row = F.monotonically_increasing_id()
    rows = stored(docs.select("doc_id", text_bytes(docs["text"]).alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              text_group(docs["text"]).alias("group"),
                              F.shiftright(row, 33).alias("part"), row.alias("row")), "shard-rows")
    placed = rows.withColumn("shard", shard_column(rows, F.col("group"), shards))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    offsets = counts.select("shard", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (placed.withColumn("within", within).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("within")).cast("long").alias("slot")))
