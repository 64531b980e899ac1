"""Near-duplicate documents: a set similarity join on word shingles by chosen paths.

Every distinct shingle set walks down a number of independent trees.  At each node
it follows one of its minwise tokens, so similar sets tend to take the same path,
while others part.  A node with few members is compared exhaustively on the full sets;
a larger one branches on the next token.  Members that still share a node at the
last level are compared in blocks, so no group has to fit into one task: first every
block with the same one, which links most near-copies of one text, then only those pairs
of blocks whose members are not known to belong together.  Two sets of similarity s meet in a tree of depth d with
probability s**d, and independent trees make up for the misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.components import connected_components
from sideline.llm.leaves import distinct_nodes, in_leaves, leaf_members, leaf_tables
from sideline.llm.tables import broadcast_if_small, stored
from sideline.llm.text_arrays import chunks, mixed, shingle_sets

WORDS = 5
TREES = 10
#: Branchings of a tree.  At similarity 0.85, ten trees of depth 3 miss one pair in 10,000.
LEVELS = 3
#: A node is compared exhaustively up to so many sets and so many shingles in all of them.
LEAF_SETS = 400
LEAF_SHINGLES = 1_000_000

SKETCH = "doc_id long, text_hash long, n_shingles long, set_id binary, tokens array<int>"
SETS = "id binary, shingles array<long>"


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _set_ids(sets: list[np.ndarray]) -> list[bytes | None]:
    """128 bits that equal sets share; None for an empty set."""
    return [np.array([mixed(s, 3).sum(), mixed(s, 4).sum()], np.uint64).tobytes() if len(s) else None
            for s in sets]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, id and minwise tokens (one for each tree and level) of every document's shingle set."""
    factors = mixed(np.arange(TREES * LEVELS), seed=5) | np.uint64(1)
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_id", pa.binary()), ("tokens", pa.list_(pa.int32()))])
    for batch in batches:
        texts = _texts(batch)
        for start, end in chunks(texts):
            sets = shingle_sets(texts[start:end], WORDS)
            sizes = np.array([len(s) for s in sets])
            tokens = np.zeros((len(sets), len(factors)), np.int32)
            if sizes.any():
                joined = np.concatenate(sets)
                firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
                for k, factor in enumerate(factors):
                    lowest = np.minimum.reduceat(joined * factor, firsts)
                    tokens[sizes > 0, k] = (lowest >> np.uint64(16)).astype(np.uint32).view(np.int32)
            part = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(_set_ids(sets), pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * len(factors),
                                          pa.array(tokens.ravel()))], schema=schema)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set id and all shingles of every document."""
    for batch in batches:
        texts = _texts(batch)
        for start, end in chunks(texts):
            sets = shingle_sets(texts[start:end], WORDS)
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_set_ids(sets), pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))],
                names=["id", "shingles"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index that links lead to, by exact intersection sizes of all pairs."""
    m, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    values, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    common = np.zeros((m, m), np.float64)
    if len(column):
        column = np.cumsum(np.append(False, column[1:] != column[:-1]))
        width = 4096
        bounds = np.searchsorted(column, np.arange(0, int(column[-1]) + width + 1, width))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            has = np.zeros((m, width), np.float32)
            has[owner[a:b], column[a:b] - k * width] = 1
            common += has @ has.T
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(link, True)
    lowest = np.arange(m)
    while True:
        after = np.where(link, lowest[None, :], m).min(axis=1)
        if (after == lowest).all():
            return lowest
        lowest = after


def _compared(percent: int):
    """Links within every leaf, as the shortest list that keeps its groups together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in leaf_tables(batches):
            lists = leaf["shingles"].combine_chunks()
            ends = lists.value_lengths().to_numpy().cumsum()
            members = dict(zip(leaf["id"].to_pylist(), np.split(lists.flatten().to_numpy(), ends[:-1])))
            ids = sorted(members)
            if len(ids) < 2:
                continue
            lowest = linked_groups([members[i] for i in ids], percent)
            found = np.flatnonzero(lowest != np.arange(len(ids))).tolist()
            yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in found], pa.binary()),
                                              pa.array([ids[lowest[k]] for k in found], pa.binary())],
                                             names=["a", "b"])

    return run


def _blocks(n: Column, shingles: Column) -> Column:
    """How many blocks ``n`` sets with so many shingles in all are compared in."""
    return F.ceil(F.greatest(n / LEAF_SETS, shingles / LEAF_SHINGLES)).cast("int")


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes at which paths end, with their members (node, id, n_shingles)."""
    start = F.array(*[F.xxhash64(F.lit(t), F.get("tokens", F.lit(t * LEVELS))) for t in range(TREES)])
    rows = sets.select("set_id", "n_shingles", "tokens", F.posexplode(start).alias("tree", "node"))
    members, nodes = [], []
    for level in range(LEVELS):
        count = F.count(F.lit(1))
        sizes = stored(rows.groupBy("node").agg(count.alias("n"), F.sum("n_shingles").alias("shingles"),
                                                F.bit_xor(F.xxhash64("set_id")).alias("mark"))
                       .filter("n > 1")
                       .withColumn("blocks", _blocks(F.col("n"), F.col("shingles"))),
                       "tree-nodes")
        members.append(rows.select("node", F.col("set_id").alias("id"), "n_shingles"))
        nodes.append(sizes.filter("blocks = 1") if level < LEVELS - 1 else sizes)
        large = sizes.filter("blocks > 1").select("node")
        if level == LEVELS - 1 or large.isEmpty():
            break
        token = F.get("tokens", F.col("tree") * LEVELS + level + 1)
        rows = stored(rows.join(broadcast_if_small(large), "node", "left_semi")
                      .withColumn("node", F.xxhash64("node", token)), "tree-rows")
    return (reduce(DataFrame.unionByName, members),
            distinct_nodes(reduce(DataFrame.unionByName, nodes), "tree-leaves"))


def _unsettled(members: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Leaves for the pairs in ``nodes`` that are not known to belong together.

    The members of a node's largest component need no comparison among themselves.  All
    others are compared with each other and with the largest component.
    """
    own = stored(members.join(broadcast_if_small(nodes.select("node")), "node")
                 .join(components.withColumnRenamed("node", "id"), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")), "large-nodes")
    parts = own.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    main = F.max(F.struct("n", "shingles", "component"))
    sizes = parts.groupBy("node").agg(F.sum("n").alias("n"), F.sum("shingles").alias("shingles"), main.alias("main"))
    sizes = stored(sizes.filter(F.col("n") > F.col("main.n")).select(
        "node", F.col("main.component").alias("largest"), _blocks(F.col("main.n"), F.col("main.shingles")).alias("inside"),
        _blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("outside")),
        "large-node-blocks")

    # Blocks of the others come first; one of them is in every pair.
    settled = F.col("component") == F.col("largest")
    block = F.when(settled, F.col("outside") + F.pmod(F.xxhash64("id"), F.col("inside"))) \
        .otherwise(F.pmod(F.xxhash64("id"), F.col("outside"))).cast("int")
    last = F.when(settled, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    rows = own.join(broadcast_if_small(sizes), "node").withColumn("block", block)
    return in_leaves(rows.withColumn("other", F.explode(F.sequence(F.lit(0), last))).filter("block <> other"))


def _links(docs: DataFrame, sets: DataFrame, leaves: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that share one of ``leaves`` (leaf, id), confirmed on the full sets."""
    leaves = stored(leaves.select("leaf", "id"), "leaves")
    # Full sets are built again from one document of each set that has company.
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    needed = stored(sets.groupBy("set_id").agg(first)
                    .join(leaves.select(F.col("id").alias("set_id")).distinct(), "set_id", "left_semi")
                    .select("first.*"), "compared-documents").alias("n")
    same = docs["doc_id"].eqNullSafe(F.col("n.doc_id")) & (F.xxhash64(docs["text"]) == F.col("n.text_hash"))
    texts = docs.join(broadcast_if_small(needed), same, "left_semi").select("text")
    return (texts.mapInArrow(_full_sets, SETS).join(leaves, "id").select("leaf", "id", "shingles")
            .repartition("leaf").sortWithinPartitions("leaf")
            .mapInArrow(_compared(percent), "a binary, b binary"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, text_hash, n_shingles, group, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked if 100 * intersection >= ``percent`` * union of their distinct
    five-word shingles (A-Z lower-cased, words split at ASCII whitespace); links are
    confirmed on the full sets.  ``group`` tells groups apart even where ids repeat (NULL for
    texts without words).  ``component_id`` is the smallest doc_id that links lead to
    and ``kept`` marks the document that has it.  Texts without words link with nothing.
    Rows without doc_id are kept only where their whole group has none.
    """
    rows = stored(docs.select("doc_id", F.xxhash64(docs["text"]).alias("text_hash"), "text")
                  .mapInArrow(_sketches, SKETCH), "sketches")
    sets = rows.filter("set_id is not null")
    members, nodes = _nodes(sets.select("set_id", "n_shingles", "tokens").distinct())
    links = _links(docs, sets, leaf_members(members, nodes, hub=True), percent)
    components = connected_components(links, "duplicate-links")
    large = nodes.filter("blocks > 2")
    if not large.isEmpty():
        links = _links(docs, sets, _unsettled(members, large, components), percent)
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(links), "duplicate-links")

    own = sets.groupBy("set_id").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n"))
    grouped = (own.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
               .filter("n > 1 or component is not null")
               .withColumn("component", F.coalesce("component", "set_id")))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = grouped.join(lowest, "component").select("set_id", "component", "component_id")
    return (rows.join(labels, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("group"),
                    "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that agree in id and text, one stays.  Texts without words all stay.
    """
    rows = stored(near_duplicate_groups(docs, percent).select("doc_id", "text_hash", "group"), "duplicate-groups")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    chosen = (rows.filter("group is not null").groupBy("group", "doc_id", "text_hash")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.min_by("n", key).alias("n"),
                                                                      F.min(key).alias("key"))
              .select("key.doc_id", "key.text_hash", "n"))
    empty = rows.filter("group is null").select("doc_id", "text_hash", F.lit(1).cast("long").alias("n")).distinct()
    chosen = stored(chosen.unionByName(empty), "chosen-documents")

    def having(keys: DataFrame) -> DataFrame:
        k = keys.alias("k")
        same = docs["doc_id"].eqNullSafe(F.col("k.doc_id")) & F.xxhash64(docs["text"]).eqNullSafe(F.col("k.text_hash"))
        return docs.join(broadcast_if_small(k), same, "left_semi")

    repeated = chosen.filter("n > 1")
    single = having(chosen.filter("n = 1"))
    return single if repeated.isEmpty() else single.unionByName(
        having(repeated).dropDuplicates(["doc_id", "text"]))
