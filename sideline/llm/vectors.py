"""Near-duplicate vectors: binary codes by iterative quantisation, multi-index Hamming tables, exact reranking.

A rotation is learned that brings centred vectors as near as possible to the corners of
a cube; the signs of the rotated vector are its code.  Codes are cut into pieces and
each piece is the key of a table, so vectors whose codes differ in few bits share some
key.  Several rotations, each from another start, give as many tables as the wanted
recall needs, which is measured on pairs made from a sample.  Vectors that share a key are compared by their true cosine.  All links of a
vector lie within its group, so they are counted exactly there, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.components import connected_components
from sideline.llm.leaves import distinct_nodes, leaf_members, leaf_tables
from sideline.llm.tables import stored

#: About so many vectors, chosen by hash: two thirds teach the rotations, the rest measure them.
FIT_ROWS = 15_000
#: Share of the pairs exactly at the least cosine that a shared key should find.
RECALL = 0.97
#: Pairs on which that share is measured, and tables at most.
FIT_PAIRS = 4_000
MOST_TABLES = 256
#: Up to so many vectors of one length are all compared, as they are too few to teach a rotation.
FEW = 100
#: Vectors of one block of a comparison.
BLOCK = 1_000


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 25) -> np.ndarray:
    """The rotation that brings ``sample`` (centred) nearest to its own signs."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = left @ right
    return rotation


def turned(x: np.ndarray, toward: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors ``x``, each turned toward the same row of ``toward`` until their cosine is ``cosine``."""
    across = toward - (toward * x).sum(axis=1, keepdims=True) * x
    across /= np.maximum(np.sqrt((across * across).sum(axis=1, keepdims=True)), 1e-12)
    return cosine * x + math.sqrt(max(0.0, 1 - cosine * cosine)) * across


def table_plan(sample: np.ndarray, vectors: int, cosine: float) -> tuple[np.ndarray, list[np.ndarray], int, int]:
    """Mean, rotations, bits of a key and number of tables for ``vectors`` vectors like those of ``sample``.

    Keys grow with the logarithm of the table, so that unrelated vectors rarely share one.
    Centring widens angles, the more the longer the mean is, so the tables needed for RECALL
    are counted on pairs made from vectors that taught no rotation: each and a copy turned to
    exactly the least cosine, half of them in any direction and half toward another vector.
    If MOST_TABLES are too few, keys get shorter; without bits, all vectors share one key.
    """
    dims, mean = sample.shape[1], sample.mean(axis=0)
    rng = np.random.default_rng(0)
    order = rng.permutation(len(sample))
    held, taught = order[:-(-len(order) // 3)], order[len(order) // 3:]
    x = sample[np.resize(held, FIT_PAIRS)]
    toward = rng.normal(size=x.shape)
    toward[::2] = sample[rng.integers(len(sample), size=len(x[::2]))] - mean
    copies = turned(x, toward, cosine)
    rotations, agree = [], []
    for bits in range(min(dims, max(8, math.ceil(math.log2(max(vectors, 2))) + 2)), 0, -1):
        found, each = np.zeros(len(x), bool), dims // bits
        for table in range(MOST_TABLES):
            k, start = table // each, table % each * bits
            if k == len(rotations):
                rotations.append(learn_rotation(sample[taught] - mean, k))
                agree.append(((x - mean) @ rotations[k] > 0) == ((copies - mean) @ rotations[k] > 0))
            found |= agree[k][:, start:start + bits].all(axis=1)
            if found.mean() >= RECALL:
                return mean, rotations[:k + 1], bits, table + 1
    return mean, rotations[:1], 0, 1


def _keys(x: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], bits: int, tables: int) -> np.ndarray:
    """The key of every vector in each table."""
    if not bits:
        return np.zeros((len(x), 1), np.int64)
    powers = np.left_shift(np.uint64(1), np.arange(bits, dtype=np.uint64))
    keys = []
    for rotation in rotations:
        code = ((x - mean) @ rotation > 0).astype(np.uint64)
        for start in range(0, code.shape[1] - bits + 1, bits):
            keys.append(code[:, start:start + bits] @ powers)
    return np.stack(keys[:tables], axis=1).view(np.int64)


def _keyed(plans: dict[int, tuple[np.ndarray, list[np.ndarray], int, int]]):
    """Keys by the plan for each vector's length; lengths without one have a single key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dims))
                keys = (_keys(_matrix(part.column("vector")), *plans[dims]) if dims in plans
                        else np.zeros((len(part), 1), np.int64))
                ends = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.full(len(keys), dims, np.int32)),
                     pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], names=["id", "dims", "keys"])

    return run


def _matrix(lists) -> np.ndarray:
    """Unit vectors in double precision; scaled first, so that no length overflows."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _linked(cosine: float):
    """Links within every leaf, as the shortest list that keeps its groups together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in leaf_tables(batches):
            ids, x = leaf["id"].to_numpy(), _matrix(leaf["vector"].combine_chunks())
            link = x @ x.T >= cosine
            np.fill_diagonal(link, True)
            lowest = np.arange(len(ids))
            while True:
                after = np.where(link, lowest[None, :], len(ids)).min(axis=1)
                if (after == lowest).all():
                    break
                lowest = after
            found = lowest != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[lowest[found]])],
                                             names=["a", "b"])

    return run


def _counted(cosine: float):
    """For every vector of a leaf, how many others link with it, copies counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in leaf_tables(batches):
            ids, x = leaf["id"].to_numpy(), _matrix(leaf["vector"].combine_chunks())
            block, copies = leaf["block"].to_numpy(), leaf["copies"].to_numpy()
            link = x @ x.T >= cosine
            np.fill_diagonal(link, False)
            if block.min() != block.max():  # pairs within a block are counted elsewhere
                link &= block[:, None] != block[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(link @ copies)], names=["id", "n"])

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine is at least ``cosine``, ``component_id``
    is the smallest vec_id that links lead to, ``kept`` marks the row that has it.  Vectors that are
    NULL, empty, zero or hold NULL, NaN or infinite numbers link with nothing; others link
    with vectors of their own length.
    """
    sound = (F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("vector", lambda v: v != 0))
    rows = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
                  .withColumn("vector", F.when(sound, F.col("vector")))
                  .withColumn("id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    usable = rows.filter("id is not null")
    lengths = usable.groupBy(F.size("vector").alias("dims")).agg(F.countDistinct("id").alias("n")).collect()
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    copies = usable.groupBy("id", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest"))
    distinct = stored(copies, "distinct-vectors")

    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(1 << 20)
    plans = {}
    for dims, n in lengths:
        if n > FEW:
            sample = distinct.filter((F.size("vector") == dims) & (place < min(1.0, FIT_ROWS / n)))
            plans[dims] = table_plan(_matrix(sample.select("vector").toArrow()["vector"].combine_chunks()), n, cosine)
    keys = distinct.select("id", "vector").mapInArrow(_keyed(plans), "id long, dims int, keys array<long>")
    members = stored(keys.select("id", "dims", F.posexplode("keys").alias("table", "key"))
                     .select(F.xxhash64("dims", "table", "key").alias("node"), "id"), "vector-keys")
    size = F.count(F.lit(1))
    nodes = (members.groupBy("node").agg(size.alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark"))
             .filter("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    leaves = leaf_members(members, distinct_nodes(nodes, "vector-nodes"))
    links = (leaves.join(distinct, "id").select("leaf", "id", "vector")
             .repartition("leaf").sortWithinPartitions("leaf").mapInArrow(_linked(cosine), "a long, b long"))
    groups = stored(connected_components(links, "vector-links"), "vector-groups")

    # Every pair of blocks of a group is compared once; a block with itself, too.
    parts = (groups.groupBy("component").agg(F.ceil(size / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (groups.join(parts, "component").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("leaf"),
                     F.col("node").alias("id"), "block"))
    counts = (pairs.join(distinct, "id").select("leaf", "id", "block", "vector", "copies")
              .repartition("leaf").sortWithinPartitions("leaf").mapInArrow(_counted(cosine), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")))
    own_group = F.coalesce("component", "id")
    classes = (distinct.select("id", "copies", "lowest").join(counts, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", own_group))
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = classes.join(lowest, "component").select(
        "id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id")
    return (rows.select("vec_id", "id").join(labels, "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
