"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  A source that should give R more tokens
takes the documents whose hash lies under a threshold, and the threshold comes
from token sums by hash bucket: the bucket in which the running sum passes R is
split again into finer buckets, the others are never looked at twice.  Since
the hash order is fixed, the documents of a smaller budget are always among
those of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.tables import WORD, broadcast_if_small, stored

#: Bits of the hash read at each of the two levels; a source has 2**BITS buckets at a time.
BITS = 12


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_place(docs: DataFrame) -> Column:
    """The document's fixed place in its source's order: 2 * BITS bits of a hash of id and text."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - 2 * BITS)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float,
                   repeats: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code point order (NULL last) take ``weights`` in turn and share
    ``share`` times all tokens by weight; a target stops at ``repeats`` times
    its source and what is left over is shared again by weight.  Sources sorted
    by how soon they fill up are full up to some point, and the level that
    the others reach is the highest over all such points.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(repeats))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    budget = F.sum("source_size").over(all_rows) * F.lit(float(share))
    full_before = F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = F.max((F.col("budget") - F.col("full_before")) / F.col("open_weight")).over(all_rows)
    return (totals.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("budget", budget).withColumn("full_before", full_before)
            .withColumn("open_weight", open_weight)
            .withColumn("target", F.least("cap", F.col("weight") * level))
            .select("source", "source_size", "target"))


def _boundary(sized: DataFrame, wanted: DataFrame, bucket: Column) -> DataFrame:
    """Per source the bucket in which the running token sum reaches ``rest``.

    Returns source, rest (still wanted from that bucket), tokens (in it) and bucket.
    """
    sums = (sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("tokens")))
    order = Window.partitionBy("source").orderBy("bucket")
    running = (sums.filter("tokens > 0")
               .withColumn("before", F.sum("tokens").over(order) - F.col("tokens")))
    return (running.alias("r").join(wanted.alias("w"),
                                    F.expr("r.source <=> w.source and r.before < w.rest "
                                           "and r.before + r.tokens >= w.rest"))
            .select("w.source", (F.col("w.rest") - F.col("r.before")).alias("rest"),
                    "r.tokens", "r.bucket"))


def mix_plan(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             repeats: float = 2.0) -> DataFrame:
    """One row per source: source_size, target, whole_copies and threshold.

    ``sized`` has source, size and place (see ``document_place``).  A document
    is taken ``whole_copies`` times, and once more if its place is under
    ``threshold``.  The threshold is the one whose token sum lies nearest to the
    target.  Rows that agree in id and text share a place and move together.
    A source without tokens has target 0.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = stored(targets.withColumn("whole_copies", F.coalesce(whole, F.lit(0)).cast("int"))
                     .withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size")),
                     "mix-targets")

    wanted = targets.filter("rest > 0").select("source", "rest")
    coarse = stored(_boundary(sized, wanted, F.shiftright("place", BITS)), "mix-buckets")
    inside = (sized.alias("s")
              .join(broadcast_if_small(coarse).alias("c"),
                    F.expr(f"s.source <=> c.source and shiftright(s.place, {BITS}) = c.bucket"))
              .select("s.source", "s.size", "s.place"))
    fine = _boundary(inside, coarse.select("source", "rest"), F.col("place"))
    nearest = fine.select(
        "source", (F.col("bucket") + F.when(F.col("rest") * 2 >= F.col("tokens"), 1).otherwise(0))
        .alias("threshold"))
    return stored(
        targets.alias("t").join(nearest.alias("n"), F.expr("t.source <=> n.source"), "left")
        .select("t.source", "t.source_size", "t.target", "t.whole_copies",
                F.coalesce("n.threshold", F.lit(0)).cast("long").alias("threshold")), "mix-plan")


def with_copies(rows: DataFrame, source: Column, place: Column, plan: DataFrame) -> DataFrame:
    """``rows`` in a struct ``row``, beside source_size, target and ``copies``: how often each is taken."""
    packed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"),
                         source.alias("source"), place.alias("place"))
    copies = F.col("whole_copies") + (F.col("place") < F.col("threshold")).cast("int")
    return (packed.alias("d").join(broadcast_if_small(plan).alias("p"),
                                   F.expr("d.source <=> p.source"))
            .select("row", "source_size", "target", copies.alias("copies")))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and place of every document, stored for the passes that follow."""
    return stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                              document_place(docs).alias("place")), "mix-sizes")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  repeats: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks, columns unchanged.

    Documents without words follow their source like any other; a source that has
    no words at all is left out.
    """
    plan = mix_plan(sized_documents(docs), weights, share, repeats)
    taken = with_copies(docs, docs["source"], document_place(docs), plan).filter("copies > 0")
    return (taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("row.*"))
