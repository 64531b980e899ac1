"""Removal of lines that many documents repeat, with levelled sorted runs of line hashes.

Lines arrive in batches.  Every run holds line hashes in sorted order, each with the
number of documents that hold the line and the largest doc_id among them.  A new batch is
anti-joined with the runs: lines that they already know from enough documents, the last
one included, are left out, and the rest become a run of their own.  Two runs of one level are
merged into one of the next, so a batch only ever meets a few.  Runs are bucketed by hash, so neither the
anti-join nor a merge shuffles them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.tables import SPACES, ascii_lower, stored
from sideline.storage import run_folder

#: Batches that a whole table is fed in.
BATCHES = 6
#: A line's hash: 128 bits, so that different lines do not meet even among 10**14 of them.
HASH = ["a", "b"]


def line_key(line: Column) -> Column:
    """The line without whitespace at its ends and with A-Z in lower case."""
    return F.btrim(ascii_lower(line), F.lit(SPACES))


class LineRuns:
    """Levelled runs of (a, b, docs, last_doc) in a fresh shared folder.

    ``docs`` stops counting once ``least_docs`` documents are known to hold the line.
    """

    def __init__(self, spark, least_docs: int):
        self.spark, self.least_docs = spark, least_docs
        self.folder = run_folder(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []
        self.tables: list[str] = []

    def _written(self, run: DataFrame, level: int) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self.folder}/level={level}/{name}").saveAsTable(name))
        self.tables.append(name)
        return name

    def _merged(self, one: str, other: str) -> DataFrame:
        """Both runs as one, by a merge join of their equal buckets."""
        def both(name: str, how) -> Column:
            return how(F.col(f"one.{name}"), F.col(f"other.{name}")).alias(name)

        same = [F.col(f"one.{h}") == F.col(f"other.{h}") for h in HASH]
        return self.spark.table(one).alias("one").join(self.spark.table(other).alias("other"), same, "full").select(
            *[both(h, F.coalesce) for h in HASH],
            both("docs", lambda x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))), both("last_doc", F.greatest))

    def add(self, lines: DataFrame) -> None:
        """Adds what is new in a batch: ``lines`` has a, b and doc_id, one row per document and line."""
        batch = lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc"))
        for run in filter(None, self.levels):
            known = self.spark.table(run).filter(F.col("docs") >= self.least_docs).alias("known")
            batch = batch.alias("new").join(
                known, [F.col(f"new.{h}") == F.col(f"known.{h}") for h in HASH]
                + [F.col("known.last_doc") >= F.col("new.last_doc")], "left_anti")
        run, level = self._written(batch, 0), 0
        while level < len(self.levels) and self.levels[level]:
            run = self._written(self._merged(self.levels[level], run), level + 1)
            self.levels[level] = None
            level += 1
        self.levels[level:level + 1] = [run]

    def repeated(self) -> DataFrame:
        """a, b and last_doc of the lines that at least ``least_docs`` documents hold."""
        runs = [run for run in self.levels if run]
        whole = reduce(lambda one, other: self._written(self._merged(one, other), len(self.levels)), runs)
        return self.spark.table(whole).filter(F.col("docs") >= self.least_docs).select(*HASH, "last_doc")

    def forget(self) -> None:
        """Takes the runs out of the session's catalog; their files stay."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")
        self.tables, self.levels = [], []


def long_lines(text: Column, least_chars: int) -> Column:
    """a, b, at (line number) and ``first`` (no earlier one is equal) of the lines whose key is long enough."""
    keys = F.transform(F.split(text, "\n"), line_key)
    hashes = F.transform(keys, lambda key, at: F.when(F.length(key) >= least_chars, F.struct(
        F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b"), at.alias("at"))))

    def marked(ordered: Column) -> Column:
        def mark(line: Column, k: Column) -> Column:
            before = F.get(ordered, k - 1)
            same = (before["a"] == line["a"]) & (before["b"] == line["b"])
            return F.struct(line["a"].alias("a"), line["b"].alias("b"), line["at"].alias("at"),
                            (~F.coalesce(same, F.lit(False))).alias("first"))
        return F.transform(ordered, mark)

    # The sorted lines are bound once per text, as a variable of the outer function.
    ordered = F.sort_array(F.filter(hashes, lambda line: line.isNotNull()))
    return F.get(F.transform(F.array(ordered), marked), F.lit(0))


def without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose numbers are in the sorted array ``gone``."""
    def kept(lines: Column) -> Column:
        def stretch(k: Column) -> Column:
            start = F.coalesce(F.get(gone, k - 1) + 1, F.lit(0))
            return F.slice(lines, start + 1, F.coalesce(F.get(gone, k), F.size(lines)) - start)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), "\n")

    return F.get(F.transform(F.array(F.split(text, "\n")), kept), F.lit(0))


def drop_repeated_lines(docs: DataFrame, least_docs: int = 5, least_chars: int = 40,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` in a struct ``row``, beside n_lines, n_dropped and ``kept`` (the remaining text).

    ``docs`` has doc_id and text; each row counts as a document.  Lines end at ``\\n``; a NULL or
    empty text is one empty line.  A line whose key has ``least_chars`` characters and is
    found in ``least_docs`` documents stays only in the document with the largest doc_id
    (all its lines there, and all documents that share that id).  A NULL doc_id counts as
    the smallest.  Time grows with a text's length, however many of its lines are repeated.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs["text"], F.lit(""))
    doc_id = F.coalesce(docs["doc_id"], F.lit(-(1 << 63)))
    # Equal texts under one id lose the same lines, so this need not tell them apart.
    place = F.xxhash64(doc_id, text)
    found = docs.select(F.pmod(place, F.lit(batches)).cast("int").alias("batch"), doc_id.alias("doc_id"),
                        place.alias("place"), F.inline(long_lines(text, least_chars)))
    folder = run_folder(spark, "line-hashes")
    found.write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema(found.schema).parquet(folder)

    runs = LineRuns(spark, least_docs)
    for batch in range(batches):
        runs.add(lines.filter((F.col("batch") == batch) & F.col("first")))
    repeated = stored(runs.repeated(), "repeated-lines")
    runs.forget()
    gone = (lines.alias("l").join(repeated.alias("r"), HASH).filter("l.doc_id < r.last_doc")
            .groupBy("l.doc_id", "l.place").agg(F.sort_array(F.collect_set("at")).alias("gone")))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("text"),
                       doc_id.alias("doc_id"), place.alias("place"))
    return rows.join(gone, ["doc_id", "place"], "left").select(
        "row", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(without_lines(F.col("text"), F.col("gone"))).alias("kept"))
