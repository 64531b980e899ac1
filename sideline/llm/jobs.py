"""The operators applied to the whole tables of a data folder.

Every job is a function (spark, data_dir) -> DataFrame over ``documents`` (doc_id, text,
lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) or ``pages`` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm import (decontaminate, language, licenses, lines, mixing, near_duplicates,
                          ranked_search, repetitions, secrets, shards, toxicity, urls, vectors)
from sideline.storage import read_table, run_folder

#: host, path, verdict
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: The first templates of the licence scan: the names of the MIT, Apache and GNU licences.
COMMON_LICENSES = 3


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, word (where it starts), matched."""
    found = decontaminate.benchmark_overlaps(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "word", "matched")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    layout = shards.shard_layout(read_table(spark, data_dir, "documents"), 24)
    return layout.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each kind in every document, with their spans as ``kind:start:end`` and a digest of them."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), run_folder(spark, "ledger"),
                                 keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return found.select(F.col("row.doc_id").alias("doc_id"), count("assign"), count("access"),
                        count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 3, 1, 2 in turn."""
    sized = mixing.sized_documents(read_table(spark, data_dir, "documents"))
    taken = mixing.with_copies(sized, sized["source"], sized["place"], mixing.mix_plan(sized))
    size = F.col("row.size")
    return taken.select(F.col("row.doc_id").alias("doc_id"), size.alias("size"), "source_size", "target",
                        (size * F.col("copies")).alias("taken"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many of them go as repeats, and a digest of the text that stays."""
    kept = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
                       F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.filter_urls(read_table(spark, data_dir, "pages"), rules)


def held_out(parts: int, held: int) -> Column:
    """Whether a document is kept from learning: the CRC-32 of its id leaves ``held``; so are rows without id."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(rest == held, F.lit(True))


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learn = read_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    labelled = docs.join(F.broadcast(toxicity.sample_labels(learn)), "doc_id")
    scores = toxicity.toxicity_scores(docs, *toxicity.fit_toxicity(labelled), keep=["doc_id"])
    return scores.select("row.doc_id", "score").select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.filter(~held_out(5, 0)))
    found = language.identify_languages(docs, *model, keep=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stays of each."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), 85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates, its group and whether it is the one that stays."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.9)


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare words counting more."""
    index = ranked_search.build_index(read_table(spark, data_dir, "documents"))
    return ranked_search.search(index, read_table(spark, data_dir, "benchmark"), 10)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names one of the three most common."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    places = F.filter("spans", lambda s: s["template"] < F.lit(COMMON_LICENSES))
    found = found.withColumn("places", places)

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(spans)["label"])), ",")

    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.col("places")["start"]).alias("first_word"), F.array_max(F.col("places")["start"]).alias("last_word"),
        labels("places").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["covered"]), F.lit(0.0)).alias("score"))


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in ``docs`` (doc_id, text): how many, the one with most periods, and digests.

    Of runs with equally many periods, the first counts, then the one with the shortest period.
    ``runs_sha256`` is taken over all runs as lines of start, length and period, ``collapsed_sha256``
    over the text without its repeats.
    """
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        rest = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(more != 0, more).otherwise(rest)).cast("int")

    found = repetitions.find_repetitions(docs, keep=["doc_id"])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in (
        "start", "length", "period")]), F.lit("\n")))
    best = F.get(F.array_sort("runs", order), F.lit(0))
    return found.withColumn("best", best).select(
        F.col("row.doc_id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
