"""From raw documents to training shards.

Five stages, each over everything that the one before kept: documents without letters
go, one document of each group of near-duplicates stays, documents with benchmark
passages go, sources are mixed to their target weights, and the result is dealt into
shards.  Every stage is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm import decontaminate, language, mixing, near_duplicates, shards
from sideline.llm.tables import stored
from sideline.storage import read_table


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the model names; NULL texts and texts without letters go.

    Where no document has a language to learn from, every text with a letter stays.
    """
    languages, model = language.fit_languages(docs)
    found = language.identify_languages(docs, languages, model)
    named = F.col("lang_pred") != language.NO_LANGUAGE
    return found.filter(named if languages else F.col("lettered")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, 80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return decontaminate.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weight of their source asks."""
    return mixing.mix_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a column ``shard``: 24 shards of nearly equal bytes."""
    return shards.shard_documents(docs, 24)


STAGES = [
    ("language", with_language),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
