"""Documents made up for the tests: clean prose from a small vocabulary, odd rows, planted cases."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def odd_rows():
    """NULLs in every column, empty and blank texts, ties, a repeated row and a long text."""
    return [(900, None, "en", "a"), (901, "", "en", None), (902, " \t\n ", None, "a"), (None, prose(1), "en", "b"),
            (903, prose(2), None, None), (904, prose(3), "en", "b"), (904, prose(3), "en", "b"),
            (905, prose(4, 30_000), "en", "a"), (906, "one two", "en", "c"), (907, "12 34 !", "en", "c")]


def frame(spark, rows):
    """The rows with extra columns whose names operators could use themselves."""
    extra = ["row", "place", "size", "shard", "source_size", "copies", "score", "group", "id", "k"]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.select("*", *[F.lit("kept").alias(c) for c in extra])
