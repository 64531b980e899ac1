"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes some of nine neighbouring words and ignores the others, in a fixed
pattern, so a hit survives changed words at the ignored places.  Seeds of the
benchmark are joined with seeds of the documents, and around every hit the
words of both texts are compared one by one: a document holds a passage if
at least ``similar`` of ``window`` aligned words agree.  Items shorter than a seed must occur
word for word, and are found by a hash of all their words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.tables import broadcast_if_small, stored

#: Word places that each seed reads.  These three found most passages of 20 words with a
#: fifth of the words changed, among random patterns of six places out of nine.
MASKS = ((0, 1, 3, 4, 7, 8), (0, 3, 5, 6, 7, 8), (0, 2, 4, 5, 6, 8))
SPAN = 9
#: Characters that separate words: in ASCII, and the punctuation of scripts without spaces.
SEPARATORS = "".join(chr(c) for c in [*range(128), *range(0x3000, 0x3004), *range(0x3008, 0x3021), 0x3030,
                                      *range(0xFF01, 0xFF66)]
                     if not chr(c).isalnum())
SEPARATOR = (r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\u3000-\u3003\u3008-\u3020\u3030"
             r"\uFF01-\uFF0F\uFF1A-\uFF20\uFF3B-\uFF40\uFF5B-\uFF65]+")
#: Characters of scripts without spaces between words (Thai, Lao, Tibetan, Burmese, Khmer,
#: Japanese, Chinese), each a word of its own.  The first range ends the search for most others.
UNSPACED = (r"[\u0E00-\x{3FFFF}&&[\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3031-\u30FF\u31F0-\u31FF"
            r"\u3400-\u4DBF\u4E00-\u9FFF\uA9E0-\uA9FF\uAA60-\uAA7F\uF900-\uFAFF\uFF66-\uFF9F"
            r"\x{20000}-\x{3FFFF}]]")
#: Items with fewer words say too little for a document to go because of them.
LEAST_WORDS = 5
#: Rows of the benchmark's seeds that are broadcast at a time.
BLOCK_ROWS = 200_000
#: The first and last word of a seed choose one of 2**PAIR_BITS flags.
PAIR_BITS = 18


def word_hashes(text: Column) -> Column:
    """Hashes of the words in lower case; punctuation and whitespace separate words.

    In scripts without spaces every character is a word.
    """
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    words = F.split(F.btrim(spaced, F.lit(SEPARATORS)), SEPARATOR)
    return F.transform(words, lambda w: F.xxhash64(w))


def _pair(first: Column, last: Column) -> Column:
    """The flag number of a seed's first and last word."""
    return F.shiftrightunsigned(F.xxhash64(first, last), 64 - PAIR_BITS).cast("int")


def _around(words: Column, at: Column, margin: int) -> Column:
    """The words of the seed at ``at`` and ``margin`` more on each side; NULL beyond the text."""
    return F.transform(F.sequence(at - margin, at + (SPAN - 1 + margin)), lambda k: F.get(words, k))


def _seeds(around: Column, margin: int) -> Column:
    return F.array(*[F.xxhash64(F.lit(n), *[F.get(around, F.lit(margin + k)) for k in mask])
                     for n, mask in enumerate(MASKS)])


def _whole(around: Column, margin: int, span: int) -> Column:
    """The seed of an item of ``span`` words, which reads them all."""
    return F.xxhash64(F.lit(-span), *[F.get(around, F.lit(margin + k)) for k in range(span)])


def _places(words: Column, span: int = SPAN) -> Column:
    """All places where ``span`` words fit."""
    return F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span))


def benchmark_seeds(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, seed, its span, the words around it, and the item's own window (short items have a smaller one)."""
    margin = window - SPAN
    items = stored(benchmark.select("item_id", word_hashes(benchmark["text"]).alias("words")),
                   "benchmark-words")
    # A text without words is split into one empty word.
    places = items.filter(F.get("words", F.lit(0)) != F.xxhash64(F.lit(""))).select(
        "item_id", F.least(F.size("words"), F.lit(window)).alias("window"),
        F.least(F.size("words"), F.lit(SPAN)).alias("span"),
        F.explode(F.coalesce(_places(F.col("words")), F.array(F.lit(0)))).alias("at"), "words")
    places = places.select("item_id", "window", "span", _around(F.col("words"), F.col("at"), margin).alias("theirs"))
    seeds = F.coalesce(*[F.when(F.col("span") == n, F.array(_whole(F.col("theirs"), margin, n)))
                         for n in range(1, SPAN)], _seeds(F.col("theirs"), margin))
    return stored(places.select("*", F.explode(seeds).alias("seed")), "benchmark-seeds")


def _overlaps_with(docs: DataFrame, seeds: DataFrame, window: int, similar: float) -> DataFrame:
    """Overlaps of all documents with one block of seeds that is small enough to broadcast."""
    margin = window - SPAN
    flags: dict[int, bytearray] = {}
    pair = _pair(F.get("theirs", F.lit(margin)), F.get("theirs", F.col("span") + (margin - 1)))
    for row in seeds.select("span", pair.alias("pair")).distinct().collect():
        flags.setdefault(row["span"], bytearray(1 << PAIR_BITS))[row["pair"]] = 1
    known = {span: F.lit(bytes(flags[span])) for span in sorted(flags)}
    short = [span for span in known if span < SPAN]

    def candidates(words: Column) -> Column:
        """Places whose first and last word occur so in the benchmark; most places end here."""
        hit = F.filter(_places(words, min(known, default=SPAN)), lambda k: reduce(Column.__or__, [F.substring(
            known[span], _pair(F.get(words, k), F.get(words, k + (span - 1))) + 1, F.lit(1)) == F.lit(b"\x01")
            for span in known] or [F.lit(False)]))
        return F.transform(hit, lambda k: F.struct(k.alias("at"), _around(words, k, margin).alias("ours")))

    # The words are bound once per text, as a variable of the outer function.
    found = F.get(F.transform(F.array(word_hashes(docs["text"])), candidates), F.lit(0))
    places = docs.select("doc_id", F.xxhash64(docs["text"]).alias("text_hash"), F.explode(found).alias("place"))
    hits = (places.select("doc_id", "text_hash", "place.*",
                          F.explode(F.concat(_seeds(F.col("place.ours"), margin), F.array(
                              *[_whole(F.col("place.ours"), margin, span) for span in short]).cast("array<bigint>")))
                          .alias("seed"))
            .join(F.broadcast(seeds), "seed"))
    same = F.zip_with("ours", "theirs", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), 2 * margin + SPAN + 1 - F.col("window")),
        lambda start: F.aggregate(F.slice("same", start, F.col("window")), F.lit(0), lambda a, b: a + b)))
    return (hits.withColumn("same", same).withColumn("matched", best / F.col("window"))
            .filter(F.col("matched") >= F.when(F.col("window") < SPAN, 1.0).otherwise(similar))
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.min("at").cast("long").alias("word"), F.max("matched").alias("matched")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 20,
                       similar: float = 0.8) -> DataFrame:
    """One row per document text and benchmark item that overlap.

    Returns doc_id, text_hash, item_id, word (where the first seed hit starts) and matched
    (the best share of equal words in a window).  NULL texts and items without words overlap
    with nothing, and items of fewer than 9 words only where all their words occur in a row.
    In an item of exactly 9 words, the first and the last must agree.  Repeated rows count once.
    """
    seeds = benchmark_seeds(benchmark, window)
    blocks = max(1, -(-seeds.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("item_id", "theirs"), F.lit(blocks))
    parts = [_overlaps_with(docs, seeds.filter(block == b) if blocks > 1 else seeds, window, similar)
             for b in range(blocks)]
    found = reduce(DataFrame.unionByName, parts)
    if blocks == 1:
        return found
    return (found.groupBy("doc_id", "text_hash", "item_id")
            .agg(F.min("word").alias("word"), F.max("matched").alias("matched")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 20,
                  similar: float = 0.8, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; columns unchanged.

    Items of fewer than ``least_words`` words remove nothing, as common phrases would take
    much of a corpus with them.
    """
    benchmark = benchmark.filter(F.size(word_hashes(benchmark["text"])) >= least_words)
    found = stored(benchmark_overlaps(docs, benchmark, window, similar)
                   .select("doc_id", "text_hash").distinct(), "contaminated").alias("f")
    same = docs["doc_id"].eqNullSafe(F.col("f.doc_id")) & (F.xxhash64(docs["text"]) == F.col("f.text_hash"))
    return docs.join(broadcast_if_small(found), same, "left_anti")
