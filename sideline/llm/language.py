"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.tables import batch_texts, packed_rows
from sideline.llm.text_arrays import chunks, mixed

#: Hash buckets of n-grams and the longest n-gram, in characters.
BUCKETS = 1 << 16
LONGEST = 3
#: About so many labelled documents of each language, chosen by hash, teach the model.
FIT_ROWS = 4_000
NO_LANGUAGE = "und"


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams (one row for each n) and where each text starts; case is ignored."""
    gap = "\n" * LONGEST  # keeps n-grams from reaching into the next text
    lower = [t.lower() + gap for t in texts]
    points = np.frombuffer("".join([*lower, gap]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    starts = np.cumsum([0, *map(len, lower[:-1])])
    total = len(points) - LONGEST
    factors = mixed(np.arange(LONGEST), seed=6) | np.uint64(1)
    sums, rows = np.zeros(total, np.uint64), []
    for n in range(LONGEST):
        sums = sums + points[n:n + total] * factors[n]
        rows.append((mixed(sums, seed=n) & np.uint64(BUCKETS - 1)).astype(np.int64))
    return np.stack(rows), starts


def _counted(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for start, end in chunks(texts):
                grams, starts = _grams(texts[start:end])
                lengths = np.diff(np.append(starts, grams.shape[1]))
                rows = np.repeat([languages.index(x) for x in langs[start:end]], lengths)
                counts += np.bincount((grams + rows * BUCKETS).ravel(),
                                      minlength=counts.size).reshape(counts.shape)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])],
                                         names=["lang", "bucket", "n"])

    return run


def fit_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """Language names and log-probabilities (buckets x languages) from ``labelled`` (text, lang).

    Languages with more than ``fit_rows`` documents are thinned to about that many by a
    hash of the text, so the fit costs the same at any corpus size.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    rows = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(rows)
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, fit_rows / rows[k]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = labelled.filter(place < share[F.col("lang")])
    sums = (chosen.mapInArrow(_counted(languages), "lang long, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[sums["bucket"], sums["lang"]] += sums["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], model: np.ndarray,
                       keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) in a struct ``row``, beside lang_pred, score (its probability) and lettered.

    Texts that are NULL or have no letter (``lettered`` is false) get ``und`` and score 0,
    as does everything if no language was learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch_texts(batch).to_pylist()]
            for start, end in chunks(texts):
                part = texts[start:end]
                names, scores = [NO_LANGUAGE] * len(part), np.zeros(len(part))
                lettered = [any(map(str.isalpha, t)) for t in part]
                if languages:
                    grams, starts = _grams(part)
                    logs = np.stack([
                        np.add.reduceat(model[:, k][grams].sum(axis=0, dtype=np.float64), starts)
                        for k in range(len(languages))], axis=1)
                    best = logs.argmax(axis=1)
                    sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                    for k in range(len(part)):
                        if lettered[k]:
                            names[k], scores[k] = languages[best[k]], sure[k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), pa.array(names, pa.string()),
                     pa.array(scores), pa.array(lettered, pa.bool_())],
                    names=["row", "lang_pred", "score", "lettered"])

    packed = packed_rows(docs, keep)
    schema = f"row {packed.schema['row'].dataType.simpleString()}, lang_pred string, score double, lettered boolean"
    return packed.mapInArrow(run, schema)
