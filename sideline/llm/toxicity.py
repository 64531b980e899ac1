"""Toxicity scores by weak supervision.

Words and word beginnings that labelled toxic texts use far more often than others are
dealt into many small lexicons; each votes on a text by whether one of its entries
occurs.  Patterns vote beside them: beginnings that several words of a text share, and words
whose letters are replaced by digits or symbols.  A generative model of the votes estimates, without labels, how often each
voter is right and how much voters repeat each other, and gives every text of the fit a
probability.  A linear classifier on all words learns those probabilities, so it
also weighs words that no lexicon holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.tables import batch_texts, packed_rows
from sideline.llm.text_arrays import chunks, mixed, word_hashes

#: Hash buckets of words and word beginnings.
BUCKETS = 1 << 18
#: Bytes of a short and a long word beginning.
STEMS = (5, 7)
#: Digits and symbols that stand for letters, and those letters.
DISGUISE = bytes.maketrans(b"013457@$", b"oieastas")
#: About so many labelled documents, chosen by hash, teach the model.
FIT_ROWS = 16_000
#: Lexicons and patterns that vote, and the most entries in all of them.
LEXICONS, PATTERNS = 12, 4
ENTRIES = 240
#: Least evidence for an entry: its toxic texts times the log of how much likelier it is in them.
EVIDENCE = 12.0


def _bucket(hashes: np.ndarray, pattern: int) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS // 2 - 1)).astype(np.int64) * 2 + pattern


def _features(texts: list[bytes], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of every text's words and patterns, and the text each belongs to.

    Words and word beginnings have even buckets, patterns odd ones.  With ``known`` (true or
    false for every bucket), only those.
    """
    words, ends = word_hashes(texts, letters_only=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    # Each text's distinct words; the rest works on them alone.
    _, once = np.unique(owner * BUCKETS + _bucket(mixed(words, 7), 0), return_index=True)
    found = [(_bucket(mixed(words[once], 7), 0), owner[once])]
    for first in STEMS:
        stems = mixed(word_hashes(texts, letters_only=True, first=first)[0][once], 7 + first)
        pairs, times = np.unique(owner[once] * BUCKETS + _bucket(stems, 0), return_counts=True)
        shared = pairs[times > 1]
        found += [(pairs % BUCKETS, pairs // BUCKETS), (shared % BUCKETS + 1, shared // BUCKETS)]
    disguised = [k for k, text in enumerate(texts) if text.translate(DISGUISE) != text]
    if disguised:
        plain, ends = word_hashes([texts[k].translate(DISGUISE) for k in disguised], letters_only=True)
        of = np.repeat(np.array(disguised), np.diff(ends, prepend=0))
        new = ~np.isin(plain, words[once])
        found += [(_bucket(mixed(plain[new], 7), pattern), of[new]) for pattern in (0, 1)]
    buckets, owner = (np.concatenate(part) for part in zip(*found))
    if known is not None:
        held = known[buckets]
        buckets, owner = buckets[held], owner[held]
    both = np.unique(owner * BUCKETS + buckets)
    return both % BUCKETS, both // BUCKETS


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        for start, end in chunks(texts):
            buckets, owner = _features(texts[start:end])
            ends = np.searchsorted(owner, np.arange(end - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(buckets.astype(np.int32))),
                 batch.column("toxic").slice(start, end - start)], names=["buckets", "toxic"])


def choose_entries(buckets: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The buckets most typical of toxic texts, most telling first."""
    seen = np.bincount(buckets[toxic[owner]], minlength=BUCKETS)
    other = np.bincount(buckets[~toxic[owner]], minlength=BUCKETS)
    rate, base = seen / max(toxic.sum(), 1), (other + 0.5) / max((~toxic).sum(), 1)
    evidence = seen * np.log(np.maximum(rate, 1e-9) / base)
    telling = (seen >= 3) & (rate > 10 * base) & (evidence > EVIDENCE)
    order = np.argsort(-np.where(telling, evidence, 0), kind="stable")
    return order[:min(ENTRIES, int(telling.sum()))]


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability of label 1 for every row of ``votes`` (texts x voters, 0 or 1), by expectation maximisation.

    Each voter has a rate of votes on either label.  Votes that still agree once the label is
    known are correlated, and a voter counts less the more others repeat it.
    """
    belief = np.where(votes.any(axis=1), 0.9, 0.1 * prior)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        yes = (belief @ votes + 0.1) / (belief.sum() + 0.2)
        no = ((1 - belief) @ votes + 0.1) / ((1 - belief).sum() + 0.2)
        rest = votes - np.outer(belief, yes) - np.outer(1 - belief, no)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        repeats = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread))
        weight = 1 / np.maximum(repeats.sum(axis=1), 1)
        share = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        told = votes @ (weight * np.log(yes / no)) + (1 - votes) @ (weight * np.log((1 - yes) / (1 - no)))
        belief = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + told, -30, 30)))
    return belief


def linear_classifier(buckets: np.ndarray, owner: np.ndarray, target: np.ndarray, steps: int = 300,
                      penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by gradient descent on all rows.

    Only buckets that go with the target far beyond chance take part; the rest have weight 0.
    """
    n, mean = len(target), target.mean()
    seen = np.bincount(buckets, minlength=BUCKETS)
    extra = np.bincount(buckets, target[owner] - mean, minlength=BUCKETS)
    known = (seen >= 3) & (np.abs(extra) > 5 * np.sqrt(seen * mean * (1 - mean) + 1e-9))
    keep = known[buckets]
    buckets, owner = buckets[keep], owner[keep]
    weights, pace = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    bias = float(np.log(max(mean, 1e-4) / max(1 - mean, 1e-4)))
    bias_pace = 1e-8
    for _ in range(steps):
        score = bias + np.bincount(owner, weights[buckets], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.bincount(buckets, error[owner], minlength=BUCKETS) / n + penalty * weights
        pace += slope**2
        weights -= 0.3 * slope / np.sqrt(pace)
        bias_pace += error.mean() ** 2
        bias -= 0.3 * error.mean() / np.sqrt(bias_pace)
    return weights, bias


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of all buckets and a bias, learned from ``labelled`` (text, toxic: 0 or 1).

    All rows of ``labelled`` are used, so choose them with ``sample_labels``.  Without toxic
    examples every text scores 0.
    """
    fitted = labelled.select(F.col("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = fitted.mapInArrow(_listed, "buckets array<int>, toxic int").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    if not toxic.any():
        return np.zeros(BUCKETS, np.float32), -30.0
    lists = rows["buckets"].combine_chunks()
    buckets = lists.flatten().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    entries = choose_entries(buckets, owner, toxic)
    voter = np.full(BUCKETS, -1)
    words, patterns = entries[entries % 2 == 0], entries[entries % 2 == 1]
    voter[words] = np.arange(len(words)) % LEXICONS
    voter[patterns] = LEXICONS + np.arange(len(patterns)) % PATTERNS
    votes = np.zeros((len(toxic), LEXICONS + PATTERNS))
    held = voter[buckets] >= 0
    votes[owner[held], voter[buckets[held]]] = 1
    weights, bias = linear_classifier(buckets, owner, label_model(votes, toxic.mean()))
    return weights.astype(np.float32), bias


def sample_labels(labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """About ``fit_rows`` of ``labels`` (doc_id, toxic), chosen by a hash of doc_id; small enough to broadcast."""
    labels = labels.filter("doc_id is not null and toxic is not null")
    share = min(1.0, fit_rows / max(labels.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    return labels.filter(place < share).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def toxicity_scores(docs: DataFrame, weights: np.ndarray, bias: float,
                    keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) in a struct ``row``, beside ``score`` from 0 to 1.

    NULL and empty texts get the score of a text without known words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch_texts(batch).cast(pa.binary()).to_pylist()]
            for start, end in chunks(texts):
                buckets, owner = _features(texts[start:end], weights != 0)
                total = bias + np.bincount(owner, weights[buckets], minlength=end - start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start),
                     pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["row", "score"])

    packed = packed_rows(docs, keep)
    schema = f"row {packed.schema['row'].dataType.simpleString()}, score double"
    return packed.mapInArrow(run, schema)
