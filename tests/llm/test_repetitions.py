"""Runs of repeated words against a search of all periods, on texts made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from corpus_rows import frame, odd_rows, prose

from sideline.llm import jobs, repetitions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """start, length and period of every run, from a look at each period."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                length = k - start + period
                inner = any(period % p == 0 and words[start:start + length - p] == words[start + p:start + length]
                            for p in range(1, period))
                if length >= max(6, 4 * period) and k > start and not inner:
                    runs.append((start, length, period))
                start = k + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def summary(doc_id, text):
    words = WORD.findall(text or "")
    runs = all_runs(words)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    texts = ["".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for k, w in enumerate(words) if k not in gone)]
    return (doc_id, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            *[hashlib.sha256(t.encode()).hexdigest() for t in texts])


def repeated(rng, symbols, words):
    out = []
    while len(out) < words:
        block = rng.choices(symbols, k=rng.randint(1, 9))
        out += (block * rng.randint(1, 8))[:rng.randint(1, 50)]
    return out[:words]


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(11)
    for _ in range(500):
        words = repeated(rng, "abcde"[:rng.randint(1, 5)], rng.randint(1, 70))
        symbols = np.array([ord(w) for w in words])
        assert sorted(repetitions.periodic_runs(symbols, len(words)), key=lambda r: (r[0], r[2])) == all_runs(words)


def test_successors_equal_a_plain_search():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 64, 65):
        values = rng.permutation(n)
        first = rng.integers(0, n, 200)
        last, after = rng.integers(first, n + 1), rng.integers(-1, n + 1, 200)
        want = [min((v for v in values[a:b].tolist() if v > x), default=-1) for a, b, x in zip(first, last, after)]
        assert repetitions.successors(values, first, last, after).tolist() == want


def test_summary_of_documents(spark):
    rng = random.Random(4)
    docs = [(k, rng.choice([" ", "\n", " \t "]).join(repeated(rng, ["a", "A", "é", "x,"], rng.randint(0, 90))), "en", "a")
            for k in range(200)]
    docs += [(500, "ha " * 30_000, "en", "a"), (501, " ".join(prose(5, 400).split() * 5), "en", "a"), *odd_rows()]
    found = jobs.repetition_summary(frame(spark, docs))
    plain = {(d, t): summary(d, t) for d, t, *_ in docs if d not in (500, 905)}
    rows = sorted((tuple(r) for r in found.collect() if r["doc_id"] not in (500, 905)), key=str)
    assert rows == sorted((plain[d, t] for d, t, *_ in docs if d not in (500, 905)), key=str)
    long = {r["doc_id"]: r for r in found.collect() if r["doc_id"] in (500, 905)}
    assert tuple(long[500])[1:6] == (1, 0, 30_000, 1, 30_000_000) and long[905]["n_runs"] == 0
    assert jobs.repetition_summary(frame(spark, docs).limit(0)).count() == 0
