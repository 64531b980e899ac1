"""Ranked search against scores of all documents, on small made-up tables."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpus_rows import frame, odd_rows, prose

from sideline.llm import jobs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def all_scores(docs, items, k=10):
    """item_id, rank, doc_id, score from every document's score."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    found = []
    for item_id, words in wanted.items():
        scores = []
        for doc_id, count in counts:
            length = 10 + 90 * count.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * length)) for t in words if t in count)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        found += [(item_id, rank, s[2], -s[0]) for rank, s in enumerate(scores[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("segment, narrow, opened", [(4 << 20, 16, 64), (3000, 1, 2), (1, 4, 1)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, segment, narrow, opened):
    for name, value in (("SEGMENT_BYTES", segment), ("NARROW", narrow), ("OPENED", opened)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(5)
    words = prose("vocabulary", 150).split() + ["Ñandú", "x2", "½", "Straße"]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(1, 60)))
             for _ in range(300)]
    docs = [(k, text + rng.choice(["", ".", "\n!"]), "en", "a") for k, text in enumerate(texts)]
    docs += [(1000 + k, texts[7], "en", "a") for k in range(15)] + odd_rows()
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(20)]
    items += [(50, texts[7]), (51, None), (52, ""), (53, "unheard-of"), (54, words[3]), (54, words[9].upper()),
              (0, items[0][1]), (None, words[20])]
    index = ranked_search.build_index(frame(spark, docs))
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((tuple(r) for r in ranked_search.search(index, queries).collect()), key=str)
    assert found == all_scores([(d[0], d[1]) for d in docs], items)


def test_search_in_blocks_of_queries(spark, monkeypatch):
    docs = [(k, prose(k, 30), "en", "a") for k in range(40)]
    items = [(k, prose(k, 10)) for k in range(30)]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    index = ranked_search.build_index(frame(spark, docs))
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((tuple(r) for r in ranked_search.search(index, queries).collect()), key=str)
    assert found == all_scores([(d[0], d[1]) for d in docs], items)


def test_segments_are_read_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 500)
    index = ranked_search.build_index(frame(spark, [(k, prose(k, 30), "en", "a") for k in range(40)]).coalesce(1))
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    assert index.count() > 5
    assert all(m.row_group(k).num_rows == 1 for m in groups for k in range(m.num_row_groups))


def test_search_without_documents_or_queries(spark):
    docs = frame(spark, [(1, "one two", "en", "a")])
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs), queries.limit(0)).count() == 0


def test_rankings_of_whole_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()
    found = jobs.benchmark_rankings(spark, odd_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == all_scores(docs, items)
