"""Ranked lexical search with range-maximum tables over posting lists.

The index has one row per segment of a few thousand documents.  It holds, for every
term, the documents that contain it, in one order for the whole segment.  A query starts
from the interval of all documents.  Range-maximum tables give the largest
contribution that each of its terms can make within an interval, and their sum bounds the
score of every document there.  The most promising intervals are opened first: each is split at
the document with the largest single contribution, which is scored, until no bound
reaches the scores already found.  Segments are searched apart and their best results merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.tables import ascii_lower, batch_texts, broadcast_if_small, packed_rows, stored
from sideline.llm.words import TERMS, split_words, text_pieces

#: Bytes of text in a segment; a longer text ends its segment.
SEGMENT_BYTES = 4 << 20
#: Terms of queries that are searched in one pass over the index.
BLOCK_TERMS = 200_000
#: Intervals of a query that are opened at a time.
OPENED = 64
#: Intervals of so many documents are scored whole instead of being split.
NARROW = 16

#: ASCII letters and digits and all other characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

INDEX_SCHEMA = ("docs array<bigint>, lengths array<int>, terms array<string>, starts array<int>, "
                "found array<int>, places array<int>, counts array<int>")


def _segment(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row of the index.

    Documents with the same most frequent term lie side by side, so that many intervals
    hold documents of one language or subject and have low bounds for all other queries.
    """
    words, ends = split_words(texts, TERMS)
    words, n = words.dictionary_encode(), len(texts)
    lengths = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(n), lengths)
    pairs, counts = np.unique(words.indices.to_numpy().astype(np.int64) * n + owner, return_counts=True)
    term, doc = pairs // n, pairs % n
    by_count = np.lexsort((term, counts, doc))
    last = np.flatnonzero(np.diff(doc[by_count], append=n))
    common = np.full(n, -1)
    common[doc[by_count[last]]] = term[by_count[last]]
    order = np.argsort(common, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    sort = np.lexsort((place[doc], term))
    starts = np.searchsorted(term, np.arange(len(words.dictionary) + 1))
    values = [ids.take(pa.array(order)), lengths[order], words.dictionary.cast(pa.string()), starts[:-1],
              np.diff(starts), place[doc[sort]], counts[sort]]
    types = [pa.int64(), pa.int32(), pa.string(), *[pa.int32()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()),
                                  v if isinstance(v, pa.Array) else pa.array(v, kind))
         for v, kind in zip(values, types)],
        names=["docs", "lengths", "terms", "starts", "found", "places", "counts"])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), stored: all terms of all rows, in segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch_texts(batch), batch.column("row").field("doc_id").cast(pa.int64())
            for start, end in text_pieces(texts, SEGMENT_BYTES):
                yield _segment(ids.slice(start, end - start), texts.slice(start, end - start))

    return stored(packed_rows(docs, ["doc_id"]).mapInArrow(run, INDEX_SCHEMA), "search-index", group_rows=1)


@dataclass
class Queries:
    """Weighted terms of many queries: those of query k lie between ends[k - 1] and ends[k]."""

    names: pa.Array
    ends: np.ndarray
    terms: pa.Array
    weights: np.ndarray


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


class Best:
    """The ``k`` best documents of every query so far; equal scores by ascending id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self.least[query]
        query, score, doc = (np.concatenate([old, new[good]]) for old, new in
                             ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self.k
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        full = np.arange(len(query)) - first == self.k - 1
        self.least[query[full]] = score[full]


class Segment:
    """A segment's posting lists of the terms that some query has, with their range-maximum table."""

    def __init__(self, row: dict[str, pa.Array], queries: Queries, mean_length: tuple[int, int]):
        terms = pc.index_in(queries.terms, value_set=row["terms"])
        known = np.flatnonzero(pc.is_valid(terms).to_numpy(zero_copy_only=False))
        wanted, lists = np.unique(pc.drop_null(terms).to_numpy(), return_inverse=True)
        self.docs = pc.fill_null(row["docs"], np.iinfo(np.int64).max).to_numpy()
        starts, found = row["starts"].to_numpy()[wanted], row["found"].to_numpy()[wanted].astype(np.int64)
        at = _spread(starts, found)
        self.place, count = row["places"].to_numpy()[at], row["counts"].to_numpy()[at].astype(np.int64)
        n_docs, n_terms = mean_length
        length = 10 + 90 * row["lengths"].to_numpy()[self.place].astype(np.int64) * n_docs // n_terms
        self.impact = 1_000_000_000 * count // (1000 * count + 8 * length)
        self.key = np.repeat(np.arange(len(wanted)), found) * len(self.docs) + self.place
        # Range maxima over 1, 2, 4, ... postings; the posting's number in the low bits tells which one it is.
        self.tops = [self.impact << 32 | np.arange(len(at))]
        while 2 << len(self.tops) - 1 <= found.max(initial=0):
            low, half = self.tops[-1], 1 << len(self.tops) - 1
            self.tops.append(np.maximum(low[:-half], low[half:]))
        # Entries: one for each query and term that the segment has.
        self.query = np.searchsorted(queries.ends, known, side="right")
        self.weight, self.first = queries.weights[known], np.cumsum(found)[lists] - found[lists]
        self.last, self.list = self.first + found[lists], lists

    def top(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The largest impact between two postings of a list, with its posting."""
        level = np.frexp(last - first)[1] - 1
        best = np.empty(len(first), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            best[at] = np.maximum(self.tops[k][first[at]], self.tops[k][last[at] - (1 << k)])
        return best

    def search(self, best: Best, opened: int, narrow: int) -> None:
        """Adds this segment's documents to ``best``, opening ``opened`` intervals of a query at a time."""
        # An interval: its query, its documents from low to high, and its entries from start on.
        query, entries = np.unique(self.query, return_counts=True)
        new = (query, np.zeros_like(query), np.full_like(query, len(self.docs)), entries,
               (self.list, self.weight, self.first, self.last))
        old = None
        while True:
            query, low, high, entries, parts = new
            bound, split = self._bounds(entries, parts)
            if old:
                query, low, high, entries, bound, split = (
                    np.concatenate(x) for x in zip(old[:-1], (query, low, high, entries, bound, split)))
                parts = tuple(np.concatenate(x) for x in zip(old[-1], parts))
            order = np.lexsort((-bound, query))
            rank = np.empty(len(query), np.int64)
            rank[order] = np.arange(len(query)) - np.searchsorted(query[order], query[order])
            alive = bound >= best.least[query]
            now = alive & (rank < opened)
            if not now.any():
                return
            start = np.cumsum(entries) - entries

            def chosen(which):
                at = _spread(start[which], entries[which])
                return (query[which], low[which], high[which], entries[which], bound[which], split[which],
                        tuple(p[at] for p in parts))

            old = chosen(alive & ~now)
            new = self._split(best, narrow, *chosen(now))

    def _bounds(self, entries, parts) -> tuple[np.ndarray, np.ndarray]:
        """The sum of each interval's largest contributions, and the document with the largest of them."""
        if not len(entries):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        _, weight, first, last = parts
        top = self.top(first, last)
        gain, place = weight * (top >> 32), self.place[top & 0xFFFFFFFF]
        start = np.cumsum(entries) - entries
        return np.add.reduceat(gain, start), np.maximum.reduceat(gain << 27 | place, start) & (1 << 27) - 1

    def _split(self, best, most, query, low, high, entries, bound, split, parts):
        """Scores the split documents, and intervals of ``most`` documents whole; the intervals left and right of the others."""
        narrow = np.repeat(high - low <= most, entries)
        owner = np.repeat(np.arange(len(query)), entries)
        lists, weight, first, last = parts
        size = (last - first)[narrow]
        at = _spread(first[narrow], size)
        self._score(best, query, np.repeat(owner[narrow], size), self.place[at],
                    np.repeat(weight[narrow], size) * self.impact[at])
        owner, lists, weight, first, last = (x[~narrow] for x in (owner, lists, weight, first, last))
        key = lists * len(self.docs) + split[owner]
        middle = np.searchsorted(self.key, key)
        here = (middle < last) & (self.key[np.minimum(middle, len(self.key) - 1)] == key)
        self._score(best, query, owner[here], split[owner[here]], weight[here] * self.impact[middle[here]])
        left, right = middle > first, middle + here < last
        sides = np.concatenate([owner[left] * 2, owner[right] * 2 + 1])
        order = np.argsort(sides, kind="stable")
        sides, entries = np.unique(sides, return_counts=True)
        parts = tuple(np.concatenate(x)[order] for x in (
            (lists[left], lists[right]), (weight[left], weight[right]),
            (first[left], (middle + here)[right]), (middle[left], last[right])))
        owner, is_right = sides // 2, sides % 2 == 1
        return (query[owner], np.where(is_right, split[owner] + 1, low[owner]),
                np.where(is_right, high[owner], split[owner]), entries, parts)

    def _score(self, best, query, owner, place, gain) -> None:
        """Adds up the gains of every interval's documents."""
        pair, which = np.unique(owner * len(self.docs) + place, return_inverse=True)
        score = np.zeros(len(pair), np.int64)
        np.add.at(score, which, gain)
        best.add(query[pair // len(self.docs)], score, self.docs[pair % len(self.docs)])


def _searched(queries: Queries, mean_length: tuple[int, int], k: int, opened: int, narrow: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ends), k)
        for batch in batches:
            for n in range(len(batch)):
                row = {name: batch.column(name)[n].values for name in batch.schema.names}
                Segment(row, queries, mean_length).search(best, opened, narrow)
        nameless = best.doc == np.iinfo(np.int64).max
        yield pa.RecordBatch.from_arrays(
            [queries.names.take(pa.array(best.query)), pa.array(best.doc, mask=nameless), pa.array(best.score)],
            names=["item_id", "doc_id", "score"])

    return run


def _weighted_terms(index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """item_id and its terms, each with a weight that falls with the number of documents holding it."""
    words = F.regexp_extract_all(ascii_lower(queries["text"]), F.lit(TERM), F.lit(0))
    terms = stored(queries.select("item_id", F.explode(words).alias("term")).distinct(), "query-terms")
    holding = (index.select(F.explode(F.arrays_zip("terms", "found")).alias("list")).select("list.*")
               .join(broadcast_if_small(terms.select(F.col("term").alias("terms")).distinct()), "terms")
               .groupBy(F.col("terms").alias("term")).agg(F.sum("found").alias("n")))
    rarity = F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1))
    weighted = holding.select("term", F.floor(1000 * rarity).cast("long").alias("weight"))
    return stored(terms.join(weighted, "term"), "weighted-terms")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every query (item_id, text).

    Rows of ``queries`` with one item_id are one query with all their terms.  Documents that
    share no term with a query, or only terms that nearly all documents hold, have score 0 and are left
    out; a query without such terms has no rows.  Equal scores are ranked by doc_id, NULL last, and
    repeated documents each have a rank.
    """
    size = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))).alias("docs"),
                     F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("terms")).first()
    terms = _weighted_terms(index, queries, size["docs"] or 0)
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    parts = []
    for block in range(blocks):
        items = (terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                 .groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
                 .toArrow().combine_chunks())
        lists = items["terms"].combine_chunks()
        wanted = Queries(items["item_id"].combine_chunks(), np.cumsum(pc.list_value_length(lists).to_numpy()),
                         lists.flatten(), items["weights"].combine_chunks().flatten().to_numpy())
        schema = f"item_id {terms.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
        parts.append(index.mapInArrow(_searched(wanted, (size["docs"], size["terms"]), k, OPENED, NARROW),
                                      schema))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
