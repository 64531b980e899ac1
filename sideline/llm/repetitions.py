"""Stretches of a text that repeat themselves word by word, by internal pattern matching.

All suffixes are sorted by doubling: after every step, the places where the same 1, 2, 4, ...
words stand form one range of the suffix array.  Each such block, taken at every half of
its length, asks for its next occurrence: the smallest place after its own in its range,
which a wavelet tree over the suffix array answers for all blocks at once.  An
occurrence in the neighbouring window starts an arithmetic progression whose step is a
candidate period.  A stretch with four periods holds a block of each such length early enough to
meet its own period first, so none is missed; each candidate is then extended as far as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sideline.llm.tables import batch_texts, packed_rows
from sideline.llm.words import SPACED, split_words, text_pieces

#: A run has so many words and so many periods, at least.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Bytes of text that are turned into arrays at a time; a longer text is taken alone.
PIECE_BYTES = 2 << 20


def sorted_blocks(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, and for blocks of 1, 2, 4, ... up to ``longest`` symbols: length, starts and ranges.

    Blocks start at every half of their length, and only those that occur again are listed.
    The array is sorted as deep as the longest block.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank, size = np.empty(n, np.int64), np.empty(n, np.int64)

    def regroup(at: np.ndarray, first: np.ndarray) -> None:
        """Ranks the suffixes ``order[at]`` anew; ``first`` marks those that differ from the one before."""
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(at)))
        rank[order[at]] = np.repeat(at[starts], sizes)
        size[order[at]] = np.repeat(sizes, sizes)

    ordered = symbols[order]
    regroup(np.arange(n), np.append(True, ordered[1:] != ordered[:-1])[:n])
    length, levels = 1, []
    while length <= longest:
        starts = np.arange(0, n, max(1, length // 2))
        starts = starts[size[starts] > 1]
        levels.append((length, starts, rank[starts], rank[starts] + size[starts]))
        at = np.flatnonzero(size[order] > 1)
        if not len(at):
            break
        group, follow = rank[order[at]], order[at] + length
        follow = np.where(follow < n, rank[np.minimum(follow, n - 1)], -1)
        sort = np.lexsort((follow, group))
        order[at] = order[at][sort]
        group, follow = group[sort], follow[sort]
        regroup(at, np.append(True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])))
        length *= 2
    return order, levels


def _tree(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """The levels of a wavelet tree from the highest bit down: bit, ones before each place, number of zeros."""
    for bit in range(max(int(len(values) - 1).bit_length(), 1) - 1, -1, -1):
        one = values >> bit & 1 == 1
        yield bit, np.append(0, np.cumsum(one)).astype(np.int32), int(len(values) - one.sum())
        values = np.concatenate([values[~one], values[one]])


def successors(values: np.ndarray, first: np.ndarray, last: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For every query, the smallest of ``values[first:last]`` that is larger than ``after``, or -1.

    ``values`` is a permutation of 0, 1, 2, ...  The tree is walked twice: to count the values up
    to ``after``, then to find the one of the next rank.
    """
    low, high, below = first.astype(np.int64), last.astype(np.int64), np.zeros(len(first), np.int64)
    for bit, ones, zeros in _tree(values):
        a, b = ones[low], ones[high]
        right = after + 1 >> bit & 1 == 1
        below += np.where(right, (high - b) - (low - a), 0)
        low, high = np.where(right, zeros + a, low - a), np.where(right, zeros + b, high - b)
    # Values beyond the highest bit: all lie below.
    below = np.where(after + 1 >= len(values), last - first, below)
    found = below < last - first
    low, high, wanted = first[found].astype(np.int64), last[found].astype(np.int64), below[found]
    value = np.zeros(len(wanted), np.int64)
    for bit, ones, zeros in _tree(values):
        a, b = ones[low], ones[high]
        left = (high - b) - (low - a)
        right = wanted >= left
        value |= np.where(right, 1 << bit, 0)
        wanted = np.where(right, wanted - left, wanted)
        low, high = np.where(right, zeros + a, low - a), np.where(right, zeros + b, high - b)
    out = np.full(len(first), -1)
    out[found] = value
    return out


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """Number of places from the start at which ``a`` and ``b`` are equal."""
    done, step = 0, 16
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 4
    return len(a)


def periodic_runs(symbols: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run in ``symbols``; none is longer than ``longest``."""
    if len(symbols) < LEAST_WORDS:
        return []
    order, levels = sorted_blocks(symbols, max(1, longest // 2))
    length, start, first, last = (np.concatenate(x) for x in zip(*[
        (np.full(len(starts), n), starts, low, high) for n, starts, low, high in levels]))
    period = successors(order, first, last, start) - start
    near = (period > length // 2) & (period <= length)
    # Four periods that hold the block leave three of them in which every word is repeated one period later.
    runs, reached = [], {}
    by_place = np.argsort(start[near], kind="stable")
    for at, step in zip(start[near][by_place].tolist(), period[near][by_place].tolist()):
        if reached.get(step, -1) > at:
            continue
        end = at + step + _agree(symbols[at:-step], symbols[at + step:])
        begin = at - _agree(symbols[:at][::-1], symbols[step:at + step][::-1])
        reached[step] = end - step
        if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * step):
            runs.append((begin, end - begin, step))
    return runs


RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapsed(texts: pa.Array) -> tuple[list[list[dict]], pa.Array]:
    """Every text's runs, and its words without their repeats."""
    words, ends = split_words(texts, SPACED)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    begins = np.append(0, ends)
    sizes = np.diff(begins)
    # Words of different texts are different symbols, so nothing repeats across texts.
    symbols = np.repeat(np.arange(len(texts)), sizes) * (codes.max(initial=0) + 1) + codes
    kept = np.ones(len(words) + 1, bool)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    for start, length, period in sorted(periodic_runs(symbols, int(sizes.max(initial=0))), key=lambda r: (r[0], r[2])):
        owner = int(np.searchsorted(ends, start, side="right"))
        runs[owner].append({"start": start - int(begins[owner]), "length": length, "period": period})
        kept[start + period:start + length] = False
    left = np.append(0, np.cumsum(kept[:-1]))[begins]
    lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept[:-1])).cast(pa.string()))
    return runs, pc.binary_join(lists, " ")


def find_repetitions(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) in a struct ``row``, beside ``runs`` and ``collapsed``.

    A run is a stretch of consecutive words with its smallest period, start and length counted in words: it
    has at least six words and four periods, and goes on to neither side.  ``runs`` are sorted by
    start, then period.  ``collapsed`` has the words joined by spaces, without those that a run holds
    after its first period.  Words are what stands between ASCII whitespace.  A NULL text is an
    empty one.  A text is searched whole, in memory for about 100 bytes for each of its words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch_texts(batch)
            for start, end in text_pieces(texts, PIECE_BYTES):
                runs, collapsed = _collapsed(texts.slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), pa.array(runs, RUN_TYPE), collapsed],
                    names=["row", "runs", "collapsed"])

    packed = packed_rows(docs, keep)
    schema = (f"row {packed.schema['row'].dataType.simpleString()}, "
              "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return packed.mapInArrow(run, schema)
