"""Licence names and notices in texts, found with a suffix automaton of known licences.

The automaton accepts every run of words that some template holds.  While a text streams
through it, it gives at each word the longest run ending there that any template
has.  A short template (a name) must occur whole.  Of long ones, all runs of at least
``RUN`` words count: those that follow each other in the same order as in the
template, with small gaps, are chained, so a notice is also found where words were
changed, added or left out.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sideline.llm.license_texts import TEMPLATES
from sideline.llm.tables import batch_texts, packed_rows
from sideline.llm.words import TERMS, split_words, text_pieces

#: Words of a run that counts for a long template; templates with fewer words are names.
RUN = 5
#: Words between two runs of a chain, at most, in the text and in the template.
GAP = 12
#: Share of a long template's words that a chain must cover.
COVER = 0.5
#: Bytes of text that are turned into arrays at a time; a longer text is taken alone.
PIECE_BYTES = 4 << 20


@dataclass
class State:
    """All runs of words that end at the same places of the templates; the longest has ``length`` words."""

    length: int
    link: int = -1
    after: dict[int, int] = field(default_factory=dict)
    #: Template and number of words up to the end, for every place.
    ends: list[tuple[int, int]] = field(default_factory=list)
    #: Names that such a run ends with, and their numbers of words.
    names: list[tuple[int, int]] = field(default_factory=list)


class Automaton:
    """The suffix automaton of all templates."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        words, ends = split_words(pa.array([text for _, text in templates]), TERMS)
        words = words.dictionary_encode()
        self.words = words.dictionary
        codes, starts = words.indices.to_pylist(), [0, *ends.tolist()]
        self.sizes = np.diff(starts).tolist()
        self.labels = [label for label, _ in templates]
        self.states = [State(0)]
        #: Whether one word follows another in some template.
        self.follows = np.zeros((len(self.words), len(self.words)), bool)
        for k, (start, end) in enumerate(zip(starts, starts[1:])):
            self.follows[codes[start:end - 1], codes[start + 1:end]] = True
            last = 0
            for n, word in enumerate(codes[start:end], 1):
                last = self._extended(last, word)
                self.states[last].ends.append((k, n))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends.extend(state.ends)
        self.states[0].ends.clear()
        for state in sorted(self.states[1:], key=lambda s: s.length):
            own = [(k, n) for k, n in state.ends if n == self.sizes[k] == state.length < RUN]
            state.names = self.states[state.link].names + own

    def _extended(self, last: int, word: int) -> int:
        """The state of the run at ``last`` and one more word."""
        states = self.states
        if word not in states[last].after:
            new = len(states)
            states.append(State(states[last].length + 1, 0))
            at = last
            while at >= 0 and word not in states[at].after:
                states[at].after[word] = new
                at = states[at].link
            if at >= 0:
                states[new].link = self._exact(at, word)
            return new
        return self._exact(last, word)

    def _exact(self, at: int, word: int) -> int:
        """The state whose longest run is that of ``at`` and ``word``; split off where needed."""
        states, old = self.states, self.states[at].after[word]
        if states[old].length == states[at].length + 1:
            return old
        new = len(states)
        states.append(State(states[at].length + 1, states[old].link, dict(states[old].after)))
        states[old].link = new
        while at >= 0 and states[at].after.get(word) == old:
            states[at].after[word] = new
            at = states[at].link
        return new

    def runs(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For every word: the end, length and state of the longest run that ends there."""
        states, at, length = self.states, 0, 0
        for end, word in enumerate(words, 1):
            while at and word not in states[at].after:
                at = states[at].link
                length = states[at].length
            if word in states[at].after:
                at, length = states[at].after[word], length + 1
            yield end, length, at

    def spans(self, start: int, words: list[int]) -> tuple[list[tuple], list[tuple]]:
        """Names as (template, start, end), and runs of long templates as (template, start, end, end in it)."""
        names, pieces, before = [], [], (0, 0, 0)
        for run in [*self.runs(words), (0, 0, 0)]:
            end, length, at = run
            names += [(k, start + end - n, start + end) for k, n in self.states[at].names if n <= length]
            end, length, at = before
            if length >= RUN and run[1] <= length:  # the run goes no further
                pieces += [(k, start + end - length, start + end, n) for k, n in self.states[at].ends
                           if self.sizes[k] >= RUN]
            before = run
        return names, pieces


def chained(pieces: list[tuple], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """template, start, end and covered share of the best chains; those of one template do not overlap.

    ``pieces`` are in the order of their ends.
    """
    chains, open_chains = [], {}
    for k, start, end, place in pieces:
        best = (end - start, start, end, place)
        near = [c for c in open_chains.get(k, []) if c[2] >= start - GAP]
        for covered, first, last, reached in near:
            new = min(end - max(start, last), place - reached)
            gaps = max(start - last, 0), place - (end - start) - reached
            if new > 0 and max(gaps) <= GAP:
                best = max(best, (covered + min(new, end - start), first, end, place))
        open_chains[k] = [*near, best]
        if best[0] >= COVER * sizes[k]:
            chains.append((k, *best))
    found: list[tuple[int, int, int, float]] = []
    taken: dict[int, list[tuple[int, int]]] = {}
    for k, covered, start, end, _ in sorted(chains, key=lambda c: (-c[1], c[2], c[3], c[0])):
        others = taken.setdefault(k, [])
        at = bisect(others, (start, end))
        if (at == 0 or others[at - 1][1] <= start) and (at == len(others) or end <= others[at][0]):
            others.insert(at, (start, end))
            found.append((k, start, end, covered / sizes[k]))
    return found


SPAN_TYPE = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int64()),
                                ("end", pa.int64()), ("covered", pa.float64())]))


def _scanned(automaton: Automaton):
    def spans_of(texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        words, ends = split_words(texts, TERMS)
        codes = pc.fill_null(pc.index_in(words, value_set=automaton.words), -1).to_numpy()
        # Only stretches in which each word follows the one before somewhere in a template can hold a run.
        joined = np.zeros(len(codes) + 1, bool)
        joined[1:-1] = (codes[:-1] >= 0) & (codes[1:] >= 0) & automaton.follows[codes[:-1], codes[1:]]
        joined[ends[ends < len(codes)]] = False
        edges = np.flatnonzero(joined[1:] != joined[:-1])
        starts, stops = edges[::2], edges[1::2] + 1
        owners = np.searchsorted(ends, starts, side="right")
        begins = np.concatenate([[0], ends])
        names: list[list] = [[] for _ in range(len(texts))]
        pieces: list[list] = [[] for _ in range(len(texts))]
        for owner, start, stop in zip(owners.tolist(), starts.tolist(), stops.tolist()):
            more = automaton.spans(start - int(begins[owner]), codes[start:stop].tolist())
            names[owner] += more[0]
            pieces[owner] += more[1]
        spans = [sorted([(k, automaton.labels[k], a, b, 1.0) for k, a, b in whole]
                        + [(k, automaton.labels[k], a, b, c) for k, a, b, c in chained(parts, automaton.sizes)],
                        key=lambda s: (s[2], s[3], s[0])) for whole, parts in zip(names, pieces)]
        return np.diff(begins), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [f.name for f in SPAN_TYPE.value_type]
        for batch in batches:
            texts = batch_texts(batch)
            for start, end in text_pieces(texts, PIECE_BYTES):
                n_words, spans = spans_of(texts.slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), pa.array(n_words, pa.int64()),
                     pa.array([[dict(zip(keys, s)) for s in found] for found in spans], SPAN_TYPE)],
                    names=["row", "n_words", "spans"])

    return run


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) in a struct ``row``, beside n_words and ``spans``.

    ``templates`` holds pairs of a label and a text; ``spans`` tells where each occurs: its number, its
    label, the first word and the one after the last, and the share of its words that are covered.
    Words are runs of ASCII letters, digits and other characters; case is ignored.  NULL and
    empty texts have no words and no spans.  A text is scanned whole, in memory for its words.
    """
    packed = packed_rows(docs, keep)
    schema = (f"row {packed.schema['row'].dataType.simpleString()}, n_words bigint, spans array<struct<"
              "template: int, label: string, start: bigint, end: bigint, covered: double>>")
    return packed.mapInArrow(_scanned(Automaton(templates)), schema)
