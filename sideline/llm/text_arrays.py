"""Word hashes of many texts at once, as NumPy arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that are turned into arrays at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(b" \t\n\x0b\f\r")] = True
#: Everything in ASCII but letters; bytes of other characters count as letters.
_NO_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of every value (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about CHUNK_BYTES each."""
    start = total = 0
    for k, text in enumerate(texts):
        total += len(text)
        if total >= CHUNK_BYTES:
            yield start, k + 1
            start, total = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes], letters_only: bool = False,
                first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, split at ASCII whitespace) and each text's end among them.

    With ``letters_only``, ASCII digits and punctuation split words too; with ``first``,
    only so many bytes at a word's start count.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), dtype=np.uint8)
    inside = ~(_NO_LETTER if letters_only else _IS_SPACE)[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    if len(data) and inside[0]:
        starts = np.concatenate([[0], starts])
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    ends = np.searchsorted(starts, text_ends)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    # Letters before each word: its start less the whitespace before it.
    begin = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(begin, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begin, lengths)
    factors = mixed(np.arange(int(lengths.max())), seed=1) | np.uint64(1)
    if first is not None:
        factors[first:] = 0
    return mixed(np.add.reduceat(letters * factors[place], begin)), ends


def shingle_sets(texts: list[bytes], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of ``words`` words.

    A text with fewer words has its whole word sequence as one; without words, none.
    """
    hashes, ends = word_hashes(texts)
    factors = mixed(np.arange(words), seed=2) | np.uint64(1)
    full = max(len(hashes) - words + 1, 0)
    shingles = np.zeros(full, np.uint64)
    for k in range(words):
        shingles += hashes[k:k + full] * factors[k]
    shingles = mixed(shingles, seed=words)
    sets, start = [], 0
    for end in ends.tolist():
        n = end - start
        if n >= words:
            sets.append(np.unique(shingles[start:end - words + 1]))
        elif n:
            short = (hashes[start:end] * factors[:n]).sum(keepdims=True, dtype=np.uint64)
            sets.append(mixed(short, seed=n))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets
