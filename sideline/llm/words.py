"""The words of many texts at once, as Arrow arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For ``bytes.translate``: ASCII letters and digits and all other characters make words, case is ignored.
TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Everything but ASCII whitespace makes words, as it is.
SPACED = bytes(32 if c in b"\t\n\x0b\f\r " else c for c in range(256))


def text_pieces(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``size`` bytes each; a longer text ends its range."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and where each text's words end among them.

    ``table`` turns every character that separates words into a space.  NULL has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    texts = pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, offset=texts.offset)
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten()
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    return words.filter(pa.array(full)), np.concatenate([[0], np.cumsum(full)])[ends]
