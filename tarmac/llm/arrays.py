"""Word and shingle hashes of Arrow text columns, computed on whole batches with numpy.

Words are runs of non-blank bytes (blanks: the space and U+0009 to U+000D), A-Z in lower case.
Their 64-bit hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CODE = np.arange(1, 257, dtype=np.uint64)
_CODE[65:91] += np.uint64(32)  # A-Z as a-z
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(have := _powers.get(base, ())) < n:
        steps = np.full(1 << max(16, int(n - 1).bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """(first, last) rows, last excluded, of runs with about ``most_bytes`` of text; a longer text has its own.

    ``texts`` is a large string or binary array.
    """
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, offsets) for runs of rows with about ``most_bytes`` of text.

    Row ``first + k`` has the words ``hashes[offsets[k]:offsets[k + 1]]``; a NULL has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    for first, last in runs(texts, most_bytes):
        rows = at[first:last + 1] - at[first]
        text = data[at[first]:at[last]]
        solid = np.zeros(len(text) + 2, dtype=bool)
        solid[1:-1] = ~_BLANK[text]
        begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
        inner = rows[1:-1]  # a word never runs on into the next row
        inner = inner[(inner > 0) & (inner < len(text))]
        joined = inner[solid[inner] & solid[inner + 1]]
        begins[joined] = True
        ends[joined] = True
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_CODE[text] * _power(_BASE, len(text)), out=sums[1:])
        hashes = mix((sums[ends] - sums[begins]) * _power(_INVERSE, len(text) + 1)[begins])
        yield first, hashes, np.searchsorted(begins, rows)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; none for fewer words."""
    m = len(words) - n + 1
    if m <= 0:
        return words[:0]
    total = np.zeros(m, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k:k + m]
    return mix(total)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct shingles; fewer than ``n`` words make one shingle, no words none."""
    return np.unique(shingle_hashes(words, min(n, len(words)))) if len(words) else words
