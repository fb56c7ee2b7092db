"""Words of many texts at once, as arrays.

The operators that compare texts word by word run over Arrow batches. This
module cuts a batch's UTF-8 bytes into words and hashes them with numpy, so no
Python code runs per word. Every byte of a character outside ASCII belongs to a
word; what ASCII characters do is up to a table of separators.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the arrays take about 50 times as much memory.
CHUNK_BYTES = 64 * 1024
# Rows handed on at once by steps that keep whole texts.
BATCH = 512

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[: 0x80] = True
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = BATCH) -> Iterator[pa.RecordBatch]:
    """Views of ``batches`` with at most ``rows`` rows, so that what is made of them never exists for a whole batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``CHUNK_BYTES``.

    Gives the first text's place, the bytes, and where in them each text starts
    (with the end of the last). Nulls count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


class Words:
    """The words of a chunk of texts: places, hashes, and which text has which."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray):
        self.data = LOWER[data]
        inside = ~separators[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]
        before[cuts] = after[cuts - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        #: Text i has the words from of_text[i] up to of_text[i + 1].
        self.of_text = np.searchsorted(self.starts, bounds)

    @property
    def hashes(self) -> np.ndarray:
        size = max(CHUNK_BYTES, 1 << int(len(self.data)).bit_length()) + 1
        up, down = _powers(size)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, texts' bounds ignored."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += words[k : k + count] * _GRAM_FACTORS[k]
    return mix(total)


def gram_starts(of_text: np.ndarray, n: int, count: int) -> np.ndarray:
    """Which of ``count`` runs of ``n`` words lie within one text."""
    within = np.ones(count, bool)
    for back in range(1, n):
        ends = of_text[1:] - back
        ends = ends[(ends >= 0) & (ends < count) & (ends >= of_text[:-1])]
        within[ends] = False
    return within
