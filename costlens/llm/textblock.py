"""Words and lines of many texts at once, as NumPy arrays over Arrow string buffers.

A word is a run of bytes outside space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit polynomials over random byte
values, so equal spans have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK_BYTES = 1 << 21
HASHED_BYTES = 1 << 17


def byte_table(members: tuple[int, ...] | range) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    table = np.full(max(count, 1), base, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds."""
    table, sums = powers(BASE, len(values) + 1), np.zeros(len(values) + 1, dtype=np.uint64)
    np.multiply(values, table[:-1], out=sums[1:])
    np.cumsum(sums[1:], out=sums[1:])
    # Shifting each span to the end of the table, and all back by its length, leaves no trace of where a span starts.
    back = np.uint64(pow(BASE, -len(values), 2**64))
    return mixed((sums[ends] - sums[starts]) * table[len(values) - starts] * back)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values, by the run's first position."""
    starts = np.arange(max(0, len(values) - size + 1))
    return span_hashes(values, starts, starts + size)


class TextBlock:
    """Some texts back to back: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        return range_counts(flags, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and ``bounds`` of each text's words in them."""
        inside = ~byte_table(SPACES)[self.data]
        edges = self.bounds[self.bounds < len(self.data)]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each line without its line feed, and each text's ``bounds`` in them."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate((self.bounds[:-1], breaks + 1)), kind="stable")
        owner_ends = np.sort(np.concatenate((self.bounds[1:], breaks)), kind="stable")
        per_text = self.counts(self.data == 0x0A) + 1
        return starts, owner_ends, np.concatenate(([0], np.cumsum(per_text)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes between each start and end; both ascend.

        Works on a part of the block at a time: every byte takes several 64-bit
        numbers meanwhile.
        """
        values, found, first = mixed(np.arange(1, 257, dtype=np.uint64)), np.empty(len(starts), dtype=np.uint64), 0
        while first < len(starts):
            last = int(np.searchsorted(starts, starts[first] + HASHED_BYTES))
            begin, end = starts[first], ends[last - 1]
            found[first:last] = span_hashes(values[self.data[begin:end]], starts[first:last] - begin, ends[first:last] - begin)
            first = last
        return found


def range_counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each bound and the next."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """All texts in order, in blocks of about ``block_bytes`` that hold whole texts; a null is an empty text."""
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def range_places(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of ranges one after another: ``counts[i]`` numbers from ``firsts[i]`` on."""
    before = np.cumsum(counts) - counts
    return np.repeat(firsts - before, counts) + np.arange(counts.sum())
