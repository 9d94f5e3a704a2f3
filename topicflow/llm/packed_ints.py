"""Rows of integers in patched frame-of-reference blocks.

A block holds 256 values as their distance from the smallest of them. Its width is the number
of bits that nine tenths of the distances fit in; these bits stand packed. What the others
exceed them by follows as a list of exceptions. As the starts of all blocks are stored, a
range of values is read without its neighbours.

Layout, little-endian: count of values, count of blocks, bytes per exception (64 bits each); the
blocks' smallest values and starts (64 bits), widths and exception counts (8 bits); the blocks,
each with its packed bits, then places (8 bits) and excess of its exceptions.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
_GROUP = 64
_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def _low_bits(width: int) -> np.uint64:
    return np.uint64((1 << width) - 1)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Blocks of unsigned values below 2^width as rows of bytes."""
    columns = np.ascontiguousarray(values.reshape(-1, _GROUP).T)
    words = np.zeros((width, columns.shape[1]), np.uint64)
    for i in range(_GROUP if width else 0):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T, "<u8").reshape(len(values), -1).view(np.uint8)


def _unpack(data: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(data.view("<u8").reshape(-1, width).T)
    columns = np.zeros((_GROUP, words.shape[1]), np.uint64)
    for i in range(_GROUP):
        word, shift = divmod(i * width, 64)
        columns[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            columns[i] |= words[word + 1] << np.uint64(64 - shift)
    return (columns & _low_bits(width)).T.reshape(len(data), BLOCK)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def pack(values: np.ndarray, share: float = 0.9) -> bytes:
    """Encode 64-bit integers; `share` of the values in a block fit in its width."""
    n, blocks = len(values), -(-len(values) // BLOCK)
    table = np.append(values.astype(np.int64), np.repeat(values[-1:], blocks * BLOCK - n).astype(np.int64)).reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.zeros(0, np.int64)
    above = table.view(np.uint64) - least.view(np.uint64)[:, None]
    small = not n or above.max() < 1 << 52
    bits = (np.frexp(above.astype(np.float64))[1] if small else np.searchsorted(_POWERS, above, "right")).astype(np.uint8)
    place = min(BLOCK - 1, max(0, int(np.ceil(share * BLOCK)) - 1))
    widths = np.partition(bits, place, axis=1)[:, place]
    block, where = np.nonzero(bits > widths[:, None])
    excess = above[block, where] >> widths[block].astype(np.uint64)
    wide = next(w for w in (1, 2, 4, 8) if w == 8 or not len(excess) or int(excess.max()) < 1 << 8 * w)
    counts = np.bincount(block, minlength=blocks)
    packed = widths.astype(np.int64) * (BLOCK // 8)
    sizes = packed + counts * (1 + wide)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        out[starts[rows][:, None] + np.arange(packed[rows[0]])] = _pack(above[rows] & _low_bits(width), width)
    at, order = (starts + packed)[block], _within(counts)
    out[at + order] = where
    out[(at + counts[block] + order * wide)[:, None] + np.arange(wide)] = excess.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :wide]
    head = np.array([n, blocks, wide], "<i8")
    return b"".join(x.tobytes() for x in (head, least.astype("<i8"), starts.astype("<i8"), widths, counts.astype(np.uint8), out))


class PackedInts:
    """Reads what `pack` wrote, from a place in a buffer. `end` is where the encoded values end."""

    def __init__(self, buffer: bytes | memoryview, offset: int = 0):
        self.n, blocks, self.wide = np.frombuffer(buffer, "<i8", 3, offset).tolist()
        self.least = np.frombuffer(buffer, "<i8", blocks, offset + 24)
        self.starts = np.frombuffer(buffer, "<i8", blocks, offset + 24 + 8 * blocks)
        self.widths = np.frombuffer(buffer, np.uint8, blocks, offset + 24 + 16 * blocks).astype(np.int64)
        self.counts = np.frombuffer(buffer, np.uint8, blocks, offset + 24 + 17 * blocks).astype(np.int64)
        sizes = self.widths * (BLOCK // 8) + self.counts * (1 + self.wide)
        first = offset + 24 + 18 * blocks
        self.data = np.frombuffer(buffer, np.uint8, int(sizes.sum()), first)
        self.end = first + len(self.data)

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The values from `start` up to `stop`; only their blocks are decoded."""
        stop = self.n if stop is None else min(stop, self.n)
        if start >= stop:
            return np.zeros(0, np.int64)
        span = slice(start // BLOCK, -(-stop // BLOCK))
        starts, widths, counts = self.starts[span], self.widths[span], self.counts[span]
        above = np.zeros((len(starts), BLOCK), np.uint64)
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            above[rows] = _unpack(self.data[starts[rows][:, None] + np.arange(width * (BLOCK // 8))], width)
        block, order = np.repeat(np.arange(len(starts)), counts), _within(counts)
        at = (starts + widths * (BLOCK // 8))[block]
        excess = np.zeros((len(block), 8), np.uint8)
        excess[:, :self.wide] = self.data[(at + counts[block] + order * self.wide)[:, None] + np.arange(self.wide)]
        above[block, self.data[at + order]] |= excess.view("<u8")[:, 0] << widths[block].astype(np.uint64)
        values = (above + self.least[span].astype(np.int64).view(np.uint64)[:, None]).view(np.int64).ravel()
        return values[start - span.start * BLOCK:stop - span.start * BLOCK]
