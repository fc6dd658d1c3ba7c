"""Words of Arrow text columns as 64-bit hashes, found with numpy over the raw UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are worked on at once, unless one text is longer.
SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_ODD, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit integers over all their bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(name: str, base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, kept for the next call."""
    if name not in _tables or len(_tables[name]) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables[name]


def byte_classes(punctuation: bool) -> np.ndarray:
    """For each byte, what it counts as: A-Z as a-z, blanks (with ``punctuation``, ASCII signs too) as 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[32, *range(9, 14)]] = 0
    if punctuation:
        signs = [b for b in range(33, 127) if not chr(b).isalnum()]
        table[signs] = 0
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (nulls are empty)."""
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    return data, offsets.astype(np.int64)


def word_spans(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the bytes as ``classes`` has them; a text's end ends a word."""
    low = classes[data]
    inside = low != 0
    first = np.empty(len(low), bool)
    first[:1] = True
    np.not_equal(inside[1:], inside[:-1], out=first[1:])
    cuts = bounds[:-1][bounds[:-1] < len(low)]
    edges = first.copy()
    edges[cuts] = True
    starts = np.flatnonzero(edges)
    ends = np.append(starts[1:], len(low))
    word = inside[starts]
    return starts[word], ends[word], low


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes data[start:end] for arrays of starts and ends, alike wherever the bytes stand."""
    forward, back = _powers("forward", _ODD, len(data) + 1), _powers("back", _INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * forward[:len(data)], dtype=np.uint64, out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts, about ``size`` bytes at a time: first and last+1 row, their bytes, and where each row starts."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def fold_latin(part: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capital letters from U+00C0 to U+00DE (accented Latin ones) made small."""
    small = part.copy()
    at = np.flatnonzero((part[:-1] == 0xC3) & (part[1:] >= 0x80) & (part[1:] <= 0x9E) & (part[1:] != 0x97)) + 1
    small[at] += 0x20
    return small


def hashed_words(column: pa.Array, classes: np.ndarray, fold: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first and last+1 row, each word's hash, and where each row's words start."""
    for row, last, part, bounds in text_slices(column):
        starts, ends, low = word_spans(fold_latin(part) if fold else part, bounds, classes)
        yield row, last, span_hasher(low)(starts, ends), np.searchsorted(starts, bounds)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, by its first word."""
    n = len(hashes) - size + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        total = mix(total * np.uint64(_ODD) + hashes[i:i + n] + np.uint64(i))
    return total


class HashIndex:
    """Where 64-bit keys stand in an array, looked up by open addressing."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(4, int(4 * max(1, len(keys)) - 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.slots, self.probes = keys, np.full(1 << bits, -1, np.int32), 0
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):
            at = ((keys[left] * np.uint64(_ODD)) >> self.shift).astype(np.int64) + self.probes & self.mask
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            left = left[self.slots[at] != left]
            self.probes += 1

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, -1 for those that are not there."""
        found = np.full(len(wanted), -1, np.int32)
        if not len(self.keys):
            return found
        home = ((wanted * np.uint64(_ODD)) >> self.shift).astype(np.int64)
        left = np.arange(len(wanted))
        for probe in range(self.probes):
            slot = self.slots[(home[left] + probe) & self.mask]
            used = slot >= 0
            left, slot = left[used], slot[used]
            hit = self.keys[slot] == wanted[left]
            found[left[hit]] = slot[hit]
            left = left[~hit]
            if not len(left):
                break
        return found
