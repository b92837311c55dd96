"""Words, word hashes and n-gram hashes of whole Arrow text columns.

Everything works on the UTF-8 bytes of a batch at once, so a task spends its
time in numpy and not in a Python loop over words.  Hashes are pure functions
of the bytes: every executor, and every rerun after a lost one, gives equal
words equal numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Runs of anything but ASCII white space.
NON_SPACE = ~ASCII_SPACE
#: Runs of ASCII letters, ASCII digits and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, kept as far as needed."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > PIECE_BYTES * 2:  # one huge word: not worth keeping
            return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES + 4096)
            cls.up, cls.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return cls.up[:n], cls.down[:n]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a few texts: hashes, byte spans and the texts' shares."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool):
        self.data, self.offsets = (_LOWER[data] if lower else data), offsets
        found = [self._piece(lo, hi, kind) for lo, hi in self._pieces(kind)]
        self.hashes = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.uint64)
        self.starts = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)
        self.ends = np.concatenate([f[2] for f in found]) if found else np.zeros(0, np.int64)
        #: Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, offsets)

    def _pieces(self, kind: np.ndarray) -> Iterator[tuple[int, int]]:
        lo, end = int(self.offsets[0]), int(self.offsets[-1])
        while lo < end:
            hi = min(lo + PIECE_BYTES, end)
            while hi < end:  # never cut a word
                gap = np.flatnonzero(~kind[self.data[hi : hi + 4096]])
                if len(gap):
                    hi += int(gap[0])
                    break
                hi = min(hi + 4096, end)
            yield lo, hi
            lo = hi

    def _piece(self, lo: int, hi: int, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = self.data[lo:hi]
        inside = kind[data]
        cuts = self.offsets[(self.offsets > lo) & (self.offsets < hi)] - lo
        start, last = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        start[cuts] = inside[cuts]
        last[:-1] &= ~inside[1:]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(last) + 1
        up, down = _Powers.to(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts]), starts + lo, ends + lo

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether all n lie in
        the word's own text.  Where they don't, the hash means nothing."""
        count = len(self.hashes)
        limit = np.repeat(self.first[1:], np.diff(self.first))
        return ngram_hashes(self.hashes, n), np.arange(count) + n <= limit


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n hashes, by doubling; the last n - 1 are void."""

    def after(x: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros_like(x)
        if k < len(x):
            out[: len(x) - k] = x[k:]
        return out

    power, size = hashes, 1
    result, covered = None, 0
    while n:
        if n & 1:
            part = after(power, covered)
            result = part if result is None else mix(result * np.uint64(0xD6E8FEB86659FD93) + part)
            covered += size
        n >>= 1
        if n:
            power = mix(power * np.uint64(0xA0761D6478BD642F) + after(power, size))
            size *= 2
    return result


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return (np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)), offsets


def word_chunks(
    batches, text_col: str, kind: np.ndarray = NON_SPACE, lower: bool = False, chunk_bytes: int = PIECE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of the batches of about ``chunk_bytes`` of text with their
    words; a longer text gets a slice of its own."""
    for batch in batches:
        data, offsets = utf8(batch.column(text_col))
        lo = 0
        while lo < batch.num_rows:
            hi = int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, side="right")) - 1
            hi = min(max(hi, lo + 1), batch.num_rows)
            yield batch.slice(lo, hi - lo), Words(data, offsets[lo : hi + 1], kind, lower)
            lo = hi
