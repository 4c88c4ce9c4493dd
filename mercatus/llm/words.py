"""Words of whole Arrow columns as numpy arrays.

A word is a run of bytes of one class. All classes used here treat every
byte of a character beyond ASCII alike, so words can be cut on the UTF-8 bytes
without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20
HASH_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


BYTES = np.arange(256, dtype=np.uint8)
# each byte with A to Z in lower case
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)


def byte_class(is_member) -> np.ndarray:
    """Whether each byte, in lower case, belongs to a class."""
    return np.array([is_member(int(b)) for b in LOWER])


# letters, digits and everything beyond ASCII
ALPHANUMERIC = byte_class(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)
# everything but white space
NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and n + 1 offsets; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a column: the texts' bytes in lower case, where each word lies, and each text's words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1 word numbers: text i has words first[i] to first[i + 1]

    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each word."""
        out = np.empty(len(self.start), np.uint64)
        i = 0
        while i < len(out):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + HASH_BYTES, side="right")))
            part = self.data[base: self.end[j - 1]]
            up, down = powers(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            # 255 occurs in no text; a zero byte would leave the sum as it is
            np.cumsum(np.where(part, part, np.uint8(255)) * up[:-1], out=total[1:])
            start, end = self.start[i:j] - base, self.end[i:j] - base
            out[i:j] = (total[end] - total[start]) * down[start]
            i = j
        return mixed(out)

    def text(self, start: int, end: int) -> str:
        """Words ``start`` to ``end``, joined by spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in
                         zip(self.start[start:end], self.end[start:end])).decode("utf-8", "replace")

    def strings(self) -> pa.Array:
        """Every word as a value of a string column."""
        length = self.end - self.start
        bounds = np.concatenate([[0], np.cumsum(length)])
        letters = self.data[np.arange(bounds[-1]) + np.repeat(self.start - bounds[:-1], length)]
        return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))

    def last(self) -> np.ndarray:
        """For each word, the number of the word after its text's last one."""
        return np.repeat(self.first[1:], np.diff(self.first))


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, HASH_BYTES + 1)
        for name, base in (("up", FACTOR), ("down", INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def find_words(column: pa.Array, members: np.ndarray) -> Words:
    """Find the words of every text of a column: runs of bytes of the class ``members``."""
    data, bounds = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    start, end = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    start[edges] = inside[edges + 1]
    end[edges - 1] = inside[edges]
    start = np.flatnonzero(start)
    return Words(LOWER[data], start, np.flatnonzero(end) + 1, np.searchsorted(start, bounds))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last n - 1 values mean nothing."""
    out = hashes.copy()
    for i in range(1, n):
        out *= np.uint64(FACTOR)
        out[:-i] += hashes[i:]
    return mixed(out)
