"""Word streams of whole texts as 64-bit hashes, computed on Arrow buffers.

A *word* is a longest run of bytes of one class. Texts are read straight from
the Arrow buffer that Spark hands to a Python task, in pieces of about a
megabyte that end between words, so memory does not depend on text lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SLICE_BYTES = 6 << 20


class ByteClass(NamedTuple):
    """The bytes that words consist of (a 256-character string of 0 and 1)."""

    members: str

    @classmethod
    def excluding(cls, *ranges: tuple[int, int]) -> ByteClass:
        return cls("".join("0" if any(lo <= b <= hi for lo, hi in ranges) else "1" for b in range(256)))


NON_SPACE = ByteClass.excluding((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = ByteClass.excluding((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Word hashes of consecutive texts; text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _tables(members: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-casing (A-Z only) word-byte flags, and a random number for each byte (0 outside words)."""
    lower = np.arange(256)
    lower[65:91] += 32
    inside = np.array([c == "1" for c in members])[lower]
    return inside, np.where(inside, mix(lower.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), np.uint64(0))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    up, down = (np.full(n, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null texts are empty."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], (at - at[0]).astype(np.int64)


def word_hashes(column: pa.Array, words: ByteClass) -> Words:
    """Hash every word of every text; equal words (A-Z in either case) hash alike."""
    raw, at = text_buffer(column)
    inside_of, number_of = _tables(words.members)
    opens = np.zeros(len(raw) + 1, bool)
    opens[at] = True
    found, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    lo = 0
    while lo < len(raw):
        hi = min(lo + PIECE_BYTES, len(raw))
        while hi < len(raw):
            gaps = np.flatnonzero(~inside_of[raw[lo:hi]] | opens[lo:hi])
            if len(gaps) and gaps[-1]:
                hi = lo + int(gaps[-1])
                break
            hi = min(lo + 2 * (hi - lo), len(raw))
        piece = raw[lo:hi]
        inside = inside_of[piece]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | opens[lo + 1 : hi]
        begin = np.flatnonzero(begins)
        if len(begin):
            size = 1 << (PIECE_BYTES - 1).bit_length()
            while size < len(piece):
                size *= 2
            up, down = _powers(size)
            sums = np.add.reduceat(number_of[piece] * up[: len(piece)], begin)
            found.append(mix(sums * down[begin]))
            starts.append(begin + lo)
        lo = hi
    return Words(np.concatenate(found), np.searchsorted(np.concatenate(starts), at))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word (fewer at the end of the stream are left out)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x2545F4914F6CDD1D) + hashes[k : k + n]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``most`` bytes (one row at least)."""
    for batch in batches:
        _, at = text_buffer(batch.column(column)) if len(batch) else (None, np.zeros(1, np.int64))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
