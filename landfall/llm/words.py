"""Words, lines and word windows of UTF-8 text as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes outside a set of ASCII separators, so it never cuts a character. All
hashes are sums ``table[byte] * BASE**position`` modulo 2**64. A prefix sum then gives the hash of
any stretch in constant time, and a final mixing step spreads it over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; only a single longer text exceeds it.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; a one-to-one mapping."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table: true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_WHITE = byte_set(WHITE_SPACE)


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            factors = np.full(size, _BASE, dtype=np.uint64)
            factors[0] = 1
            self.up = np.multiply.accumulate(factors)
            factors[1:] = _INVERSE
            self.down = np.multiply.accumulate(factors)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each stretch, independent of where it stands."""
    up, down = _POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Texts(NamedTuple):
    """Consecutive texts of a column: their bytes and the offsets between them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])


def texts_of(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """A string or binary column in slices of about ``limit`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of some texts in order; ``bounds[t]`` is the first word of text ``t``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """For each word, the text it stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def split(texts: Texts, separators: np.ndarray = _WHITE) -> Words:
    """Runs of bytes that are not separators, within each text."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    np.logical_not(separators[texts.data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1]
    begins[edges] = inside[edges]
    stops = np.zeros_like(inside)
    stops[1:] = inside[:-1] & ~inside[1:]
    inner = texts.offsets[1:]
    inner = inner[inner > 0]
    stops[inner] = inside[inner - 1]
    begins[-1] = False
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """A hash of each word; ``fold`` maps bytes first, as for lower case."""
    codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
    return stretch_hashes(codes[texts.data], words.starts, words.ends)


def lower_case() -> np.ndarray:
    """Byte mapping of A-Z to a-z that leaves all other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``size`` words within one text."""
    room = np.repeat(words.bounds[1:], words.counts()) - np.arange(len(hashes))
    starts = np.flatnonzero(room >= size)
    return starts, stretch_hashes(hashes, starts, starts + size)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys found twice or more, and of those that have an earlier equal."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    found = again.copy()
    found[order[:-1]] |= same
    return found, again


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Flags of the positions covered by stretches of ``size`` that begin at ``starts``."""
    steps = np.zeros(total + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, starts + size, 1)
    return np.cumsum(steps[:-1]) > 0
