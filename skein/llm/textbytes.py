"""Whole Arrow text columns as flat byte arrays, with constant-time hashes of
any substring.

A batch of texts is one contiguous buffer, so words, lines, byte windows and
token chunks of every document in it are found and hashed by a few numpy
passes, without a Python loop over words.  Hashes are polynomials modulo 2**64
read off prefix sums: ``(H[end] - H[start]) * base**-start`` depends on the
bytes between the two positions and on nothing before them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Small enough for the arrays of a slice to stay in the processor's cache.
SLICE_BYTES = 1 << 18

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class PrefixHash:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _power_table(BASE, n)
        np.cumsum(terms, out=self.sums[1:])
        self.back = _power_table(INVERSE, n + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each ``data[start:end]``; the length counts too."""
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        return mix(h ^ ((end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))

    def windows(self, width: int) -> np.ndarray:
        """The hash of each window of ``width`` bytes, by its start."""
        count = max(0, len(self.sums) - width)
        h = self.sums[width:] - self.sums[:count]
        h *= self.back[:count]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as (bytes, offsets); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``text`` (or one
    longer row), which bounds the memory of whatever handles a slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Words:
    """The words of a batch of texts: runs of the bytes that ``solid`` marks, by
    default of all but ASCII white space."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, solid: np.ndarray | None = None):
        solid = ~IS_SPACE[data] if solid is None else solid
        edge = np.flatnonzero(solid[1:] != solid[:-1]) + 1 if len(data) else np.zeros(0, np.int64)
        # A word also ends where its document does.
        inner = offsets[1:-1]
        inner = np.unique(inner[(inner > 0) & (inner < len(data))])
        split = inner[solid[inner] & solid[inner - 1]] if len(inner) else inner
        first = [0] if len(data) and solid[0] else []
        last = [len(data)] if len(data) and solid[-1] else []
        starts = solid[edge] if len(edge) else np.zeros(0, bool)
        self.start = np.sort(np.concatenate([first, edge[starts], split])).astype(np.int64)
        self.end = np.sort(np.concatenate([edge[~starts], split, last])).astype(np.int64)
        #: Words before each document, and at last their number.
        self.first = np.searchsorted(self.start, offsets)

    def documents(self) -> np.ndarray:
        """The document that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def spelled(data: np.ndarray, solid: np.ndarray, words: Words) -> pa.StringArray:
    """The words themselves, found as runs of ``solid`` bytes."""
    at = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words.start), pa.py_buffer(at), pa.py_buffer(data[solid]))


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[0], start[0]+1, ...`` for ``length[0]`` steps, then the next range."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - before, length)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Re-cut batches sorted by ``key`` so that no group spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        others = np.flatnonzero(keys != keys[-1])
        if len(others):
            cut = int(others[-1]) + 1
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.concat_batches(held)
