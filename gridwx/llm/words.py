"""Vectorised words and word shingles of whole Arrow text batches.

Texts stay UTF-8 bytes. Every word gets a 64-bit hash from one running
polynomial sum over the batch, so no Python object is made per word. Equal words
have equal hashes; different ones collide with odds of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once (a longer single text is taken whole).
SLICE_BYTES = 1 << 18

_SEED = np.random.default_rng(20240607)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = _SEED.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Byte classes: ASCII white space, and everything but ASCII letters, digits and non-ASCII bytes.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

_EXACT = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their rows, joined bytes and byte offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


@dataclass
class Words:
    """Words of a text slice in order: hashes, byte ranges, and each text's word range."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ofs = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ofs = ofs.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ofs, ofs[lo] + max_bytes, "right")) - 1)
        yield TextSlice(lo, hi, raw[ofs[lo] : ofs[hi]], ofs[lo : hi + 1] - ofs[lo])
        lo = hi
    pa.default_memory_pool().release_unused()  # a worker lives on between tasks, and others need the memory


def prefix_hash(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Running polynomial sums over the bytes, for ``range_hash``."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (_FOLDED if fold_case else _EXACT)[data]
    terms *= _Powers.up[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, the same wherever the bytes stand."""
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run ends with its text."""
    edges = offsets[offsets < len(inside)]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def words(part: TextSlice, separators: np.ndarray = WHITE_SPACE, fold_case: bool = True) -> Words:
    """The words between separator bytes, A-Z counting as a-z if ``fold_case``."""
    starts, ends = runs(~separators[part.data], part.offsets)
    hashes = range_hash(prefix_hash(part.data, fold_case), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, part.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words, by first word (texts are not told apart)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for j in range(size):
        total += hashes[j : j + n] * _WEIGHTS[j % len(_WEIGHTS)] * np.uint64(2 * (j // len(_WEIGHTS)) + 1)
    return mix(total)


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of word sequences of any length, given by their first word and end."""
    _Powers.reach(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _Powers.up[: len(hashes)], out=sums[1:])
    return range_hash(sums, starts, ends)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in word order, and each text's range.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    counts = np.diff(found.offsets)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(kept)])
    out = np.empty(offsets[-1], np.uint64)
    full = np.repeat(counts >= size, kept)
    where = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - found.offsets[:-1], kept)
    out[full] = window_hashes(found.hashes, size)[where[full]]
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            out[offsets[short]] = window_hashes(found.hashes, n)[found.offsets[short]]
    return out, offsets


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats (one sort, which is faster than numpy's unique)."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and the new ranges."""
    ordered = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        ordered[a:b].sort()
    keep = np.ones(len(ordered), bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    keep[offsets[:-1][offsets[:-1] < len(ordered)]] = True
    return ordered[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


class HashIndex:
    """Row numbers of 64-bit hashes, looked up for whole arrays at once (open addressing)."""

    def __init__(self, max_rows: int):
        self.max_rows = max_rows
        self.rows = 0
        self._bits = max(4, (2 * max_rows - 1).bit_length())
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._row_of = np.zeros(1 << self._bits, np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rows of known hashes, -1 for others; no hash may be 0."""
        at = self._slots(hashes)
        keys = self._keys[at]
        found = np.where(keys == hashes, self._row_of[at], -1)
        left = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(left):
            at[left] = (at[left] + 1) & ((1 << self._bits) - 1)
            keys = self._keys[at[left]]
            hit = keys == hashes[left]
            found[left[hit]] = self._row_of[at[left[hit]]]
            left = left[~hit & (keys != 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new, distinct hashes in their order."""
        rows = np.arange(self.rows, self.rows + len(hashes), dtype=np.int32)
        self.rows += len(hashes)
        at = self._slots(hashes)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self._keys[at[left]] == 0]
            self._keys[at[free]], self._row_of[at[free]] = hashes[free], rows[free]
            left = left[self._keys[at[left]] != hashes[left]]
            at[left] = (at[left] + 1) & ((1 << self._bits) - 1)
