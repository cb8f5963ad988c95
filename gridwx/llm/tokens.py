"""Token ids of whole texts, fast on corpora whose words recur.

A byte-level BPE tokenizer never joins text across the start of a run of white
space, so a text's ids are those of its chunks (white space and the word after
it) in a row. Each worker keeps the ids of the chunks it has met, and the
tokenizers library encodes only the new ones.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from gridwx.llm.words import WHITE_SPACE, HashIndex, TextSlice, prefix_hash, range_hash, runs, sorted_distinct, text_slices

#: Chunks a worker remembers; the memory starts afresh when they are exceeded.
MAX_CHUNKS = 1 << 18

#: UTF-8 forms of the white space outside ASCII; a text that has any is encoded whole.
_WIDE_SPACES = tuple(
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


class BpeEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # such a vocabulary spells each byte as one character
        self.bytes_of = np.fromiter(map(len, self.vocabulary()), np.int64)
        self._forget()

    def _forget(self) -> None:
        self._known = HashIndex(MAX_CHUNKS)
        self._ids = np.zeros(1 << 20, np.int32)
        self._starts = np.zeros(MAX_CHUNKS + 1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks in a row, and how many each has; chunks joined in one text share its overhead."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        joined = [b"".join(chunks[i : i + 64]).decode() for i in range(0, len(chunks), 64)]
        ids = np.array([i for x in self._encode(joined) for i in x], np.int32)
        ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(lengths)) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new chunks and remember their ids."""
        codes = np.frombuffer(data, np.uint8)
        joinable = WHITE_SPACE[codes[starts]] & ~WHITE_SPACE[codes[ends - 1]]
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        hashes, starts, ends = hashes[order], starts[order], ends[order]
        chunks = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        n = int(joinable.sum())
        flat, sizes = self._encode_chunks(chunks[:n])
        alone = self._encode([c.decode() for c in chunks[n:]])
        flat = np.concatenate([flat, np.fromiter((i for x in alone for i in x), np.int32)])
        sizes = np.concatenate([sizes, np.fromiter(map(len, alone), np.int64, len(alone))])
        n = self._known.rows
        end = self._starts[n]
        while end + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[end : end + len(flat)] = flat
        self._starts[n + 1 : n + 1 + len(sizes)] = end + np.cumsum(sizes)
        self._known.add(hashes)

    def encode_slice(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice in a row (int32) and each text's range in them."""
        data = part.data.tobytes()
        if any(space in data for space in _WIDE_SPACES):
            return self._encode_whole(part, data)
        word_starts, ends = runs(~WHITE_SPACE[part.data], part.offsets)
        # a chunk reaches from the end of the last word, or the start of its text, to the end of its word
        edges = sorted_distinct(np.concatenate([ends, part.offsets]))
        starts, ends = edges[:-1], edges[1:]
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(part) + 1, np.int64)
        hashes = range_hash(prefix_hash(part.data, False), starts, ends) | np.uint64(1)
        rows = self._known.find(hashes)
        new, first = np.unique(hashes[rows < 0], return_index=True)
        if len(new):
            if self._known.rows + len(new) > MAX_CHUNKS:
                self._forget()
                new, first = np.unique(hashes, return_index=True)
                if len(new) > MAX_CHUNKS:
                    return self._encode_whole(part, data)
                where = first
            else:
                where = np.flatnonzero(rows < 0)[first]
            self._learn(new, data, starts[where], ends[where])
            rows = self._known.find(hashes)
        sizes = self._starts[rows + 1] - self._starts[rows]
        ends_ = np.cumsum(sizes)
        ids = self._ids[np.arange(ends_[-1]) + np.repeat(self._starts[rows] - ends_ + sizes, sizes)]
        return ids, np.concatenate([[0], ends_])[np.searchsorted(starts, part.offsets)]

    def _encode_whole(self, part: TextSlice, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        ofs = part.offsets.tolist()
        ids = self._encode([data[a:b].decode() for a, b in zip(ofs, ofs[1:])])
        flat = np.fromiter((i for x in ids for i in x), np.int32, sum(map(len, ids)))
        return flat, np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)

    def vocabulary(self) -> list[str]:
        """The spelling of each id."""
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        return [self._tokenizer.id_to_token(i) or "" for i in range(size)]

    def encode(self, texts: pa.Array):
        """Yield (first row, ids, ranges) for consecutive slices of a string column."""
        for part in text_slices(texts):
            yield (part.first, *self.encode_slice(part))


@lru_cache(maxsize=1)
def encoder(path: str) -> BpeEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return BpeEncoder(path)


def tokenizer_file(path: str | None = None) -> str:
    """The byte-level BPE file: ``path``, or byte_bpe_50k.json in $TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
