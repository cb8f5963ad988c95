"""Sum-of-squares packing of token sequences into training windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridwx.llm.batches import bound_batches
from gridwx.llm.tokens import encoder, tokenizer_file

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Partly filled windows that a task holds before it pours them together.
MAX_OPEN = 4096

_EMIT_TOKENS = 1 << 18


class SumOfSquaresPacker:
    """Online packing of pieces into windows of ``capacity`` tokens.

    ``levels[h]`` counts the windows filled up to ``h``. A piece goes to the level
    that leaves the smallest sum of squared counts, which keeps some window ready
    for every size that may come.
    """

    def __init__(self, capacity: int, max_open: int = MAX_OPEN):
        self.capacity = capacity
        self.max_open = max_open
        self.levels = np.zeros(capacity + 1, np.int64)
        self._open: defaultdict[int, list[list]] = defaultdict(list)
        self._n_open = 0

    def best_level(self, size: int) -> int:
        """The level (0: a new window) for a piece, the fullest one on ties."""
        room = self.capacity - size
        before, after = self.levels[1 : room + 1], self.levels[size + 1 : self.capacity + 1]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if room:
            change[-1] -= before[-1] > 0  # a full window counts nowhere
            at = room - int(np.argmin(change[::-1]))
            if change[at - 1] <= 2 * self.levels[size] + 1:
                return at
        return 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[list]:
        """Place a document; yields the windows that are full now, as lists of (doc_id, start, ids, doc_tokens)."""
        n = len(ids)
        whole = n - n % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc_id, start, ids[start : start + self.capacity], n)]
        if whole < n:
            # a copy, so that an open window doesn't keep its whole batch in memory
            yield from self._put(self.best_level(n - whole), [(doc_id, whole, ids[whole:].copy(), n)])
            if self._n_open > self.max_open:
                yield from self._pour()

    def _put(self, level: int, pieces: list) -> Iterator[list]:
        window = self._open[level].pop() if level else []
        self.levels[level] -= bool(level)
        self._n_open -= bool(level)
        window += pieces
        level += sum(len(p[2]) for p in pieces)
        if level == self.capacity:
            yield window
        else:
            self._open[level].append(window)
            self.levels[level] += 1
            self._n_open += 1

    def _pour(self) -> Iterator[list]:
        """Cut the emptiest windows up to fill the fullest; at most one stays open."""
        pieces = [p for level in sorted(self._open, reverse=True) for w in self._open[level] for p in w]
        self._open.clear()
        self.levels[:] = 0
        self._n_open = 0
        window, room = [], self.capacity
        for doc_id, start, ids, n in pieces:
            while len(ids):
                window.append((doc_id, start, ids[:room], n))
                start, ids, room = start + room, ids[room:], room - len(window[-1][2])
                if not room:
                    yield window
                    window, room = [], self.capacity
        if window:
            yield from self._put(0, window)

    def finish(self) -> Iterator[list]:
        """The remaining windows, of which at most one isn't full."""
        yield from self._pour()
        for windows in self._open.values():
            yield from windows


def _rows(windows: list[tuple[int, list]]) -> pa.RecordBatch:
    flat = [(s, *p) for s, w in windows for p in w]
    sizes = np.array([len(p[3]) for p in flat], np.int64)
    offsets = np.concatenate([np.cumsum([0, *(len(p[2]) for p in w)])[:-1] for _, w in windows])
    data = np.concatenate([p[3] for p in flat]).astype("<u4")
    ends = np.concatenate([[0], np.cumsum(sizes) * 4]).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": pa.array([p[1] for p in flat], pa.int64()),
            "start": pa.array([p[2] for p in flat], pa.int64()),
            "length": pa.array(sizes),
            "ids": pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
            "doc_tokens": pa.array([p[4] for p in flat], pa.int64()),
            "sequence_id": pa.array([p[0] for p in flat], pa.int64()),
            "offset": pa.array(offsets.astype(np.int64)),
        }
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pack the token ids of all documents into windows of at most ``capacity`` tokens.

    Each document is encoded whole and ends with ``end_id``. Full windows are cut
    off long documents; the rest is placed by the sum-of-squares rule. Every input
    partition packs on its own, without a shuffle, and pours its unfinished windows
    together at the end, so that it leaves at most one window partly filled.

    Returns one row per piece: doc_id, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id (one per window) and
    offset (place in the window). A null or empty text is a document of one id, the
    end; a null doc_id is kept; equal rows are packed each; other columns are left out.
    """
    bound_batches(docs)
    path = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = encoder(path), SumOfSquaresPacker(capacity)
        sequence = TaskContext.get().partitionId() << 40
        ready: list[tuple[int, list]] = []
        waiting = 0

        def windows():
            for batch in batches:
                doc_ids = batch.column("doc_id").to_pylist()
                for first, ids, offsets in bpe.encode(batch.column("text")):
                    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist()), first):
                        yield from packer.add(doc_ids[row], np.append(ids[a:b], np.int32(end_id)))
            yield from packer.finish()

        for window in windows():
            ready.append((sequence, window))
            sequence += 1
            waiting += capacity
            if waiting >= _EMIT_TOKENS:
                yield _rows(ready)
                ready, waiting = [], 0
        if ready:
            yield _rows(ready)

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return columns.mapInArrow(pack, PIECES)
