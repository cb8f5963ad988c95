"""Removal of passages that other documents, or earlier places, already have.

A text is a row of lines: it is cut at line breaks and after sentence ends, so that a
passage counts wherever its lines are wrapped. Every three consecutive lines form an
overlapping window. Lines can be too short or too long for that, or be wrapped anew, so
runs of words at places that the words themselves choose are windows too: any passage of
more than 50 words holds one. Windows that occur more than once are found over the whole
corpus; the first occurrence (least doc_id, then position) stays, and the words that
later occurrences cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.similarity import stored
from gridwx.llm.words import TextSlice, sequence_hashes, text_slices, words

#: Lines in a window, and the words it needs: shorter windows are common phrases.
WINDOW = 3
MIN_WORDS = 15

#: Share of all windows from which on one of them counts as frequent.
FREQUENT = 1000

#: Words in a run. Of as many consecutive runs at least one is chosen, so a passage of
#: 2 * RUN - 1 words holds a chosen run, and chosen runs leave no gap in a longer one.
RUN = 26
_RUN_KEY = np.uint64(0x5851F42D4C957F2D)  # keeps runs apart from line windows of the same words

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True


def lines(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each line (and the end), first line of each text (and the end), the words' hashes and starts, and each text's word range."""
    found = words(part)
    n = len(found.starts)
    breaks = np.concatenate([[0], np.cumsum(part.data == 0x0A)])
    last = np.ones(n, bool)
    if n:
        last[:-1] = breaks[found.starts[1:]] > breaks[found.ends[:-1]]
        last |= _SENTENCE_END[part.data[found.ends - 1]]
        last[found.offsets[1:][found.offsets[1:] > 0] - 1] = True
    edges = np.concatenate([[0], np.flatnonzero(last) + 1])
    return edges, np.searchsorted(edges, found.offsets), found.hashes, found.starts, found.offsets


def _over_next(reduce: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``reduce`` over each ``size`` consecutive values, by the first of them."""
    width = 1
    while 2 * width <= size:
        values = reduce(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return reduce(values[: len(values) - rest], values[rest:])


def chosen_runs(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs that have the least hash among ``RUN`` consecutive ones of a text."""
    n = len(hashes) - RUN + 1
    if n < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    keys = sequence_hashes(hashes, at, at + RUN)
    least = _over_next(np.minimum, keys, RUN)
    end = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    least[at[: len(least)] + 2 * RUN - 1 > end] = 0  # reaches into the next text
    around = np.zeros(n + RUN - 1, np.uint64)
    around[RUN - 1 : RUN - 1 + len(least)] = least
    chosen = np.flatnonzero((keys == _over_next(np.maximum, around, RUN)) & (keys != 0))
    return chosen, keys[chosen] ^ _RUN_KEY


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """window (hash), doc_id and place of all windows: twice the first line, or twice a run's first word and one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").fill_null(0))
            for part in text_slices(batch.column("text")):
                edges, first, hashes, _, offsets = lines(part)
                counts = np.diff(first)
                # a shorter text is one window
                kept = np.where(counts >= WINDOW, counts - WINDOW + 1, np.minimum(counts, 1))
                owner = np.repeat(np.arange(len(part)), kept)
                line = np.arange(len(owner)) - np.repeat(np.cumsum(kept) - kept, kept)
                start = first[:-1][owner] + line
                a, b = edges[start], edges[np.minimum(start + WINDOW, first[1:][owner])]
                full = b - a >= min_words
                runs, run_keys = chosen_runs(hashes, offsets)
                run_owner = np.searchsorted(offsets, runs, "right") - 1
                keys = np.concatenate([sequence_hashes(hashes, a[full], b[full]), run_keys])
                rows = np.concatenate([owner[full], run_owner])
                place = np.concatenate([2 * line[full], 2 * (runs - offsets[run_owner]) + 1])
                yield pa.record_batch(
                    [pa.array(keys.view(np.int64)), pa.array(ids[part.first + rows]), pa.array(place.astype(np.int32))],
                    ["window", "doc_id", "place"],
                )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, "window long, doc_id long, place int")


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the words that the windows at the places ``_repeated`` cover."""

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out, total, removed = list(texts), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for part in text_slices(pa.array(texts, pa.large_string(), from_pandas=True)):
            edges, first, _, starts, offsets = lines(part)
            total[part.first : part.last] = np.diff(first)
            for row in range(len(part)):
                if (places := repeated.iloc[part.first + row]) is None or not len(places):
                    continue
                places, (lo, hi) = np.asarray(places), offsets[row : row + 2]
                own = edges[first[row] : first[row + 1] + 1] - lo
                line, word = places[places % 2 == 0] // 2, places[places % 2 == 1] // 2
                begins = np.concatenate([own[np.minimum(line, len(own) - 1)], np.minimum(word, hi - lo)])
                ends = np.concatenate([own[np.minimum(line + WINDOW, len(own) - 1)], np.minimum(word + RUN, hi - lo)])
                steps = np.bincount(begins, minlength=hi - lo + 1) - np.bincount(ends, minlength=hi - lo + 1)
                covered = np.cumsum(steps)[:-1] > 0
                if not covered.any():
                    continue
                at = np.append(starts[lo:hi], part.offsets[row + 1])
                turns = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]])))
                head = part.data[part.offsets[row] : at[0]].tobytes()
                body = [part.data[at[a] : at[b]].tobytes() for a, b in turns.reshape(-1, 2)]
                out[part.first + row] = (head + b"".join(body)).decode() if body else ""
                removed[part.first + row] = np.logical_or.reduceat(covered, own[:-1]).sum()
        return pd.DataFrame({"text": out, "n_lines": total, "n_removed": removed})

    # a later filter on the new text would be pushed below a deterministic function and call it a second time
    done = docs.withColumn("_cut", cut.asNondeterministic()(F.col("text").cast("string"), "_repeated"))
    kept = [F.col("_cut.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "_repeated"]
    return done.select(*kept, "_cut.n_lines", "_cut.n_removed")


def _with_first(windows: DataFrame, first: DataFrame) -> DataFrame:
    """Repeated windows with their first place.

    A window that fills more than one ``FREQUENT``-th of all rows would burden one task, so
    these, fewer than ``FREQUENT``, go to every task instead.
    """
    is_frequent = F.col("n") > windows.count() / FREQUENT
    frequent = F.broadcast(first.where(is_frequent).select("window", "first"))
    others = first.where(~is_frequent).select("window", "first")
    return windows.join(frequent, "window").union(windows.join(frequent, "window", "left_anti").join(others, "window"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut later occurrences of repeated passages out of the texts.

    Returns all rows and columns of ``docs`` with the new text, n_lines (before) and
    n_removed (lines that went in whole or in part); columns of these two names are
    replaced. Passages compare by their words, A-Z counting as a-z. Three lines that
    repeat go whole, and a text of fewer lines counts as one such window; with fewer
    than ``min_words`` words they stay. A passage of more than 50 words goes whatever
    its lines are, but for up to 25 words at either end. Other text stays as it is; a
    text may end up empty. A null text and rows with a null doc_id stay unchanged; rows
    that repeat an id lose the same places.
    """
    bound_batches(docs)
    docs = docs.drop("n_lines", "n_removed", "_repeated")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    windows = stored(_windows(rows, min_words), "line-windows")
    place = F.struct("doc_id", "place")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = _with_first(windows, stored(first, "first-windows")).where(place != F.col("first"))
    covered = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("place").alias("_repeated"))
    return _cut(docs.join(covered, docs["doc_id"] == covered["_id"], "left").drop("_id"))
