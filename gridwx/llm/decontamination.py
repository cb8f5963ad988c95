"""Finding benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words (a shorter item is one
window). Of a window's five-word shingles, ordered by rarity in the benchmark, a text
that contains the window has to contain each, so the first is enough as join prefix.
Its place in the text then fixes where the window would start; length and position
rule out starts beyond the text, and the whole window is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.words import NOT_ALPHANUMERIC, HashIndex, sequence_hashes, text_slices, window_hashes, words

WINDOW = 13
SHINGLE = 5

#: Windows that a task holds at once; a larger benchmark is searched for in several such blocks.
BLOCK_WINDOWS = 1_000_000

_HITS = "array<struct<first:long,end:long>>"


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item, window (hash), size, and per window its shingles: their hashes, lengths and offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, rows = batch.column("item").to_pylist(), []
            for part in text_slices(batch.column("text")):
                found = words(part, NOT_ALPHANUMERIC)
                for i, (a, b) in enumerate(zip(found.offsets[:-1], found.offsets[1:]), part.first):
                    if a == b:
                        continue
                    size = min(WINDOW, b - a)
                    starts = np.arange(a, b - size + 1)
                    keys = sequence_hashes(found.hashes, starts, starts + size).view(np.int64)
                    n = min(SHINGLE, size)
                    parts = window_hashes(found.hashes[a:b], n).view(np.int64)
                    for s, key in zip((starts - a).tolist(), keys.tolist()):
                        rows += [(items[i], key, size, n, parts[s + k], k) for k in range(size - n + 1)]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["item", "window", "size", "n", "shingle", "offset"]).astype({c: "int64" for c in ("window", "size", "n", "shingle", "offset")}),
                schema=_SHINGLES, preserve_index=False,
            )

    _SHINGLES = pa.schema([("item", pa.string()), *((c, pa.int64()) for c in ("window", "size", "n", "shingle", "offset"))])
    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    every = rows.mapInArrow(run, "item string, window long, size long, n long, shingle long, offset long")
    rarity = every.groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest = F.min_by(F.struct("shingle", "n", "offset"), F.struct("uses", "shingle", "offset")).alias("prefix")
    return every.join(rarity, "shingle").groupBy("item", "window", "size").agg(rarest).select("item", "window", "size", "prefix.*")


class _Prefixes:
    """Windows of one block, found by their prefix shingle."""

    def __init__(self, table: pd.DataFrame):
        table = table.sort_values(["n", "shingle"], kind="stable")
        self.items = table["item"].to_numpy()
        self.windows = table["window"].to_numpy().view(np.uint64)
        self.sizes, self.offsets = table["size"].to_numpy(), table["offset"].to_numpy()
        shingles, lengths = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
        first = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]) | (np.diff(lengths, prepend=-1) != 0).astype(np.uint64))
        self.ranges = np.append(first, len(table))
        self.by_length = {}
        for n in np.unique(lengths):
            own = np.flatnonzero(lengths[first] == n)
            index = HashIndex(len(own))
            index.add(shingles[first[own]])
            self.by_length[int(n)] = own[0], index

    def search(self, found) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of the windows that occur in a slice of texts."""
        begins, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for n, (base, index) in self.by_length.items():
            rows = index.find(window_hashes(found.hashes, n))
            at = np.flatnonzero(rows >= 0)
            groups = rows[at] + base
            counts = self.ranges[groups + 1] - self.ranges[groups]
            window = np.repeat(self.ranges[groups] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            begin = np.repeat(at, counts) - self.offsets[window]
            text = np.searchsorted(found.offsets, np.repeat(at, counts), "right") - 1
            fits = (begin >= found.offsets[text]) & (begin + self.sizes[window] <= found.offsets[text + 1])
            begin, window = begin[fits], window[fits]
            same = sequence_hashes(found.hashes, begin, begin + self.sizes[window]) == self.windows[window]
            begins.append(begin[same])
            which.append(window[same])
        return np.concatenate(begins), np.concatenate(which)


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"first": a, "end": b})
    return out


def _search_block(docs: DataFrame, table: pd.DataFrame) -> DataFrame:
    """Add one block's hits and items to those found so far."""
    prefixes = docs.sparkSession.sparkContext.broadcast(_Prefixes(table))

    @F.pandas_udf(f"n_words long, hits {_HITS}, items array<string>")
    def search(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        known = prefixes.value
        counts = np.zeros(len(texts), np.int64)
        hits, items = [list(x) for x in hits], [list(x) for x in items]
        for part in text_slices(pa.array(texts, pa.large_string(), from_pandas=True)):
            found = words(part, NOT_ALPHANUMERIC)
            counts[part.first : part.last] = np.diff(found.offsets)
            begin, window = known.search(found)
            text = np.searchsorted(found.offsets, begin, "right") - 1
            for row in np.unique(text):
                own = text == row
                first = begin[own] - found.offsets[row]
                at = part.first + row
                old = [(h["first"], h["end"]) for h in hits[at]]
                hits[at] = _merge(old + list(zip(first.tolist(), (first + known.sizes[window[own]]).tolist())))
                items[at] = sorted({*items[at], *known.items[window[own]]})
        return pd.DataFrame({"n_words": counts, "hits": hits, "items": items})

    found = search(F.col("text").cast("string"), "_found.hits", "_found.items")
    return docs.withColumn("_found", found)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Mark where benchmark items occur in the texts.

    Adds n_words, hits (word ranges covered by any window, merged), items (ids of the
    items with a window in the text, sorted as strings), n_hit and contaminated (hits
    cover at least a twentieth of the words) to all rows of ``docs``; columns of these
    names are replaced. Words are runs of ASCII letters, digits and non-ASCII
    characters, A-Z counting as a-z. A null or wordless text has no hit; items without
    text, words or id match nothing; an empty benchmark leaves every text clean.
    """
    bound_batches(docs)
    docs = docs.drop("n_words", "hits", "items", "n_hit", "contaminated", "_found")
    windows = benchmark_windows(benchmark)
    n = windows.count()
    blocks = max(1, -(-n // block_windows))
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(_HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    found = docs.withColumn("_found", nothing)
    for block in range(blocks):
        found = _search_block(found, windows.where(F.pmod(F.hash("window"), F.lit(blocks)) == block).toPandas())
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["first"])
    return (
        found.select(*[F.col(f"`{c}`") for c in docs.columns], "_found.*")
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )
