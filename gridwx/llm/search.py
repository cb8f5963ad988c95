"""Exact ranked search of a document corpus with a hybrid of two list traversals.

1. *Index.* Documents are cut into segments of bounded text. A segment is one row: its
   documents with their lengths, and for each term the documents that hold it.
2. *Statistics.* Document frequencies of the query terms are summed over all segments.
3. *Ranking.* In each segment an item's short lists are summed into accumulators, term at
   a time. The accumulators then act as one more list, with their largest sum as its
   bound, and the long lists are traversed by document: documents that only occur in lists
   whose bounds stay below the best scores so far are skipped, and a candidate is dropped
   as soon as the bounds of the lists left can't lift it any more.

Items are ranked in blocks of a bounded number of terms, which every task receives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.similarity import stored
from gridwx.llm.words import NOT_ALPHANUMERIC, text_slices, words

#: Words after which a segment is closed; a longer document has a segment of its own.
SEGMENT_WORDS = 1 << 21

#: Most item terms that one pass over the index looks for (a larger single item is taken whole).
BLOCK_TERMS = 1 << 20

#: A list is short if it names at most this share of a segment's documents.
SHORT_SHARE = 1 / 16

_SEGMENT = ("doc_ids", "lengths", "terms", "starts", "docs", "counts")


def _segment(ids: list[np.ndarray], lengths: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """Invert the words of consecutive documents."""
    doc_ids, length = np.concatenate(ids), np.concatenate(lengths)
    found = np.concatenate(hashes)
    order = np.argsort(found, kind="stable")
    found, doc = found[order], np.repeat(np.arange(len(length), dtype=np.int32), length)[order]
    term_edge = np.ones(len(found), bool)
    term_edge[1:] = found[1:] != found[:-1]
    edge = term_edge.copy()
    edge[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(edge)
    starts = np.append(np.flatnonzero(term_edge[at]), len(at)).astype(np.int32)
    counts = np.diff(np.append(at, len(found))).astype(np.int32)
    columns = (doc_ids, length, found[term_edge], starts, doc[at], counts)
    return pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], list(_SEGMENT))


def index_segments(docs: DataFrame) -> DataFrame:
    """Inverted lists of the documents, one row per segment; documents without an id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                found = words(part, NOT_ALPHANUMERIC)
                for column, values in zip(waiting, (ids[part.first : part.last], np.diff(found.offsets), found.hashes)):
                    column.append(values)
                size += len(found.hashes)
                if size >= SEGMENT_WORDS:
                    yield _segment(*waiting)
                    waiting, size = ([], [], []), 0
        if waiting[0]:
            yield _segment(*waiting)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.where("doc_id is not null").mapInArrow(run, ", ".join(f"{c} binary" for c in _SEGMENT))


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, term (hash) and repeats. Rows that repeat an item count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = words(part, NOT_ALPHANUMERIC)
                owner = pa.array(found.text_of + part.first)
                yield pa.record_batch([batch.column("item_id").take(owner), pa.array(found.hashes.view(np.int64))], ["item_id", "term"])

    rows = items.select(F.col("item_id"), F.col("text").cast("string").alias("text")).distinct()
    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"item_id {kind}, term long").groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _decode(batch: pa.RecordBatch, row: int, *names: str) -> list[np.ndarray]:
    kinds = {"doc_ids": np.int64, "lengths": np.int64, "terms": np.uint64}
    return [np.frombuffer(batch.column(n)[row].as_buffer(), kinds.get(n, np.int32)) for n in names]


def _find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted terms in a segment's, and which wanted ones they are."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    known = np.flatnonzero(terms[at] == wanted)
    return at[known], known


def document_frequencies(segments: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How many documents hold each of the wanted terms (sorted hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                terms, starts = _decode(batch, row, "terms", "starts")
                at, which = _find(terms, wanted)
                total[which] += starts[at + 1] - starts[at]
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["which", "n"])

    counted = segments.select("terms", "starts").mapInArrow(run, "which long, n long").groupBy("which").agg(F.sum("n").alias("n"))
    out = np.zeros(len(wanted), np.int64)
    for row in counted.collect():  # at most one row per wanted term
        out[row["which"]] = row["n"]
    return out


@dataclass
class ItemBlock:
    """A block of items: their sorted distinct terms with weights, and each item's terms."""

    terms: np.ndarray
    weights: np.ndarray
    item_terms: list[np.ndarray]
    repeats: list[np.ndarray]


def best_of_segment(lists, n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that may be among an item's ``k`` best, with their exact scores.

    ``lists`` holds (documents, gains) per term. ``floor`` is a score that ``k`` documents
    seen before reach. All documents with at least the k-th best score are returned.
    """
    short = [x for x in lists if len(x[0]) <= n_docs * SHORT_SHARE]
    long = sorted((x for x in lists if len(x[0]) > n_docs * SHORT_SHARE), key=lambda x: x[1].max())
    summed = np.zeros(n_docs, np.int64)
    for docs, gains in short:
        summed[docs] += gains
    held = np.flatnonzero(summed)
    if len(held) >= k:
        floor = max(floor, int(np.partition(summed[held], -k)[-k]))
    # the accumulators are one iterator among the long lists, in the order of their bounds
    bounds = [int(gains.max()) for _, gains in long]
    own = int(summed.max(initial=0))
    rank = sum(b <= own for b in bounds)
    reach = np.cumsum([*bounds[:rank], own, *bounds[rank:]])
    needed = int(np.searchsorted(reach, floor, "left"))  # documents only in iterators before this one stay below the floor
    seen = np.zeros(n_docs, bool)
    if needed <= rank:
        seen[held] = True
    for i, (docs, _) in enumerate(long):
        if i + (i >= rank) >= needed:
            seen[docs] = True
    candidates = np.flatnonzero(seen)
    scores, left = summed[candidates], sum(bounds)
    for (docs, gains), bound in zip(reversed(long), reversed(bounds)):
        alive = scores + left >= floor
        candidates, scores = candidates[alive], scores[alive]
        at = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
        scores = scores + np.where(docs[at] == candidates, gains[at], 0)
        left -= bound
        if len(scores) >= k:
            floor = max(floor, int(np.partition(scores, -k)[-k]))
    good = (scores >= floor) & (scores > 0)
    return candidates[good], scores[good]


def _rank(segments: DataFrame, block: ItemBlock, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item of a block in every task: item (its number), doc_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = len(block.item_terms)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, lengths, terms, starts, docs, counts = _decode(batch, row, *_SEGMENT)
                at, which = _find(terms, block.terms)
                norm = 8 * (25 + 75 * lengths * n_docs // max(n_terms, 1))
                lists = {}
                for a, b, term in zip(starts[at].tolist(), starts[at + 1].tolist(), which.tolist()):
                    own, tf = docs[a:b], counts[a:b].astype(np.int64)
                    lists[term] = own, block.weights[term] * (1_000_000_000 * tf // (1000 * tf + norm[own]))
                for i in range(items):
                    mine = [(*lists[t], r) for t, r in zip(block.item_terms[i].tolist(), block.repeats[i].tolist()) if t in lists]
                    if not mine:
                        continue
                    ids, scores = best[i]
                    floor = int(scores[-1]) if len(scores) == k else 0
                    found, gained = best_of_segment([(d, g * r) for d, g, r in mine], len(doc_ids), k, floor)
                    ids, scores = np.concatenate([ids, doc_ids[found]]), np.concatenate([scores, gained])
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
        owner = np.repeat(np.arange(items), [len(ids) for ids, _ in best])
        columns = [owner, *(np.concatenate([b[c] for b in best] or [np.zeros(0, np.int64)]) for c in (0, 1))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return segments.mapInArrow(run, "item long, doc_id long, score long")


def _blocks(terms: DataFrame) -> Iterator[DataFrame]:
    """Cut the item terms into blocks of whole items with at most ``BLOCK_TERMS`` rows each, where items allow it."""
    n_items, parts = terms.select("item_id").distinct().count(), 1
    place = lambda n: F.pmod(F.xxhash64("item_id"), F.lit(n))
    while parts < n_items and terms.groupBy(place(parts)).count().agg(F.max("count")).first()[0] > BLOCK_TERMS:
        parts *= 2
    return (terms.where(place(parts) == i) for i in range(parts))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z taken as a-z. A
    document gains, for each occurrence of a term in the item, the term's weight
    floor(1000 ln((2N+2)/(2df+1))) times a saturating share of its own occurrences, damped
    by its length; all scores are exact integers. Equal scores rank by doc_id.

    Null and empty texts have no terms: such a document is never found and such an item
    finds nothing. Rows that repeat a doc_id are documents of their own, documents without
    an id count nowhere, and texts that share an item_id form one item. Only doc_id, item_id
    and text are read. Empty tables give an empty result.
    """
    bound_batches(docs)
    segments = stored(index_segments(docs), "index")
    terms = stored(item_terms(items), "item-terms")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [_decode(batch, row, "lengths")[0] for row in range(len(batch))]
            yield pa.record_batch([pa.array([int((x > 0).sum()) for x in n]), pa.array([int(x.sum()) for x in n])], ["docs", "terms"])

    size = segments.select("lengths").mapInArrow(lengths, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 0
    kind = terms.schema["item_id"].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for part in _blocks(terms):
        table = part.orderBy("item_id").toArrow()
        if not len(table):
            continue
        ids = table.column("item_id").combine_chunks().dictionary_encode("encode")
        wanted, which = np.unique(table.column("term").to_numpy().view(np.uint64), return_inverse=True)
        frequency = document_frequencies(segments, wanted).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency], np.int64)
        edges = np.flatnonzero(np.diff(ids.indices.to_numpy())) + 1
        repeats = table.column("repeats").to_numpy()
        block = ItemBlock(wanted, weights, np.split(which, edges), np.split(repeats, edges))
        names = pa.table([pa.array(range(len(ids.dictionary)), pa.int64()), ids.dictionary], ["item", "item_id"])
        found = _rank(segments, block, n_docs, n_terms, k).join(docs.sparkSession.createDataFrame(names), "item")
        ranked = ranked.union(found.select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
