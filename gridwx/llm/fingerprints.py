"""MinHash fingerprints of documents and the near duplicates they reveal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.similarity import stored
from gridwx.llm.words import distinct, shingles, text_slices, words

#: Hash permutations in a fingerprint, and how they are banded: a pair with a
#: Jaccard similarity of 0.8 shares a band with odds of 1 - (1 - 0.8**5)**25 > 0.9999.
PERMUTATIONS = 128
BANDS, BAND_ROWS = 25, 5

_RNG = np.random.default_rng(77)
_FACTORS = _RNG.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """16 bits of the least hash under each permutation, by text; zeros for an empty set.

    Permutation i is the universal hash ``factor_i * x + shift_i`` modulo 2**64.
    """
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, PERMUTATIONS), "<u2")
    if len(full):
        scratch, starts = np.empty_like(values), offsets[:-1][full]
        for i in range(PERMUTATIONS):
            np.multiply(values, _FACTORS[i], out=scratch)
            scratch += _SHIFTS[i]
            out[full, i] = np.minimum.reduceat(scratch, starts) >> np.uint64(24) & np.uint64(0xFFFF)
    return out


def text_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Signatures over each text's five-word shingles, and whether it has any word."""
    rows, some = [np.zeros((0, PERMUTATIONS), "<u2")], [np.zeros(0, bool)]
    for part in text_slices(texts):
        values, offsets = shingles(words(part))
        rows.append(signatures(values, offsets))
        some.append(np.diff(offsets) > 0)
    return np.concatenate(rows), np.concatenate(some)


def _as_text(rows: np.ndarray, some: np.ndarray) -> list[str]:
    return [r.tobytes().hex() if s else "" for r, s in zip(rows, some)]


def _likeness(a: np.ndarray, some_a: np.ndarray, b: np.ndarray, some_b: np.ndarray) -> np.ndarray:
    """Share of equal permutations; two texts without words are alike, one without is unlike any other."""
    return np.where(some_a & some_b, (a == b).mean(axis=1), (some_a == some_b).astype(float))


def in_order_with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents to ordered blocks that also hold the first document of the block after.

    Blocks are ranges of doc_id; rows come out sorted by block and doc_id (null
    first, ties by text), the borrowed row last in its block and marked ``borrowed``.
    After the last document comes the first. Only one bound per block passes the
    driver.
    """
    bound_batches(docs)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    error = 1 / (4 * parts)
    bounds = sorted(set(rows.approxQuantile("key", [i / parts for i in range(1, parts)], error))) if parts > 1 else []
    edges = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<long>")
    rows = rows.withColumn("block", F.size(F.filter(edges, lambda b: b <= F.col("key"))))
    heads = sorted(tuple(r) for r in rows.groupBy("block").agg(F.min("key")).collect())
    if not heads:
        return rows.withColumn("borrowed", F.lit(False))
    lender = {first: heads[i - 1][0] for i, (_, first) in enumerate(heads)}
    pairs = [F.lit(x) for kv in lender.items() for x in kv]
    to = F.create_map(*pairs).cast("map<long,int>")[F.col("key")]
    places = F.array(
        F.struct(F.col("block").alias("block"), F.lit(False).alias("borrowed")),
        F.struct(to.alias("block"), F.lit(True).alias("borrowed")),
    )
    dealt = rows.withColumn("place", F.explode(F.filter(places, lambda p: p["block"].isNotNull())))
    return (
        dealt.select("doc_id", "text", "key", "place.block", "place.borrowed")
        .repartition("block")
        .sortWithinPartitions("block", "borrowed", "key", "text")
    )


EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint every whole text and the same text after a large edit, to see how far fingerprints move.

    The edit replaces the last floor(n/2) characters by the first as many of the
    next document's. ``near_edited`` and ``near_next`` estimate the Jaccard
    similarity of the five-word shingle sets of the text and its edited form, and of
    the text and the next document. A null text counts as empty; a text without
    words has an empty fingerprint; equal texts have equal fingerprints. Every input
    row gives one row, repeated ids included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, borrowed = [], [], []
        for batch in batches:
            for piece in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                # the last row waits for the row after it
                ids = ids[-1:] + piece.column("doc_id").to_pylist()
                texts = texts[-1:] + piece.column("text").to_pylist()
                borrowed = borrowed[-1:] + piece.column("borrowed").to_pylist()
                own = [i for i in range(len(ids) - 1) if not borrowed[i]]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
                rows, some = text_signatures(pa.array(texts, pa.large_string()))
                new, new_some = text_signatures(pa.array(edited, pa.large_string()))
                after = np.array(own, np.int64) + 1
                now = after - 1
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([ids[i] for i in own], pa.int64()),
                        "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                        "fingerprint": pa.array(_as_text(rows[now], some[now]), pa.string()),
                        "edited_fingerprint": pa.array(_as_text(new, new_some), pa.string()),
                        "near_edited": pa.array(_likeness(rows[now], some[now], new, new_some), pa.float64()),
                        "near_next": pa.array(_likeness(rows[now], some[now], rows[after], some[after]), pa.float64()),
                    }
                )

    return in_order_with_next(docs, parts).select("doc_id", "text", "borrowed").mapInArrow(run, EDITS)


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Link near duplicates: (doc_id, similar_to, jaccard), the similarity being exact.

    Documents that agree on a band of their signatures form a group and are compared with
    its least doc_id. Those not linked to it are compared with all others of the group, as
    far as the triangle inequality of Jaccard distances allows a link. So a group of near
    copies gives one comparison per member, and the links connect all that are alike.
    Texts without words and null ids have no links; of rows that repeat an id, one is taken.
    """
    bound_batches(docs)
    rows = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("text").alias("text"))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, some = text_signatures(batch.column("text"))
            ids = np.asarray(batch.column("doc_id"))[some]
            keys = found[some][:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).tolist()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(np.repeat(ids, BANDS)),
                    "band": pa.array([":".join(map(str, [b, *key])) for row in keys for b, key in enumerate(row)], pa.string()),
                }
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("text", "other"):
                sides.append([part for t in text_slices(batch.column(name)) for part in _sets(t)])
            common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)]
            near = [c / (len(a) + len(b) - c) for c, a, b in zip(common, *sides)]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("similar_to"), pa.array(near, pa.float64())],
                ["doc_id", "similar_to", "jaccard"],
            )

    def measure(pairs: DataFrame) -> DataFrame:
        other = rows.select(F.col("doc_id").alias("similar_to"), F.col("text").alias("other"))
        texts = pairs.join(rows, "doc_id").join(other, "similar_to").select("doc_id", "similar_to", "text", "other")
        return texts.mapInArrow(compare, "doc_id long, similar_to long, jaccard double")

    banded = stored(rows.mapInArrow(bands, "doc_id long, band string"), "bands")
    first = banded.groupBy("band").agg(F.min("doc_id").alias("similar_to"), F.count("*").alias("n")).where("n > 1")
    members = banded.join(first.drop("n"), "band").where("doc_id != similar_to")
    to_first = stored(measure(members.select("doc_id", "similar_to").distinct()), "likeness")
    placed = members.join(to_first, ["doc_id", "similar_to"]).select("band", "doc_id", "jaccard")
    loose = placed.where(F.col("jaccard") < threshold).alias("x").join(placed.alias("y"), "band")
    may_link = (F.col("x.doc_id") != F.col("y.doc_id")) & (F.abs(F.col("x.jaccard") - F.col("y.jaccard")) <= 1 - threshold + 1e-9)
    pairs = loose.where(may_link).select(F.greatest("x.doc_id", "y.doc_id").alias("doc_id"), F.least("x.doc_id", "y.doc_id").alias("similar_to"))
    others = measure(pairs.distinct().join(to_first, ["doc_id", "similar_to"], "left_anti"))
    return to_first.union(others).where(F.col("jaccard") >= threshold)


def _sets(part) -> list[np.ndarray]:
    values, offsets = distinct(*shingles(words(part)))
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
