"""Exact similarity join of documents on the Jaccard distance of their shingle sets.

Documents live in a metric space: the distance of two is 1 - |A & B| / |A | B| over
five-word shingles, and a link is a distance of at most 0.2.

1. *Regions.* Unrelated documents all lie at distance 1 from each other, so pivots
   drawn from all documents couldn't tell them apart. Documents are therefore gathered
   around single shingles first. All shingles are ranked by how common they are, rare ones
   first. Linked sets differ in at most a fifth of either one, hence share a shingle among
   that many (plus one) of the rarest of each: each such shingle is a region, and every
   link lies inside one. What many documents quote ranks last and gathers no crowd. The
   further back two sets hold their first common shingle, the less they can share, which
   rules most other pairs out. Regions with the same members count once.
2. *Pivots.* Regions of few members compare all pairs. A larger one takes as pivot the
   member that most others share regions with, and the distances to it are measured.
   Members within 0.2 are linked to it. The others try further members of the region's
   largest class in turn, so that a crowd of near copies falls into one class without
   meeting itself.
3. *Windows.* Members that stay outside are compared with the other classes. By the
   triangle inequality two members can only be linked if their distances to the pivot
   differ by at most 0.2.

Before any comparison a sketch, whose bit differences bound the set difference from below,
sifts the pairs; the exact sets decide.

Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.words import distinct, mix, shingles, text_slices, words
from gridwx.sources.tables import stored

SKETCH_WORDS = 16

#: Bits of a shingle's hash that say where its frequency is counted.
RANK_BITS = 22

#: Members of a region up to which all its pairs are compared.
FEW = 16

def set_digests(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set, independent of order; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    sizes = np.diff(offsets).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes) | np.uint64(1), 0)


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How common shingles are, by the leading ``RANK_BITS`` bits of their hash: eight steps per doubling.

    Shingles that share a place are counted together. That moves a rare one back in the order
    at times, but the order stays the same for all documents, which is all that links need.
    """
    slab = 1 << 16

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RANK_BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                np.add.at(counts, _rank_place(distinct(*shingles(words(part)))[0]), 1)
        yield from _slabs(dict(enumerate(counts.reshape(-1, slab))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("slab").to_pylist(), batch.column("counts")):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from _slabs({at: np.minimum(8 * np.log2(n + 1), 255).astype(np.uint8) for at, n in sums.items()})

    schema = "slab int, counts binary"
    merged = docs.select("text").mapInArrow(tally, schema).repartition("slab").mapInArrow(merge, schema)
    ranks = np.zeros(1 << RANK_BITS, np.uint8).reshape(-1, slab)
    for row in merged.toLocalIterator():  # a fixed number of rows of a fixed size, a byte a place
        ranks[row["slab"]] = np.frombuffer(row["counts"], np.uint8)
    return ranks.ravel()


def _slabs(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at, values in counts.items():
        yield pa.record_batch([pa.array([at], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["slab", "counts"])


def _rank_place(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - RANK_BITS)).astype(np.int64)


def regions(values: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Region keys of the sets, their rarest shingles in order, and the range of each set's keys."""
    keys = ranks[_rank_place(values)].astype(np.uint64) << np.uint64(56) | values >> np.uint64(8)
    keys, offsets = distinct(keys, offsets)
    sizes = np.diff(offsets)
    # a linked set may lack all but ``percent`` per cent of the shingles
    wanted = np.minimum(sizes, sizes - -(-sizes * percent // 100) + 1)
    place = np.arange(len(keys)) - np.repeat(offsets[:-1], sizes)
    return keys[place < np.repeat(wanted, sizes)], np.concatenate([[0], np.cumsum(wanted)])


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def describe_sets(docs: DataFrame, ranks: np.ndarray, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, node (hash of the shingle set, null without words), region keys and sketch.

    A task describes equal sets once, so that a crowd of copies stays small; the sketch of
    the others is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in text_slices(batch.column("text")):
                values, offsets = distinct(*shingles(words(part)))
                sizes, nodes = np.diff(offsets), set_digests(values, offsets)
                fresh = np.zeros(len(sizes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node and node not in seen:
                        seen.add(node)
                        fresh[i] = True
                mine = np.repeat(fresh, sizes)
                rows = np.flatnonzero(fresh)
                values, offsets = values[mine], np.concatenate([[0], np.cumsum(sizes[rows])])
                keys, ends = regions(values, offsets, ranks, percent)
                counts = np.zeros(len(sizes), np.int64)
                counts[rows] = np.diff(ends)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(part.first, len(part)),
                        "n_shingles": pa.array(sizes),
                        "node": pa.array(nodes.view(np.int64), mask=nodes == 0),
                        "regions": pa.ListArray.from_arrays(ends, _long(keys)),
                        "sketch": _sketches(values, offsets, fresh),
                    }
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long, regions array<long>, sketch array<long>")


def _sketches(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Parity of the shingles at each of the sketch's places, for the sets of the marked rows; null for others.

    A sketch has 1,024 places for up to 2,048 shingles, and eight times as many for each eight times as many.
    """
    sizes = np.diff(offsets)
    grown = np.ceil(np.log2(np.maximum(sizes, 1) / 2048) / 3).clip(0).astype(np.int64)
    longs = SKETCH_WORDS << 3 * grown
    starts = np.concatenate([[0], np.cumsum(longs)])
    place = mix(values) % np.repeat(longs * 64, sizes).astype(np.uint64)
    bits = np.bincount(np.repeat(starts[:-1] * 64, sizes) + place.astype(np.int64), minlength=starts[-1] * 64)
    sketch = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
    ends = np.zeros(len(rows) + 1, np.int32)
    ends[1:][rows] = longs
    return pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(sketch), mask=pa.array(~rows))


def _with_sets(texts: DataFrame) -> DataFrame:
    """node and the sorted shingle hashes, as bytes, of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                values, offsets = distinct(*shingles(words(part)))
                items = pa.array([values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
                yield pa.record_batch([_long(set_digests(values, offsets)), items], ["node", "items"])

    return texts.select("text").mapInArrow(run, "node long, items binary")


def _common(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add na, nb and the number of common shingles to (a, b) pairs of nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("items_a", "items_b"))
            rows = []
            for a, b in zip(*sides):
                both = np.sort(np.concatenate([a, b]))
                rows.append((len(a), len(b), int((both[1:] == both[:-1]).sum())))
            na, nb, common = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("a"), batch.column("b"), *map(pa.array, (na, nb, common))], ["a", "b", "na", "nb", "common"])

    side = lambda c: sets.select(F.col("node").alias(c), F.col("items").alias(f"items_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "items_a", "items_b")
    return both.mapInArrow(run, "a long, b long, na long, nb long, common long")


def find_links(docs: DataFrame, described: DataFrame, percent: int = 80) -> DataFrame:
    """Links (a, b) between different shingle sets, by node, that connect every class of linked sets."""
    reach = 1 - percent / 100 + 1e-9
    keyed = described.select("node", F.posexplode("regions").alias("place", "region"))
    order = Window.partitionBy("region").orderBy("node")
    member = (F.lag("node").over(order) != F.col("node")) | (F.lead("node").over(order) != F.col("node"))
    # one row of each node in a region with others: the last of its copies, or the first after another node
    beside = keyed.select("region", "node", "place", member.alias("shared")).where("shared").select("region", "node", "place").distinct()
    members = stored(_distinct_regions(stored(beside, "members")), "regions")

    facts = [F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch")]
    nodes = stored(described.where("node is not null").groupBy("node").agg(*facts), "nodes")
    crowd = members.groupBy("region").agg(F.count("*").alias("size"))
    # a link shares so many shingles that a first common one this far back rules larger partners out
    most = F.floor((F.col("n") - F.col("place")) * (100 + percent) / percent + 1e-6) - F.col("n")
    sized = members.join(crowd, "region").join(nodes.select("node", "n"), "node").withColumn("most", most)
    may_meet = F.expr("x.n <= y.most and y.n <= x.most")

    # few members: all pairs that their sketches allow
    few = sized.where(F.col("size") <= FEW)
    pairs = few.alias("x").join(few.alias("y"), "region").where(F.expr("x.node < y.node") & may_meet)
    pairs = stored(_sift(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), nodes, percent), "pairs")

    members = sized.where(F.col("size") > FEW).select("region", "node", "n", "most")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(members.select("node")).distinct()
    wanted = stored(wanted.join(nodes, "node").select("doc_id"), "wanted")  # a stored table's size is known, so a small one is broadcast
    sets = stored(_with_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["node"]), "sets")

    union = F.col("na") + F.col("nb") - F.col("common")
    near = 100 * F.col("common") >= percent * union
    links = _common(pairs, sets).where(near).select("a", "b")
    weight = members.join(crowd, "region").groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = members.join(weight, "node")
    pivots = weighed.groupBy("region").agg(F.max_by("node", F.struct("weight", "node")).alias("pivot"))
    placed = weighed.join(pivots, "region").where("node != pivot")
    to_pivot = placed.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    measured = stored(_common(to_pivot, sets).select("a", "b", near.alias("linked"), (1 - F.col("common") / union).alias("distance")), "pivots")
    links = links.union(measured.where("linked").select("a", "b"))

    spots = stored(placed.join(measured.withColumnsRenamed({"a": "node", "b": "pivot"}), ["node", "pivot"]), "spots")
    classes = components(links)

    # members outside their region's largest class try another member of it, as long as that links many of them
    for turn in count():
        known = _by_class(spots, classes, turn)
        tried = known.where("class != main.class").select(F.col("node").alias("a"), F.col("main.pivot").alias("b")).distinct()
        tried = stored(_common(_sift(tried, nodes, percent), sets).select("a", "b", near.alias("linked")), "tried")
        n, linked = tried.agg(F.count("*"), F.count_if("linked")).first()
        edges = classes.toDF("a", "b")
        if linked:
            classes = components(edges.union(tried.where("linked").select("a", "b")))
        if 4 * linked <= n:
            break

    # those that are still outside are compared with all members of other classes in the window
    known = _by_class(spots, classes, 0)
    inside = (F.abs(F.col("x.distance") - F.col("y.distance")) <= reach) & (F.col("x.class") != F.col("y.class")) & may_meet
    pairs = known.where("class != main.class").alias("x").join(known.alias("y"), "region").where(inside)
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    return classes.toDF("a", "b").union(_common(_sift(pairs, nodes, percent), sets).where(near).select("a", "b"))


def _by_class(spots: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Region members with their class, and their region's largest class with one of its members, another each turn."""
    known = spots.join(classes, "node", "left").select("region", "node", "n", "most", "distance", F.coalesce("least", "node").alias("class"))
    drawn = F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("pivot")
    sizes = known.groupBy("region", "class").agg(F.count("*").alias("n"), drawn)
    return known.join(sizes.groupBy("region").agg(F.max_by(F.struct("class", "pivot"), F.struct("n", "class")).alias("main")), "region")


def _distinct_regions(members: DataFrame) -> DataFrame:
    """Merge regions that have the same members; each keeps its foremost place."""
    marks = [F.count("*"), F.sum(F.xxhash64("node").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("node", F.lit(1)))]
    marked = members.groupBy("region").agg(F.struct(*marks).alias("mark"))
    merged = marked.groupBy("mark").agg(F.min("region").alias("merged"))
    known = members.join(marked, "region").join(merged, "mark")
    return known.groupBy(F.col("merged").alias("region"), "node").agg(F.min("place").alias("place"))


def _sift(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose sketches already rule a link out."""
    small = lambda s: nodes.select(F.col("node").alias(s), F.col("n").alias(f"n{s}"), F.col("sketch").alias(f"s{s}"))
    return pairs.join(small("a"), "a").join(small("b"), "b").where(_may_link(percent)).select("a", "b")


def _may_link(percent: int) -> Column:
    """No link is possible between sets of too different sizes, or when more bits differ than linked sets differ in shingles."""
    differing = F.zip_with("sa", "sb", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    bits = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    alike = bits * (100 + percent) <= (100 - percent) * (F.col("na") + F.col("nb"))
    sized = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    return sized & F.when(F.size("sa") == F.size("sb"), alike).otherwise(True)


def components(links: DataFrame) -> DataFrame:
    """(node, least) for every node of an undirected graph given as (a, b) links.

    Large-star and small-star steps alternate until every node hangs on the least
    node of its component; a node with any number of links stays a matter of joins.
    """
    edges, state = stored(links.where("a != b").select("a", "b"), "links"), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a != b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("least"))
        state = now


def similarity_classes(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets that are at least ``percent`` per cent alike (Jaccard).

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id
    reachable by links. Texts are lower-cased (A-Z) and split at ASCII white space; one
    with fewer than five words has its whole word sequence as its only shingle. A null,
    empty or wordless text has no shingle and no link. Every row gives one row; rows
    that repeat an id count as linked to each other; a null id stays null in its own
    class. Other columns are left out.
    """
    bound_batches(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(describe_sets(rows, shingle_ranks(rows), percent), "shingle-sets")
    first = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    links = find_links(rows, described, percent)
    a, b = (first.select(F.col("node").alias(s), F.col("first_id").alias(f"{s}_id")) for s in "ab")
    by_id = links.join(a, "a").join(b, "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    classes = components(by_id).withColumnsRenamed({"node": "first_id", "least": "component_id"})
    labels = first.join(classes, "first_id", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return described.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
