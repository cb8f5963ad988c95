"""Merkle manifest of a document table: digests that prove each row's content.

Every row is a leaf. Per source, runs of three consecutive nodes are hashed into their
parents until one node, the subroot, is left; the subroots form one more tree, whose top is
the root of the whole table.

Trees grow in aligned blocks of 243 nodes. A block keeps each level as one string of hex
digests: parents are hashes of fixed-width substrings, and what stands beside a node in its
run is its proof. The tops of the blocks are the nodes of the next round, so a source of
any size is a few rounds of small groups. Proofs are then handed down the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwx.llm.similarity import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

RUN = 3
HEIGHT = 5
BLOCK = RUN**HEIGHT
WIDTH = 64


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 (lower-case hex) of a row's fields: byte count, colon and value each, ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests in a proof, from leaf to root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * WIDTH))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(RUN * WIDTH)), 256)), "")


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a node (by its place in the block) in its run, at each level below the top."""

    def step(level: Column, depth: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(float(RUN)), depth)).cast("int")
        within = node % RUN
        left = F.substring(level, (node - within) * WIDTH + 1, within * WIDTH)
        return F.struct(left.alias("left"), F.substring(level, (node + 1) * WIDTH + 1, (RUN - 1 - within) * WIDTH).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each node's place in its tree from 0, and ``size``, the tree's number of nodes.

    Nodes are range-partitioned, so a tree of any size spreads over many tasks.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("row", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("row", 33))
    runs = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """All rounds of blocks above numbered nodes (tree, at, size, digest and other columns to keep)."""
    others = [c for c in nodes.columns if c not in ("tree", "at", "size")]
    largest, rounds = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "size").agg(
            F.array_sort(F.collect_list(F.struct("at", *others))).alias("members")
        )
        levels = F.aggregate(
            F.array(*[F.lit(RUN**depth) for depth in range(HEIGHT)]),
            F.array(F.array_join("members.digest", "")),
            lambda done, grown: F.when(F.col("size") > grown, F.concat(done, F.array(_parents(F.element_at(done, -1))))).otherwise(done),
        )
        rounds.append(stored(blocks.withColumn("levels", levels), "blocks"))
        if largest <= BLOCK:
            return rounds
        largest, others = -(-largest // BLOCK), ["digest"]
        top = F.element_at("levels", -1).alias("digest")
        nodes = rounds[-1].where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), top
        )


def _tops(rounds: list[DataFrame]) -> DataFrame:
    """(tree, digest): the last node left of every tree."""
    done = [r.where(F.col("size") <= BLOCK).select("tree", F.element_at("levels", -1).alias("digest")) for r in rounds]
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _prove(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Members of the first round with their proofs; ``tops`` has each tree's proof and other columns to hand down."""
    handed = [c for c in tops.columns if c not in ("tree", "proof")]
    proven = None
    for blocks in reversed(rounds):
        above = blocks.where(F.col("size") <= BLOCK).join(tops, "tree")
        if proven is not None:
            upper = proven.select("tree", F.col("at").alias("block"), "proof", *handed)
            above = above.unionByName(blocks.where(F.col("size") > BLOCK).join(upper, ["tree", "block"]))
        names = [f.name for f in blocks.schema["members"].dataType.elementType.fields]
        member = lambda m, i: F.struct(
            *[m[n].alias(n) for n in names], F.concat(_siblings(F.col("levels"), i), F.col("proof")).alias("proof")
        )
        proven = above.select("tree", *handed, F.inline(F.transform("members", member)))
    return proven


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Digests and proof of every row: doc_id, source, leaf, subroot, root, proof, and the columns to ``keep``.

    ``proof`` lists, from the leaf up, the digests left and right of the node in its run;
    ``fold(leaf, proof)`` gives the root for an unchanged row. Leaves ascend by doc_id within
    their source, a null id first; rows that repeat an id are ordered by their digests. The
    null source forms a tree of its own, the first one. An empty table has no rows and no
    root. Columns other than ``fields`` aren't covered.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        F.col("doc_id").alias("doc_id"),
        leaf_digest(*fields).alias("digest"),
        F.struct(F.lit(None).cast("string").alias("_none"), *keep).alias("kept"),
    )
    sources = _grow(_numbered(leaves, ["doc_id", "digest"]))
    subroots = _tops(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    whole = _grow(_numbered(subroots, ["source"]))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(whole).select("tree", F.col("digest").alias("root"), nothing.alias("proof"))
    tops = _prove(whole, root).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    source = F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("source")
    columns = ["doc_id", source, F.col("digest").alias("leaf"), "subroot", "root", "proof"]
    return _prove(sources, tops).select(*columns, *[F.col("kept")[c].alias(c) for c in keep])
