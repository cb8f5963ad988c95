"""The manifest equals a tree that plain Python builds, and finds every change."""

from __future__ import annotations

import hashlib
import os
import random
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, table

from gridwx.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def tree(nodes):
    """The top of a tree, and each node's siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 3 :][:3]
            siblings[i] += run[: place % 3] + run[place % 3 + 1 :]
            at[i] = place // 3
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r[3], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    built = {}
    for s in sources:
        ordered = sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        built[s] = ordered, *tree([leaf(r) for r in ordered])
    root, above = tree([built[s][1] for s in sources])
    return sorted(
        (str(r[0]), leaf(r), built[s][1], root, sha("".join(own + up)))
        for s, up in zip(sources, above)
        for r, own in zip(built[s][0], built[s][2])
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4, "": 2, "é": 1, "z": 243}, {"big": 800, "B": 244, "c": 9, "d": 1}])
def test_manifest_equals_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = []
    for source, n in sizes.items():
        rows += [(rng.randrange(10**6), rng.choice(ODD_TEXTS), rng.choice(["en", None]), source, rng.choice([None, 5])) for _ in range(n)]
    if len(sizes) > 1:
        rows += [(None, "x", None, "a", 1), (7, "same", None, "a", 1), (7, "same", None, "a", 1), (7, "other", None, "a", 1)]
    rng.shuffle(rows)
    built = manifest.build_manifest(table(spark, rows).withColumn("root", F.lit("clash")).repartition(5))
    built = built.select("*", manifest.proof_digest(F.col("proof")).alias("siblings"), manifest.fold(F.col("leaf"), F.col("proof")).alias("again"))
    found = built.collect()
    assert all(r["again"] == r["root"] for r in found)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == expected(rows)


def test_changes_are_found(spark):
    docs = table(spark, [(i, f"text\n{i}", "en", f"s{i % 4}", 6) for i in range(60)])
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    now = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", changed)
    rows = manifest.build_manifest(docs.withColumn("now", now), keep=("now",))
    checked = rows.select("doc_id", (manifest.fold(F.col("now"), F.col("proof")) == F.col("root")).alias("same")).collect()
    assert {r["doc_id"] for r in checked if not r["same"]} == set(range(0, 60, 3)) and len(checked) == 60


def test_empty_table(spark):
    assert manifest.build_manifest(table(spark, [])).count() == 0
