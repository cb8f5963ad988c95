"""The similarity join finds exactly the classes of a brute-force comparison."""

from __future__ import annotations

import os
import random
import re
import sys
import tracemalloc

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, prose, table

from gridwx.llm.similarity import components, describe_sets, shingle_ranks, similarity_classes


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force(docs, percent=80):
    sets = {i: shingle_set(t) for i, t in docs}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {(i, len(sets[i]), root(i)) for i in sets}


def edited(rng, text, changes):
    out = text.split(" ")
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = list(ODD_TEXTS)
    common = prose(rng, 30)
    for size in (3, 6, 12, 25, 60, 150, 400, 1300):
        for _ in range(3):
            base = prose(rng, size)
            texts += [base, base.upper()]
            # changes around the threshold, and chains of edits
            texts += [edited(rng, base, rng.randrange(0, max(2, size // 25))) for _ in range(8)]
            texts.append(base + " " + prose(rng, size // 5))
        texts += [common + " " + prose(rng, size) for _ in range(5)]
    # a crowd around the threshold, more than a region has pivots
    crowd = prose(rng, 200)
    texts += [edited(rng, crowd, 4) for _ in range(40)]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    rows = similarity_classes(table(spark, docs)).collect()
    assert {tuple(r) for r in rows} == brute_force(docs) and len(rows) == len(docs)


def test_other_thresholds(spark):
    rng = random.Random(3)
    texts = []
    for size in (8, 40, 200):
        base = prose(rng, size)
        texts += [base] + [edited(rng, base, rng.randrange(1, max(2, size // 8))) for _ in range(12)]
    docs = list(enumerate(texts))
    for percent in (50, 95):
        assert {tuple(r) for r in similarity_classes(table(spark, docs), percent).collect()} == brute_force(docs, percent)


def test_a_common_passage_gathers_no_crowd(spark):
    """Documents that only share half of their text never meet in a region, however many they are."""
    rng = random.Random(4)
    passage = prose(rng, 60)
    docs = table(spark, [(i, prose(rng, 60, 10**6) + " " + passage) for i in range(300)])
    described = describe_sets(docs.select("doc_id", "text"), shingle_ranks(docs))
    assert described.selectExpr("explode(regions) as region").groupBy("region").count().where("count > 1").count() == 0


def test_ranks_take_little_memory_outside_tasks(spark):
    docs = table(spark, [(1, "a b c d e f")]).select("doc_id", "text")
    tracemalloc.start()
    ranks = shingle_ranks(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(ranks)[-3:] == [0, 8, 8] and peak < 4 * ranks.nbytes


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 130)] + [(7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in rows} == {(i, 1) for i in range(2, 41)} | {(x, 100) for x in range(101, 130)}


def test_empty_and_repeated_rows(spark):
    assert similarity_classes(table(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c", 1), (4, "x y", 2), (4, "x y", 2), (3, "x y", 9)], "doc_id long, text string, node int")
    found = sorted(similarity_classes(rows).collect(), key=str)
    assert [tuple(r) for r in found] == [(3, 1, 3), (4, 1, 3), (4, 1, 3), (None, 1, None)]
