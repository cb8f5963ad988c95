"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import os
import random
import re
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, prose, table

from gridwx.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for i, text in docs:
        w, hit, which = split(text), set(), set()
        for item, other in items:
            b = split(other)
            n = min(13, len(b))
            for s in range(len(b) - n + 1 if b else 0):
                for p in range(len(w) - n + 1):
                    if w[p : p + n] == b[s : s + n]:
                        hit |= set(range(p, p + n))
                        which.add(str(item))
        out[i] = len(w), len(hit), sorted(which), bool(hit) and 20 * len(hit) >= len(w)
    return out


@pytest.mark.parametrize("block", [25, 1_000_000])
def test_passages_equal_brute_force(spark, block):
    rng = random.Random(4)
    items = [prose(rng, n, 40) for n in (1, 2, 4, 5, 12, 13, 14, 30, 60)] + [None, "", "?!", prose(rng, 20), "Ünï-cödé, 2nd"]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        rows = prose(rng, rng.randrange(1, 200), 40).split()
        other = (rng.choice(items) or "").upper().split()
        a = rng.randrange(len(other) + 1)
        at = rng.randrange(len(rows) + 1)
        rows[at:at] = other[a : a + rng.randrange(5, 40)]
        texts.append(", ".join(rows))
    texts.append("ünï cödé 2ND")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(3, items[3])], "item_id long, text string")
    docs = list(enumerate(texts))
    rows = find_benchmark_passages(table(spark, docs), benchmark, block).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == brute_force(docs, list(enumerate(items)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b", 5), (None, None, 6)], "doc_id long, text string, hits int")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in find_benchmark_passages(docs, none).collect()] == [(2, 0, False), (0, 0, False)]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
