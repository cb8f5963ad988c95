"""Ranked search equals scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, prose, table

from gridwx.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, k):
    counts = [(i, term_counts(t)) for i, t in docs if i is not None]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in counts:
            m = 100 - 75 + 75 * sum(own.values()) * n_docs // max(n_terms, 1)
            score = 0
            for t, repeats in term_counts(text).items():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += repeats * w * (10**9 * own[t] // (1000 * own[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("segment_words, block_terms", [(1 << 21, 1 << 20), (300, 40)])
def test_ranking_equals_brute_force(spark, monkeypatch, segment_words, block_terms):
    monkeypatch.setattr(search, "SEGMENT_WORDS", segment_words)
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rng = random.Random(5)
    # a skewed vocabulary gives both short and long lists; copies give equal scores
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}"
    texts = [" ".join(word() for _ in range(rng.choice((3, 20, 60, 200)))) for _ in range(150)]
    texts += texts[:20] + [t.upper() for t in texts[20:30]] + list(ODD_TEXTS)
    docs = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, "w1 w2")]
    items = [(i, " ".join(word() for _ in range(rng.choice((1, 5, 30))))) for i in range(25)]
    items += [(100, None), (101, "..."), (102, "nowhere-to-be-found"), (103, "W1, w1; one 語")]
    # the text column of another type's name and clashing extra columns change nothing
    queries = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, score int")
    rows = search.rank_documents(table(spark, docs).repartition(3), queries, 10).collect()
    assert {tuple(r) for r in rows} == brute_force(docs, items, 10)
    assert len(rows) == len({(r["item_id"], r["rank"]) for r in rows})


def test_repeated_rows_and_empty_tables(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (2, "c")])
    items = spark.createDataFrame([("x", "A"), ("x", "A"), (None, "c")], "item_id string, text string")
    rows = search.rank_documents(docs, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(rows, key=str)] == [("x", 1, 1), ("x", 2, 1), (None, 1, 2)]
    assert search.rank_documents(table(spark, []), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
