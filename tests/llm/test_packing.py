"""Packing keeps every token once, fills the windows and survives odd rows."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, plain_ids, prose, table

from gridwx.llm.packing import SumOfSquaresPacker, pack_documents


def brute_level(levels, capacity, size):
    """The placement rule by trying every level."""
    def squares(h):
        after = levels.copy()
        if h:
            after[h] -= 1
        if h + size < capacity:
            after[h + size] += 1
        return int((after[:capacity] ** 2).sum())

    options = [h for h in range(capacity - size + 1) if h == 0 or levels[h]]
    least = min(map(squares, options))
    return max(h for h in options if squares(h) == least)


def test_best_level_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        packer = SumOfSquaresPacker(16)
        packer.levels[1:16] = rng.integers(0, 3, 15)
        size = int(rng.integers(1, 16))
        assert packer.best_level(size) == brute_level(packer.levels, 16, size)


@pytest.mark.parametrize("max_open", [3, 4096])
def test_packer_round_trip(max_open):
    rng = np.random.default_rng(2)
    docs = {i: rng.integers(0, 9, rng.integers(1, 50)) for i in range(400)}
    packer = SumOfSquaresPacker(16, max_open)
    windows = [w for i, ids in docs.items() for w in packer.add(i, ids)] + list(packer.finish())
    sizes = [sum(len(p[2]) for p in w) for w in windows]
    assert max(sizes) == 16 and sum(s < 16 for s in sizes) <= 1
    for i, ids in docs.items():
        pieces = sorted((p[1], p[2].tolist()) for w in windows for p in w if p[0] == i)
        assert [x for _, p in pieces for x in p] == ids.tolist()


def test_pack_documents(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(1, 3000)) for _ in range(40)]
    docs = table(spark, [(i, t) for i, t in enumerate(texts)])
    rows = pack_documents(docs, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts):
        want = plain_ids(t) + [1]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == want
        assert {r.doc_tokens for r in pieces} == {len(want)}
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 256


def test_empty_and_odd_tables(spark):
    assert pack_documents(table(spark, [])).count() == 0
    odd = spark.createDataFrame([(None, "a b", 1, "x"), (5, None, 2, "y"), (5, None, 2, "y")], "doc_id long, text string, start int, ids string")
    rows = pack_documents(odd).collect()
    assert sorted((r.doc_id is None, r.length) for r in rows) == [(False, 1), (False, 1), (True, 3)]
