"""Licence notices are found wherever they stand, and judged by exact containment."""

from __future__ import annotations

import os
import random
import re
import sys
import textwrap

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, prose, table

from gridwx.llm.licenses import NOTICES, full_texts, scan_licenses


def shingle_list(text):
    w = re.findall("[a-z0-9]+", (text or "").lower())
    return [tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] if w else []


def test_scan_equals_brute_force(spark):
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    for _ in range(120):
        rows = prose(rng, rng.randrange(1, 300)).split()
        for _ in range(rng.randrange(3)):
            notice = rng.choice(NOTICES)[1].upper().split()
            if rng.random() < 0.3:
                notice[rng.randrange(len(notice))] = "other"
            rows += notice + prose(rng, rng.randrange(1, 90)).split()
        texts.append(" ".join(rows))
    found = {r.doc_id: {x["name"] for x in r.licenses} for r in scan_licenses(table(spark, list(enumerate(texts)))).collect()}
    sets = [(name, set(shingle_list(notice))) for name, notice in NOTICES + full_texts()]
    for i, text in enumerate(texts):
        own = set(shingle_list(text)) if text and text.isascii() else set()
        near = [(name, x) for name, x in sets if len(own & x) >= 0.8 * len(x)]
        # two notices far apart may add up to a third one, which is in neither place
        rows = shingle_list(text) if own else []
        share = lambda x: max(len(x.intersection(rows[k : k + len(x)])) for k in range(len(rows))) / len(x)
        here = [(name, share(x), x) for name, x in near if share(x) >= 0.8]
        want = {name for name, part, x in here if not any(n != name and other > part and own & x <= y for n, other, y in here)}
        assert found[i] == want, text


def test_empty_and_clashing(spark):
    assert scan_licenses(table(spark, [])).count() == 0
    rows = spark.createDataFrame([(1, "Released under the MIT License.", 3)], "doc_id long, text string, licenses int")
    assert scan_licenses(rows).first().licenses[0]["name"] == "MIT"


def test_source_headers_and_full_texts(spark):
    notices = [(name, notice) for name, notice in NOTICES if len(notice) > 100]
    wrapped = ["\n".join(f"{mark} {line}" for line in textwrap.wrap(notice, 60)) for mark in ("#", " *", "//") for _, notice in notices]
    texts = wrapped + [f"{text}\n" for _, text in full_texts()]
    names = [name for name, _ in notices] * 3 + [name for name, _ in full_texts()]
    found = {r.doc_id: {x["name"] for x in r.licenses} for r in scan_licenses(table(spark, list(enumerate(texts)))).collect()}
    assert [(i, name) for i, name in enumerate(names) if name not in found[i]] == []
    assert all(found[i] == {names[i]} for i in range(len(wrapped)))
