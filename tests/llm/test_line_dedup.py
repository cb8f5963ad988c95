"""Removal of repeated passages against a plain re-statement of the rule."""

from __future__ import annotations

import os
import random
import re
import sys

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, prose, table

from gridwx.llm.line_dedup import remove_repeated_lines


def cut_up(text):
    """What comes before the first word, and the lines with the white space after them."""
    found = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
    starts = [
        m.start()
        for k, m in enumerate(found)
        if k == 0 or found[k - 1][0][-1] in ".!?" or "\n" in text[found[k - 1].end() : m.start()]
    ]
    ends = starts[1:] + [len(text)]
    return text[: starts[0]] if starts else text, [text[a:b] for a, b in zip(starts, ends)]


def brute_force(docs, min_words):
    seen, out = set(), {}
    for i, text in sorted(docs):
        head, rows = cut_up(text or "")
        covered = set()
        for k in range(max(1, len(rows) - 2)):
            window = tuple(" ".join(rows[k : k + 3]).lower().split())
            if len(window) >= min_words:
                if window in seen:
                    covered |= {k, k + 1, k + 2}
                seen.add(window)
        left = [r for k, r in enumerate(rows) if k not in covered]
        out[i] = text if not covered & set(range(len(rows))) else head + "".join(left) if left else ""
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(5)
    sentence = lambda: prose(rng, rng.randrange(3, 9)) + rng.choice([".", "!", "\n", ".\n", ". "])
    passages = [[sentence() for _ in range(rng.randrange(2, 7))] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        rows = [sentence() for _ in range(rng.randrange(0, 9))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(rows) + 1)
            rows[at:at] = rng.choice(passages)
        texts.append(rng.choice(["", " "]) + " ".join(rows))
    texts += texts[-5:]
    docs = list(enumerate(texts))
    rows = remove_repeated_lines(table(spark, docs), min_words=8).collect()
    assert {r.doc_id: r.text for r in rows} == brute_force(docs, 8)
    assert any(r.n_removed for r in rows) and len(rows) == len(docs)


def test_empty_repeated_and_clashing(spark):
    assert remove_repeated_lines(table(spark, [])).count() == 0
    text = "a b c d e f g h. i j k l m n o. p q r s t u v."  # made-up letters
    rows = spark.createDataFrame([(None, text, 1), (2, text, 1), (3, text.upper(), 7), (4, None, 7)], "doc_id long, text string, n_lines int")
    found = {(r.doc_id, r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(rows).collect()}
    assert found == {(None, text, 3, 0), (2, text, 3, 0), (3, "", 3, 3), (4, None, 0, 0)}


def test_long_passages_with_any_lines(spark):
    rng = random.Random(9)
    passage = [f"w{rng.randrange(10**9)}" for _ in range(120)]  # made-up words
    around = lambda: " ".join(f"v{rng.randrange(10**9)}" for _ in range(40))
    layouts = [" ".join(passage), "\n".join(passage), "\n".join(" ".join(passage[i : i + 4]) for i in range(0, 120, 4)), " ".join(passage[30:81])]
    docs = [(i, f"{around()} {body} {around()}") for i, body in enumerate(layouts)]
    left = {r.doc_id: r.text for r in remove_repeated_lines(table(spark, docs)).collect()}
    assert left[0] == docs[0][1]
    for i, text in docs[1:]:
        kept = [k for k, w in enumerate(passage) if w in left[i].split()]
        own = range(30, 81) if i == 3 else range(120)
        assert len(kept) <= 50 and all(k < own[0] + 25 or k > own[-1] - 25 for k in kept)
        assert left[i].split()[:40] == text.split()[:40] and left[i].split()[-40:] == text.split()[-40:]


def test_a_filter_on_the_new_text_does_not_cut_twice(spark):
    text = "a b c d e f g h. i j k l m n o. p q r s t u v."  # made-up letters
    left = remove_repeated_lines(table(spark, [(1, text), (2, text), (3, None)])).where("n_removed = 0 or text != ''")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, text), (3, None)]
