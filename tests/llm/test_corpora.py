"""Token files, fingerprints, languages and the whole pipeline on small and odd tables."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS, plain_ids, prose, table

import corpus_pipeline
from gridwx.llm import fingerprints, languages, token_files
from gridwx.session import fresh_dir


def test_token_files_round_trip(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, rng.randrange(500)) for _ in range(50)]
    path = fresh_dir(spark, "token-test")
    token_files.write_token_files(table(spark, rng.sample(list(enumerate(texts)), len(texts))), path)
    rows = sorted(token_files.with_checksums(token_files.read_token_files(spark, path)).collect())
    start = 0
    for i, (text, row) in enumerate(zip(texts, rows, strict=True)):
        ids = np.array(plain_ids(text) + [2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_fingerprints_and_near_duplicates(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [prose(rng, 200) for _ in range(20)]
    texts += [texts[-1] + " more", texts[-2]]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(table(spark, list(enumerate(texts))), 4).collect()}
    import hashlib

    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint != "" and rows[4].near_next == 1.0
    n = len(texts)
    links = {(r.doc_id, r.similar_to) for r in fingerprints.similar_documents(table(spark, list(enumerate(texts)))).collect()}
    assert {(5, 4), (n - 2, n - 3), (n - 1, n - 4)} <= links and all(b < a for a, b in links)
    assert fingerprints.fingerprint_edits(table(spark, []), 4).count() == 0


def test_links_in_a_crowd_below_the_threshold(spark):
    rng = random.Random(6)
    common, texts = prose(rng, 300, 10**9), []
    for _ in range(30):
        pair = prose(rng, 18, 10**9)
        texts += [f"{common} {pair} {prose(rng, 32, 10**9)}" for _ in range(2)]
    rng.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    want = {(i, k) for i in range(60) for k in range(i) if len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])}
    found = fingerprints.similar_documents(table(spark, list(enumerate(texts)))).collect()
    assert len(want) == 30 and sorted((r.doc_id, r.similar_to) for r in found) == sorted(want)


def test_languages_held_out(spark):
    rng = random.Random(3)
    parts = {"aa": ["ba", "ko", "ti", "mu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["é", "ou", "tre", "ba"]}
    word = lambda k: "".join(rng.choice(parts[k]) for _ in range(3))
    rows = [(i, " ".join(word(k) for _ in range(40)), k) for i, k in enumerate(rng.choice(sorted(parts)) for _ in range(200))]
    model = languages.train(table(spark, rows[:100] + [(None, None, "aa"), (0, "x", None)]))
    found = languages.identify(table(spark, rows[100:]), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98 and all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in languages.identify(table(spark, list(enumerate(ODD_TEXTS))), model).collect()}
    assert {i for i, k in odd.items() if k == "und"} == {i for i, t in enumerate(ODD_TEXTS) if not any(map(str.isalpha, t or ""))}


def test_pipeline(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    docs = {r.doc_id for r in spark.read.parquet(sf0001 + "/documents.parquet").select("doc_id").collect()}
    assert pieces and {r.doc_id for r in pieces} < docs


def test_texts_stay_without_known_languages(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, "\u4f60\u597d", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {1, 3}
    labelled = docs.withColumn("lang", F.lit("und"))
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, labelled, "").collect()} == {1, 3}
