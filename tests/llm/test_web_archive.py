"""Records come back from the archive byte by byte, each payload stored once."""

from __future__ import annotations

import base64
import hashlib
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from helpers_llm import ODD_TEXTS

from gridwx.llm import web_archive

# Made-up pages: odd contents, one crowd of copies, a null id, an address with a line break, extra columns.
PAGES = [(i, f"http://a.example/{i}", t, "x") for i, t in enumerate(ODD_TEXTS)]
PAGES += [(100 + i, None, "<p>same</p>", None) for i in range(50)] + [(None, "http://a.example/\r\nX: y", "<p>same</p>", "x")]


def archive(spark, folder, rows=PAGES, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, address string")
    web_archive.archive_pages(pages.repartition(3), folder + "/archive", **options)
    return folder + "/archive"


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_records_equal_plain_python(spark, scratch_dir, min_bytes):
    path = archive(spark, scratch_dir, min_bytes=min_bytes)
    first = {}
    for page_id, _, html, _ in PAGES:
        first[html or ""] = max(first.get(html or "", -1), -1 if page_id is None else page_id)
    expected = set()
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        response = len(data) < min_bytes or page_id == first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.add((page_id, "response" if response else "revisit", None if response else first[html or ""], len(data), digest))
    rows = web_archive.read_archive(spark, path).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows} == expected
    assert len(rows) == len(PAGES)
    assert spark.read.parquet(path + "/payloads").count() == len(first)


def test_restored_records_parse(spark, scratch_dir):
    rows = web_archive.restore_records(spark, archive(spark, scratch_dir)).collect()
    assert len(rows) == len(PAGES)
    payloads = []
    for r in rows:
        head, rest = bytes(r["record"]).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        assert rest[length:] == b"\r\n\r\n"
        body = rest[:length].split(b"\r\n\r\n", 1)[1]
        assert body == (b"" if fields["WARC-Type"] == "revisit" else bytes(r["payload"]))
        payloads.append(bytes(r["payload"]))
    assert sorted(payloads) == sorted((html or "").encode() for _, _, html, _ in PAGES)


def test_damage_is_found(spark, scratch_dir):
    path = archive(spark, scratch_dir, [(1, "u", "good", None)])
    spark.createDataFrame([("0" * 64, bytearray(b"bad"))], "address string, payload binary").write.mode("append").parquet(path + "/payloads")
    headers = spark.read.parquet(path + "/headers").selectExpr(f"'{'0' * 64}' as address", "slot", "header").collect()
    spark.createDataFrame(headers, "address string, slot int, header string").write.mode("append").parquet(path + "/headers")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, path).collect()


def test_empty_and_repeated_rows(spark, scratch_dir):
    assert web_archive.read_archive(spark, archive(spark, scratch_dir + "/a", [])).count() == 0
    rows = web_archive.read_archive(spark, archive(spark, scratch_dir + "/b", [(1, "u", "x", None)] * 2)).collect()
    assert [(r["page_id"], r["record_type"]) for r in rows] == [(1, "response")] * 2
