"""Content-addressed web archive: each payload is stored once, each record's header as it is.

An archive is a folder with two tables. ``payloads`` holds every distinct payload under its
SHA-256 digest. ``headers`` holds the exact WARC and HTTP header of every record and the
digest of its payload. Original records come back by joining the two, and each payload is
checked against its digest on the way.

Pages without content, error pages and the like may share one payload by the million. Records
are therefore dealt over slots, and a payload meets its records slot by slot.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.llm.similarity import stored

SLOTS = 256
_NEWLINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest, as WARC headers write it."""
    digest = F.sha1(payload)
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]  # from hex digit, hex digits, base32 digits
    digits = [F.lpad(F.conv(F.substring(digest, a, n), 16, 32), width, "0") for a, n, width in parts]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(date: str) -> Column:
    """The header text of a record, up to where its payload starts."""
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(key + ": "), value, F.lit(_NEWLINE))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"\s", "%20")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_NEWLINE}Content-Type: text/html; charset=utf-8{_NEWLINE}"),
        line("Content-Length", F.col("n_bytes").cast("string")),
        F.lit(_NEWLINE),
    )
    revisit = ~F.col("is_response")
    stored_bytes = F.when(revisit, 0).otherwise(F.col("n_bytes"))
    return F.concat(
        F.lit("WARC/1.1" + _NEWLINE),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, line("WARC-Refers-To", name(F.col("first_id")))).otherwise(""),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_NEWLINE}"),
        line("Content-Length", (F.octet_length(http) + stored_bytes).cast("string")),
        F.lit(_NEWLINE),
        http,
    )


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a WARC record per page (page_id, url, html) to a new archive folder.

    The payload is the page's html in UTF-8, empty for null. Of the records that share a
    payload of at least ``min_bytes`` bytes, the one with the largest page_id is a response
    and the others revisit it; smaller ones are all responses. Rows that repeat that id are
    all responses. A null id counts as the smallest. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    address = F.sha2(payload, 256).alias("address")
    pages.select(address, payload.alias("payload")).dropDuplicates(["address"]).write.parquet(path + "/payloads")

    slot = F.pmod(F.xxhash64("page_id", "url"), F.lit(SLOTS)).cast("int")
    facts = pages.select("page_id", "url", address, slot.alias("slot"), base32_sha1(payload).alias("sha1"), F.octet_length(payload).alias("n_bytes"))
    records = stored(facts, "records")
    # the largest id of a payload comes from the slots' largest, and returns to its records slot by slot
    slots = records.groupBy("address", "slot").agg(F.max("page_id").alias("slot_id"))
    first = slots.groupBy("address").agg(F.max("slot_id").alias("first_id"))
    known = records.join(slots.join(first, "address").drop("slot_id"), ["address", "slot"])
    is_response = (F.col("n_bytes") < min_bytes) | F.col("page_id").eqNullSafe(F.col("first_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    known.withColumn("is_response", is_response).select("address", "slot", _header(date).alias("header")).write.parquet(path + "/headers")


def _checked_payloads(spark: SparkSession, path: str) -> DataFrame:
    """All payloads; reading one that doesn't match its digest fails."""
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary")
    payload = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(wrong)
    return spark.read.parquet(path + "/payloads").select("address", payload.alias("payload"))


def _joined(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Headers with the columns of their payloads; a missing payload leaves nulls."""
    dealt = headers.select("address", "slot").distinct().join(payloads, "address")
    return headers.join(dealt, ["address", "slot"], "left")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """What the records of an archive say: page_id, url, record_type, refers_to, payload_bytes, payload_digest.

    Size and digest are taken from the stored payload, for revisits from the one they refer
    to. A record whose payload is missing or differs from its header fails the query.
    """
    facts = _checked_payloads(spark, path).select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    said = lambda key, pattern="(.*)": F.regexp_extract("header", rf"\r\n{key}: {pattern}\r\n", 1)
    number = lambda key: said(key, "<urn:page:(.*)>").try_cast("long")
    wrong = F.raise_error(F.concat(F.lit("no payload for "), said("WARC-Record-ID"))).cast("string")
    digest = F.when(F.col("payload_digest") == said("WARC-Payload-Digest", "sha1:(.*)"), F.col("payload_digest")).otherwise(wrong)
    return _joined(spark.read.parquet(path + "/headers"), facts).select(
        number("WARC-Record-ID").alias("page_id"),
        said("WARC-Target-URI").alias("url"),
        said("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        "payload_bytes",
        digest.alias("payload_digest"),
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: header, payload, and ``record``, the bytes that a WARC file holds for it."""
    rows = _joined(spark.read.parquet(path + "/headers"), _checked_payloads(spark, path))
    block = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    end = F.lit((_NEWLINE * 2).encode())
    return rows.select("header", "payload", F.concat(F.col("header").cast("binary"), block, end).alias("record"))
