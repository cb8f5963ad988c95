"""Token ids of a corpus as ORC files in document order.

ORC stores the integer ids with run-length encoding in stripes that tasks read in
parallel. Row indexes and Bloom filters on doc_id let a lookup of some documents
skip the other stripes and row groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.tokens import encoder, tokenizer_file

FILE_ROWS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending doc_id order.

    The documents are dealt to the files by ranges of doc_id, as text, which is
    smaller than its ids. A null text counts as empty; null ids come first; rows
    with the same id stay apart, ordered by text.
    """
    bound_batches(docs)
    file = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, start = encoder(file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, ends in bpe.encode(batch.column("text")):
                n = len(ends) - 1
                offsets = ends + np.arange(n + 1)
                sizes = np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, n),
                        "part": pa.array(np.full(n, part, np.int32)),
                        "start_in_part": pa.array(start + offsets[:-1]),
                        "n_tokens": pa.array(sizes),
                        "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), np.insert(ids, ends[1:], end_id)),
                    }
                )
                start += int(offsets[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_ROWS).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens and ids."""
    stored = spark.read.schema(FILE_ROWS).orc(path)
    # one row per file part; its running total is the only step over all parts
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    return stored.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(stored: DataFrame) -> DataFrame:
    """Replace the ids by their CRC-32 as little-endian unsigned 32-bit integers."""
    import zlib

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = np.asarray(ids.values).astype("<u4", copy=False), np.asarray(ids.offsets)
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.record_batch([*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
