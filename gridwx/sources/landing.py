"""Landing fetched payloads as files, and expanding yearly archives into members.

Both are executor-side file operations over DataFrames: the payload bytes are
written by the tasks that hold them (no payload passes through the driver),
and archives are opened by the task that reads them. Paths are handled with
``pyarrow.fs``, so the target may be a local folder, HDFS or an object store.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridwx.functions.paths import segment_value
from gridwx.functions.times import format_stamp, parse_stamp
from gridwx.session import bound_payload_batches

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("landed_path", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("dat_inicio", T.StringType()),
        T.StructField("dat_fim", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("n_records", T.LongType()),
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def filesystem(uri: str):
    """The file system that a URI or path names, and the path on it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def write_file(root: str, name: str, data: bytes) -> None:
    """Write one file below ``root``, on the file system that it names, making its folder."""
    fs, base = filesystem(root)
    path = base.rstrip("/") + "/" + name
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)


def read_file(root: str, name: str) -> bytes | None:
    """Content of a file below ``root``, or None without such a file."""
    fs, base = filesystem(root)
    try:
        with fs.open_input_stream(base.rstrip("/") + "/" + name) as file:
            return file.read()
    except FileNotFoundError:
        return None


def landing_plan(payloads: DataFrame) -> DataFrame:
    """Where each payload lands: folder values, relative path, record count.

    The stamp is the path's ingestion stamp when it has the path-safe form, else
    the file's modification time in that form. Empty arrays are not landed; when
    two payloads share a landed path, the greater source path wins.
    """
    path_stamp = segment_value(F.col("file_path"), "ingestion_timestamp")
    stamp = F.when(parse_stamp(path_stamp).isNotNull(), path_stamp).otherwise(format_stamp(F.col("modified_at")))
    n = F.json_array_length("content")
    planned = payloads.select(
        "file_path",
        "content",
        segment_value(F.col("file_path"), "area").alias("area"),
        segment_value(F.col("file_path"), "dat_inicio").alias("dat_inicio"),
        segment_value(F.col("file_path"), "dat_fim").alias("dat_fim"),
        stamp.alias("ingestion_timestamp"),
        n.cast("long").alias("n_records"),
    ).where(F.col("n_records").isNull() | (F.col("n_records") > 0))
    landed = F.concat(
        F.lit("area="), F.col("area"),
        F.lit("/dat_inicio="), F.col("dat_inicio"),
        F.lit("/dat_fim="), F.col("dat_fim"),
        F.lit("/ingestion_timestamp="), F.col("ingestion_timestamp"),
        F.lit("/data.json"),
    )
    planned = planned.withColumn("landed_path", landed)
    w = Window.partitionBy("landed_path").orderBy(F.desc("file_path"))
    return planned.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def land_payloads(payloads: DataFrame, target: str) -> DataFrame:
    """Write each payload unchanged as ``data.json`` under its folders below ``target``.

    Files already under ``target`` stay; a rerun rewrites the same files with the
    same bytes and adds none. Returns one row per landed file, computed as the
    files are written: each evaluation writes again (idempotently), so callers
    that read the result more than once checkpoint it.
    """
    plan = landing_plan(payloads)
    root = target.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        for pdf in batches:
            for rel, content in zip(pdf["landed_path"], pdf["content"]):
                path = base.rstrip("/") + "/" + rel
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
                with fs.open_output_stream(path) as out:
                    out.write(data)
            yield pdf[[f.name for f in LANDED_SCHEMA.fields]]

    return plan.mapInPandas(write, LANDED_SCHEMA)


#: Bytes of unpacked members that a task holds before it hands them on.
MEMBER_BATCH_BYTES = 32 << 20


def archive_rows(archives: DataFrame) -> DataFrame:
    """(ano, ingestion_timestamp, content) per archive from a table of archive files
    named ``.../ano=<year>/ingestion_timestamp=<stamp>/<name>.zip``."""
    return archives.select(
        segment_value(F.col("file_path"), "ano").alias("ano"),
        segment_value(F.col("file_path"), "ingestion_timestamp").alias("ingestion_timestamp"),
        "content",
    )


_MEMBERS = "ano string, ingestion_timestamp string, archive_path string, first int, last int"


def _member_rows(ano: str, stamp: str, file, first: int = 0, last: int | None = None) -> Iterator[pd.DataFrame]:
    """The entries ``first`` to ``last`` of a ZIP file, without directories, in batches of bounded size."""
    with zipfile.ZipFile(file) as zf:
        waiting: list[tuple] = []
        for info in zf.infolist()[first:last]:
            if info.is_dir():
                continue
            data = zf.read(info)
            waiting.append((ano, stamp, info.filename.rsplit("/", 1)[-1], len(data), data))
            if sum(row[3] for row in waiting) >= MEMBER_BATCH_BYTES:
                yield pd.DataFrame(waiting, columns=MEMBER_SCHEMA.names)
                waiting = []
        if waiting:
            yield pd.DataFrame(waiting, columns=MEMBER_SCHEMA.names)


def _open_archive(path: str):
    fs, name = filesystem(path)
    return fs.open_input_file(name)


def _stored_members(archives: DataFrame) -> DataFrame:
    """Members of archives that are files: one task lists an archive, many read runs of its entries."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for ano, stamp, path in zip(pdf["ano"], pdf["ingestion_timestamp"], pdf["archive_path"]):
                with _open_archive(path) as file, zipfile.ZipFile(file) as zf:
                    sizes = [info.file_size for info in zf.infolist()]
                run = pd.Series(sizes, dtype="int64").cumsum() // MEMBER_BATCH_BYTES
                entries = pd.Series(range(len(sizes)), dtype="int64").groupby(run)
                spans = pd.DataFrame({"first": entries.min(), "last": entries.max() + 1})
                spans.insert(0, "archive_path", path)
                spans.insert(0, "ingestion_timestamp", stamp)
                spans.insert(0, "ano", ano)
                yield spans

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                with _open_archive(row.archive_path) as file:
                    yield from _member_rows(row.ano, row.ingestion_timestamp, file, row.first, row.last)

    spans = archives.select("ano", "ingestion_timestamp", "archive_path").mapInPandas(runs, _MEMBERS)
    tasks = 2 * archives.sparkSession.sparkContext.defaultParallelism
    return spans.repartition(tasks, "archive_path", "first").mapInPandas(read, MEMBER_SCHEMA)


def expand_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per member file of every ZIP archive, at any depth; directory entries left out.

    Archives are rows with either their ``content`` or the ``archive_path`` of a file, as
    a whole year can be too large for a row. An archive in a row is opened by one task; the
    members are then repartitioned so that later per-file work spreads over the cluster. The
    members of an archive file are read by many tasks.
    """
    bound_payload_batches(archives.sparkSession)
    if "archive_path" in archives.columns:
        members = _stored_members(archives)
        return members.repartition(partitions, "ano", "ingestion_timestamp", "member_name") if partitions else members

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for ano, stamp, blob in zip(pdf["ano"], pdf["ingestion_timestamp"], pdf["content"]):
                yield from _member_rows(ano, stamp, io.BytesIO(blob))

    members = archives.select("ano", "ingestion_timestamp", "content").mapInPandas(expand, MEMBER_SCHEMA)
    if partitions:
        return members.repartition(partitions, "ano", "ingestion_timestamp", "member_name")
    return members.repartition("ano", "ingestion_timestamp", "member_name")


def members_as_station_files(members: DataFrame, prefix: str = "weather") -> DataFrame:
    """Expanded members in the shape of the station-file table (file_path, modified_at, length, content)."""
    return members.select(
        F.concat_ws(
            "/", F.lit(prefix), F.concat(F.lit("ano="), F.col("ano")),
            F.concat(F.lit("ingestion_timestamp="), F.col("ingestion_timestamp")), F.col("member_name"),
        ).alias("file_path"),
        parse_stamp(F.col("ingestion_timestamp")).alias("modified_at"),
        F.col("n_bytes").alias("length"),
        "content",
    )


KEPT_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("archive_path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)


def land_archives(archives: DataFrame, target: str) -> DataFrame:
    """Keep each fetched archive (ano, ingestion_timestamp, url, content, part) as
    ``ano=<year>/ingestion_timestamp=<stamp>/<name>`` below ``target``; earlier ingestions stay.

    The parts of an archive follow each other in one partition, as they are fetched, and are
    written one by one. Returns a row per archive with the path of its file.
    """
    root = target.rstrip("/")
    bound_payload_batches(archives.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        out, kept = None, []
        for pdf in batches:
            for ano, stamp, url, content, part in zip(*[pdf[c] for c in ("ano", "ingestion_timestamp", "url", "content", "part")]):
                if part == 0:
                    if out:
                        out.close()
                    name = url.rstrip("/").rsplit("/", 1)[-1] or f"{ano}.zip"
                    rel = f"ano={ano}/ingestion_timestamp={stamp}/{name}"
                    path = base.rstrip("/") + "/" + rel
                    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = fs.open_output_stream(path)
                    kept.append([ano, stamp, f"{root}/{rel}", 0])
                out.write(content)
                kept[-1][3] += len(content)
        if out:
            out.close()
        yield pd.DataFrame(kept, columns=KEPT_ARCHIVE_SCHEMA.names)

    return archives.select("ano", "ingestion_timestamp", "url", "content", "part").mapInPandas(write, KEPT_ARCHIVE_SCHEMA)
