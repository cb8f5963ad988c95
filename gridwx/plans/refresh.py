"""Incremental maintenance of stored tables: rescoring areas that receive new days, and
upserting a later batch of load landings into the Silver load table.

Both read the affected part of the stored table, combine it with the new rows,
cut the lineage with a checkpoint in the shared checkpoint folder (the table is
then overwritten while nothing reads it), and overwrite only the partitions
that change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.operators import quality, scoring
from gridwx.operators.dedup import keep_winner, load_winner_order
from gridwx.operators.joins import in_partitions
from gridwx.plans.silver_load import CRITICAL_COLUMNS, typed_records
from gridwx.session import require_utc
from gridwx.sources.load_landings import flat_records, non_array_files
from gridwx.sources.tables import checkpointed, overwrite_partitions, read_existing, read_typed, write_partitioned

# Daily columns that scoring needs, all carried by the scored table itself.
SCORING_INPUT = tuple(
    c for c in schemas.names(schemas.LOAD_WEATHER_DAILY) if c != "carga_por_grau_mwmed"
)


def store_scored(scored: DataFrame, path: str) -> None:
    """Write a scored table partitioned by ano, mes, replacing it."""
    write_partitioned(scored, path, schemas.GOLD_PARTITIONS)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.CRITICAL_DAYS)


def refresh_scored_table(spark: SparkSession, path: str, new_days: DataFrame, mode: str = "exact") -> DataFrame:
    """Add newly joined area-days to the scored table at ``path``.

    Every area that receives a day is rescored over all its days, old ones
    included (its thresholds change); other areas keep their rows. Only the
    (ano, mes) partitions holding rescored rows are rewritten. A new day that
    repeats a stored (area, day) replaces it. Returns the refreshed table.
    """
    require_utc(spark)
    stored = read_scored(spark, path)
    new = checkpointed(new_days.select(*SCORING_INPUT))
    areas = new.select("area_carga").distinct()
    old = stored.join(areas, "area_carga", "left_semi").select(*SCORING_INPUT)
    old = old.join(new.select("area_carga", "data_referencia"), ["area_carga", "data_referencia"], "left_anti")
    days = old.unionByName(new)
    rescored = checkpointed(scoring.critical_days(days, mode))
    kept = in_partitions(stored, rescored, schemas.GOLD_PARTITIONS).join(areas, "area_carga", "left_anti")
    result = checkpointed(rescored.unionByName(kept))
    overwrite_partitions(result, path, schemas.GOLD_PARTITIONS)
    return read_scored(spark, path)


def merge_load_batch(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Upsert landed load files ``batch`` into the Silver load table at ``path``.

    The batch is checked first (every content an array, no critical NULL in any
    record, superseded ones included) and nothing is written when it fails. Keys
    are merged under the Silver winner rule across stored and new rows; only the
    (area_carga, ano, mes) partitions that the batch touches are rewritten.
    Merging the same files again changes nothing. Returns the batch's record count.
    """
    require_utc(spark)
    quality.require_none(non_array_files(batch), "content is not a JSON array", "file_path")
    records = typed_records(flat_records(batch))
    counts = records.agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in CRITICAL_COLUMNS]
    ).collect()[0]
    bad = {c: counts[c] for c in CRITICAL_COLUMNS if counts[c]}
    if bad:
        raise quality.DataQualityError(
            "NULL values in critical columns: " + ", ".join(f"{c}={n}" for c, n in bad.items())
        )
    if not counts["n"]:
        return 0
    parts = list(schemas.SILVER_LOAD_PARTITIONS)
    existing = read_existing(spark, path, schemas.SILVER_LOAD)
    if existing is None:
        winners = keep_winner(records, schemas.SILVER_LOAD_KEY, load_winner_order())
        write_partitioned(
            winners.select(*schemas.names(schemas.SILVER_LOAD)),
            path,
            schemas.SILVER_LOAD_PARTITIONS,
        )
        return int(counts["n"])
    old = in_partitions(existing, records, parts).withColumn("position", F.lit(None).cast("int"))
    both = old.unionByName(records.select(*schemas.names(schemas.SILVER_LOAD), "position"))
    winners = keep_winner(both, schemas.SILVER_LOAD_KEY, load_winner_order())
    result = checkpointed(winners.select(*schemas.names(schemas.SILVER_LOAD)))
    overwrite_partitions(result, path, schemas.SILVER_LOAD_PARTITIONS)
    return int(counts["n"])
