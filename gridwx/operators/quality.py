"""Data-quality checks: required fields, critical NULLs, empty input, NULL-key drops.

Each check is one aggregate pass (partial aggregation on the executors, a single
small row to the driver); failures raise before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Input that the jobs must not publish."""


def missing_fields(records: DataFrame, required: Sequence[str], flag_prefix: str = "has_") -> DataFrame:
    """One row (missing_field) per required field that no record carries as a key."""
    present = records.agg(
        *[F.coalesce(F.max(F.col(flag_prefix + name).cast("int")), F.lit(0)).alias(name) for name in required]
    )
    stacked = present.select(
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("missing_field"), F.col(name).alias("seen")) for name in required])
        )
    )
    return stacked.where(F.col("seen") == 0).select("missing_field")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row (column_name, null_count) per column, zero counts included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in columns]
            )
        )
    )


def require_no_missing_fields(missing: DataFrame) -> None:
    names = [r.missing_field for r in missing.collect()]
    if names:
        raise DataQualityError("required fields absent from every record: " + ", ".join(names))


def require_no_nulls(counts: DataFrame) -> None:
    bad = {r.column_name: r.null_count for r in counts.collect() if r.null_count}
    if bad:
        detail = ", ".join(f"{k}={v}" for k, v in bad.items())
        raise DataQualityError("NULL values in critical columns: " + detail)


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise DataQualityError(f"no {what}")


def require_none(df: DataFrame, what: str, column: str, sample: int = 20) -> None:
    """Fails when ``df`` has rows, naming up to ``sample`` of them."""
    rows = df.select(column).limit(sample).collect()
    if rows:
        raise DataQualityError(f"{what}: " + ", ".join(str(r[0]) for r in rows))


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows with every key column present."""
    cond: Column | None = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedup_audit(before: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows_before, rows_after (distinct keys) and removed, in one row.

    Counted as a two-level aggregate: keys first (partial aggregation), then a
    global sum, so no single task sees all rows.
    """
    per_key = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.agg(F.sum("n").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
    return out.select(
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        F.col("rows_after").cast("long").alias("rows_after"),
        (F.coalesce(F.col("rows_before"), F.lit(0)) - F.col("rows_after")).cast("long").alias("removed"),
    )


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
