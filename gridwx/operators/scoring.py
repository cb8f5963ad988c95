"""Peak-risk scoring of joined area-days against each area's own percentile thresholds.

Thresholds cover every joined day of an area (later days included), so new
days can rescore old ones. Each flag is 1 when the day's metric reaches its
threshold (``>=``), else 0, also when either side is NULL. The score is a
weighted sum of the flags plus one interaction bonus, and the level is a band
of the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.functions.stats import nearest_rank
from gridwx.sources.tables import overwrite_partitions

# (threshold column, daily metric, percentile level)
THRESHOLD_RULES = (
    ("p95_carga_media_mwmed", "carga_media_mwmed", "0.95"),
    ("p95_carga_maxima_mwmed", "carga_maxima_mwmed", "0.95"),
    ("p90_amplitude_carga_mwmed", "amplitude_carga_mwmed", "0.90"),
    ("p90_temperatura_media_c", "temperatura_media_c", "0.90"),
    ("p90_temperatura_max_c", "temperatura_max_observada_c", "0.90"),
)

# (flag column, daily metric, threshold column, points); the points total 90,
# and the bonus below adds the last 10.
FLAG_RULES = (
    ("flag_carga_media_alta", "carga_media_mwmed", "p95_carga_media_mwmed", 25),
    ("flag_pico_carga_alto", "carga_maxima_mwmed", "p95_carga_maxima_mwmed", 20),
    ("flag_amplitude_alta", "amplitude_carga_mwmed", "p90_amplitude_carga_mwmed", 10),
    ("flag_temperatura_media_alta", "temperatura_media_c", "p90_temperatura_media_c", 20),
    ("flag_temperatura_maxima_alta", "temperatura_max_observada_c", "p90_temperatura_max_c", 15),
)
# Points added when every listed flag is 1: peak load together with peak temperature.
BONUS_RULES = ((("flag_pico_carga_alto", "flag_temperatura_maxima_alta"), 10),)

# Risk levels in business order, and the lowest score of each band above the first.
LEVELS = ("BAIXO", "MEDIO", "ALTO")
BANDS = ((70, "ALTO"), (40, "MEDIO"))
DEFAULT_LEVEL = "BAIXO"

APPROX_ACCURACY = 10_000

#: Values that a stored quantile sketch keeps before it starts to thin them out.
SKETCH_SIZE = 65_535


def _metric_rows(daily: DataFrame) -> DataFrame:
    """(area_carga, metric, level, value) for every non-NULL metric value of every day."""
    stacked = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), F.lit(level).alias("level"), F.col(src).alias("value"))
            for name, src, level in THRESHOLD_RULES
        ]
    )
    return daily.select("area_carga", F.inline(stacked)).where(F.col("value").isNotNull())


def _one_row_per_area(daily: DataFrame, picked: DataFrame) -> DataFrame:
    areas = daily.select("area_carga").distinct()
    wide = picked.groupBy("area_carga").agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name, _, _ in THRESHOLD_RULES]
    )
    return areas.join(wide, "area_carga", "left").select(*schemas.names(schemas.THRESHOLDS))


def store_threshold_sketches(daily: DataFrame, location: str) -> None:
    """Store quantile sketches of every metric per area and month, in place of those of the same months.

    A month's sketches are all that later thresholds need of its days.
    """
    metrics = dict.fromkeys(source for _, source, _ in THRESHOLD_RULES)
    sketches = daily.groupBy("area_carga", "ano", "mes").agg(*[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in metrics])
    overwrite_partitions(sketches, location, schemas.GOLD_PARTITIONS)


def stored_thresholds(spark: SparkSession, location: str) -> DataFrame:
    """Thresholds per area from the stored sketches of all its months, without reading any day again.

    They are exact for up to ``SKETCH_SIZE`` days, and within a ten-thousandth of the rank beyond.
    """
    months = spark.read.parquet(location)
    merged = {m: F.kll_merge_agg_double(m) for m in dict.fromkeys(source for _, source, _ in THRESHOLD_RULES)}
    at = lambda m, level: F.when(F.kll_sketch_get_n_double(merged[m]) > 0, F.kll_sketch_get_quantile_double(merged[m], F.lit(float(level))))
    return months.groupBy("area_carga").agg(*[at(source, level).alias(name) for name, source, level in THRESHOLD_RULES])


def exact_thresholds(daily: DataFrame) -> DataFrame:
    """Nearest-rank thresholds per area: the k-th smallest value with k = ceil(p * n).

    The five metrics are stacked into one long table, ranked in one window per
    (area, metric), and the k-th row of each is kept. The input has one row per
    area and day, so a window partition holds one area's days for one metric.
    """
    rows = _metric_rows(daily)
    part = Window.partitionBy("area_carga", "metric")
    ranked = rows.withColumn("_rank", F.row_number().over(part.orderBy("value"))).withColumn(
        "_n", F.count(F.lit(1)).over(part)
    )
    picked = ranked.where(F.col("_rank") == nearest_rank(F.col("level"), F.col("_n")))
    return _one_row_per_area(daily, picked.select("area_carga", "metric", "value"))


def approx_thresholds(daily: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate percentile thresholds per area (a mergeable sketch, partial on the executors).

    The result is always one of the area's values, within 1/accuracy of the
    requested rank.
    """
    agg = daily.groupBy("area_carga").agg(
        *[
            F.percentile_approx(F.col(src), float(level), accuracy).alias(name)
            for name, src, level in THRESHOLD_RULES
        ]
    )
    return agg.select(*schemas.names(schemas.THRESHOLDS))


def attach_thresholds(daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each day with its area's thresholds.

    The threshold table has one row per area; adaptive execution measures it at
    run time and broadcasts it (or keeps a sort-merge join if it is large).
    """
    return daily.join(thresholds, "area_carga", "inner")


def flags(df: DataFrame) -> DataFrame:
    for flag, metric, threshold, _ in FLAG_RULES:
        df = df.withColumn(flag, F.when(F.col(metric) >= F.col(threshold), 1).otherwise(0).cast("int"))
    return df


def score_expr() -> Column:
    total = None
    for flag, _, _, points in FLAG_RULES:
        term = F.col(flag) * F.lit(points)
        total = term if total is None else total + term
    for required, points in BONUS_RULES:
        cond = None
        for f in required:
            c = F.col(f) == 1
            cond = c if cond is None else cond & c
        total = total + F.when(cond, F.lit(points)).otherwise(F.lit(0))
    return total.cast("int")


def level_expr(score: Column) -> Column:
    expr = None
    for low, label in BANDS:
        expr = F.when(score >= low, F.lit(label)) if expr is None else expr.when(score >= low, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_LEVEL))


def level_order(level: Column) -> Column:
    """1 for BAIXO, 2 for MEDIO, 3 for ALTO, NULL for any other label (exact match)."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in LEVELS]), level), F.lit(0)).cast("int")


def score_days(joined_daily: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The scored table from days and a threshold table (one row per area)."""
    return score_frame(attach_thresholds(joined_daily, thresholds))


def with_window_thresholds(daily: DataFrame, mode: str = "exact") -> DataFrame:
    """Adds each area's five thresholds to its days with window functions (no join).

    Exact mode ranks each metric's non-NULL values within the area (NULLs last)
    and takes the value at rank ceil(p * n); approx mode evaluates the quantile
    sketch over the area. All windows share the partitioning by area, so the
    days are shuffled once; a partition holds one area's days.
    """
    area = Window.partitionBy("area_carga")
    out = daily
    for name, src, level in THRESHOLD_RULES:
        if mode == "approx":
            out = out.withColumn(name, F.percentile_approx(F.col(src), float(level), APPROX_ACCURACY).over(area))
            continue
        rank = F.row_number().over(area.orderBy(F.col(src).asc_nulls_last()))
        out = out.withColumn("_rank_" + name, rank)
    if mode == "approx":
        return out
    for name, src, level in THRESHOLD_RULES:
        k = nearest_rank(level, F.count(F.col(src)).over(area))
        out = out.withColumn(name, F.max(F.when(F.col("_rank_" + name) == k, F.col(src))).over(area))
    return out.drop(*["_rank_" + name for name, _, _ in THRESHOLD_RULES])


def score_frame(with_thresholds: DataFrame) -> DataFrame:
    scored = flags(with_thresholds)
    scored = scored.withColumn("risk_score", score_expr())
    scored = scored.withColumn("nivel_risco", level_expr(F.col("risk_score")))
    return scored.select(*schemas.names(schemas.CRITICAL_DAYS))


def critical_days(joined_daily: DataFrame, mode: str = "exact") -> DataFrame:
    """Score every joined area-day; ``mode`` is 'exact' (nearest rank) or 'approx'."""
    if mode not in ("exact", "approx"):
        raise ValueError(f"unknown threshold mode {mode!r}")
    return score_frame(with_window_thresholds(joined_daily, mode))
