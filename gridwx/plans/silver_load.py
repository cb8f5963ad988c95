"""Silver load: landed JSON payloads to the typed, deduplicated load table.

Steps, in order: split every payload array into records with file lineage;
check that every content is an array and that some file has records; check that
each required field occurs in some record; type the fields (dates, UTC
instants, numbers from JSON numbers or numeric strings); fail on NULLs in the
four critical columns, counted before deduplication so that even a superseded
bad record stops the job; keep one row per (area_carga, referencia_utc) under
the winner rule; write Parquet partitioned by area_carga, ano, mes.

Winner rule: a record from a file without a readable ingestion stamp wins, then
the latest stamp, then the greater file path, then the later array position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.functions.numbers import coerce_numeric
from gridwx.functions.stats import exact_mean, safe_ratio
from gridwx.functions.times import month_key, parse_iso_date, parse_iso_instant, parse_stamp, year_key
from gridwx.operators import quality
from gridwx.operators.dedup import keep_winner, load_winner_order
from gridwx.session import fresh_dir, require_utc
from gridwx.sources import raw
from gridwx.sources.load_landings import LOAD_FIELDS, REQUIRED_FIELDS, flat_records, non_array_files
from gridwx.sources.tables import read_typed, write_partitioned

# Target column for each optional publisher field, in table order.
OPTIONAL_TARGETS = (
    ("val_cargaglobalsmmg", "carga_global_sem_mmgd_mwmed"),
    ("val_cargammgd", "carga_mmgd_mwmed"),
    ("val_cargaglobalcons", "carga_global_consistida_mwmed"),
    ("val_consistencia", "consistencia_mwmed"),
    ("val_cargasupervisionada", "carga_supervisionada_mwmed"),
    ("val_carganaosupervisionada", "carga_nao_supervisionada_mwmed"),
)
CRITICAL_COLUMNS = ("area_carga", "data_referencia", "referencia_utc", "carga_global_mwmed")


def typed_records(flat: DataFrame) -> DataFrame:
    """Silver columns (plus the array position) for every record, before deduplication."""
    instant = parse_iso_instant(F.col("din_referenciautc"))
    cols = [
        F.col("cod_areacarga").alias("area_carga"),
        parse_iso_date(F.col("dat_referencia")).alias("data_referencia"),
        instant.alias("referencia_utc"),
        year_key(instant).alias("ano"),
        month_key(instant).alias("mes"),
        coerce_numeric(F.col("val_cargaglobal")).alias("carga_global_mwmed"),
    ]
    cols += [coerce_numeric(F.col(src)).alias(dst) for src, dst in OPTIONAL_TARGETS]
    cols += [
        parse_stamp(F.col("ingestion_stamp")).alias("data_ingestao_utc"),
        F.col("file_path").alias("_source_file"),
        F.col("position"),
    ]
    extra = [c for c in flat.columns if c.startswith("has_")]
    return flat.select(*cols, *extra)


def load_records(landings: DataFrame) -> DataFrame:
    """Typed records of every landed file, with key-presence flags for the required fields."""
    return typed_records(flat_records(landings, keep_presence=True))


def deduplicate(records: DataFrame) -> DataFrame:
    """One row per (area_carga, referencia_utc) under the winner rule, in Silver column order."""
    winners = keep_winner(records, schemas.SILVER_LOAD_KEY, load_winner_order())
    return winners.select(*schemas.names(schemas.SILVER_LOAD))


@dataclass
class LoadValidation:
    records: int
    missing_fields: list[str]
    null_counts: dict[str, int]


def validate(landings: DataFrame, records: DataFrame) -> LoadValidation:
    """Run the load checks and raise :class:`DataQualityError` on the first failure.

    One pass over the files (array check) and one aggregate pass over the records
    (record count, key presence, critical NULL counts).
    """
    quality.require_none(non_array_files(landings), "content is not a JSON array", "file_path")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.max(F.col("has_" + f).cast("int")).alias("has_" + f) for f in REQUIRED_FIELDS]
    aggs += [F.count_if(F.col(c).isNull()).alias("null_" + c) for c in CRITICAL_COLUMNS]
    row = records.agg(*aggs).collect()[0]
    if not row["n"]:
        raise quality.DataQualityError("no landed file has records")
    missing = [f for f in REQUIRED_FIELDS if not row["has_" + f]]
    if missing:
        raise quality.DataQualityError("required fields absent from every record: " + ", ".join(missing))
    nulls = {c: int(row["null_" + c]) for c in CRITICAL_COLUMNS}
    bad = {c: n for c, n in nulls.items() if n}
    if bad:
        raise quality.DataQualityError(
            "NULL values in critical columns: " + ", ".join(f"{c}={n}" for c, n in bad.items())
        )
    return LoadValidation(int(row["n"]), missing, nulls)


def guard_records(records: DataFrame) -> DataFrame:
    """Fail the running query at the first record with a NULL critical column.

    An in-plan assertion (no extra pass over the data) for lazily composed
    downstream queries; the Silver write job runs :func:`validate` instead,
    which reports the counts before anything is written. The assertion sits in
    the projection of a key column, which every consumer reads (deduplication
    partitions by it), rather than in a filter that the planner would evaluate
    apart from the projection. The key chosen is the instant, on which no
    filter is ever inferred.
    """
    bad = None
    for c in CRITICAL_COLUMNS:
        cond = F.col(c).isNull()
        bad = cond if bad is None else bad | cond
    message = F.concat(F.lit("NULL critical load column in a record of "), F.col("_source_file"))
    guarded = F.when(bad, F.raise_error(message).cast("timestamp")).otherwise(F.col("referencia_utc"))
    return records.withColumn("referencia_utc", guarded)


def silver_load_frame(landings: DataFrame, check: str = "guard") -> DataFrame:
    """The Silver load rows as a lazy DataFrame.

    ``check``: 'full' runs :func:`validate` first (extra passes, precise errors);
    'guard' fails the query itself on a non-array content or a critical NULL;
    'none' trusts the input.
    """
    require_utc(landings.sparkSession)
    if check == "full":
        records = load_records(landings)
        validate(landings, records)
        records = records.drop(*[c for c in records.columns if c.startswith("has_")])
    else:
        records = typed_records(flat_records(landings, fail_on_non_array=(check == "guard")))
        if check == "guard":
            records = guard_records(records)
    return deduplicate(records)


@dataclass
class SilverLoadResult:
    path: str
    rows_before: int
    rows_after: int

    @property
    def removed(self) -> int:
        return self.rows_before - self.rows_after


def build_silver_load(landings: DataFrame, target: str) -> SilverLoadResult:
    """Check, deduplicate and write the Silver load table at ``target``, replacing it.

    The typed records are persisted on disk for the run (checks, audit and write read
    them), as scans of payloads need the memory; a failed check writes nothing. Rerunning on the same input gives the
    same table.
    """
    require_utc(landings.sparkSession)
    records = load_records(landings).persist(StorageLevel.DISK_ONLY)
    try:
        checked = validate(landings, records)
        clean = records.drop(*[c for c in records.columns if c.startswith("has_")])
        silver = deduplicate(clean)
        write_partitioned(silver, target, schemas.SILVER_LOAD_PARTITIONS)
        rows_after = landings.sparkSession.read.parquet(target).count()
    finally:
        records.unpersist()
    return SilverLoadResult(target, checked.records, rows_after)


def read_silver_load(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, schemas.SILVER_LOAD)


# ---------------------------------------------------------------- entry points


def silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the Silver load table from ``load_landings`` into the shared folder and read it back."""
    target = fresh_dir(spark, "silver", "ons_carga_verificada")
    build_silver_load(raw.load_landings(spark, tables_dir), target)
    return read_silver_load(spark, target)


def load_records_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed record with lineage and raw field texts; fails on a non-array content."""
    landings = raw.load_landings(spark, tables_dir)
    quality.require_none(non_array_files(landings), "content is not a JSON array", "file_path")
    return flat_records(landings).select(
        "file_path", "position", "ingestion_stamp", *LOAD_FIELDS
    )


def load_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required record fields that no landed record carries (no rows when all occur)."""
    flat = flat_records(raw.load_landings(spark, tables_dir), keep_presence=True)
    return quality.missing_fields(flat, REQUIRED_FIELDS)


def load_critical_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the four critical columns over all records, superseded ones included."""
    require_utc(spark)
    records = typed_records(flat_records(raw.load_landings(spark, tables_dir)))
    return quality.null_counts(records, CRITICAL_COLUMNS)


def load_dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after deduplication of the typed load records, and the difference."""
    require_utc(spark)
    records = typed_records(flat_records(raw.load_landings(spark, tables_dir)))
    return quality.dedup_audit(records, schemas.SILVER_LOAD_KEY)


def load_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load keys landed more than once: versions, files, winning file and whether the load changed.

    One aggregate per key carries the winner as the maximum of a struct ordered
    like the winner rule, so the winner comes out of the same shuffle.
    """
    require_utc(spark)
    records = typed_records(flat_records(raw.load_landings(spark, tables_dir)))
    order_key = F.struct(
        F.col("data_ingestao_utc").isNull().alias("no_stamp"),
        F.col("data_ingestao_utc"),
        F.col("_source_file"),
        F.col("position"),
    )
    per_key = records.groupBy(*schemas.SILVER_LOAD_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("_source_file").alias("n_files"),
        F.max(order_key).alias("winner"),
        F.min("carga_global_mwmed").alias("min_load"),
        F.max("carga_global_mwmed").alias("max_load"),
    )
    return per_key.where(F.col("n_versions") > 1).select(
        "area_carga",
        "referencia_utc",
        F.col("n_versions").cast("long"),
        F.col("n_files").cast("long"),
        F.col("winner._source_file").alias("winning_file"),
        "min_load",
        "max_load",
        (~F.col("min_load").eqNullSafe(F.col("max_load"))).alias("changed"),
    )


def load_component_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and partition month, the share of Silver rows carrying each optional component."""
    silver = silver_load_frame(raw.load_landings(spark, tables_dir))
    shares = {
        "share_sem_mmgd": "carga_global_sem_mmgd_mwmed",
        "share_mmgd": "carga_mmgd_mwmed",
        "share_consistida": "carga_global_consistida_mwmed",
        "share_consistencia": "consistencia_mwmed",
        "share_supervisionada": "carga_supervisionada_mwmed",
        "share_nao_supervisionada": "carga_nao_supervisionada_mwmed",
    }
    return silver.groupBy("area_carga", "ano", "mes").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[(F.count(F.col(c)) / F.count(F.lit(1))).alias(name) for name, c in shares.items()],
    )


def partition_slice_load(
    spark: SparkSession, tables_dir: str, area: str = "CSE", ano: str = "2025", mes: str = "01"
) -> DataFrame:
    """One area's month of the stored Silver load table, read by partition values only."""
    target = fresh_dir(spark, "silver", "ons_carga_verificada")
    build_silver_load(raw.load_landings(spark, tables_dir), target)
    return read_silver_load(spark, target).where(
        (F.col("area_carga") == area) & (F.col("ano") == ano) & (F.col("mes") == mes)
    )


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed load file: path values, parsed stamp, record count and whether it is a JSON array."""
    from gridwx.sources.load_landings import landing_file_audit as audit

    require_utc(spark)
    return audit(raw.load_landings(spark, tables_dir))


# ------------------------------------------------------- reference SQL (DuckDB)
# The same results stated in SQL over the raw table ``load_landings``, used by
# the tests to check the Spark jobs. Numbers are read from JSON the same way
# (JSON numbers or numeric strings, finite decimals only).

_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({x}) AS DOUBLE) END"
)


def _num(field: str) -> str:
    return _NUMBER_SQL.format(x=f"json_extract_string(e, '$.{field}')")


LOAD_RECORDS_SQL = f"""
WITH files AS (
  SELECT file_path, json_extract(content, '$[*]') AS arr,
         NULLIF(regexp_extract(file_path, '(?:^|/)ingestion_timestamp=([^/]*)', 1), '') AS stamp_txt,
         regexp_matches(file_path, '(?:^|/)ingestion_timestamp=') AS has_stamp
  FROM load_landings
), elems AS (
  SELECT file_path, CASE WHEN has_stamp THEN coalesce(stamp_txt, '') END AS stamp_txt,
         unnest(arr) AS e, generate_subscripts(arr, 1) AS position
  FROM files
), records AS (
  SELECT json_extract_string(e, '$.cod_areacarga') AS area_carga,
         TRY_CAST(trim(json_extract_string(e, '$.dat_referencia')) AS DATE) AS data_referencia,
         timezone('UTC', TRY_CAST(trim(json_extract_string(e, '$.din_referenciautc')) AS TIMESTAMPTZ)) AS referencia_utc,
         {_num('val_cargaglobal')} AS carga_global_mwmed,
         {_num('val_cargaglobalsmmg')} AS carga_global_sem_mmgd_mwmed,
         {_num('val_cargammgd')} AS carga_mmgd_mwmed,
         {_num('val_cargaglobalcons')} AS carga_global_consistida_mwmed,
         {_num('val_consistencia')} AS consistencia_mwmed,
         {_num('val_cargasupervisionada')} AS carga_supervisionada_mwmed,
         {_num('val_carganaosupervisionada')} AS carga_nao_supervisionada_mwmed,
         try_strptime(stamp_txt, '%Y-%m-%dT%H-%M-%SZ') AS data_ingestao_utc,
         file_path AS _source_file, position
  FROM elems
)
"""

SILVER_LOAD_SQL = (
    LOAD_RECORDS_SQL
    + """, silver AS (
  SELECT area_carga, data_referencia, referencia_utc,
         strftime(referencia_utc, '%Y') AS ano, strftime(referencia_utc, '%m') AS mes,
         carga_global_mwmed, carga_global_sem_mmgd_mwmed, carga_mmgd_mwmed, carga_global_consistida_mwmed,
         consistencia_mwmed, carga_supervisionada_mwmed, carga_nao_supervisionada_mwmed,
         data_ingestao_utc, _source_file
  FROM records
  QUALIFY row_number() OVER (PARTITION BY area_carga, referencia_utc
                             ORDER BY data_ingestao_utc DESC NULLS FIRST, _source_file DESC, position DESC) = 1
)
"""
)

SILVER_LOAD_ROWS_SQL = SILVER_LOAD_SQL + "SELECT * FROM silver"

LOAD_DEDUP_AUDIT_SQL = (
    LOAD_RECORDS_SQL
    + """SELECT count(*) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT area_carga, referencia_utc FROM records)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT area_carga, referencia_utc FROM records)) AS removed
FROM records"""
)

LOAD_CRITICAL_NULL_CHECK_SQL = (
    LOAD_RECORDS_SQL
    + """SELECT 'area_carga' AS column_name, count(*) FILTER (WHERE area_carga IS NULL) AS null_count FROM records
UNION ALL SELECT 'data_referencia', count(*) FILTER (WHERE data_referencia IS NULL) FROM records
UNION ALL SELECT 'referencia_utc', count(*) FILTER (WHERE referencia_utc IS NULL) FROM records
UNION ALL SELECT 'carga_global_mwmed', count(*) FILTER (WHERE carga_global_mwmed IS NULL) FROM records"""
)

LOAD_REVISIONS_SQL = (
    SILVER_LOAD_SQL
    + """SELECT r.area_carga, r.referencia_utc, count(*) AS n_versions, count(DISTINCT r._source_file) AS n_files,
       any_value(s._source_file) AS winning_file, min(r.carga_global_mwmed) AS min_load,
       max(r.carga_global_mwmed) AS max_load,
       min(r.carga_global_mwmed) IS DISTINCT FROM max(r.carga_global_mwmed) AS changed
FROM records r JOIN silver s USING (area_carga, referencia_utc)
GROUP BY r.area_carga, r.referencia_utc
HAVING count(*) > 1"""
)

LOAD_COMPONENT_COVERAGE_SQL = (
    SILVER_LOAD_SQL
    + """SELECT area_carga, ano, mes, count(*) AS n_rows,
       count(carga_global_sem_mmgd_mwmed) / count(*) AS share_sem_mmgd,
       count(carga_mmgd_mwmed) / count(*) AS share_mmgd,
       count(carga_global_consistida_mwmed) / count(*) AS share_consistida,
       count(consistencia_mwmed) / count(*) AS share_consistencia,
       count(carga_supervisionada_mwmed) / count(*) AS share_supervisionada,
       count(carga_nao_supervisionada_mwmed) / count(*) AS share_nao_supervisionada
FROM silver GROUP BY area_carga, ano, mes"""
)

PARTITION_SLICE_LOAD_SQL = (
    SILVER_LOAD_SQL + "SELECT * FROM silver WHERE area_carga = 'CSE' AND ano = '2025' AND mes = '01'"
)

LANDING_FILE_AUDIT_SQL = """
SELECT file_path,
       NULLIF(regexp_extract(file_path, '(?:^|/)area=([^/]*)', 1), '') AS area,
       NULLIF(regexp_extract(file_path, '(?:^|/)dat_inicio=([^/]*)', 1), '') AS dat_inicio,
       NULLIF(regexp_extract(file_path, '(?:^|/)dat_fim=([^/]*)', 1), '') AS dat_fim,
       CASE WHEN regexp_matches(file_path, '(?:^|/)ingestion_timestamp=')
            THEN regexp_extract(file_path, '(?:^|/)ingestion_timestamp=([^/]*)', 1) END AS ingestion_stamp,
       try_strptime(regexp_extract(file_path, '(?:^|/)ingestion_timestamp=([^/]*)', 1), '%Y-%m-%dT%H-%M-%SZ')
         AS ingestion_utc,
       json_valid(content) AND json_type(content) = 'ARRAY' AS is_array,
       CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN json_array_length(content) END AS n_records,
       CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN
         (SELECT count(DISTINCT x) FROM unnest(json_extract_string(content, '$[*].din_referenciautc')) AS t(x))
       END AS n_distinct_instants
FROM load_landings
"""


def revision_impact(landings: DataFrame) -> DataFrame:
    """Per area and day: the first landed file's readings beside those that won in the end.

    The first file is the one modified earliest, whatever its ingestion stamp says.
    Within a file, the later of repeated records counts.
    """
    day = ["area_carga", "data_referencia"]
    records = typed_records(flat_records(landings))
    once = keep_winner(records, ["_source_file", *schemas.SILVER_LOAD_KEY], [F.desc("position")])
    figures = lambda kind: [
        F.count(F.lit(1)).alias(f"{kind}_readings"),
        exact_mean("carga_global_mwmed").alias(f"{kind}_mean_mwmed"),
        F.max("carga_global_mwmed").alias(f"{kind}_peak_mwmed"),
    ]
    per_file = once.groupBy("_source_file", *day).agg(*figures("first"))
    times = landings.select(F.col("file_path").alias("_source_file"), "modified_at")
    first = F.struct("_source_file", "first_readings", "first_mean_mwmed", "first_peak_mwmed")
    landed = (
        per_file.join(times, "_source_file")
        .groupBy(*day)
        .agg(F.count(F.lit(1)).alias("n_landings"), F.min_by(first, F.struct("modified_at", "_source_file")).alias("f"))
    )
    winning = silver_load_frame(landings).groupBy(*day).agg(*figures("winning"))
    return winning.join(landed, day).select(
        *day,
        "n_landings",
        F.col("f._source_file").alias("first_file"),
        "f.first_readings",
        "winning_readings",
        "f.first_mean_mwmed",
        "winning_mean_mwmed",
        safe_ratio(F.col("winning_mean_mwmed"), F.col("f.first_mean_mwmed")).alias("mean_ratio"),
        "f.first_peak_mwmed",
        "winning_peak_mwmed",
        safe_ratio(F.col("winning_peak_mwmed"), F.col("f.first_peak_mwmed")).alias("peak_ratio"),
    )


def load_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each day's mean and peak load changed between its first and its winning landing."""
    require_utc(spark)
    return revision_impact(raw.load_landings(spark, tables_dir))
