"""Hourly weather-station files: snapshot choice, preamble, header mapping and body rows.

A station file is Latin-1 text: 8 preamble lines ``KEY:;value``, a header line
and one ``;``-separated line per UTC hour with decimal commas. Headers are free
text and vary between files, so every file is resolved on its own row: the
preamble becomes station attributes, the header becomes one position per
canonical column, and only then is the body exploded into readings. This keeps
the per-file work inside one task with no shuffle, and a whole station-year
(at most 8,784 lines) is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwx import schemas
from gridwx.functions.numbers import is_null_cell, parse_decimal_comma, with_measures
from gridwx.functions.paths import file_name, segment_value
from gridwx.functions.text import fold_text, strip_ws
from gridwx.functions.times import compose_hour_instant, hour_digits, instant_at, parse_station_date
from gridwx.operators.joins import broadcast_if_small, lookup_map
from gridwx.session import compile_wide_rows

# Header rules, tested in order on the folded header text; the first match names
# the column. (column, test, texts): "equals" the text, "contains" every text,
# or "startswith" the text.
HEADER_RULES = (
    ("data_medicao", "equals", ("DATA",)),
    ("hora_utc", "contains", ("HORA", "UTC")),
    ("precipitacao_total_mm", "contains", ("PRECIPITACAO TOTAL",)),
    ("temperatura_ar_c", "contains", ("TEMPERATURA DO AR", "BULBO SECO")),
    ("temperatura_max_c", "contains", ("TEMPERATURA MAXIMA",)),
    ("temperatura_min_c", "contains", ("TEMPERATURA MINIMA",)),
    ("umidade_relativa_pct", "startswith", ("UMIDADE RELATIVA DO AR",)),
    ("umidade_max_pct", "contains", ("UMIDADE REL. MAX",)),
    ("umidade_min_pct", "contains", ("UMIDADE REL. MIN",)),
    ("radiacao_global_kj_m2", "contains", ("RADIACAO GLOBAL",)),
    ("vento_velocidade_ms", "contains", ("VENTO", "VELOCIDADE")),
    ("vento_direcao_graus", "contains", ("VENTO", "DIRECAO")),
    ("pressao_atm_estacao_mb", "contains", ("PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO",)),
)
MAPPED_COLUMNS = tuple(rule[0] for rule in HEADER_RULES)

# Preamble keys (folded, colons removed) and the attribute each one fills.
PREAMBLE_TEXT_KEYS = (
    ("regiao_inmet", ("REGIAO",)),
    ("uf", ("UF",)),
    ("estacao_nome", ("ESTACAO",)),
    ("codigo_estacao", ("CODIGO WMO", "CODIGO (WMO)")),
)
PREAMBLE_NUMBER_KEYS = (
    ("latitude", ("LATITUDE",)),
    ("longitude", ("LONGITUDE",)),
    ("altitude_m", ("ALTITUDE",)),
)
PREAMBLE_LINES = 8
HEADER_LINE = 9
STATION_ATTRIBUTES = ("regiao_inmet", "uf", "estacao_nome", "codigo_estacao", "latitude", "longitude", "altitude_m")


# ------------------------------------------------------------------ file level


def scan_station_files(spark, root: str) -> DataFrame:
    """Extracted station files under ``root`` (any depth) as (file_path, modified_at, length, content).

    ``file_path`` is relative to ``root``; every file is listed (the weather job
    itself reports members that are not .CSV/.csv), and the paths keep their
    ``ano=`` and ``ingestion_timestamp=`` folders, from which snapshots are chosen.
    """
    from gridwx.functions.paths import relative_to

    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.select(
        relative_to(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def file_index(files: DataFrame) -> DataFrame:
    """Adds ano, stamp (the ingestion_timestamp= value), member name and is_csv from the path."""
    name = file_name(F.col("file_path"))
    return (
        files.withColumn("ano", segment_value(F.col("file_path"), "ano"))
        .withColumn("stamp", segment_value(F.col("file_path"), "ingestion_timestamp"))
        .withColumn("member_name", name)
        .withColumn("is_csv", name.endswith(".CSV") | name.endswith(".csv"))
    )


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Per archive year: the greatest ingestion stamp, and the count and bytes of its files.

    Computed from paths and lengths only (the content column is pruned from the
    scan), as two small aggregates: per (year, stamp), then per year.
    """
    idx = file_index(files.select("file_path", "length"))
    per_snapshot = (
        idx.where(F.col("ano").isNotNull() & F.col("stamp").isNotNull())
        .groupBy("ano", "stamp")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))
    )
    best = per_snapshot.groupBy("ano").agg(F.max(F.struct("stamp", "n_files", "n_bytes")).alias("b"))
    return best.select(
        "ano",
        F.col("b.stamp").alias("latest_stamp"),
        F.col("b.n_files").cast("long").alias("n_files"),
        F.col("b.n_bytes").cast("long").alias("n_bytes"),
    )


def mark_latest(files: DataFrame) -> DataFrame:
    """Adds ``in_latest``: the file belongs to its year's newest snapshot.

    The snapshot table has one row per archive year; it is applied as a
    literal year-to-stamp map (size-checked), or joined when unexpectedly large.
    """
    latest = latest_snapshot(files)
    idx = file_index(files)
    mapping = lookup_map(latest, "ano", "latest_stamp")
    if mapping is not None:
        flag = F.coalesce(F.element_at(mapping, F.col("ano")) == F.col("stamp"), F.lit(False))
        return idx.withColumn("in_latest", flag)
    marks = latest.select(
        F.col("ano").alias("_ano"), F.col("latest_stamp").alias("_stamp"), F.lit(True).alias("in_latest")
    )
    joined = idx.join(marks, (idx["ano"] == marks["_ano"]) & (idx["stamp"] == marks["_stamp"]), "left")
    return joined.drop("_ano", "_stamp").withColumn("in_latest", F.coalesce(F.col("in_latest"), F.lit(False)))


def _lines(text: Column) -> Column:
    """Lines of a text; a final line break does not start another line."""
    breaks = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    trimmed = F.regexp_replace(breaks, r"\n\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n"))


def decode_lines(files: DataFrame) -> DataFrame:
    """Adds ``lines`` (Latin-1 decoded) and ``n_lines``; drops the raw bytes."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    out = files.withColumn("lines", _lines(text)).drop("content")
    return out.withColumn("n_lines", F.size("lines"))


def split_line(line: Column) -> Column:
    """The cells of a body line."""
    return F.split(line, ";")


def _preamble_pairs(lines: Column) -> Column:
    pre = F.slice(lines, 1, PREAMBLE_LINES)
    with_sep = F.filter(pre, lambda l: strip_ws(l).contains(";"))
    return F.transform(
        with_sep,
        lambda l: F.struct(
            fold_text(F.replace(F.split(strip_ws(l), ";").getItem(0), F.lit(":"), F.lit(""))).alias("k"),
            strip_ws(F.get(F.split(strip_ws(l), ";"), 1)).alias("v"),
        ),
    )


def _last_value(pairs: Column, keys: tuple[str, ...]) -> Column:
    hits = F.filter(pairs, lambda p: p["k"].isin(*keys))
    return F.try_element_at(hits, F.lit(-1))["v"]


def with_preamble(decoded: DataFrame) -> DataFrame:
    """Adds the station attributes read from the first 8 lines (a repeated key keeps its last value)."""
    df = decoded.withColumn("_pairs", _preamble_pairs(F.col("lines")))
    for attr, keys in PREAMBLE_TEXT_KEYS:
        df = df.withColumn(attr, _last_value(F.col("_pairs"), keys))
    for attr, keys in PREAMBLE_NUMBER_KEYS:
        df = df.withColumn(attr, parse_decimal_comma(_last_value(F.col("_pairs"), keys)))
    return df.drop("_pairs")


def _rule_match(folded: Column) -> Column:
    expr = None
    for column, test, texts in HEADER_RULES:
        if test == "equals":
            cond = folded == texts[0]
        elif test == "startswith":
            cond = folded.startswith(texts[0])
        else:
            cond = None
            for t in texts:
                c = folded.contains(t)
                cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return expr


def with_header(decoded: DataFrame) -> DataFrame:
    """Adds ``body`` (non-empty lines after the header, with their line numbers), ``header_map``
    (the mapped columns with position and header text, left to right) and one 1-based
    ``pos_<column>`` per canonical column (0 when absent).

    A header column counts only when its header is not blank and some body cell
    under it is not NULL; of the headers naming the same column, the leftmost wins.

    Every array is passed as the argument of a higher-order function and the
    lambdas read only their own element, so each array is built once per file
    (a column referenced inside a lambda would be inlined and rebuilt per element).
    """
    indexed = F.transform(F.col("lines"), lambda l, i: F.struct((i + 1).alias("line_no"), l.alias("line")))
    body = F.filter(indexed, lambda r: (r["line_no"] > HEADER_LINE) & (r["line"] != ""))
    headers = F.split(F.coalesce(F.get(F.col("lines"), HEADER_LINE - 1), F.lit("")), ";")
    folded = F.transform(
        headers, lambda h, i: F.struct((i + 1).alias("position"), h.alias("header_text"), fold_text(h).alias("folded"))
    )
    named = F.transform(
        folded,
        lambda e: F.struct(
            e["position"].alias("position"),
            e["header_text"].alias("header_text"),
            F.when(e["folded"] != "", _rule_match(e["folded"])).alias("column_name"),
        ),
    )
    df = decoded.withColumn("body", body).withColumn("_named", named)
    # Which header positions have a non-NULL cell in some body line. Positions that name no
    # column need no look, and lines are split only until every other position has a cell.
    seen = F.aggregate(
        F.col("body"),
        F.transform("_named", lambda e: e["column_name"].isNull()),
        lambda acc, r: F.when(
            F.array_contains(acc, F.lit(False)),
            F.slice(F.zip_with(acc, split_line(r["line"]), lambda a, c: a | ~is_null_cell(c)), F.lit(1), F.size(acc)),
        ).otherwise(acc),
    )
    df = df.withColumn("_seen", seen)
    named = F.zip_with("_named", "_seen", lambda e, s: F.when(s, e))
    usable = F.filter(named, lambda e: e["column_name"].isNotNull())
    # Leftmost header per column: walk left to right, keep the first of each name.
    empty = F.create_map().cast("map<string,struct<position:int,header_text:string>>")
    first = F.aggregate(
        usable,
        empty,
        lambda acc, e: F.when(F.map_contains_key(acc, e["column_name"]), acc).otherwise(
            F.map_concat(
                acc,
                F.create_map(
                    e["column_name"],
                    F.struct(e["position"].alias("position"), e["header_text"].alias("header_text")),
                ),
            )
        ),
    )
    df = df.withColumn("_first", first)
    df = df.withColumn(
        "header_map",
        F.transform(
            F.map_entries("_first"),
            lambda kv: F.struct(
                kv["key"].alias("column_name"),
                kv["value"]["position"].alias("position"),
                kv["value"]["header_text"].alias("header_text"),
            ),
        ),
    )
    for column in MAPPED_COLUMNS:
        df = df.withColumn("pos_" + column, F.coalesce(F.col("_first")[column]["position"], F.lit(0)))
    return df.drop("_named", "_seen", "_first")


def resolved_files(files: DataFrame) -> DataFrame:
    """Every station file with snapshot flag, decoded lines, preamble and header resolved.

    Files outside the newest snapshot or not named .CSV/.csv are kept (for the
    audit) but not decoded.
    """
    marked = mark_latest(files)
    wanted = F.col("in_latest") & F.col("is_csv")
    decoded = decode_lines(marked.withColumn("content", F.when(wanted, F.col("content"))))
    decoded = decoded.withColumn("lines", F.when(wanted, F.col("lines"))).withColumn(
        "n_lines", F.when(wanted, F.col("n_lines"))
    )
    return with_header(with_preamble(decoded))


def attach_states(files: DataFrame, state_areas: DataFrame) -> DataFrame:
    """Adds area_carga and ``known_state`` from the state map; the state code must match exactly.

    The map has one row per state and is applied as a literal lookup (size
    checked); a larger map is joined by broadcast behind the same check.
    """
    mapping = lookup_map(state_areas, "state_code", "area_code")
    if mapping is not None:
        known = F.coalesce(F.map_contains_key(mapping, F.col("uf")), F.lit(False))
        return files.withColumn("area_carga", F.element_at(mapping, F.col("uf"))).withColumn("known_state", known)
    dim = state_areas.select(
        F.col("state_code").alias("_state"), F.col("area_code").alias("area_carga"), F.lit(True).alias("known_state")
    ).dropDuplicates(["_state"])
    joined = files.join(broadcast_if_small(dim), files["uf"] == dim["_state"], "left").drop("_state")
    return joined.withColumn("known_state", F.coalesce(F.col("known_state"), F.lit(False)))


def file_status() -> Column:
    """Why a file was processed or ignored; the first reason that applies."""
    return (
        F.when(~F.col("in_latest"), "older_snapshot")
        .when(~F.col("is_csv"), "not_csv")
        .when(F.col("n_lines") < HEADER_LINE, "short")
        .when(~F.col("known_state"), "unknown_state")
        .when((F.col("pos_data_medicao") == 0) | (F.col("pos_hora_utc") == 0), "no_date_or_hour")
        .otherwise("processed")
    )


def classified_files(files: DataFrame, state_areas: DataFrame) -> DataFrame:
    """Resolved files with area and ``status``."""
    return attach_states(resolved_files(files), state_areas).withColumn("status", file_status())


# ------------------------------------------------------------------- row level


def _cell(cells: Column, position_col: str) -> Column:
    return F.get(cells, F.col(position_col) - 1)


def instant_of(cells: Column) -> Column:
    return compose_hour_instant(_cell(cells, "pos_data_medicao"), _cell(cells, "pos_hora_utc"))


def has_instant() -> Column:
    """Whether some body line of a file has a readable instant; lines are read up to the first such."""
    return F.exists("body", lambda r: instant_of(split_line(r["line"])).isNotNull())


def body_rows(files: DataFrame, with_station_code_only: bool = False) -> DataFrame:
    """One row per body line of the processed files among ``files`` (classified), typed.

    Columns: the Silver weather columns plus ``line_no``. With
    ``with_station_code_only``, files without a station code contribute no rows
    (the NULL-station drop). File-level conditions select the bodies to explode
    instead of filtering rows: a row filter on a file attribute would be pushed
    below the per-file parsing and evaluate it a second time.
    """
    compile_wide_rows(files.sparkSession)
    processed = F.col("status") == "processed"
    if with_station_code_only:
        processed = processed & F.col("codigo_estacao").isNotNull()
    exploded = files.select(
        "file_path",
        "area_carga",
        *STATION_ATTRIBUTES,
        *["pos_" + c for c in MAPPED_COLUMNS],
        F.inline_outer(F.when(processed, F.col("body"))),
    ).where(F.col("line_no").isNotNull())
    exploded = exploded.withColumn("cells", split_line(F.col("line")))
    dated = exploded.withColumns(
        {
            "_day": parse_station_date(_cell(F.col("cells"), "pos_data_medicao")),
            "_hhmm": hour_digits(_cell(F.col("cells"), "pos_hora_utc")),
        }
    )
    # Exploded, the instant is computed once; a filter on a plain column would compute it apart.
    timed = dated.withColumn("data_hora_utc", F.explode_outer(F.array(instant_at(F.col("_day"), F.col("_hhmm")))))
    timed = timed.withColumn("data_referencia", F.when(F.col("data_hora_utc").isNotNull(), F.col("_day")))
    measured = with_measures(timed, {m: _cell(F.col("cells"), "pos_" + m) for m in schemas.WEATHER_MEASURES})
    return measured.select(
        "area_carga",
        "regiao_inmet",
        "uf",
        "estacao_nome",
        "codigo_estacao",
        "latitude",
        "longitude",
        "altitude_m",
        "data_hora_utc",
        "data_referencia",
        F.year("data_referencia").cast("string").alias("ano"),
        F.lpad(F.month("data_referencia").cast("string"), 2, "0").alias("mes"),
        *schemas.WEATHER_MEASURES,
        F.col("file_path").alias("_source_file"),
        F.col("line_no"),
    )


def file_row_counts(files: DataFrame) -> DataFrame:
    """Per file of ``files`` (classified): status, and for processed files the body lines, rows
    with no station code, rows with no readable instant, rows dropped for either, and rows kept
    (NULL for other files).

    One pass: every file's body is exploded (an empty or unprocessed body keeps
    one placeholder row), and the rows are counted per file. A file's rows stay
    in the task that read it, so partial aggregation sends one row per file to
    the shuffle.
    """
    processed = F.col("status") == "processed"
    exploded = files.select(
        "file_path",
        "status",
        "codigo_estacao",
        *["pos_" + c for c in MAPPED_COLUMNS],
        F.inline_outer(F.when(processed, F.coalesce(F.col("body"), F.array()))),
    ).withColumn("cells", split_line(F.col("line")))
    line = F.col("line_no").isNotNull()
    no_station = line & F.col("codigo_estacao").isNull()
    no_instant = line & instant_of(F.col("cells")).isNull()
    counts = exploded.groupBy("file_path", "status").agg(
        F.count_if(line).alias("body_lines"),
        F.count_if(no_station).alias("null_station"),
        F.count_if(no_instant).alias("null_instant"),
        F.count_if(no_station | no_instant).alias("dropped"),
    )
    cols = ["body_lines", "null_station", "null_instant", "dropped"]
    out = counts.select(
        "file_path", "status", *[F.when(processed, F.col(c)).cast("long").alias(c) for c in cols]
    )
    return out.withColumn("rows_kept", F.col("body_lines") - F.col("dropped"))
