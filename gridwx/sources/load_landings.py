"""Landed load payloads: one row per file in, one row per JSON record out.

A landed file holds a JSON array of flat load records. The records are split
out of the array text with a JVM regular expression (strings, escapes and
braces inside strings are honoured), so each field keeps its literal text as
written: numbers are not re-formatted and strings are unescaped exactly. A file
with other values than objects in its array, or with deeper nesting than the pattern
follows, goes through Spark's JSON parser. Only a record's top-level keys count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwx.functions.paths import segment_value
from gridwx.functions.times import parse_stamp

# Fields of a load record, as the publisher names them, in table order.
LOAD_FIELDS = (
    "cod_areacarga",
    "dat_referencia",
    "din_referenciautc",
    "val_cargaglobal",
    "val_cargaglobalsmmg",
    "val_cargammgd",
    "val_cargaglobalcons",
    "val_consistencia",
    "val_cargasupervisionada",
    "val_carganaosupervisionada",
)
REQUIRED_FIELDS = LOAD_FIELDS[:4]

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_ONLY_OBJECTS = r"\A\s*+\[[\s,]*+\]\s*+\z"


def _nested(opening: str, closing: str, depth: int = 8) -> str:
    """Pattern of a bracketed JSON value whose brackets of this kind nest up to ``depth`` levels."""
    inner = ""
    for _ in range(depth):
        inner = rf"\{opening}(?:[^\{opening}\{closing}\"]++|{_STRING}{'|' + inner if inner else ''})*+\{closing}"
    return inner


RECORD = _nested("{", "}")
_PAIR = rf"{_STRING}\s*+:\s*+(?:{_STRING}|{RECORD}|{_nested('[', ']')}|[^,}}\s]++)"


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """Landed payloads stored as a table of (file_path, modified_at, content)."""
    return spark.read.parquet(path).select("file_path", "modified_at", "content")


def scan_landing_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Landed payload files under ``root`` (any depth) as (file_path, modified_at, content).

    ``file_path`` is relative to ``root`` so that lineage and winner rules do not
    depend on where the landing area is mounted.
    """
    from gridwx.functions.paths import decoded_uri_path, relative_to

    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    return df.select(
        relative_to(decoded_uri_path(F.col("_metadata.file_path")), root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _token(element: Column, name: str) -> Column:
    """Raw JSON token of the last ``name`` key of a flat object, else NULL."""
    pattern = '"' + name + r'"\s*+:\s*+(' + _STRING + r"|[^,}\s]++)"
    return F.try_element_at(F.regexp_extract_all(element, F.lit(pattern), 1), F.lit(-1))


def decode_token(tok: Column) -> Column:
    """Text of a raw JSON token: a string's unescaped value, a number's literal, NULL for null."""
    quoted = tok.startswith('"')
    plain = F.substring(tok, F.lit(2), F.length(tok) - 2)
    unescaped = F.from_json(F.concat(F.lit("["), tok, F.lit("]")), "array<string>").getItem(0)
    return (
        F.when(tok.isNull() | (tok == "null"), F.lit(None).cast("string"))
        .when(quoted & tok.contains("\\"), unescaped)
        .when(quoted, plain)
        .otherwise(tok)
    )


def _top_level_token(element: Column, pairs: Column, name: str) -> Column:
    """Raw JSON token of the record's own ``name`` key: from its pairs if it has them, else from its text."""
    key = r'\A"' + name + r'"\s*+:\s*+'
    own = F.try_element_at(F.filter(pairs, lambda pair: pair.rlike(key)), F.lit(-1))
    return F.when(pairs.isNotNull(), F.regexp_replace(own, key, "")).otherwise(_token(element, name))


def field_text(element: Column, name: str) -> Column:
    """Text of a record's own field: a string's unescaped value, a number's literal, NULL for null or absent."""
    return decode_token(_top_level_token(element, _pairs(element), name))


def _pairs(element: Column) -> Column:
    """The top-level ``"key": value`` texts of a record that may have nested values, else NULL."""
    return F.when(_may_nest(element), F.regexp_extract_all(element, F.lit(_PAIR), 0))


def _may_nest(element: Column) -> Column:
    """The record has a bracket after its first brace, so a nested value is possible."""
    return element.rlike(r"\A\s*+\{[^\[{]*+[\[{]")


def has_key(element: Column, name: str) -> Column:
    """The flat object carries ``name`` as a key (a JSON null value counts as present)."""
    top_level = F.array_contains(F.json_object_keys(element), name)
    return F.when(_may_nest(element), F.coalesce(top_level, F.lit(False))).otherwise(element.rlike('"' + name + r'"\s*:'))


def with_elements(landings: DataFrame, fail_on_non_array: bool = False) -> DataFrame:
    """Adds is_array, n_records and the array's element texts to each landed file.

    With ``fail_on_non_array`` the running query fails on a content that is not
    a JSON array; otherwise such a file has no elements.
    """
    n = F.json_array_length("content")
    split = F.regexp_extract_all("content", F.lit(RECORD), 0)
    parsed = F.from_json("content", "array<string>")
    if fail_on_non_array:
        none = F.raise_error(F.concat(F.lit("content is not a JSON array: "), F.col("file_path"))).cast(
            "array<string>"
        )
    else:
        none = F.array().cast("array<string>")
    elements = (
        F.when(n.isNull(), none)
        .when((F.size(split) == n) & F.regexp_replace("content", RECORD, "").rlike(_ONLY_OBJECTS), split)
        .otherwise(parsed)
    )
    return landings.withColumn("n_records", n).withColumn("is_array", n.isNotNull()).withColumn("elements", elements)


def flat_records(landings: DataFrame, keep_presence: bool = False, fail_on_non_array: bool = False) -> DataFrame:
    """One row per element of every landed array, with lineage and the raw text of each field.

    Columns: file_path, modified_at, position (1-based), ingestion_stamp, the ten
    fields; with ``keep_presence``, also ``has_<field>`` flags for the required fields.
    Files whose content is not an array contribute no rows (check them with
    :func:`non_array_files`), or fail the query with ``fail_on_non_array``.

    The fields are extracted inside the array, before it is exploded, so they
    leave the generator as plain columns: a filter that the planner infers on
    them later (such as a join key's not-NULL test) does not repeat the
    extraction. Each token is extracted once, then decoded.
    """
    presence = REQUIRED_FIELDS if keep_presence else ()

    def split(e: Column, i: Column) -> Column:
        return F.struct((i + 1).alias("position"), e.alias("text"), _pairs(e).alias("pairs"))

    def tokens(r: Column) -> Column:
        return F.struct(
            r["position"].alias("position"),
            *[_top_level_token(r["text"], r["pairs"], name).alias(name) for name in LOAD_FIELDS],
            *[has_key(r["text"], name).alias("has_" + name) for name in presence],
        )

    def decoded(t: Column) -> Column:
        return F.struct(
            t["position"].alias("position"),
            *[decode_token(t[name]).alias(name) for name in LOAD_FIELDS],
            *[t["has_" + name].alias("has_" + name) for name in presence],
        )

    records = F.transform(F.transform(F.transform("elements", split), tokens), decoded)
    exploded = with_elements(landings, fail_on_non_array).select(
        "file_path",
        "modified_at",
        segment_value(F.col("file_path"), "ingestion_timestamp").alias("ingestion_stamp"),
        F.inline_outer(records),
    ).where(F.col("position").isNotNull())
    cols = ["file_path", "modified_at", F.col("position").cast("int").alias("position"), "ingestion_stamp"]
    cols += list(LOAD_FIELDS) + ["has_" + name for name in presence]
    return exploded.select(*cols)


def non_array_files(landings: DataFrame) -> DataFrame:
    """Files whose content is not a JSON array (invalid JSON included)."""
    return landings.where(F.json_array_length("content").isNull()).select("file_path")


def landing_file_audit(landings: DataFrame) -> DataFrame:
    """Per landed file: path values, stamp, record count and whether the content is a JSON array."""
    withe = with_elements(landings)
    instants = F.filter(
        F.transform("elements", lambda e: field_text(e, "din_referenciautc")), lambda x: x.isNotNull()
    )
    stamp = segment_value(F.col("file_path"), "ingestion_timestamp")
    return withe.select(
        "file_path",
        segment_value(F.col("file_path"), "area").alias("area"),
        segment_value(F.col("file_path"), "dat_inicio").alias("dat_inicio"),
        segment_value(F.col("file_path"), "dat_fim").alias("dat_fim"),
        stamp.alias("ingestion_stamp"),
        parse_stamp(stamp).alias("ingestion_utc"),
        F.col("is_array"),
        F.col("n_records").cast("long").alias("n_records"),
        F.when(F.col("is_array"), F.size(F.array_distinct(instants))).cast("long").alias("n_distinct_instants"),
    )
