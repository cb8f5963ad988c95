"""Column expressions shared by the jobs: text, numbers, times, paths and statistics."""

from gridwx.functions.numbers import coerce_numeric, finite_double, is_null_cell, measure, parse_decimal_comma
from gridwx.functions.paths import file_name, segment_value
from gridwx.functions.stats import nearest_rank, pearson, safe_ratio
from gridwx.functions.text import collapse_ws, fold_text, strip_ws
from gridwx.functions.times import (
    compose_hour_instant,
    format_stamp,
    month_key,
    parse_iso_date,
    parse_iso_instant,
    parse_stamp,
    parse_station_date,
    year_key,
    year_month_label,
)

__all__ = [
    "coerce_numeric", "finite_double", "is_null_cell", "measure", "parse_decimal_comma",
    "file_name", "segment_value", "nearest_rank", "pearson", "safe_ratio",
    "collapse_ws", "fold_text", "strip_ws", "compose_hour_instant", "format_stamp",
    "month_key", "parse_iso_date", "parse_iso_instant", "parse_stamp", "parse_station_date",
    "year_key", "year_month_label",
]
