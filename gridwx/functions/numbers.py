"""Number parsing: finite decimals only, with optional decimal comma, sentinels as NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwx.functions.text import strip_cell

# Cell texts that mean "no value" in station-file bodies (the number -9999 is
# handled numerically by is_null_cell).
NULL_CELL_TEXTS = ("", "NULL", "null", "NA", "nan")
MISSING_NUMBER = -9999.0

# Validity guard: the decimal cast accepts exactly the plain decimal texts
# (optional sign, digits with one '.', optional exponent), trims ASCII white
# space, and rejects 'NaN', 'Infinity', '1d'/'1f' suffixes and hexadecimal
# forms, which the double cast would take. The value itself comes from the
# double cast, so it is the correctly rounded double of the text. Texts beyond the
# decimal's range are checked by pattern.
_GUARD = "decimal(30,6)"
_NUMBER = r"\A[ \t-\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t-\r]*\z"
# Latin-1 white space that the casts do not trim.
_WIDE_WS = ("\xa0", "\x85")


def _plain(text: Column) -> Column:
    wide = None
    for ch in _WIDE_WS:
        c = text.contains(ch)
        wide = c if wide is None else wide | c
    return F.when(wide, strip_cell(text)).otherwise(text)


def _is_decimal(text: Column, value: Column) -> Column:
    """Whether a text, with ``value`` as its double, is a finite plain decimal."""
    return text.try_cast(_GUARD).isNotNull() | (text.rlike(_NUMBER) & (F.abs(value) < float("inf")))


def _decimal(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(_is_decimal(text, value), value)


def finite_double(col: Column) -> Column:
    """Text (or number) to double when it is a finite plain decimal, else NULL."""
    return _decimal(_plain(col.cast("string")))


def parse_decimal_comma(col: Column) -> Column:
    """Decimal-comma text to double: every ',' becomes '.', then a finite decimal or NULL.

    '12,5' -> 12.5, ',8' -> 0.8, '1.234,5' -> NULL (two separators), '' -> NULL.
    """
    return _decimal(F.replace(_plain(col), F.lit(","), F.lit(".")))


def _sentinel(text: Column, value: Column) -> Column:
    return text.isNull() | text.isin(*NULL_CELL_TEXTS) | F.coalesce(value == F.lit(MISSING_NUMBER), F.lit(False))


def is_null_cell(col: Column) -> Column:
    """True for a missing cell, a null marker text, or a value numerically equal to -9999."""
    text = strip_cell(col)
    return _sentinel(text, _decimal(F.replace(text, F.lit(","), F.lit("."))))


def measure(col: Column) -> Column:
    """A body cell as a measure: NULL for sentinels, else its decimal-comma value.

    The sentinel texts are not decimals, so only the numeric -9999 needs a test.
    """
    value = parse_decimal_comma(col)
    return F.when(value != F.lit(MISSING_NUMBER), value)


def with_measures(rows: DataFrame, cells: dict[str, Column]) -> DataFrame:
    """Adds each named cell as a measure, as :func:`measure` does.

    Texts, their doubles and the tests are columns of their own, one step after the
    other: as one expression a cell would be cleaned and parsed many times over.
    """
    text, value = "_text_{}".format, "_value_{}".format
    rows = rows.withColumns({text(m): F.replace(_plain(cell), F.lit(","), F.lit(".")) for m, cell in cells.items()})
    rows = rows.withColumns({value(m): F.col(text(m)).try_cast("double") for m in cells})
    known = lambda m: (F.col(value(m)) != F.lit(MISSING_NUMBER)) & _is_decimal(F.col(text(m)), F.col(value(m)))
    rows = rows.withColumns({m: F.when(known(m), F.col(value(m))) for m in cells})
    return rows.drop(*map(text, cells), *map(value, cells))


def coerce_numeric(col: Column) -> Column:
    """A JSON number or numeric string to double; anything else (such as 'n/d') is NULL."""
    return finite_double(col)
