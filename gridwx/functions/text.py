"""Text folding for headers and preamble keys, as JVM-side column expressions.

Folding strips surrounding white space, upper-cases, decomposes accented letters
(Unicode NFKD) and drops the combining marks, then turns every white-space run
into one space. Spark has no Unicode normalisation function, so the
decomposition is applied with ``translate`` and ``replace`` over a table that
is derived once from :mod:`unicodedata` for the Latin letter blocks (which
cover every Latin-1 character the station files can hold).
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + WS + r"+|" + WS + r"+$"
_RUNS = r"(?U)" + WS + r"+"

# Code point ranges whose decompositions are tabulated: Basic Latin, Latin-1,
# Latin Extended-A and -B, and Latin Extended Additional.
_RANGES = ((0x0000, 0x0250), (0x1E00, 0x1F00))


def _fold_char(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    return "".join(c for c in decomposed if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(sources, targets, multi) for the upper-cased characters that NFKD changes.

    ``sources``/``targets`` feed ``translate`` (one character to one, or to
    nothing for the trailing sources without a target); ``multi`` lists the
    one-to-many replacements such as the vulgar fractions.
    """
    one_src: list[str] = []
    one_dst: list[str] = []
    dropped: list[str] = []
    multi: list[tuple[str, str]] = []
    seen: set[str] = set()
    for lo, hi in _RANGES:
        for cp in range(lo, hi):
            for ch in (chr(cp), chr(cp).upper()):
                if len(ch) != 1 or ch in seen:
                    continue
                seen.add(ch)
                folded = _fold_char(ch)
                if folded == ch:
                    continue
                if len(folded) == 1:
                    one_src.append(ch)
                    one_dst.append(folded)
                elif not folded:
                    dropped.append(ch)
                else:
                    multi.append((ch, folded))
    return "".join(one_src + dropped), "".join(one_dst), tuple(multi)


# The white-space characters of the Latin-1 range, as str.strip() removes them.
LATIN1_WS = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"


def strip_cell(col: Column) -> Column:
    """Strip Latin-1 white space from both ends with a character-set trim (no regex).

    Exact for text decoded from Latin-1, such as station-file cells; use
    :func:`strip_ws` for arbitrary Unicode text.
    """
    return F.btrim(col, F.lit(LATIN1_WS))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(col, _STRIP, "")


def collapse_ws(col: Column) -> Column:
    """Turn each run of white space into a single space."""
    return F.regexp_replace(col, _RUNS, " ")


def fold_text(col: Column) -> Column:
    """Strip, upper-case, remove accents and collapse white space."""
    sources, targets, multi = fold_table()
    out = F.upper(strip_ws(col))
    for ch, rep in multi:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    out = F.translate(out, sources, targets)
    out = F.regexp_replace(out, r"\p{Mn}", "")
    return collapse_ws(out)


def fold_text_py(value: str) -> str:
    """Plain-Python reference of :func:`fold_text`, for small driver-side inputs and tests."""
    import re

    value = str(value).strip().upper()
    value = _fold_char(value)
    return re.sub(r"\s+", " ", value)


def fold_text_unicode(col: Column) -> Column:
    """:func:`fold_text` for text outside the Latin blocks (any script), via a vectorised pandas UDF.

    The Latin-table version stays in the JVM and is exact for Latin-1 input such
    as the station files; this variant applies Python's full NFKD decomposition
    batch by batch (Arrow transfer) for free text in other scripts.
    """
    return _fold_series_udf()(col)


def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text_py(v))


@lru_cache(maxsize=1)
def _fold_series_udf():
    return F.pandas_udf(_fold_series, "string")
