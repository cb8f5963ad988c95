"""Values of ``key=value`` segments in landed file paths (lineage columns)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_value(path: Column, key: str) -> Column:
    """Text of the first path segment ``key=...`` (up to the next '/'), else NULL."""
    pattern = r"(?:^|/)" + re.escape(key) + r"=([^/]*)"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def file_name(path: Column) -> Column:
    """Last path segment (the member or file name)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def relative_to(path: Column, root: str) -> Column:
    """Path below ``root``; the scheme of ``file:`` URIs is ignored on both sides."""
    root_clean = re.sub(r"^file:(//)?", "", root).rstrip("/") + "/"
    clean = F.regexp_replace(path, r"^file:(//)?", "")
    return F.when(clean.startswith(root_clean), F.substring(clean, len(root_clean) + 1, 1 << 30)).otherwise(clean)


def decoded_uri_path(col: Column) -> Column:
    """A file URI as ``_metadata.file_path`` gives it, with its percent-encoding undone ('+' kept)."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))
