"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    The size is checked with a bounded count (it stops after ``max_rows + 1``
    rows); a larger side is left to the planner, which shuffles both sides (or
    broadcasts by its own byte-size statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Largest lookup table (in rows) turned into a literal map expression.
LOOKUP_MAX_ROWS = 10_000


def lookup_map(df: DataFrame, key: str, value: str, max_rows: int = LOOKUP_MAX_ROWS):
    """A literal map column from a small two-column table, or None when it has more than ``max_rows`` rows.

    A map lookup instead of a join keeps the planner from inferring filters on
    the probe side (which it would evaluate below, and again above, any
    expensive projection). The table is read with a bounded ``limit``; repeated
    keys keep the greatest value.
    """
    rows = df.select(key, value).where(F.col(key).isNotNull()).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    merged: dict = {}
    for k, v in rows:
        if k not in merged or (v is not None and (merged[k] is None or v > merged[k])):
            merged[k] = v
    if not merged:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for k in sorted(merged):
        pairs += [F.lit(k), F.lit(merged[k])]
    return F.create_map(*pairs)


def partition_filter(keys: DataFrame, columns, max_rows: int = LOOKUP_MAX_ROWS):
    """A condition selecting the partitions listed in ``keys`` (distinct values of ``columns``),
    or None when there are more than ``max_rows`` of them.

    The condition reads only partition columns, so a scan of a partitioned table
    applies it as a partition filter and lists only those folders (a semi-join
    with a derived table could not be pruned when the query is planned).
    """
    cols = list(columns)
    rows = keys.select(*cols).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    if not rows:
        return F.lit(False)
    packed = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])
    values = ["\u0001".join("\u0000" if v is None else str(v) for v in r) for r in rows]
    return packed.isin(*values)


def in_partitions(table: DataFrame, keys: DataFrame, columns) -> DataFrame:
    """Rows of a partitioned table in the partitions listed in ``keys``: a literal partition
    filter where they are few enough, else a semi-join."""
    cond = partition_filter(keys, columns)
    if cond is not None:
        return table.where(cond)
    return table.join(keys.select(*columns).distinct(), list(columns), "left_semi")
