"""Statistics expressions that stay defined on edge cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over the rows where both sides are non-NULL.

    NULL (never an error or NaN) when fewer than two pairs exist or either side
    is constant: the co-moment sums are zero then, and the division is guarded.
    ``corr`` itself raises a division error under ANSI mode on constant input.
    """
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(denom > 0, F.try_divide(F.regr_sxy(y, x), denom))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def nearest_rank(level: float | str | Decimal | Column, n: Column) -> Column:
    """1-based nearest rank ceil(level * n), computed in exact decimal arithmetic."""
    if not isinstance(level, Column):
        level = F.lit(Decimal(str(level)))
    exact = level.cast("decimal(12,9)")
    return F.ceil(exact * n.cast("decimal(20,0)")).cast("long")


# Means are summed as decimals: the result does not depend on the order in
# which partial sums meet, so a day's mean is bit-identical wherever it is
# computed (thresholds are compared with ">=" against the same means). Groups with a
# value that the decimal doesn't hold exactly are summed as doubles.
_MEAN_TYPE = "decimal(28,10)"


def _exact_or_double(col: Column | str, how) -> Column:
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    exact = c.try_cast(_MEAN_TYPE)
    held = F.bool_and(c.isNull() | F.coalesce(exact.cast("double") == c, F.lit(False)))
    return F.when(held, how(exact).cast("double")).otherwise(how(c))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values, order-independent; NULL when there are none."""
    return _exact_or_double(col, F.avg)


def exact_sum(col: Column | str) -> Column:
    """Sum of the non-NULL values, order-independent; NULL when there are none."""
    return _exact_or_double(col, F.sum)
