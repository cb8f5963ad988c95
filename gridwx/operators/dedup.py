"""Keep one version per key under an explicit winner order.

Expressed as ``row_number() == 1`` over a window on the key. Spark plans this
with a partial per-group limit before the shuffle (WindowGroupLimit), so only
candidate winners cross the network; keys are fine-grained (area and instant,
or station and hour), so no group is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_winner(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (the winner)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def load_winner_order() -> list[Column]:
    """Missing ingestion stamp first, then the latest stamp, the greater file, the later record."""
    return [
        F.col("data_ingestao_utc").desc_nulls_first(),
        F.col("_source_file").desc(),
        F.col("position").desc(),
    ]


def weather_winner_order() -> list[Column]:
    """The greater file path wins, then the later line."""
    return [F.col("_source_file").desc(), F.col("line_no").desc()]
