"""Unusual days of each load area, ranked by an isolation forest.

Random splits set an unusual day apart from the others after few steps. A forest belongs to
one area and sees one row per day, so its group grows with the calendar only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = (
    "carga_media_mwmed",
    "carga_maxima_mwmed",
    "amplitude_carga_mwmed",
    "temperatura_media_c",
    "temperatura_max_observada_c",
)
TREES = 200

#: Days that a tree learns from, drawn anew for each tree; an area with fewer days gives all of them.
SAMPLE_DAYS = 2048


def _expected_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean number of random splits that tell one of ``n`` values apart."""
    n = np.asarray(n, float)
    many = np.maximum(n, 3)
    return np.where(n < 2, 0.0, np.where(n < 3, 1.0, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many))


def _depths(values: np.ndarray, sampled: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Depth at which each row ends in one tree, grown level by level from the sampled rows."""
    depth, rows, node = np.zeros(len(values)), np.arange(len(values)), np.zeros(len(values), np.int64)
    limit = int(np.ceil(np.log2(max(sampled.sum(), 2))))
    for level in range(limit + 1):
        learned = np.flatnonzero(sampled[rows])
        learned = learned[np.argsort(node[learned], kind="stable")]
        starts = np.flatnonzero(np.diff(node[learned], prepend=-1))
        low, high = (f.reduceat(values[rows[learned]], starts) for f in (np.minimum, np.maximum))
        varies = high > low
        ended = (~varies.any(axis=1) | (level == limit))[node]
        size = np.bincount(node[learned])
        depth[rows[ended]] = level + _expected_depth(size[node[ended]])
        rows, node = rows[~ended], node[~ended]
        if not len(rows):
            break
        measure = np.argmax(np.where(varies, rng.random(varies.shape), -1.0), axis=1)
        pick = np.arange(len(measure)), measure
        split = np.minimum(low[pick] + rng.random(len(measure)) * (high[pick] - low[pick]), np.nextafter(high[pick], -np.inf))
        _, node = np.unique(2 * node + (values[rows, measure[node]] > split[node]), return_inverse=True)
    return depth


def isolation_scores(values: np.ndarray, trees: int = TREES, sample: int = SAMPLE_DAYS, seed: int = 7) -> np.ndarray:
    """Isolation-forest scores of the rows: above 0, at most 1, 0.5 where nothing tells rows apart.

    Equal rows score the same, and the order of the rows doesn't matter.
    """
    order = np.lexsort(values.T)
    ordered, rng = values[order], np.random.default_rng(seed)
    n = min(sample, len(values))
    if n < 2:
        return np.full(len(values), 0.5)
    total = np.zeros(len(values))
    for _ in range(trees):
        sampled = np.zeros(len(values), bool)
        sampled[rng.permutation(len(values))[:n]] = True
        total += _depths(ordered, sampled, rng)
    scores = np.empty(len(values))
    scores[order] = 2.0 ** (-total / trees / _expected_depth(n))
    return scores


def anomalous_days(daily: DataFrame) -> DataFrame:
    """Every area-day with anomalia_score, how unusual its load and temperature are together, and its place.

    ``daily`` has one row per area and day with the five ``MEASURES``. An area's days are
    compared with each other only. posicao counts from 1, the most unusual day; the earlier
    of equally unusual days comes first.
    """
    kept = ["area_carga", "data_referencia", "carga_media_mwmed", "temperatura_media_c"]
    rows = daily.select(*dict.fromkeys([*kept, *MEASURES]))

    def score(area: pd.DataFrame) -> pd.DataFrame:
        return area[kept].assign(anomalia_score=isolation_scores(area[list(MEASURES)].to_numpy(float)))

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    scored = rows.groupBy("area_carga").applyInPandas(score, types + ", anomalia_score double")
    place = Window.partitionBy("area_carga").orderBy(F.desc("anomalia_score"), "data_referencia")
    return scored.withColumn("posicao", F.row_number().over(place).cast("long"))
