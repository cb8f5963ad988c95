"""Arrow batches small enough for tables of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Most rows in a batch. Spark's default of 10,000 long texts would fill a worker's memory.
MAX_ROWS = 1000

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(docs: DataFrame) -> None:
    """Lower the session's batch size to ``MAX_ROWS`` where it is larger or unlimited."""
    conf = docs.sparkSession.conf
    now = int(conf.get(_SETTING))
    if now <= 0 or now > MAX_ROWS:
        conf.set(_SETTING, str(MAX_ROWS))
