"""Stored tables that hold the current result for every key of a stream.

A stateful query emits the keys that each micro-batch changed, and these rows are appended as
plain Parquet. Results only advance (a later record, more rows counted), so the greatest row
of a key is the current one, and a batch that is written again after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def latest_rows(changes: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The last row of every key in ``order``; late records and copies of records do no harm."""
    last = changes.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("last"))
    return last.select(*keys, "last.*")


def keep_table(results: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Start appending changed results to the table at ``path``, or resume where the last run stopped."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    w = results.writeStream.queryName(name).outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The current row of every key of a stored table."""
    rows = spark.read.parquet(path)
    return latest_rows(rows, keys, order, [c for c in rows.columns if c not in (*keys, *order)])
