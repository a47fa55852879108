"""Load the Parquet tables a job reads from a folder of ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import prepare


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
