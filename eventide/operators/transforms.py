"""Row-wise operators: branching, splitting, exploding, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_keep_inner, trim_control


def branch(df: DataFrame, cases: Sequence[tuple[str, Column]], default: str = "default",
           out: str = "branch") -> DataFrame:
    """Label each row with the first case whose predicate holds, else ``default``.

    Write the branches with ``partitionBy(out)`` or filter per label; every
    row lands in exactly one branch.
    """
    label = F.lit(default)
    for name, pred in reversed(list(cases)):
        label = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(label)
    return df.withColumn(out, label)


def split_tokens(df: DataFrame, col: str, sep: str = ",", trim: bool = True) -> DataFrame:
    """One row per token (with 1-based ``position``), trailing empty tokens dropped as Java does."""
    t = df.select("*", F.posexplode(split_keep_inner(F.col(col), sep)).alias("_pos", "token"))
    t = t.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")
    return t.withColumn("token", trim_control(F.col("token"))) if trim else t


def explode_items(df: DataFrame, col: str, keep: Sequence[str], total: tuple[str, str] | None = None) -> DataFrame:
    """One row per array element with parent columns, the element's fields and an optional line total."""
    e = df.select(*keep, F.posexplode(col).alias("_pos", "_it"))
    e = e.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "_it.*")
    if total:
        e = e.withColumn("line_total", F.col(total[0]) * F.col(total[1]))
    return e


def merge(*dfs: DataFrame) -> DataFrame:
    """Union by column name keeping duplicates; missing columns are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def reduce_stats(df: DataFrame, value: str) -> DataFrame:
    """Count, sum, true minimum and maximum, and mean of a column."""
    v = F.col(value)
    return df.agg(F.count(v).alias("count"), F.sum(v).alias("sum"), F.min(v).alias("min"), F.max(v).alias("max"),
                  F.avg(v).alias("mean"))
