"""Order-dependent operators over keyed sequences.

Each operator takes the key columns and an explicit order (a DataFrame has
no arrival order), and a ``bucket`` column that never decreases along the
order within a key. Running values are computed with the bucketed scans of
``scans``, so a hot key is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import scans


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, bucket: Column,
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregates over every n consecutive rows per key; a short last chunk is kept."""
    s = scans.sequence_number(df, keys, order, bucket, out="_seq")
    s = s.withColumn("chunk", (F.floor((F.col("_seq") - 1) / n) + 1).cast("bigint"))
    return s.groupBy(*keys, "chunk").agg(*aggs)


def aggregate_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, run_key: Column,
                   aggs: Sequence[Column]) -> DataFrame:
    """One row per run of consecutive rows with an equal ``run_key`` (a value that recurs later starts a new run).

    The previous row and the running count of run starts are bucketed scans.
    """
    d = df.withColumn("_rk", run_key)
    d = scans.previous_row(d, keys, list(order), bucket, ["_rk"], out="_prev")
    starts = F.when(F.col("_prev").isNull() | ~F.col("_prev._rk").eqNullSafe(F.col("_rk")), 1).otherwise(0)
    d = scans.running_sum(d.withColumn("_start", starts), keys, order, bucket, "_start", "_run")
    return (d.withColumn("run", F.col("_run").cast("int"))
             .groupBy(*keys, "run").agg(F.first("_rk").alias("run_key"), *aggs))


def combine_latest(a: DataFrame, b: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_col: str,
                   a_value: str, b_value: str) -> DataFrame:
    """On every arrival on either side, the latest value of both, once both have one.

    ``order`` must be columns of both inputs; ties between the sides put ``a``
    first.
    """
    ua = a.select(*keys, *order, F.lit(0).alias("_side"), F.col(a_value).alias("_a"), F.lit(None).alias("_b"))
    ub = b.select(*keys, *order, F.lit(1).alias("_side"), F.lit(None).alias("_a"), F.col(b_value).alias("_b"))
    u = ua.unionByName(ub.withColumn("_a", F.col("_a").cast(ua.schema["_a"].dataType)))
    u = scans.last_seen(u, keys, [*order, "_side"], F.col(bucket_col) if isinstance(bucket_col, str) else bucket_col,
                        ["_a", "_b"])
    return (u.filter(F.col("last__a").isNotNull() & F.col("last__b").isNotNull())
             .select(*keys, *order, "_side", F.col("last__a").alias(a_value), F.col("last__b").alias(b_value)))


def concat_ordered(dfs: Sequence[DataFrame], order: Sequence[str], bucket: Column,
                   out: str = "position") -> DataFrame:
    """All rows of the first input, then all of the next, each in ``order``, numbered from 1."""
    u = None
    for i, d in enumerate(dfs):
        t = d.withColumn("_src", F.lit(i))
        u = t if u is None else u.unionByName(t)
    u = u.withColumn("_b", bucket)
    u = scans.sequence_number(u, [], ["_src", *order], F.struct("_src", "_b"), out=out)
    return u.drop("_src", "_b")


def rank_and_limit(df: DataFrame, order: Sequence[Column], n: int, place: str = "place") -> DataFrame:
    """The first n rows in ``order`` with 1-based places (a global top-n, planned as take-ordered)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_distinct(df: DataFrame, keys: Sequence[str], score: str, order: Sequence[str], cols: Sequence[str],
                   k: int = 3) -> DataFrame:
    """Per key, the k highest distinct scores; a tie belongs to its first row in ``order``."""
    first = df.groupBy(*keys, score).agg(F.min(F.struct(*order, *cols)).alias("_f"))
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc())
    return (first.withColumn("place", F.row_number().over(w).cast("int")).filter(F.col("place") <= k)
                 .select(*keys, "place", score, *[F.col(f"_f.{c}").alias(c) for c in cols]))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  present: str | None = None) -> DataFrame:
    """Last row per key (a stream turned into a table). With ``present``, a false last row deletes the key.

    Tombstones are removed after the pick, so a deleted key does not fall back
    to an older value.
    """
    extra = [present] if present else []
    last = df.groupBy(*keys).agg(F.max(F.struct(*order, *extra, *cols)).alias("_l"))
    if present:
        last = last.filter(F.col(f"_l.{present}"))
    return last.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in [*order, *cols]])


def first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The first row of each key (later rows of a key are dropped)."""
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *cols)).alias("_f"))
    return first.select(*keys, *[F.col(f"_f.{c}").alias(c) for c in [*order, *cols]])


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, ts: str,
                first: Column, then: Column, within, cols: Sequence[str] = ()) -> DataFrame:
    """Rows matching ``then`` whose immediate predecessor matches ``first`` less than ``within`` earlier.

    ``first`` and ``then`` are predicates; the predecessor's columns come as
    ``prev.*``. Any row in between disarms the pattern.
    """
    d = df.withColumn("_first", first)
    d = scans.previous_row(d, keys, list(order), bucket, ["_first", *cols], out="prev")
    gap_ok = (F.col(ts) - F.col(f"prev.{ts}")) < within
    return d.filter(then & F.col("prev._first") & gap_ok).drop("_first")
