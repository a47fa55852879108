"""Ordered scans that stay parallel when one key holds a large share of rows.

A running value over an ordered key (a position, a running sum, the previous
row, the highest value seen so far) is usually written as a window over the
whole key, which puts every row of a hot key into one task. These helpers
split each key into *buckets* (an hour of event time, a block of offsets),
aggregate each bucket to a single row, scan that small per-bucket table, and
join the carried-in value back. The window that remains is bounded by one
bucket, so a key holding a third of all rows is spread over its buckets.

``bucket`` must be a column that never decreases along ``order`` within a
key, e.g. ``date_trunc('hour', ts)`` for an order starting with ``ts``, or
``offset div 1048576`` for an order by offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
UNBOUNDED = Window.unboundedPreceding


def offset_block(col: str = "offset", rows: int = 1 << 20) -> Column:
    """Bucket of consecutive offsets (offsets are dense within a partition)."""
    return F.floor(F.col(col) / F.lit(rows)).cast("bigint")


def time_block(col: str, unit: str = "hour") -> Column:
    """Bucket of event time, truncated to ``unit``."""
    return F.date_trunc(unit, F.col(col))


def with_range_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], blocks: int,
                      out: str = "_block") -> DataFrame:
    """Add ``out``: the index of a contiguous, roughly equal-sized block of (keys, order).

    Spark range-partitions the rows by (keys, order) from a sample, so each
    block holds about 1/``blocks`` of all rows whatever the key distribution;
    a key holding a third of all rows spans about a third of the blocks. The
    block index never decreases along ``order`` within a key, so it can be the
    ``bucket`` of every scan here, and no scan task then holds more than one
    block. The result is checkpointed in the shared folder, so every branch of
    a scan sees the same blocks.
    """
    from eventide.session import materialize
    ranged = df.repartitionByRange(blocks, *[F.col(k) for k in keys], *[F.col(o) for o in order])
    return materialize(ranged.withColumn(out, F.spark_partition_id()))


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _join_back(df: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-(key, bucket) table back onto the rows, null-safe on keys."""
    cols = [*keys, _B]
    alias = {c: f"_j{i}" for i, c in enumerate(cols)}
    side = side.select(*[F.col(c).alias(alias[c]) for c in cols],
                       *[c for c in side.columns if c not in alias])
    cond = [F.col(c).eqNullSafe(F.col(alias[c])) for c in cols]
    return df.join(side, cond, "left").drop(*alias.values())


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    bucket: Column, out: str = "seq_no") -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(UNBOUNDED, -1)
    base = counts.withColumn("_base", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    w = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    return (_join_back(b, base, keys)
            .withColumn(out, (F.col("_base") + F.row_number().over(w)).cast("bigint"))
            .drop("_base", _B))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                bucket: Column, value: Column | str, out: str) -> DataFrame:
    """Sum of ``value`` over the rows up to and including each row."""
    v = F.col(value) if isinstance(value, str) else value
    b = df.withColumn(_B, bucket).withColumn("_v", v)
    tot = b.groupBy(*keys, _B).agg(F.sum("_v").alias("_t"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(UNBOUNDED, -1)
    carry = tot.withColumn("_carry", F.sum("_t").over(wb)).drop("_t")
    w = Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(UNBOUNDED, 0)
    local = F.sum("_v").over(w)
    return (_join_back(b, carry, keys)
            .withColumn(out, F.when(F.col("_carry").isNull(), local).otherwise(local + F.col("_carry")))
            .drop("_carry", "_v", _B))


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              bucket: Column, value: Column | str, out: str) -> DataFrame:
    """Highest ``value`` among the rows strictly before each row (null if none)."""
    v = F.col(value) if isinstance(value, str) else value
    b = df.withColumn(_B, bucket).withColumn("_v", v)
    agg = b.groupBy(*keys, _B).agg(F.max("_v").alias("_m"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(UNBOUNDED, -1)
    carry = agg.withColumn("_carry", F.max("_m").over(wb)).drop("_m")
    w = Window.partitionBy(*keys, _B).orderBy(*_cols(order)).rowsBetween(UNBOUNDED, -1)
    return (_join_back(b, carry, keys)
            .withColumn(out, F.greatest(F.col("_carry"), F.max("_v").over(w)))
            .drop("_carry", "_v", _B))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket: Column, cols: Sequence[str], out: str = "prev") -> DataFrame:
    """Struct ``out`` holding ``order`` and ``cols`` of the row just before each row.

    Within a key the order must be total; the first row of a key gets null.
    """
    extra = [c for c in cols if c not in order]
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in extra])
    b = df.withColumn(_B, bucket).withColumn("_row", row)
    last = b.groupBy(*keys, _B).agg(F.max("_row").alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry = last.withColumn("_carry", F.lag("_last").over(wb)).drop("_last")
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    return (_join_back(b, carry, keys)
            .withColumn(out, F.coalesce(F.lag("_row").over(w), F.col("_carry")))
            .drop("_carry", "_row", _B))


def last_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              bucket: Column, cols: Sequence[str], prefix: str = "last_") -> DataFrame:
    """For each column, its last non-null value up to and including each row."""
    b = df.withColumn(_B, bucket)
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v"))))
            .alias(f"_l{i}") for i, c in enumerate(cols)]
    last = b.groupBy(*keys, _B).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(UNBOUNDED, -1)
    carry = last.select(*keys, _B, *[F.last(F.col(f"_l{i}.v"), ignorenulls=True).over(wb).alias(f"_c{i}")
                                     for i in range(len(cols))])
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(o) for o in order]).rowsBetween(UNBOUNDED, 0)
    j = _join_back(b, carry, keys)
    for i, c in enumerate(cols):
        j = j.withColumn(f"{prefix}{c}", F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_c{i}")))
    return j.drop(*[f"_c{i}" for i in range(len(cols))], _B)


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, col: str,
               out: str) -> DataFrame:
    """``col`` of the row just after each row within its key (null for the last row)."""
    row = F.struct(*[F.col(c) for c in order], F.col(col).alias("_v"))
    b = df.withColumn(_B, bucket).withColumn("_row", row)
    first = b.groupBy(*keys, _B).agg(F.min("_row").alias("_first"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry = first.withColumn("_carry", F.lead("_first").over(wb)["_v"]).drop("_first")
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    return (_join_back(b, carry, keys)
            .withColumn(out, F.when(F.lead("_row").over(w).isNotNull(), F.lead("_row").over(w)["_v"])
                        .otherwise(F.col("_carry")))
            .drop("_carry", "_row", _B))
