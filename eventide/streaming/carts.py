"""Cart lines kept current while the cart feed is replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans import shop
from eventide.session import new_work_dir
from eventide.sources.logs import RECORD_ORDER
from eventide.sources.tables import read_table
from eventide.streaming.jobs import LOG_SCHEMA, read_stream, table_glob
from eventide.streaming.outbox import state_on_disk
from eventide.streaming.tables import current_rows, keep_table


def cart_lines(log_stream: DataFrame, articles: DataFrame) -> DataFrame:
    """Changed line counts of every cart; a removed line has the count 0.

    Each add raises a line by one, a delete removes it, and adds of unknown articles are
    rejected. The count is the number of adds that follow the line's last delete in record
    order. The places of all its adds are kept, so records may arrive late and more than
    once. Both ``deleted``, the place of the last delete, and ``adds``, the number of all adds,
    only rise.
    """
    c = shop.feed(log_stream, "cart", with_copies=True).filter(F.col("id").isNotNull() & F.col("article").isNotNull())
    known = articles.select(F.col("id").alias("article"), F.lit(True).alias("known"))
    c = c.join(known, "article", "left").filter("type = 'deleted-from-cart' OR type = 'added-to-cart' AND known")
    place = F.struct(*RECORD_ORDER)
    lines = c.groupBy(F.col("id").alias("cart_id"), "article").agg(
        F.max(F.when(F.col("type") == "deleted-from-cart", place)).alias("deleted"),
        F.collect_set(F.when(F.col("type") == "added-to-cart", place)).alias("added"))
    left = F.filter("added", lambda a: F.col("deleted").isNull() | (a > F.col("deleted")))
    return lines.select("cart_id", "article", "deleted", F.size("added").alias("adds"), F.size(left).cast("bigint").alias("count"))


def start_cart_lines(spark: SparkSession, source: str, articles: DataFrame, out: str, available_now: bool = True,
                     files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table of cart lines under ``out`` current."""
    log = read_stream(spark, source, LOG_SCHEMA, files_per_trigger)
    with state_on_disk(spark):
        return keep_table(cart_lines(log, articles), f"{out}/cart_lines", f"{out}/_checkpoints/cart_lines", "cart-lines", available_now)


def current_cart_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines that carts hold now: ``cart_id, article, count``."""
    return current_rows(spark, f"{out}/cart_lines", ["cart_id", "article"], ["deleted", "adds"]).select("cart_id", "article", "count").filter("count > 0")


def cart_lines_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed cart feed and read the table of lines."""
    out = new_work_dir(spark, "carts")
    start_cart_lines(spark, table_glob(tables_dir, "shop_log"), read_table(spark, tables_dir, "articles"), out).awaitTermination()
    return current_cart_lines(spark, out)


CART_LINES_STREAM_SQL = f"SELECT cart_id, article, count FROM ({shop.CART_CONTENTS_SQL})"
