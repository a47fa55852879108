"""Orders that stay unpaid, found with a timer for every order.

An order is abandoned when it is unpaid an hour after it first appeared, and its customer is
reminded when it is unpaid an hour after it was placed. Both are decided once, when the
watermark has passed the deadline. Abandoned orders are then counted by article in a second stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from eventide.plans import shop
from eventide.streaming.jobs import LOG_SCHEMA, read_stream
from eventide.streaming.outbox import state_on_disk
from eventide.streaming.tables import current_rows, keep_table

ADDRESS = ["firstName", "lastName", "street", "zipCode", "city"]
EVENT = ("order_id STRING, is_payment BOOLEAN, timestamp TIMESTAMP, partition INT, offset BIGINT, status STRING, "
         + ", ".join(f"{c} STRING" for c in ADDRESS) + ", price DOUBLE, articles ARRAY<STRING>")
EVENT_COLUMNS = [c.split()[0] for c in EVENT.split(", ")]
DECISION = ("kind STRING, order_id STRING, due_at TIMESTAMP, first_name STRING, last_name STRING, street STRING, zip_code STRING, city STRING, "
            "price DOUBLE, articles ARRAY<STRING>")


class OrderDeadlines(StatefulProcessor):
    """Decides once per order whether it was abandoned and whether its customer is reminded."""

    def __init__(self, wait: pd.Timedelta) -> None:
        self.wait = wait

    def init(self, handle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", EVENT)
        self.decided = handle.getValueState("decided", "abandoned BOOLEAN, reminder BOOLEAN")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.decided.exists() and all(self.decided.get()):
            return iter([])
        for pdf in rows:
            single = pdf[EVENT_COLUMNS[:-1]].astype(object)
            events = [(*r, list(articles)) for r, articles in zip(single.where(single.notna(), None).itertuples(index=False), pdf["articles"])]
            self.events.appendList(events)
            for event in events:
                if not event[1]:
                    self.handle.registerTimer(int((event[2] + self.wait).timestamp() * 1000) + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = pd.Timestamp(timerValues.getCurrentWatermarkInMs(), unit="ms")
        done = dict(zip(("abandoned", "reminder"), self.decided.get() if self.decided.exists() else (False, False)))
        if all(done.values()):
            return
        events = sorted((tuple(e) for e in self.events.get()), key=lambda e: e[2:5])
        orders = [e for e in events if not e[1]]
        paid = min((e[2] for e in events if e[1]), default=None)
        out = []
        for kind, start in (("abandoned", orders[:1]), ("reminder", [e for e in orders if e[5] == "PLACED"][:1])):
            if done[kind] or not start or start[0][2] + self.wait >= passed:
                continue
            done[kind], due = True, start[0][2] + self.wait
            if paid is None or paid > due:
                order = start[0] if kind == "reminder" else [e for e in orders if e[2] <= due][-1]
                out.append((kind, key[0], due, *order[6:12], order[12]))
        self.decided.update((done["abandoned"], done["reminder"]))
        if all(done.values()):
            self.events.clear()
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in DECISION.split(", ")])

    def close(self) -> None:
        pass


def unpaid_orders(log_stream: DataFrame, wait: str = "1 hour", lateness: str = "1 day") -> DataFrame:
    """Abandoned orders and reminders of a log stream; start the query within ``state_on_disk``."""
    o = shop.feed(log_stream, "order", with_copies=True).filter("id IS NOT NULL").select(
        F.col("id").alias("order_id"), F.lit(False).alias("is_payment"), *EVENT_COLUMNS[2:12],
        F.transform(F.coalesce("items", F.array().cast("array<struct<article:string,name:string,price:double,count:int>>")), lambda i: i["article"]).alias("articles"))
    p = shop.feed(log_stream, "payment", with_copies=True).filter("orderRef IS NOT NULL AND status = 'PAYED'").select(
        F.col("orderRef").alias("order_id"), F.lit(True).alias("is_payment"), "timestamp", "partition", "offset", "status",
        *[F.lit(None).cast("string").alias(c) for c in ADDRESS], F.lit(None).cast("double").alias("price"), F.array().cast("array<string>").alias("articles"))
    events = o.unionByName(p).withWatermark("timestamp", lateness)
    return events.groupBy("order_id").transformWithStateInPandas(OrderDeadlines(pd.Timedelta(wait)), DECISION, "append", "EventTime")


def start_unpaid_orders(spark: SparkSession, source: str, out: str, available_now: bool = True, wait: str = "1 hour",
                        lateness: str = "1 day") -> list[StreamingQuery]:
    """Publish reminders and abandoned orders under ``out/unpaid`` and keep the abandoned orders of each article counted."""
    unpaid = unpaid_orders(read_stream(spark, source, LOG_SCHEMA), wait, lateness)
    w = (unpaid.writeStream.queryName("unpaid-orders").format("parquet").partitionBy("kind").option("path", f"{out}/unpaid")
         .option("checkpointLocation", f"{out}/_checkpoints/unpaid"))
    with state_on_disk(spark):
        first = (w.trigger(availableNow=True) if available_now else w).start()
        if available_now:
            first.awaitTermination()
        abandoned = read_stream(spark, f"{out}/unpaid", DECISION).filter("kind = 'abandoned'")
        article = F.explode(F.array_distinct("articles")).alias("article")
        counts = abandoned.select(article).filter("article IS NOT NULL").groupBy("article").agg(F.count(F.lit(1)).alias("abandoned_orders"))
        return [first, keep_table(counts, f"{out}/abandoned_per_article", f"{out}/_checkpoints/abandoned_per_article", "abandoned-per-article", available_now)]


def reminders(spark: SparkSession, out: str) -> DataFrame:
    """The reminders published so far."""
    return spark.read.schema(DECISION).parquet(f"{out}/unpaid").filter("kind = 'reminder'").drop("kind", "articles")


def abandoned_per_article(spark: SparkSession, out: str) -> DataFrame:
    """Abandoned orders of each article so far."""
    return current_rows(spark, f"{out}/abandoned_per_article", ["article"], ["abandoned_orders"])
