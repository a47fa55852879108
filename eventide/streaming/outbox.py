"""Everything the shop tells other systems, published continuously from one start.

Five feeds leave the shop: orders paid per minute, income per order and minute, every
change of an order's payment, stock changes and picked items. ``start_outbox`` runs them as
three streaming queries over the landed shop log and the broker's messages:

* ``orders`` keeps the open events of orders in state until the watermark has passed their
  minute, then applies them in record order. Orders share states in groups, since a call for
  every single order would cost more than the work itself;
* ``paid`` counts the orders that the first query reports as paid, by minute;
* ``messages`` turns single stock and shipping messages into records.

Records land in files grouped by the first level of their topic. Spark's file sink lists the
files of finished batches, so a query that stops half way neither loses nor repeats any.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans import shop, telemetry
from eventide.session import new_work_dir
from eventide.sources.tables import read_table
from eventide.streaming.jobs import BROKER_SCHEMA, LOG_SCHEMA, read_stream, table_glob

RECORD = "topic STRING, record_key STRING, record_time TIMESTAMP, value DOUBLE"
FIRST_PAID = "orders-first-paid"  # read by the query that counts paid orders, not published
MINUTE = 60_000_000  # microseconds
ORDER_GROUPS = 512
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CLOCK = "at TIMESTAMP"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Let queries started here keep their state in RocksDB, which states with timers need."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


EVENT = ("order_id STRING, is_payment BOOLEAN, partition INT, offset BIGINT, timestamp TIMESTAMP, status STRING, price DOUBLE, "
         "in_time BOOLEAN")
WAITING = "order_id STRING, at BIGINT, partition INT, offset BIGINT, is_payment BOOLEAN, status STRING, price DOUBLE, in_time BOOLEAN"
PAYMENT = "order_id STRING, status STRING, price DOUBLE, current_price DOUBLE, known BOOLEAN"


def mark_in_time(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Tell for the payments of a partition whether their minute was still open, with 5 s of grace, when they arrived.

    Time moves with paid payments, in the order of their offsets.
    """
    latest = state.get[0] if state.exists else -(1 << 62)
    rows = pd.concat(list(pdfs)).sort_values("offset", ignore_index=True)
    at = rows["timestamp"].astype("datetime64[us]").astype("int64").to_numpy()
    reached = np.maximum.accumulate(np.r_[latest, np.where(rows["status"] == "PAYED", at, latest)])
    rows["in_time"] = reached[:-1] < at - at % 60_000_000 + 65_000_000
    state.update((int(reached[-1]),))
    yield rows


def apply_events(order: str, events: list[tuple], payment: tuple) -> tuple[list[tuple], tuple]:
    """The records that an order's events publish, and its payment afterwards; a copy of an event counts once."""
    status, price, current, known = payment
    out, income, done = [], {}, set()
    versions = deque(e for e in events if not e[4])
    for _, at, partition, offset, is_payment, sent, sent_price, timely in events:
        if (is_payment, partition, offset) in done:
            continue
        done.add((is_payment, partition, offset))
        while is_payment and versions and versions[0][1] <= at:  # the order as it stood at the payment
            current, known = versions.popleft()[6], True
        if is_payment and sent == "PAYED" and timely and known:
            income.setdefault(at - at % MINUTE, []).append(current)
        before = status, price
        if status == "PAYED":
            continue
        if is_payment and sent == "PAYED":
            status = "PAYED"
            out.append((FIRST_PAID, order, at, None))
        elif not is_payment and sent != "CREATED":
            status, price = "PAYABLE", sent_price
        if (status, price) != before:
            out.append(("payment-changes", order, at, price))
    if versions:
        current, known = versions[-1][6], True
    for minute, prices in income.items():
        known_prices = [Decimal(repr(p)).quantize(Decimal("0.01"), ROUND_HALF_UP) for p in prices if p is not None]
        out.append(("income", order, minute, float(sum(known_prices)) if known_prices else None))
    return out, (status, price, current, known)


class OrderPayments(StatefulProcessor):
    """For a group of orders: publish payment changes, income by minute and the first payments.

    Events wait until the watermark has passed the end of their minute. None can arrive
    after that, so they are applied in record order.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", WAITING)
        self.payments = handle.getListState("payments", PAYMENT)

    def wake_after(self, events: list[tuple]) -> None:
        """Come back when the earliest minute of these events has ended."""
        first = min(e[1] for e in events)
        self.handle.registerTimer((first - first % MINUTE + MINUTE) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        new = new[new["order_id"].notna()]  # rows without an order only move time forward
        if len(new):
            new = new.assign(at=new["timestamp"].astype("datetime64[us]").astype("int64"))
            columns = (new[c.split()[0]].astype(object) for c in WAITING.split(", "))
            events = list(zip(*(c.where(c.notna(), None).tolist() for c in columns)))
            self.waiting.appendList(events)
            self.wake_after(events)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        closed = 1000 * timerValues.getCurrentWatermarkInMs()
        due, left = {}, []
        for e in {tuple(e) for e in self.waiting.get()}:
            if e[1] - e[1] % MINUTE + MINUTE <= closed:
                due.setdefault(e[0], []).append(e)
            else:
                left.append(e)
        if not due:
            return
        if left:
            self.waiting.put(left)
            self.wake_after(left)
        else:
            self.waiting.clear()
        payments = {p[0]: tuple(p[1:]) for p in self.payments.get()}
        out = []
        for order, events in due.items():
            events.sort(key=lambda e: (*e[1:5], not e[7]))
            records, payments[order] = apply_events(order, events, payments.get(order, ("CREATED", None, None, False)))
            out += records
        self.payments.put([(order, *p) for order, p in payments.items()])
        found = pd.DataFrame(out, columns=["topic", "record_key", "record_time", "value"])
        yield found.assign(record_time=pd.to_datetime(found["record_time"], unit="us"))

    def close(self) -> None:
        pass


def order_records(log: DataFrame, clock: DataFrame, lateness: str) -> DataFrame:
    """Payment changes, income and first payments from the order and payment topics."""
    o = shop.feed(log, "order", with_copies=True).where("id IS NOT NULL").selectExpr(
        "id AS order_id", "false AS is_payment", "partition", "offset", "timestamp", "status", "price", "true AS in_time")
    p = shop.feed(log, "payment", with_copies=True).where("orderRef IS NOT NULL").selectExpr(
        "orderRef AS order_id", "true AS is_payment", "partition", "offset", "timestamp", "status", "CAST(NULL AS DOUBLE) AS price",
        "true AS in_time")
    p = p.groupBy("partition").applyInPandasWithState(mark_in_time, EVENT, "latest BIGINT", "append", GroupStateTimeout.NoTimeout)
    ticks = clock.selectExpr("CAST(NULL AS STRING) AS order_id", "false AS is_payment", "0 AS partition", "0L AS offset", "at AS timestamp",
                             "true AS in_time")  # no null numbers: pandas would turn them into floats
    events = o.unionByName(p).unionByName(ticks, allowMissingColumns=True).withWatermark("timestamp", lateness)
    events = events.withColumn("order_group", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)))
    return events.groupBy("order_group").transformWithStateInPandas(OrderPayments(), RECORD, "append", "EventTime")


def message_records(log: DataFrame, broker: DataFrame, lateness: str) -> DataFrame:
    """Stock changes and picked items; copies of a message that land within ``lateness`` count once."""
    stock = telemetry.stock_readings(broker.withWatermark("received_at", lateness)).select(
        F.lit("stock-changes").alias("topic"), F.col("article").alias("record_key"), F.col("received_at").alias("record_time"),
        F.col("stock").cast("double").alias("value"))
    picked = shop.picked_items(log.withWatermark("timestamp", lateness)).select(
        F.col("out_topic").alias("topic"), F.lit(None).cast("string").alias("record_key"), F.col("timestamp").alias("record_time"),
        F.col("count").cast("double").alias("value"))
    return stock.unionByName(picked)


def paid_per_minute(first_paid: DataFrame, clock: DataFrame) -> DataFrame:
    """Number of orders first paid in each minute, once no more can follow."""
    ticks = clock.selectExpr("CAST(NULL AS STRING) AS record_key", "at AS record_time")
    r = first_paid.select("record_key", "record_time").unionByName(ticks).withWatermark("record_time", "1 minute")
    n = r.groupBy(F.window("record_time", "1 minute").alias("w")).agg(F.count("record_key").alias("n")).where("n > 0")
    return n.select(F.lit("paid-orders").alias("topic"), F.lit(None).cast("string").alias("record_key"),
                    F.col("w.start").alias("record_time"), F.col("n").cast("double").alias("value"))


def advance_clock(spark: SparkSession, out: str, at) -> None:
    """Tell the outbox under ``out`` that no record from before ``at``, less the lateness, will follow.

    Minutes are published once they can no longer change. While records arrive, their own
    times show this; when a feed rests or ends, the clock does.
    """
    spark.createDataFrame([(at,)], CLOCK).coalesce(1).write.mode("append").parquet(f"{out}/clock")


def start_outbox(spark: SparkSession, shop_source: str, broker_source: str, out: str, available_now: bool = True,
                 lateness: str = "1 day", files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start publishing all feeds under ``out``, or resume where the last run stopped.

    Records may arrive up to ``lateness`` after later ones. With ``available_now`` the
    queries handle what has landed and stop.
    """
    advance_clock(spark, out, dt.datetime(1970, 1, 1))  # a folder must exist before a stream can read it
    log = read_stream(spark, shop_source, LOG_SCHEMA, files_per_trigger)
    broker = read_stream(spark, broker_source, BROKER_SCHEMA, files_per_trigger)
    clock = spark.readStream.schema(CLOCK).parquet(f"{out}/clock")

    def start(records: DataFrame, name: str) -> StreamingQuery:
        w = (records.withColumn("feed", F.substring_index("topic", "/", 1)).writeStream.queryName(f"outbox-{name}").format("parquet")
             .partitionBy("feed").option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/checkpoints/{name}"))
        return (w.trigger(availableNow=True) if available_now else w).start()

    with state_on_disk(spark):
        queries = [start(order_records(log, clock, lateness), "orders")]
    queries.append(start(message_records(log, broker, lateness), "messages"))
    if available_now:
        queries[0].awaitTermination()
    first_paid = spark.readStream.schema(f"{RECORD}, feed STRING").parquet(f"{out}/orders").where(F.col("feed") == FIRST_PAID)
    return [*queries, start(paid_per_minute(first_paid, clock), "paid")]


def published(spark: SparkSession, out: str) -> DataFrame:
    """All records published under ``out``: ``topic, record_key, record_time, value``."""
    read = lambda name: spark.read.schema(f"{RECORD}, feed STRING").parquet(f"{out}/{name}")
    records = read("orders").where(F.col("feed") != FIRST_PAID).unionByName(read("messages")).unionByName(read("paid"))
    return records.drop("feed")


def shop_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the outbox over everything that has landed and read what it published."""
    out = new_work_dir(spark, "outbox")
    sources = [table_glob(tables_dir, name) for name in ("shop_log", "broker_messages")]
    latest = read_table(spark, tables_dir, "shop_log").agg(F.max("timestamp") + F.expr("INTERVAL 2 DAYS")).first()[0]
    for at in (None, latest):
        if at is not None:
            advance_clock(spark, out, at)
        for query in start_outbox(spark, *sources, out):
            query.awaitTermination()
    return published(spark, out)


SHOP_OUTBOX_SQL = f"""
SELECT 'paid-orders' AS topic, NULL AS record_key, window_start AS record_time, CAST(paid_orders AS DOUBLE) AS value
FROM ({shop.PAID_PAYMENTS_PER_MINUTE_SQL})
UNION ALL SELECT 'income', order_id, window_start, CAST(total_price AS DOUBLE) FROM ({shop.INCOME_PER_ORDER_WINDOW_SQL})
UNION ALL SELECT 'payment-changes', order_id, changed_at, price FROM ({shop.PAYMENT_STATUS_CHANGES_SQL})
UNION ALL SELECT 'stock-changes', record_key, received_at, CAST(json_extract(record_value, '$.value') AS DOUBLE)
          FROM ({telemetry.STOCK_CHANGE_RECORDS_SQL})
UNION ALL SELECT out_topic, NULL, (SELECT any_value("timestamp") FROM shop_log s WHERE s.topic = 'shipping' AND s.partition = p.partition
                                   AND s."offset" = p."offset"), TRY_CAST(payload AS DOUBLE) FROM ({shop.PICKED_ITEM_MESSAGES_SQL}) p
"""
