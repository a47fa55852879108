"""Entry points that start the long-running streaming jobs with their default parameters.

Each function reads landed log files (or any log stream) from ``source``,
writes results under ``out`` and keeps checkpoints under ``out/_checkpoints``
so a restart resumes where the previous run stopped. ``available_now`` runs
over what has landed and stops (a backfill); otherwise the query keeps
running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.plans import cards
from eventide.sources.tables import read_table
from eventide.streaming import carts, jobs
from eventide.streaming.outbox import state_on_disk
from eventide.streaming.process import process_stream_by_key
from eventide.streaming.tables import keep_table
from eventide.streaming.vitals import vital_alert_stream


def _start(df: DataFrame, out: str, name: str, available_now: bool = True) -> StreamingQuery:
    w = (df.writeStream.queryName(name).format("parquet").option("path", f"{out}/{name}")
         .option("checkpointLocation", f"{out}/_checkpoints/{name}"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_vitals(spark: SparkSession, source: str, out: str, available_now: bool = True, lateness: str = "5 minutes") -> StreamingQuery:
    """Vital alerts with the default thresholds (90 beats per minute, 38 degrees, one minute).

    Alerts are appended to the topic ``vital-alerts`` under ``out``, as JSON records keyed by patient.
    """
    alerts = vital_alert_stream(jobs.read_stream(spark, source, jobs.LOG_SCHEMA), lateness=lateness)
    with state_on_disk(spark):
        return jobs.write_alert_topic(alerts, "patient", f"{out}/vital_alerts", f"{out}/_checkpoints/vital_alerts", "vital-alerts", available_now)


def start_fraud(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Fraud alerts with the default amounts (below 1.00, then above 500.00 within a minute)."""
    tx = spark.readStream.schema(jobs.CARD_SCHEMA).parquet(source)
    return _start(jobs.fraud_alert_stream(tx), out, "fraud_alerts", available_now=available_now)


def start_woken_accounts(spark: SparkSession, source: str, out: str, available_now: bool = True, lateness: str = "1 minute") -> StreamingQuery:
    """Accounts that pay again after three quiet days."""
    tx = spark.readStream.schema(jobs.CARD_SCHEMA).parquet(source)
    woken = process_stream_by_key(tx, "accountId", cards.ORDER, "timestamp", cards.WokenAccounts(), cards.WOKEN_SCHEMA, lateness)
    with state_on_disk(spark):
        return _start(woken, out, "woken_accounts", available_now)


def start_cpu_alerts(spark: SparkSession, source: str, out: str, available_now: bool = True) -> StreamingQuery:
    """CPU alerts above 0.8, appended to the topic ``cpu-alerts`` under ``out`` and keyed by host."""
    broker = jobs.read_stream(spark, source, jobs.BROKER_SCHEMA)
    return jobs.write_alert_topic(jobs.cpu_alert_stream(broker), "host", f"{out}/cpu_alerts", f"{out}/_checkpoints/cpu_alerts", "cpu-alerts",
                                  available_now)


def start_shop_analytics(spark: SparkSession, source: str, tables_dir: str, out: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """The shop's continuous jobs together: paid orders, the paid message count, cart lines and the order table.

    Read the last three with ``tables.current_rows``.
    """
    log = jobs.read_stream(spark, source, jobs.LOG_SCHEMA)
    keep = lambda df, name: keep_table(df, f"{out}/{name}", f"{out}/_checkpoints/{name}", name, available_now)
    return [_start(jobs.paid_orders_stream(log), out, "paid_orders", available_now),
            keep(jobs.paid_message_count_stream(log), "paid_messages"),
            carts.start_cart_lines(spark, source, read_table(spark, tables_dir, "articles"), out, available_now),
            keep(jobs.current_orders_stream(log), "orders")]
