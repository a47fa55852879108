"""Card-payment jobs: fraud pattern, running spend, per-account risk.

``card_transactions`` rows are (accountId, timestamp in epoch ms, amount).
Exact repeats count once; within an account rows are ordered by timestamp,
then amount. Sequential rules (the transaction just before, the running
total) are bucketed scans, so an account holding a large share of all rows
is processed by one task per hour of its activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import cents, money_sum
from eventide.operators import scans
from eventide.operators.sequences import followed_by
from eventide.operators.udfs import KeyedProcess, process_by_key
from eventide.sources.tables import read_table

HOUR_MS = 3_600_000
ORDER = ["timestamp", "amount"]


def transactions(cards: DataFrame) -> DataFrame:
    """Distinct transactions."""
    return cards.select("accountId", "timestamp", "amount").distinct()


def _hour(col: str = "timestamp"):
    return F.floor(F.col(col) / HOUR_MS).cast("bigint")


def fraud_alerts(cards: DataFrame, small: float = 1.00, large: float = 500.00,
                 within_ms: int = 60_000, blocks: int | None = None) -> DataFrame:
    """Transactions above ``large`` directly after one below ``small`` less than ``within_ms`` earlier.

    By default the scan is bucketed by hour; with ``blocks`` the transactions
    are first cut into that many equal-sized ranges, for accounts that are
    hot even within an hour.
    """
    t, bucket = transactions(cards), _hour()
    if blocks:
        t, bucket = scans.with_range_blocks(t, ["accountId"], ORDER, blocks), F.col("_block")
    hits = followed_by(t, ["accountId"], ORDER, bucket, "timestamp",
                       first=F.col("amount") < small, then=F.col("amount") > large, within=within_ms,
                       cols=["amount"])
    return hits.select("accountId", F.col("prev.timestamp").alias("small_timestamp"),
                       F.col("prev.amount").alias("small_amount"), "timestamp", "amount")


def running_spend_per_account(cards: DataFrame, blocks: int | None = None) -> DataFrame:
    """Running count and cent-exact total per account after each transaction (``blocks`` as in fraud_alerts)."""
    t, bucket = transactions(cards).withColumn("_c", cents(F.col("amount"))), _hour()
    if blocks:
        t, bucket = scans.with_range_blocks(t, ["accountId"], ORDER, blocks), F.col("_block")
    t = scans.sequence_number(t, ["accountId"], ORDER, bucket, out="running_count")
    t = scans.running_sum(t, ["accountId"], ORDER, bucket, "_c", "running_total")
    return t.select("accountId", "timestamp", "amount", "running_count",
                    F.col("running_total").cast("decimal(22,2)").alias("running_total"))


def transaction_amount_stats(cards: DataFrame) -> DataFrame:
    t = transactions(cards)
    return t.agg(F.count(F.lit(1)).alias("transactions"), money_sum(F.col("amount"), 22).alias("total"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                 F.avg("amount").alias("mean_amount"))


def account_risk_summary(cards: DataFrame) -> DataFrame:
    t = transactions(cards)
    per = t.groupBy("accountId").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum(F.col("amount"), 22).alias("total"),
        F.count_if(F.col("amount") < 1.0).alias("small"), F.count_if(F.col("amount") > 500.0).alias("large"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    alerts = fraud_alerts(cards).groupBy("accountId").agg(F.count(F.lit(1)).alias("alerts"))
    j = per.join(alerts, "accountId", "left")
    return j.select("accountId", "transactions", "total", "small", "large",
                    F.coalesce("alerts", F.lit(0).cast("bigint")).alias("alerts"), "first_ts", "last_ts")


# ---------------------------------------------------------------- keyed process functions

class WokenAccounts(KeyedProcess):
    """Reports the first payment of an account that has been quiet for some days."""

    def __init__(self, quiet_ms: int = 3 * 86_400_000):
        self.quiet_ms = quiet_ms

    def process(self, key, row, state, timers, emit):
        if state.pop("asleep", False):
            emit((key, state["last"], row.timestamp, row.amount))
        state["last"] = row.timestamp
        timers.clear()
        timers.add(row.timestamp + self.quiet_ms)

    def on_timer(self, key, when, state, emit):
        state["asleep"] = True


WOKEN_SCHEMA = "accountId BIGINT, quiet_since BIGINT, timestamp BIGINT, amount DOUBLE"


def custom_keyed_process(cards: DataFrame, fn: KeyedProcess | None = None, schema: str = WOKEN_SCHEMA) -> DataFrame:
    """Run a user's keyed process function over the card feed; by default, report accounts that wake up."""
    return process_by_key(transactions(cards), "accountId", ORDER, "timestamp", fn or WokenAccounts(), schema)


def _c(spark, d):
    return read_table(spark, d, "card_transactions")


def fraud_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_alerts(_c(spark, tables_dir))


def running_spend_per_account_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_spend_per_account(_c(spark, tables_dir))


def transaction_amount_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_amount_stats(_c(spark, tables_dir))


def account_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_risk_summary(_c(spark, tables_dir))


def custom_keyed_process_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return custom_keyed_process(_c(spark, tables_dir))


_TX_SQL = """
t AS (SELECT DISTINCT accountId, "timestamp", amount FROM card_transactions),
o AS (SELECT *, lag("timestamp") OVER w AS pt, lag(amount) OVER w AS pa,
             row_number() OVER w AS rn,
             sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)), 2)) OVER w AS rs
      FROM t WINDOW w AS (PARTITION BY accountId ORDER BY "timestamp", amount))
"""

FRAUD_ALERTS_SQL = "WITH " + _TX_SQL + """
SELECT accountId, pt AS small_timestamp, pa AS small_amount, "timestamp", amount
FROM o WHERE amount > 500 AND pa < 1.0 AND "timestamp" - pt < 60000
"""

RUNNING_SPEND_PER_ACCOUNT_SQL = "WITH " + _TX_SQL + """
SELECT accountId, "timestamp", amount, rn AS running_count, CAST(rs AS DECIMAL(22,2)) AS running_total FROM o
"""

TRANSACTION_AMOUNT_STATS_SQL = "WITH " + _TX_SQL + """
SELECT count(*) AS transactions,
       CAST(sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)), 2)) AS DECIMAL(22,2)) AS total,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount FROM t
"""

ACCOUNT_RISK_SUMMARY_SQL = "WITH " + _TX_SQL + """,
a AS (SELECT accountId, count(*) AS n FROM o WHERE amount > 500 AND pa < 1.0 AND "timestamp" - pt < 60000
      GROUP BY 1)
SELECT t.accountId, count(*) AS transactions,
       CAST(sum(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)), 2)) AS DECIMAL(22,2)) AS total,
       count(*) FILTER (WHERE amount < 1.0) AS small, count(*) FILTER (WHERE amount > 500.0) AS large,
       coalesce(max(a.n), 0) AS alerts, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM t LEFT JOIN a USING (accountId) GROUP BY t.accountId
"""

CUSTOM_KEYED_PROCESS_SQL = "WITH " + _TX_SQL + """
SELECT accountId, pt AS quiet_since, "timestamp", amount FROM o WHERE "timestamp" - pt >= 259200000
"""
