"""Streaming versions of the jobs, replayable from landed log files.

Each job reads a log folder (or glob) as a file stream with a declared
schema, applies the same decoding as the batch job, and writes to a
checkpointed sink. With ``availableNow`` the stream processes what has
landed and stops, so the same code serves backfills and continuous runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans import gaming, media, prices, shop, telemetry
from eventide.session import new_work_dir, prepare
from eventide.sources.logs import RECORD_ORDER, decode, key_text
from eventide.sources.topics import declare_stream, derive_stream, keyed_records
from eventide.streaming.tables import current_rows, keep_table, latest_rows

LOG_SCHEMA = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY")
CARD_SCHEMA = "accountId BIGINT, timestamp BIGINT, amount DOUBLE"
BROKER_SCHEMA = "topic STRING, payload BINARY, qos INT, retained BOOLEAN, received_at TIMESTAMP"


def table_glob(tables_dir: str, name: str) -> str:
    """A stream path for a landed table that may be one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    prepare(spark)
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- tables of current rows

def current_players_stream(player_stream: DataFrame) -> DataFrame:
    """The last record of every player; ``present`` is false once the player is deleted."""
    return latest_rows(gaming.player_changelog(player_stream, with_copies=True), ["player_id"], RECORD_ORDER, ["present", "name"])


def current_orders_stream(shop_stream: DataFrame) -> DataFrame:
    """The last version of every order."""
    o = shop.feed(shop_stream, "order", with_copies=True).filter(F.col("id").isNotNull())
    o = o.withColumn("item_count", F.when(F.col("items").isNotNull(), F.size("items")).cast("int")).withColumnRenamed("id", "order_id")
    return latest_rows(o, ["order_id"], RECORD_ORDER, ["status", "price", "item_count", "city"])


def _kept(spark: SparkSession, results: DataFrame, name: str, keys: list[str], order: list[str]) -> DataFrame:
    """Run a stream over what has landed, keep its results in a new table, and read that."""
    root = new_work_dir(spark, name)
    _run(keep_table(results, f"{root}/table", f"{root}/checkpoint", name))
    return current_rows(spark, f"{root}/table", keys, order)


def current_players_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the players changelog into a table of current players and read the table."""
    players = current_players_stream(read_stream(spark, table_glob(tables_dir, "player_log"), LOG_SCHEMA))
    return _kept(spark, players, "players-table", ["player_id"], RECORD_ORDER).filter("present").select(
        "player_id", "name", F.col("timestamp").alias("updated_at"))


def orders_latest_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order topic into a table of current orders and read the table."""
    orders = current_orders_stream(read_stream(spark, table_glob(tables_dir, "shop_log"), LOG_SCHEMA))
    return _kept(spark, orders, "orders-table", ["order_id"], RECORD_ORDER).select(
        "order_id", "status", "price", "item_count", "city", F.col("timestamp").alias("updated_at"))


def price_files_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream price lines into a table of monthly means and read the table."""
    lines = read_stream(spark, table_glob(tables_dir, "price_lines"), "file STRING, line_no BIGINT, line STRING")
    means = _kept(spark, prices.monthly_average_price(lines), "price-means", ["file", "month"], ["days"])
    return means.select("file", "month", "avg_price", "days")


# ---------------------------------------------------------------- stateful fraud detection

FRAUD_STATE = "timestamps ARRAY<BIGINT>, amounts ARRAY<DOUBLE>, last_timestamp BIGINT, last_amount DOUBLE"
FRAUD_OUT = "accountId BIGINT, small_timestamp BIGINT, small_amount DOUBLE, timestamp BIGINT, amount DOUBLE"


def fraud_state_fn(small: float = 1.0, large: float = 500.0, within_ms: int = 60_000):
    """State function: per account, the transactions not yet judged and the last one judged.

    Transactions wait until the watermark passes them. No earlier one can
    arrive after that, so they are judged in the order (timestamp, amount),
    however they were spread over micro-batches. Exact copies count once.
    The state expires when a new transaction could no longer follow the last
    one within ``within_ms``.
    """
    def order(row):
        return row[0], row[1] is not None, row[1] or 0.0

    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (account,) = key
        waiting, last = set(), (None, None)
        if state.exists:
            timestamps, amounts, *last = state.get
            waiting = set(zip(timestamps, amounts))
        for rows in pdfs:
            waiting.update((int(t), None if pd.isna(a) else float(a)) for t, a in zip(rows["timestamp"], rows["amount"]))
        passed = state.getCurrentWatermarkMs()
        out = []
        for row in sorted((r for r in waiting if r[0] <= passed), key=order):
            if (None not in (*last, *row) and last[1] < small and row[1] > large and row[0] - last[0] < within_ms):
                out.append((account, *last, *row))
            last = row
        waiting = sorted((r for r in waiting if r[0] > passed), key=order)
        if waiting or last[0] + within_ms > passed:
            state.update(([t for t, _ in waiting], [a for _, a in waiting], *last))
            state.setTimeoutTimestamp(waiting[0][0] if waiting else last[0] + within_ms)
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["accountId", "small_timestamp", "small_amount", "timestamp", "amount"])

    return fn


def fraud_alert_stream(transactions: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """Fraud alerts as a stream keyed by account with expiring state.

    An alert is raised once the watermark has passed its transaction, so a
    replay gives the same alerts. Transactions may arrive in any order within
    the watermark delay.
    """
    t = (transactions.where("timestamp IS NOT NULL")
         .withColumn("event_time", F.timestamp_millis("timestamp")).withWatermark("event_time", watermark))
    return t.groupBy("accountId").applyInPandasWithState(
        fraud_state_fn(), FRAUD_OUT, FRAUD_STATE, "append", GroupStateTimeout.EventTimeTimeout)


# ---------------------------------------------------------------- continuous counts and alerts

def message_counts_stream(broker_stream: DataFrame) -> DataFrame:
    """Running count per topic, emitted in update mode; exact repeats count once."""
    return (broker_stream.dropDuplicates(["topic", "payload", "qos", "retained", "received_at"])
            .groupBy("topic").agg(F.count(F.lit(1)).alias("messages")))


def cpu_alert_stream(broker_stream: DataFrame, limit: float = 0.8) -> DataFrame:
    """CPU alerts over the live broker feed (stateless apart from de-duplication)."""
    return telemetry.cpu_alerts(broker_stream, limit)


def dedupe_stream(log_stream: DataFrame) -> DataFrame:
    """The first record, in record order, of every distinct (topic, key, value).

    In update mode a row replaces the one emitted before for the same message
    if an earlier record arrives late. The memory never expires.
    """
    return shop.dedupe_redelivered_messages(log_stream)


# ---------------------------------------------------------------- media

SEASON_LENGTH_SQL = """
SELECT c.partition, c.offset, c.change_key, c.title_id, t.title, coalesce(c.after.season_id, c.before.season_id) AS season_id,
       c.before.episode_count AS old_episode_count, c.after.episode_count AS new_episode_count, c.created AS created_at
FROM production_changes c JOIN title_versions t
  ON t.id = c.title_id AND t.valid_from <= c.created AND (t.valid_to IS NULL OR c.created < t.valid_to)
WHERE c.change_type = 'season_length'
"""


def season_changes_stream(spark: SparkSession, log_stream: DataFrame, title_log: DataFrame, path: str, checkpoint: str, lateness: str = "1 day"):
    """Declare the change feed and the titles by name and derive the season-length stream with SQL.

    Titles come from the landed ``title_log``. Copies of a record that land within ``lateness``
    count once. Returns the started query; the derived stream lands in ``path``.
    """
    log = log_stream.filter(F.col("topic") == "production_changes").withWatermark("timestamp", lateness)
    ch = decode(log.dropDuplicates(["partition", "offset", "timestamp"]), media.CHANGE_SCHEMA)
    ch = ch.select("partition", "offset", key_text("key").alias("change_key"), "v.*").withColumn("created", media.created())
    declare_stream(ch, "production_changes")
    declare_stream(media.title_versions(title_log), "title_versions")
    return derive_stream(spark, "season_length_changes", SEASON_LENGTH_SQL, path, checkpoint)


def watch_duration_stream(log_stream: DataFrame, within: str = "1 hour") -> DataFrame:
    """Starts joined to stops of the same session within the bound, with watermarks bounding both states."""
    w = decode(log_stream, media.WATCH_SCHEMA).select("topic", "v.*").withColumn("created", media.created()) \
        .filter(F.col("created").isNotNull() & F.col("session_id").isNotNull())
    st = (w.filter(F.col("topic") == "start_watching_events")
           .select("session_id", "title_id", F.col("created").alias("started_at"))
           .withWatermark("started_at", within))
    sp = (w.filter(F.col("topic") == "stop_watching_events")
           .select(F.col("session_id").alias("_sid"), F.col("created").alias("stopped_at"))
           .withWatermark("stopped_at", within))
    cond = ((F.col("session_id") == F.col("_sid")) & (F.col("stopped_at") >= F.col("started_at"))
            & (F.col("stopped_at") <= F.col("started_at") + F.expr(f"INTERVAL {within}")))
    return st.join(sp, cond, "inner").select(
        "session_id", "title_id", "started_at", "stopped_at",
        (F.unix_seconds("stopped_at") - F.unix_seconds("started_at")).alias("duration_seconds"))


def write_alert_topic(alerts: DataFrame, key: str, path: str, checkpoint: str, topic: str = "alerts",
                      available_now: bool = True):
    """Continuously append keyed JSON alert records (nulls kept) to a topic folder."""
    recs = keyed_records(alerts, key, alerts.columns, topic)
    w = recs.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).partitionBy("topic")
    return (w.trigger(availableNow=True) if available_now else w).start()


# ---------------------------------------------------------------- shop

def paid_message_count_stream(log_stream: DataFrame) -> DataFrame:
    """Running number of paid payment messages (complete mode); copies of a record count once."""
    p = shop.feed(log_stream.dropDuplicates(["topic", "partition", "offset"]), "payment")
    return p.filter(F.col("status") == "PAYED").groupBy().agg(F.count(F.lit(1)).alias("paid_messages"))


def paid_orders_stream(log_stream: DataFrame) -> DataFrame:
    """Orders at their first paid payment (append mode); count the sink for the running number of paid orders."""
    p = shop.feed(log_stream, "payment")
    return (p.filter((F.col("status") == "PAYED") & F.col("orderRef").isNotNull())
             .dropDuplicates(["orderRef"]).select("orderRef", "timestamp"))


ORDER_STATE = ("status STRING, first_name STRING, last_name STRING, street STRING, zip_code STRING, city STRING, "
               "changed_at TIMESTAMP, first_at TIMESTAMP")
ORDER_OUT = ("order_id STRING, status STRING, first_name STRING, last_name STRING, street STRING, zip_code STRING, "
             "city STRING, updated_at TIMESTAMP")
_NEXT_STEP = {"CREATED": "PLACED", "PLACED": "PAYED", "PAYED": "SHIPPED"}


def order_state_fn():
    """State function: per order, the status under CREATED, PLACED, PAYED, SHIPPED and the address.

    Records of a micro-batch are applied in record order; a step out of turn
    changes nothing, and the address follows records while the order is still
    CREATED. The state is one small row per order.
    """
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (oid,) = key
        st = list(state.get) if state.exists else ["CREATED", None, None, None, None, None, None, None]
        rows = pd.concat(list(pdfs)).sort_values(["timestamp", "partition", "offset"])
        for r in rows.itertuples(index=False):
            if st[7] is None:
                st[7] = r.timestamp
            changed = False
            if st[0] == "CREATED" and (r.street is not None or r.zipCode is not None or r.city is not None):
                st[1:6] = [r.firstName, r.lastName, r.street, r.zipCode, r.city]
                changed = True
            if r.status == _NEXT_STEP.get(st[0]):
                st[0] = r.status
                changed = True
            if changed:
                st[6] = r.timestamp
        state.update(tuple(st))
        yield pd.DataFrame([(oid, *st[:6], st[6] if st[6] is not None else st[7])],
                           columns=[c.split()[0] for c in ORDER_OUT.split(", ")])

    return fn


def order_status_stream(log_stream: DataFrame) -> DataFrame:
    """Current status and address per order, kept in per-order state (update mode)."""
    o = shop.orders(log_stream).select("id", *RECORD_ORDER, "status", "firstName", "lastName", "street", "zipCode",
                                       "city")
    return o.groupBy("id").applyInPandasWithState(order_state_fn(), ORDER_OUT, ORDER_STATE, "update",
                                                  GroupStateTimeout.NoTimeout)


LEDGER_STATE = "status STRING, price DOUBLE, paid_at TIMESTAMP, changes INT"
LEDGER_OUT = ("order_id STRING, status_before STRING, status STRING, price DOUBLE, paid_at TIMESTAMP, changes INT, "
              "changed_at TIMESTAMP")


def ledger_state_fn():
    """State function: one payment per order; order messages set price and PAYABLE, a paid payment is final.

    Emits one row per state change, carrying the status before it, as the
    payment service publishes them.
    """
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (oid,) = key
        st = list(state.get) if state.exists else ["CREATED", None, None, 0]
        rows = pd.concat(list(pdfs)).sort_values(["timestamp", "partition", "offset", "is_pay"])
        out = []
        for r in rows.itertuples(index=False):
            if st[0] == "PAYED":
                break
            before = st[0]
            if r.is_pay and r.status == "PAYED":
                st = ["PAYED", st[1], r.timestamp, st[3] + 1]
            elif not r.is_pay and not (st[0] == "PAYABLE" and _same(st[1], r.price)):
                st = ["PAYABLE", None if pd.isna(r.price) else float(r.price), st[2], st[3] + 1]
            else:
                continue
            out.append((oid, before, *st, r.timestamp))
        state.update(tuple(st))
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in LEDGER_OUT.split(", ")])

    return fn


def _same(a, b) -> bool:
    na, nb = a is None or pd.isna(a), b is None or pd.isna(b)
    return (na and nb) or (not na and not nb and float(a) == float(b))


def payment_ledger_stream(log_stream: DataFrame) -> DataFrame:
    """State changes of every order's payment, with the status before each change (append mode)."""
    o = (shop.orders(log_stream).filter(~F.col("status").eqNullSafe("CREATED"))
         .select(F.col("id").alias("order_id"), *RECORD_ORDER, F.lit(False).alias("is_pay"), "status", "price"))
    p = (shop.payments(log_stream).filter(F.col("orderRef").isNotNull())
         .select(F.col("orderRef").alias("order_id"), *RECORD_ORDER, F.lit(True).alias("is_pay"), "status",
                 F.lit(None).cast("double").alias("price")))
    return o.unionByName(p).groupBy("order_id").applyInPandasWithState(
        ledger_state_fn(), LEDGER_OUT, LEDGER_STATE, "append", GroupStateTimeout.NoTimeout)
