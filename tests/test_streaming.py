"""Streams give the batch result, across many micro-batches, restarts and replays."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from eventide.plans import cards, gaming, prices, shop
from eventide.sources.tables import read_table
from eventide.streaming import carts, deadlines, jobs
from eventide.streaming.apps import start_fraud, start_vitals, start_woken_accounts
from eventide.streaming.tables import current_rows, keep_table
from oracle import diff, duck_rows, tables_dir


def _split(df, path, parts):
    """Land a table as several files, in offset order, as a log would arrive."""
    (df.withColumn("_f", F.pmod(F.col("offset"), F.lit(parts))).repartition(parts, "_f").drop("_f")
       .write.mode("overwrite").parquet(path))


def test_table_of_players_survives_restart_and_replay(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.01"), "player_log")
    src, table, ck = (str(tmp_path / name) for name in ("src", "table", "ck"))
    for i in (1, 0, 2):  # later records land before earlier ones
        log.filter(F.pmod(F.col("offset"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(src)
        players = jobs.current_players_stream(jobs.read_stream(spark, src, jobs.LOG_SCHEMA))
        keep_table(players, table, ck, "players").awaitTermination()
        if i == 0:  # as if the query had stopped after writing its batch but before noting that it had
            for name in ("1", ".1.crc"):
                os.remove(f"{ck}/commits/{name}")
    got = current_rows(spark, table, ["player_id"], jobs.RECORD_ORDER).filter("present")
    want = gaming.current_players(log).collect()
    assert diff(got.select("player_id", "name", F.col("timestamp").alias("updated_at")).collect(), [tuple(r) for r in want]) == []


def test_order_table_matches_batch(spark):
    got = jobs.orders_latest_upsert_job(spark, tables_dir("sf0.01")).collect()
    want = shop.orders_latest(read_table(spark, tables_dir("sf0.01"), "shop_log")).collect()
    assert diff(got, [tuple(r) for r in want]) == []


def test_price_table_matches_batch(spark):
    got = jobs.price_files_stream_job(spark, tables_dir("sf0.01")).collect()
    assert diff(got, duck_rows(prices.MONTHLY_AVERAGE_PRICE_SQL, tables_dir("sf0.01"))) == []


def test_process_function_gives_the_same_rows_as_in_batch(spark, tmp_path):
    """Card payments land in three files, each in no order and some a file late."""
    tx = read_table(spark, tables_dir("sf0.01"), "card_transactions")
    src, out = str(tmp_path / "tx"), str(tmp_path / "out")
    lo, hi = tx.agg(F.min("timestamp"), F.max("timestamp")).first()
    late = F.when(F.xxhash64("accountId", "timestamp") % 10 == 0, 6 * 3600_000).otherwise(0)
    parts = tx.withColumn("file", F.floor((F.col("timestamp") + late - lo) * 3 / (hi - lo + 1)))
    for part in (parts.filter("file = 0"), parts.filter("file = 1"), parts.filter("file > 1"),
                 spark.createDataFrame([(-1, hi + 86_400_000, 1.0)], jobs.CARD_SCHEMA)):  # the last one only moves time forward
        part.select("accountId", "timestamp", "amount").orderBy(F.rand(1)).coalesce(1).write.mode("append").parquet(src)
        start_woken_accounts(spark, src, out, lateness="12 hours").awaitTermination()
    want = cards.custom_keyed_process(tx).collect()
    assert len(want) > 10
    assert diff(spark.read.parquet(f"{out}/woken_accounts").collect(), [tuple(r) for r in want]) == []


def test_fraud_stream_matches_batch(spark, tmp_path):
    tx = read_table(spark, tables_dir("sf0.01"), "card_transactions")
    later = spark.createDataFrame([(-1, 4_000_000_000_000, 1.0)], jobs.CARD_SCHEMA)  # moves time past all others
    src = str(tmp_path / "tx")
    cuts = [0, *tx.approxQuantile("timestamp", [0.3, 0.6], 0.01), 5e12]
    for lo, hi in zip(cuts, cuts[1:]):  # in time order between files, in none within a file
        part = tx.unionByName(later).where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
        part.orderBy(F.rand(1)).coalesce(1).write.mode("append").parquet(src)
    s = spark.readStream.schema(jobs.CARD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    q = (jobs.fraud_alert_stream(s).writeStream.format("memory").queryName("fraud_out")
         .option("checkpointLocation", str(tmp_path / "ck")).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT * FROM fraud_out").collect()
    want = cards.fraud_alerts(tx).collect()
    assert len(want) > 0
    assert diff(got, [tuple(r) for r in want]) == []


def test_fraud_stream_judges_late_transactions_in_time_order(spark, tmp_path):
    # made-up transactions: the small one arrives a file after the large one that follows it
    src, out = str(tmp_path / "tx"), str(tmp_path / "out")
    for rows in ([(1, 30_000, 600.0), (2, 5_000, 0.5), (2, 9_000, 700.0)], [(1, 10_000, 0.5), (1, 30_000, 600.0), (2, 7_000, None)],
                 [(3, 900_000, 5.0)]):
        spark.createDataFrame(rows, jobs.CARD_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        start_fraud(spark, src, out).awaitTermination()
    got = spark.read.parquet(f"{out}/fraud_alerts").collect()
    assert [tuple(r) for r in got] == [(1, 10_000, 0.5, 30_000, 600.0)]


def test_dedupe_stream_matches_batch(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.01"), "shop_log")
    src = str(tmp_path / "shop")
    log.repartition(4).write.parquet(src)  # in no order of time
    s = jobs.read_stream(spark, src, jobs.LOG_SCHEMA, files_per_trigger=1)
    q = (jobs.dedupe_stream(s).writeStream.format("memory").queryName("dedupe_out").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    want = shop.dedupe_redelivered_messages(log)
    got = spark.table("dedupe_out").select(want.columns).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want.collect()))


def test_message_counts_stream_matches_batch(spark, tmp_path):
    from eventide.plans import telemetry
    broker = read_table(spark, tables_dir("sf0.01"), "broker_messages")
    src = str(tmp_path / "broker")
    broker.repartition(4).write.parquet(src)
    s = spark.readStream.schema(jobs.BROKER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    q = (jobs.message_counts_stream(s).writeStream.format("memory").queryName("counts_out").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT * FROM counts_out").collect()
    want = telemetry.message_count_per_topic(broker).collect()
    assert diff(got, [tuple(r) for r in want]) == []


def _far_future(spark, log, topic_values):
    """Append rows far in the future so every window and join state is final."""
    rows = [(t, 99, 0, dt.datetime(2030, 1, 1), b"ZZ", v.encode()) for t, v in topic_values]
    return log.unionByName(spark.createDataFrame(rows, jobs.LOG_SCHEMA))


def _vitals(spark, pulses, temperatures):
    """Made-up vitals of one patient: pulses and temperatures at the given seconds after midnight."""
    midnight = dt.datetime(2024, 1, 1)

    def record(topic, offset, second, **more):
        at = midnight + dt.timedelta(seconds=second)
        value = json.dumps({"timestamp": f"{at:%Y-%m-%dT%H:%M:%S}.000Z", **more})
        return topic, 0, offset, at, b"P1", value.encode()

    rows = [record("pulse-events", i, s) for i, s in enumerate(pulses)]
    rows += [record("body-temp-events", i, s, temperature=t, unit="C") for i, (s, t) in enumerate(temperatures)]
    return spark.createDataFrame(rows, jobs.LOG_SCHEMA)


def test_vitals_job_counts_relanded_pulses_once_and_needs_no_later_fever(spark, tmp_path):
    calm = [(5, 39.0), (600, 36.5)]
    for name, pulses, copies, alerts in (("again", 60, 2, 0), ("fast", 95, 1, 1)):
        src, out = str(tmp_path / name), str(tmp_path / f"{name}-out")
        log = _vitals(spark, [i * 59 / pulses for i in range(pulses)] + [600], calm)
        for _ in range(copies):
            log.coalesce(1).write.mode("append").parquet(src)
        start_vitals(spark, src, out).awaitTermination()
        got = spark.read.schema("key STRING, value STRING, topic STRING").parquet(f"{out}/vital_alerts").collect()
        assert [(r["topic"], r["key"], json.loads(r["value"])["beats"]) for r in got] == [("vital-alerts", "P1", pulses)] * alerts


def test_unpaid_orders_match_batch_on_files_out_of_order(spark, tmp_path):
    log = _far_future(spark, read_table(spark, tables_dir("sf0.01"), "shop_log"), [("payment", '{"orderRef":"later","status":"PAYED"}')])
    src, out = str(tmp_path / "shop"), str(tmp_path / "out")
    late = F.when(F.xxhash64("partition", "offset") % 4 == 0, F.expr("INTERVAL 20 HOURS")).otherwise(F.expr("INTERVAL 0 HOURS"))
    at = F.col("timestamp") + late
    for lo, hi in ((dt.datetime(2020, 1, 1), dt.datetime(2026, 3, 15)), (dt.datetime(2026, 3, 15), dt.datetime(2031, 1, 1))):
        log.filter((at >= lo) & (at < hi)).coalesce(1).write.mode("append").parquet(src)
        for q in deadlines.start_unpaid_orders(spark, src, out):
            q.awaitTermination()
    for got, want in ((deadlines.reminders(spark, out), shop.payment_reminders(log)),
                      (deadlines.abandoned_per_article(spark, out), shop.abandoned_orders_per_article(log))):
        want_rows = [tuple(r) for r in want.collect()]
        assert len(want_rows) > 10 and diff(got.select(want.columns).collect(), want_rows) == []


def test_cpu_alerts_land_as_keyed_records(spark, tmp_path):
    from eventide.plans import telemetry
    broker = read_table(spark, tables_dir("sf0.01"), "broker_messages")
    src = str(tmp_path / "broker")
    broker.repartition(3).write.parquet(src)
    s = spark.readStream.schema(jobs.BROKER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    q = jobs.write_alert_topic(jobs.cpu_alert_stream(s.dropDuplicates()), "host", str(tmp_path / "alerts"),
                               str(tmp_path / "ck"))
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "alerts"))
    assert got.count() == telemetry.cpu_alerts(broker).count()
    assert got.filter(F.col("value").contains('"cpu_usage"')).count() == got.count()


def _land_in_time_order(df, path, days=7):
    """Write a log as files that arrive in time order, as a stream would receive it."""
    d = F.dayofmonth("timestamp")
    for lo in range(0, 35, days):
        df.filter((d >= lo) & (d < lo + days)).coalesce(1).write.mode("append").parquet(path)


def test_paid_counts_stream_restart_without_double_counting(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.01"), "shop_log")
    src, out = str(tmp_path / "shop"), str(tmp_path / "paid")
    _land_in_time_order(log, src)
    ck = str(tmp_path / "ck")
    for _ in range(2):  # a second run restarts from the checkpoint and must add nothing
        s = jobs.read_stream(spark, src, jobs.LOG_SCHEMA, files_per_trigger=2)
        q = (jobs.paid_orders_stream(s).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
        q.awaitTermination()
    want = shop.paid_payment_count(log).first()
    assert spark.read.parquet(out).count() == want.paid_orders
    s = jobs.read_stream(spark, src, jobs.LOG_SCHEMA, files_per_trigger=2)
    q = (jobs.paid_message_count_stream(s).writeStream.format("memory").queryName("paid_msgs").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ck2")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT paid_messages FROM paid_msgs").first()[0] == want.paid_messages


def test_cart_lines_are_counted_in_record_order_across_batches(spark, tmp_path):
    """The feed lands in three files; a tenth of the records, deletes among them, comes a file late."""
    folder = tables_dir("sf0.01")
    log, articles = read_table(spark, folder, "shop_log").filter("topic = 'cart'"), read_table(spark, folder, "articles")
    src, out = str(tmp_path / "shop"), str(tmp_path / "out")
    late = F.when(F.xxhash64("partition", "offset") % 10 == 0, F.expr("INTERVAL 20 HOURS")).otherwise(F.expr("INTERVAL 0 HOURS"))
    day = F.dayofmonth(F.col("timestamp") + late)
    for lo, hi in ((0, 10), (10, 20), (20, 40)):
        log.filter((day >= lo) & (day < hi)).coalesce(1).write.mode("append").parquet(src)
        carts.start_cart_lines(spark, src, articles, out).awaitTermination()
    want = shop.cart_contents(log, articles).select("cart_id", "article", "count").collect()
    assert diff(carts.current_cart_lines(spark, out).collect(), [tuple(r) for r in want]) == []


def test_apps_start_and_finish(spark, tmp_path):
    from eventide.streaming import apps
    folder = tables_dir("sf0.001")
    src = str(tmp_path / "shop")
    read_table(spark, folder, "shop_log").write.parquet(src)
    for q in apps.start_shop_analytics(spark, src, folder, str(tmp_path / "out")):
        q.awaitTermination()
        assert q.exception() is None
    want = shop.paid_payment_count(read_table(spark, folder, "shop_log")).first()
    assert spark.read.parquet(str(tmp_path / "out" / "paid_orders")).count() == want["paid_orders"] > 0
    assert current_rows(spark, str(tmp_path / "out" / "paid_messages"), [], ["paid_messages"]).first()[0] == want["paid_messages"]


def test_order_status_stream_matches_batch(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.01"), "shop_log")
    src, out = str(tmp_path / "shop"), str(tmp_path / "status")
    _land_in_time_order(log.dropDuplicates(["topic", "partition", "offset"]), src)

    def land(batch, batch_id):
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(out)

    s = jobs.read_stream(spark, src, jobs.LOG_SCHEMA, files_per_trigger=1)
    q = (jobs.order_status_stream(s).writeStream.foreachBatch(land).outputMode("update")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.read.parquet(out)
    latest = rows.groupBy("order_id").agg(F.max("batch").alias("batch"))
    final = rows.join(latest, ["order_id", "batch"]).drop("batch")
    want = shop.order_status(log)
    assert diff(final.select(*want.columns).collect(), [tuple(r) for r in want.collect()]) == []


def test_payment_ledger_stream_matches_batch(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.01"), "shop_log")
    src = str(tmp_path / "shop")
    _land_in_time_order(log.dropDuplicates(["topic", "partition", "offset"]), src)
    s = jobs.read_stream(spark, src, jobs.LOG_SCHEMA, files_per_trigger=1)
    q = (jobs.payment_ledger_stream(s).writeStream.format("memory").queryName("ledger_out").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    changes = spark.sql("SELECT * FROM ledger_out")
    final = (changes.groupBy("order_id").agg(F.max(F.struct("changes", "status", "price", "paid_at")).alias("l"))
             .select("order_id", "l.status", "l.price", "l.paid_at", "l.changes"))
    want = shop.payment_ledger(log).filter("changes > 0")
    assert diff(final.collect(), [tuple(r) for r in want.collect()]) == []
    firsts = changes.filter("changes = 1").select("status_before").distinct().collect()
    assert [r[0] for r in firsts] == ["CREATED"]


def test_cart_lines_need_no_python_call_per_line(spark, capsys):
    folder = tables_dir("sf0.001")
    lines = carts.cart_lines(read_table(spark, folder, "shop_log"), read_table(spark, folder, "articles"))
    lines.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
