"""Sources and sinks round-trip the tables they read and write."""

from pyspark.sql import functions as F

from eventide.plans import gaming, prices, shop
from eventide.sources import prices as price_source
from eventide.sources.tables import read_table
from oracle import tables_dir


def test_price_csv_files_parse_like_price_lines(spark, tmp_path):
    lines = read_table(spark, tables_dir("sf0.01"), "price_lines")
    d = str(tmp_path / "csv")
    (lines.repartition(2, "file").sortWithinPartitions("file", "line_no").select("line")
          .write.text(d))
    got = price_source.read_price_files(spark, d, header=False).select("price_date", "price")
    want = price_source.price_rows(lines).select("price_date", "price")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_price_files_stream_gives_batch_monthly_means(spark, tmp_path):
    lines = read_table(spark, tables_dir("sf0.01"), "price_lines")
    d = str(tmp_path / "csv")
    lines.repartition(3).select("line").write.text(d)
    batch = prices.monthly_average(price_source.read_price_files(spark, d, header=False))
    s = price_source.stream_price_files(spark, d, header=False)
    q = (prices.monthly_average(s).writeStream.format("memory").queryName("monthly_out").outputMode("complete")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT file, month, avg_price, days FROM monthly_out").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, batch.collect()))


def test_typed_feeds_and_quarantine(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.01"), "shop_log")
    out = str(tmp_path / "feeds")
    shop.write_typed_feeds(log, out)
    decoded = shop.shop_feed_decode(log)
    bad = decoded.filter(~F.col("decoded")).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == bad
    carts = spark.read.parquet(f"{out}/cart")
    assert carts.count() == decoded.filter("decoded AND topic = 'cart'").count()


def test_landing_scores_twice_adds_nothing(spark, tmp_path):
    scores = gaming.land_scores(read_table(spark, tables_dir("sf0.01"), "score_log"))
    path = str(tmp_path / "landed")
    gaming.write_landed_scores(scores, path)
    gaming.write_landed_scores(scores, path)
    back = spark.read.parquet(path)
    assert back.count() == scores.count()
    assert back.select("event_date").distinct().count() == scores.select("event_date").distinct().count()


def test_decode_error_modes(spark):
    import pytest
    from helpers import log
    from eventide.sources.logs import decode, rejected
    # made up for the test: one good payload, one broken, one tombstone
    df = log(spark, [("t", 0, 0, 0, None, '{"a":1}'), ("t", 0, 1, 1, None, '{"a":'), ("t", 0, 2, 2, None, None)])
    assert decode(df, "a INT").count() == 1
    kept = decode(df, "a INT", on_error="empty").orderBy("offset").collect()
    assert [r.v.a if r.v else "null" for r in kept] == [1, None, None] and kept[1].v is not None
    assert [r.v for r in decode(df, "a INT", on_error="null").orderBy("offset").collect()][1] is None
    assert rejected(df).count() == 1
    with pytest.raises(Exception):
        decode(df, "a INT", on_error="fail").collect()


def test_branch_and_delivery_sinks(spark, tmp_path):
    from eventide.plans import telemetry
    from eventide.sources import topics
    folder = tables_dir("sf0.001")
    broker, subs = read_table(spark, folder, "broker_messages"), read_table(spark, folder, "subscriptions")
    telemetry.write_branches(broker, str(tmp_path / "branches"))
    per_branch = spark.read.parquet(str(tmp_path / "branches")).groupBy("branch").count()
    assert sorted(map(tuple, per_branch.collect())) == sorted(
        map(tuple, telemetry.route_telemetry_branches(broker).collect()))
    d = telemetry.deliver_to_subscribers(broker, subs)
    telemetry.write_deliveries(d, str(tmp_path / "deliveries"))
    assert spark.read.parquet(str(tmp_path / "deliveries")).count() == d.count()
    alerts = telemetry.cpu_alerts(broker)
    topics.publish(alerts, str(tmp_path / "topics"), "host", "cpu-alerts")
    assert spark.read.parquet(str(tmp_path / "topics")).filter("topic = 'cpu-alerts'").count() == alerts.count()
