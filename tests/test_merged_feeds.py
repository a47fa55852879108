"""Small made-up cases for jobs that merge feeds or count pairs."""

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from eventide.plans import gaming, shop, telemetry
from eventide.sources.tables import read_table
from eventide.sources.topics import read_topic
from helpers import at, log
from oracle import tables_dir


def test_article_pairs_equal_a_plain_count(spark):
    r = random.Random(4)
    baskets = [[f"a{r.randrange(12)}" for _ in range(r.randrange(6))] for _ in range(60)] + [[f"a{i}" for i in range(300)]]
    value = lambda i, items: json.dumps({"id": f"o{i}", "status": "PAYED", "items": [{"article": a, "count": None} for a in items] + [{"article": None}]})
    rows = [("order", i % 3, i, i, None, value(i, b)) for i, b in enumerate(baskets)]
    rows += [("order", 0, 500 + i, 500 + i, None, value(i, ["late"])) for i in range(5)]  # an order is paid once
    got = {(x.article_a, x.article_b): (x.orders, x.orders_a, x.orders_b) for x in shop.articles_bought_together(log(spark, rows), block=7).collect()}
    one = Counter(a for b in baskets for a in set(b))
    both = Counter(p for b in baskets for p in combinations(sorted(set(b)), 2))
    assert got == {p: (n, one[p[0]], one[p[1]]) for p, n in both.items()}


def test_orders_known_to_one_service_are_reconciled(spark):
    order = lambda o, s, i, status: ("order", 0, o, s, None, json.dumps({"id": i, "status": status}))
    rows = [order(0, 5, "a", "PLACED"), order(1, 1, "a", "CREATED"), order(2, 9, "a", None), order(3, 1, "b", "SHIPPED"), order(4, 1, "c", "PLACED"),
            order(5, 1, "e", None), ("payment", 0, 0, 0, None, '{"orderRef":"c","status":"PAYED"}'), ("payment", 0, 1, 0, None, '{"orderRef":"d","status":"PAYED"}'),
            ("shipping", 0, 0, 0, None, '{"orderRef":"c","status":"SHIPPED"}')]
    got = {r.order_id: (r.published_status, r.expected_status, r.agrees) for r in shop.order_reconciliation(log(spark, rows)).collect()}
    assert got == {"a": ("PLACED", "PLACED", True), "b": ("SHIPPED", "CREATED", False), "c": ("PLACED", "SHIPPED", False), "d": (None, None, False),
                   "e": (None, "CREATED", False)}


def test_rekeyed_scores_have_gapless_offsets(spark, tmp_path):
    scores = read_table(spark, tables_dir("sf0.01"), "score_log")
    hot = F.when(F.col("offset") % 3 > 0, F.lit(b'{"playerId":5}')).otherwise(F.col("value"))
    gaming.write_scores_by_player(scores.withColumn("value", hot), str(tmp_path / "topic"))
    rows = read_topic(spark, str(tmp_path / "topic"), ["scores-by-player"]).collect()
    source = scores.withColumn("value", hot).select("partition", "offset", "timestamp", "value").distinct()
    assert len(rows) == source.filter("get_json_object(cast(value AS string), '$.playerId') IS NOT NULL").count() > 2000
    offsets = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        offsets.setdefault(r.partition, []).append(r)
    assert set(offsets) <= set(range(10))
    partition_of = {}
    for p, own in offsets.items():
        assert [r.offset for r in own] == list(range(len(own)))
        for r in own:
            assert partition_of.setdefault(bytes(r.key), p) == p
        for key in {bytes(r.key) for r in own}:
            times = [r.timestamp for r in own if bytes(r.key) == key]
            assert times == sorted(times)


def test_overlapping_sensor_answers_count_each_second_once(spark):
    rows = [("s", "temperature", at(5), [(1, 20.0), (2, None), (3, 21.0)]), ("s", "temperature", at(6), [(4, 22.0), (3, 21.5), (2, 20.5)]),
            ("s", "humidity", at(5), [(3, 0.5), (2, 0.4)]), ("s", "humidity", at(5), [(3, 0.5), (2, 0.4)]), ("s", "humidity", at(7), None),
            ("s", "humidity", at(8), []), ("t", "humidity", at(5), [(1, 0.3)]), ("s", "pressure", at(5), [(1, 1.0)])]
    df = spark.createDataFrame(rows, "station string, sensor string, polled_at timestamp, readings array<struct<time bigint, value double>>")
    got = sorted((r.station, r.measured_at.second, r.temperature, r.humidity) for r in telemetry.sensor_measurements(df).collect())
    assert got == [("s", 2, 20.5, 0.4), ("s", 3, 21.5, 0.5)]
