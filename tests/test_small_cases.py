"""Hand-worked cases for the jobs' rules, built from small literal rows."""

import json

from pyspark.sql import functions as F

from helpers import at, log
from eventide.functions.text import split_keep_inner
from eventide.plans import cards, gaming, prices, shop, telemetry


def test_top_k_keeps_first_arrival_of_a_tied_score(spark):
    players = log(spark, [("players", 0, i, 0, str(i), json.dumps({"id": i, "name": f"p{i}"})) for i in range(1, 5)])
    order = [(1, 900.0), (2, 900.0), (1, 800.0), (3, 700.0), (4, 750.0)]
    scores = log(spark, [("score-events", 0, i, 10 + i, None,
                          json.dumps({"playerId": p, "productId": 7, "score": s})) for i, (p, s) in enumerate(order)])
    games = spark.createDataFrame([(7, "Snake")], "id BIGINT, name STRING")
    top = gaming.leaderboard_top3(scores, players, games).orderBy("place").collect()
    assert [(r.player_id, r.score) for r in top] == [(1, 900.0), (1, 800.0), (4, 750.0)]
    board = gaming.leaderboard_changelog(scores, players, games).filter("offset = 4").orderBy("place").collect()
    assert [(r.player_id, r.score) for r in board] == [(1, 900.0), (1, 800.0), (4, 750.0)]


def test_scores_join_the_player_version_current_at_their_time(spark):
    players = log(spark, [("players", 0, 0, 1, "1", '{"id":1,"name":"A"}'), ("players", 0, 1, 5, "1", '{"id":1,"name":"B"}'),
                          ("players", 0, 2, 8, "1", None)])
    scores = log(spark, [("score-events", 0, i, s, None, json.dumps({"playerId": 1, "productId": 7, "score": 1.0}))
                         for i, s in enumerate([0, 3, 5, 9])])
    games = spark.createDataFrame([(7, None)], "id BIGINT, name STRING")
    rows = gaming.enriched_scores(scores, players, games, bucket_seconds=2).orderBy("offset").collect()
    assert [(r.offset, r.player_name) for r in rows] == [(1, "A"), (2, "B")]


def test_fraud_pattern(spark):
    rows = [(1, 0, 0.5), (1, 10_000, 600.0), (2, 0, 0.5), (2, 10_000, 20.0), (2, 20_000, 600.0),
            (3, 0, 1.0), (3, 10_000, 600.0), (4, 0, 0.5), (4, 10_000, 500.0),
            (5, 0, 0.5), (5, 61_000, 600.0), (6, 0, 0.5), (6, 50_000, 0.5), (6, 61_000, 600.0),
            (6, 61_000, 600.0)]
    tx = spark.createDataFrame(rows, "accountId BIGINT, timestamp BIGINT, amount DOUBLE")
    got = sorted((r.accountId, r.small_timestamp, r.timestamp) for r in cards.fraud_alerts(tx).collect())
    assert got == [(1, 0, 10_000), (6, 50_000, 61_000)]


def test_accounts_wake_up_after_three_quiet_days(spark):
    day = 86_400_000
    rows = [(1, 0, 5.0), (1, 3 * day, 6.0), (1, 3 * day + 1, 7.0), (2, 0, 5.0), (2, 3 * day - 1, 6.0), (3, 10 * day, 1.0), (3, 0, 1.0), (3, 20 * day, 1.0)]
    tx = spark.createDataFrame(rows, "accountId BIGINT, timestamp BIGINT, amount DOUBLE")
    got = sorted(tuple(r) for r in cards.custom_keyed_process(tx).collect())
    assert got == [(1, 0, 3 * day, 6.0), (3, 0, 10 * day, 1.0), (3, 10 * day, 20 * day, 1.0)]


def test_split_like_java(spark):
    df = spark.createDataFrame([("a, b,,a,,",), ("",), (",",)], "s STRING")
    got = [r[0] for r in df.select(split_keep_inner(F.col("s"))).collect()]
    assert got == [["a", " b", "", "a"], [""], []]


def test_price_runs_restart_when_a_month_recurs(spark):
    lines = spark.createDataFrame([("f", 1, "date,price"), ("f", 2, "2024-01-01,10"), ("f", 3, "2024-01-02,20"),
                                   ("f", 4, "bad"), ("f", 5, "2024-02-01,40\r"), ("f", 6, "2024-01-03,60")],
                                  "file STRING, line_no BIGINT, line STRING")
    runs = [(r.run, r.avg_price) for r in prices.price_month_runs(lines).orderBy("run").collect()]
    assert runs == [(1, 15.0), (2, 40.0), (3, 60.0)]
    months = sorted((str(r.month), r.avg_price) for r in prices.monthly_average_price(lines).collect())
    assert months == [("2024-01-01", 30.0), ("2024-02-01", 40.0)]


def _cart(kind, cart, article=None, count=None, price=None):
    d = {"type": kind, "id": cart}
    if article:
        d.update(article=article, name=article, count=count, price=price)
    return json.dumps(d)


def test_orders_from_cart_overwrite_and_delete(spark):
    rows = [("cart", 0, 0, 1, "c", _cart("added-to-cart", "c", "A", 1, 3.99)),
            ("cart", 0, 1, 2, "c", _cart("added-to-cart", "c", "A", 2, 3.99)),
            ("cart", 0, 2, 3, "c", _cart("added-to-cart", "c", "B", 1, 1.0)),
            ("cart", 0, 3, 4, "c", json.dumps({"type": "deleted-from-cart", "id": "c", "article": "B"})),
            ("cart", 0, 4, 5, "d", json.dumps({"type": "created-cart", "id": "d"}))]
    out = {r.cart_id: r for r in shop.orders_from_cart(log(spark, rows)).collect()}
    assert (out["c"].lines, out["c"].units, str(out["c"].total), out["c"].articles) == (1, 2, "7.98", ["A"])
    assert (out["d"].lines, out["d"].units, str(out["d"].total)) == (0, 0, "0.00")


def test_cart_contents_counts_adds_after_last_delete(spark):
    arts = spark.createDataFrame([("A", 2.5, "a", None)], "id STRING, price DOUBLE, name STRING, description STRING")
    rows = [("cart", 0, 0, 1, "c", _cart("added-to-cart", "c", "A", 5, 9.0)),
            ("cart", 0, 1, 2, "c", json.dumps({"type": "deleted-from-cart", "id": "c", "article": "A"})),
            ("cart", 0, 2, 3, "c", _cart("added-to-cart", "c", "A", 1, 9.0)),
            ("cart", 0, 3, 4, "c", _cart("added-to-cart", "c", "A", 2, 9.0)),
            ("cart", 0, 4, 5, "c", _cart("added-to-cart", "c", "Z", 1, 9.0))]
    out = shop.cart_contents(log(spark, rows), arts).collect()
    assert [(r.article, r["count"], str(r.line_total), str(r.cart_total)) for r in out] == [("A", 2, "5.00", "5.00")]


def _order(oid, status, street=None):
    return json.dumps({"id": oid, "firstName": "F", "lastName": "L", "street": street, "zipCode": None,
                       "city": None, "status": status, "price": 7.0, "items": []})


def test_order_status_ignores_steps_out_of_turn(spark):
    seq1 = ["CREATED", "PAYED", "PLACED", "SHIPPED"]
    seq2 = ["CREATED", "PLACED", "PAYED", "SHIPPED"]
    streets = ["Main St", "Late St", "Late St", "Final St"]
    rows = [("order", 0, i, i, "o1", _order("o1", s, streets[i])) for i, s in enumerate(seq1)]
    rows += [("order", 1, i, i, "o2", _order("o2", s)) for i, s in enumerate(seq2)]
    out = {r.order_id: r for r in shop.order_status(log(spark, rows)).collect()}
    assert out["o1"].status == "PLACED" and out["o2"].status == "SHIPPED"
    # the address follows records while the order is still CREATED, then freezes
    assert out["o1"].street == "Late St" and out["o1"].updated_at == at(2)


def test_payment_ledger_paid_is_final(spark):
    rows = [("order", 0, 0, 1, "o", _order("o", "PLACED")),
            ("payment", 0, 0, 2, "o", json.dumps({"id": "p", "orderRef": "o", "status": "PAYED", "statusBefore": "PAYABLE"})),
            ("order", 0, 1, 3, "o", _order("o", "PAYED"))]
    (r,) = shop.payment_ledger(log(spark, rows)).collect()
    assert (r.status, r.price, r.changes, r.paid_at) == ("PAYED", 7.0, 2, at(2))


def test_string_functions_blank_and_trim(spark):
    names = ["  Ada ", " ", " ", "Zoë9", ""]
    rows = [("players", 0, i, i, str(i), json.dumps({"id": i, "name": n})) for i, n in enumerate(names)]
    out = [(r.greeting, r.initial, r.name_length, r.has_digit)
           for r in gaming.string_functions(log(spark, rows)).orderBy("offset").collect()]
    assert out[0] == ("Hello Ada!", "A", 3, False)
    assert out[1][0] == "Hello unknown!" and out[1][1] is None
    assert out[2][0] == "Hello unknown!"
    assert out[3] == ("Hello Zoë9!", "Z", 4, True)
    assert out[4][0] == "Hello unknown!"


def test_json_encoding_keeps_nulls_and_plain_numbers(spark):
    rows = [("score-events", 0, 0, 0, None, '{"playerId":1,"productId":null,"score":1.0E7}'),
            ("score-events", 0, 1, 1, None, '{"playerId":2,"score":0.1}'),
            ("score-events", 0, 2, 2, None, '{"playerId":3,'),  # made up for the test: a truncated payload
            ("score-events", 0, 3, 3, None, '[1,2]')]
    out = gaming.json_functions(log(spark, rows)).orderBy("offset").collect()
    assert out[0].encoded == '{"playerId":1,"productId":null,"score":10000000.0}' and out[0].has_product
    assert out[1].encoded == '{"playerId":2,"productId":null,"score":0.1}' and not out[1].has_product
    assert [r.is_json for r in out] == [True, True, False, False] and out[2].encoded is None


def _iso(seconds):
    return (at(seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def test_avro_round_trip_keeps_odd_names(spark, tmp_path):
    names = ["  padded  ", "Zoë", None, "", "x" * 5000]
    rows = [("players", 0, i, i, str(i), json.dumps({"id": i, "name": n})) for i, n in enumerate(names)]
    snap = gaming.player_snapshot(log(spark, rows))
    gaming.write_players_avro(snap, str(tmp_path / "avro"))
    back = gaming.read_players_avro(spark, str(tmp_path / "avro"))
    assert sorted(back.collect()) == sorted(snap.collect())
    assert len(back.collect()) == 5


def test_order_state_jobs_match_sequential_models(spark):
    from eventide.sources.tables import read_table
    from models import order_status_model, payment_ledger_model
    from oracle import diff, tables_dir
    for folder in (tables_dir("sf0.01"), tables_dir("odd")):
        log = read_table(spark, folder, "shop_log")
        got, want = shop.order_status(log).collect(), order_status_model(log).collect()
        assert len(got) > 0 and diff(got, [tuple(r) for r in want]) == []
        got, want = shop.payment_ledger(log).collect(), payment_ledger_model(log).collect()
        assert len(got) > 0 and diff(got, [tuple(r) for r in want]) == []


def test_overlapping_subscriptions_deliver_once_without_moving_deliveries(spark):
    sent = [("a/b", b"x", 0, False, at(s)) for s in (0, 10, 20, 30, 40, 50)]
    broker = spark.createDataFrame([*sent, sent[1]], "topic string, payload binary, qos int, retained boolean, received_at timestamp")
    periods = [("ann", "a/b", 5, 20), ("ann", "a/+", 10, 15), ("ann", "#", 20, 30), ("ann", "a/#", 40, None), ("ann", "a/b", 45, 50),
               ("bob", "a/b", 30, 30), ("bob", "a/b", 50, None), ("bob", "a/b", 50, None), ("cid", "b/#", 0, None)]
    subscriptions = spark.createDataFrame([(who, f, at(a), None if b is None else at(b)) for who, f, a, b in periods],
                                          "subscriber string, topic_filter string, valid_from timestamp, valid_to timestamp")
    found = telemetry.deliver_to_subscribers(broker, subscriptions)
    assert sorted((r.subscriber, r.received_at) for r in found.collect()) == [*(("ann", at(s)) for s in (10, 20, 40, 50)), ("bob", at(50))]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[0]
