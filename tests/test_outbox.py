"""The shop's published feeds and the streaming leaderboard, over several files, restarts and replays."""

import datetime as dt
import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import gaming
from eventide.sources.tables import read_table
from eventide.streaming import leaderboard, outbox
from helpers import at, log
from oracle import diff, duck_rows, tables_dir


def land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def forget_last_commit(checkpoint):
    """As if the query had stopped after writing its last batch but before noting that it had."""
    commits = sorted((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def test_outbox_equals_batch_jobs_across_files_and_restarts(spark, tmp_path):
    folder = tables_dir("sf0.001")
    shop, broker = read_table(spark, folder, "shop_log"), read_table(spark, folder, "broker_messages")
    src, out = str(tmp_path), str(tmp_path / "out")
    cut = broker.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    arrived = F.expr("max(timestamp) OVER (PARTITION BY topic, partition ORDER BY offset)")  # offsets rise as records arrive
    halves = shop.withColumn("later", arrived > cut)
    for later in (False, True):
        land(halves.where(F.col("later") == later).drop("later"), f"{src}/shop")
        land(broker.where((F.col("received_at") > cut) == later), f"{src}/broker")
        for q in outbox.start_outbox(spark, f"{src}/shop", f"{src}/broker", out):
            q.awaitTermination()
    for name in ("orders", "messages"):
        forget_last_commit(f"{out}/checkpoints/{name}")
    outbox.advance_clock(spark, out, dt.datetime(2026, 5, 1))
    for q in outbox.start_outbox(spark, f"{src}/shop", f"{src}/broker", out):
        q.awaitTermination()
    assert diff(outbox.published(spark, out).collect(), duck_rows(outbox.SHOP_OUTBOX_SQL, folder)) == []


def test_late_records_are_applied_in_record_order(spark, tmp_path):
    """Made-up orders: a price and a payment arrive a file after later records, and one record lands twice."""
    order = lambda offset, s, price, status="PLACED": ("order", 0, offset, s, None, f'{{"id":"o","status":"{status}","price":{price}}}')
    paid = lambda offset, s, ref="o": ("payment", 0, offset, s, None, f'{{"orderRef":"{ref}","status":"PAYED"}}')
    files = [[order(1, 30, 5.0), paid(1, 200)], [order(2, 10, 4.0), order(1, 30, 5.0), paid(2, 100), paid(3, 20, "unknown")]]
    src, out = str(tmp_path), str(tmp_path / "out")
    land(read_table(spark, tables_dir("sf0.001"), "broker_messages").limit(0), f"{src}/broker")
    for rows in [*files, []]:
        if rows:
            land(log(spark, rows), f"{src}/shop")
        else:
            outbox.advance_clock(spark, out, at(10 * 86400))
        for q in outbox.start_outbox(spark, f"{src}/shop", f"{src}/broker", out):
            q.awaitTermination()
    got = sorted((r.topic, r.record_key, r.record_time, r.value) for r in outbox.published(spark, out).where("topic <> 'paid-orders'").collect())
    # the payment at 100 s arrived after one at 200 s, so its minute was closed for the income
    assert got == [("income", "o", at(180), 5.0), ("payment-changes", "o", at(10), 4.0), ("payment-changes", "o", at(30), 5.0),
                   ("payment-changes", "o", at(100), 5.0), ("payment-changes", "unknown", at(20), None)]
    counts = {r.record_time: r.value for r in outbox.published(spark, out).where("topic = 'paid-orders'").collect()}
    assert counts == {at(0): 1.0, at(60): 1.0}


@pytest.mark.parametrize("seed", [1])
def test_boards_are_right_after_every_batch_in_any_order(spark, tmp_path, seed):
    folder = tables_dir("sf0.001")
    logs = {name: read_table(spark, folder, name).withColumn("file", F.pmod(F.xxhash64("offset", "timestamp", F.lit(seed)), F.lit(3)))
            for name in ("score_log", "player_log")}
    games, out = read_table(spark, folder, "games"), str(tmp_path / "out")
    for i in range(3):
        so_far = []
        for name, df in logs.items():
            land(df.where(F.col("file") == i).drop("file"), str(tmp_path / name))
            so_far.append(spark.read.parquet(str(tmp_path / name)))
        leaderboard.start_leaderboard(spark, str(tmp_path / "score_log"), str(tmp_path / "player_log"), games, out).awaitTermination()
        if i == 1:
            forget_last_commit(f"{out}/checkpoints/boards")
        got = [(r.game_id, r.place, r.score, r.player_id) for r in leaderboard.current_boards(spark, out).collect()]
        want = [(r.game_id, r.place, r.score, r.player_id) for r in gaming.leaderboard_top3(*so_far, games).collect()]
        assert len(want) > 10 and diff(got, want) == []


def test_late_player_records_correct_a_board(spark, tmp_path):
    """Made-up players: one turns out to have been deleted before its score, another to have existed."""
    score = lambda offset, s, player, points: ("score-events", 0, offset, s, None, f'{{"playerId":{player},"productId":1,"score":{points}}}')
    files = [([score(0, 10, 1, 50), score(1, 11, 2, 70), score(2, 12, 3, 90)], [("players", 0, 0, 0, "1", '{"id":1}'), ("players", 0, 1, 0, "2", '{"id":2}')]),
             ([score(3, 13, 1, 60)], [("players", 0, 2, 5, "2", None), ("players", 0, 3, 5, "3", '{"id":3}')])]
    boards = []
    for scores, players in files:
        land(log(spark, scores), str(tmp_path / "scores"))
        land(log(spark, players), str(tmp_path / "players"))
        leaderboard.start_leaderboard(spark, str(tmp_path / "scores"), str(tmp_path / "players"), spark.createDataFrame([(1,)], "id bigint"),
                                      str(tmp_path / "out")).awaitTermination()
        boards.append(sorted((r.place, r.score, r.player_id) for r in leaderboard.current_boards(spark, str(tmp_path / "out")).collect()))
    assert boards == [[(1, 70.0, 2), (2, 50.0, 1)], [(1, 90.0, 3), (2, 60.0, 1), (3, 50.0, 1)]]


class ListOfRows:
    """A list state that lives in memory."""

    def __init__(self):
        self.rows = []

    def get(self):
        return iter(self.rows)

    def appendList(self, rows):
        self.rows += rows

    def put(self, rows):
        self.rows = list(rows)

    def clear(self):
        self.rows = []


class Handle:
    def __init__(self):
        self.timers = []

    def getListState(self, name, schema):
        return ListOfRows()

    def registerTimer(self, at):
        self.timers.append(at)


def test_one_call_judges_the_scores_of_many_players():
    """Made-up scores: player 1 exists from time 10 on, player 2 only once a late record says so."""
    columns = ["game_id", "score", "at", "partition", "offset", "player_id", "present"]
    scores = leaderboard.ScoresOfPlayers()
    scores.init(Handle())
    first = pd.DataFrame([(7, 50.0, 5, 0, 0, 1, None), (7, 60.0, 15, 0, 1, 1, None), (7, 70.0, 15, 0, 2, 2, None), (0, 0.0, 10, 0, 0, 1, True)], columns=columns)
    late = pd.DataFrame([(0, 0.0, 12, 0, 1, 2, True)], columns=columns)
    found = [[(r.score, bool(r.counts)) for out in scores.handleInputRows((0,), iter([rows]), None) for r in out.itertuples()] for rows in (first, late)]
    assert found == [[(50.0, False), (60.0, True), (70.0, False)], [(70.0, True)]]


def test_one_timer_publishes_the_payments_of_many_orders():
    """Made-up events: a and b are placed and paid within the first minute, c is placed after the watermark."""
    columns = ["order_id", "is_payment", "partition", "offset", "timestamp", "status", "price", "in_time"]
    rows = [("a", False, 0, 0, at(1), "PLACED", 5.0, True), ("b", False, 0, 1, at(2), "PLACED", 7.0, True), ("a", True, 0, 0, at(3), "PAYED", None, True),
            ("b", True, 0, 1, at(4), "PAYED", None, True), ("c", False, 0, 2, at(300), "PLACED", 9.0, True), (None, False, 0, 0, at(400), None, None, True)]
    payments, handle = outbox.OrderPayments(), Handle()
    payments.init(handle)
    closed = int(pd.Timestamp(at(120)).tz_localize("UTC").timestamp() * 1000)
    watermark = SimpleNamespace(getCurrentWatermarkInMs=lambda: closed)
    assert list(payments.handleInputRows((0,), iter([pd.DataFrame(rows, columns=columns)]), watermark)) == []
    assert handle.timers == [closed - 60_000]
    (out,) = payments.handleExpiredTimer((0,), watermark, None)
    income = {r.record_key: r.value for r in out.itertuples() if r.topic == "income"}
    assert income == {"a": 5.0, "b": 7.0} and set(out["record_key"]) == {"a", "b"}
    assert [r[0] for r in payments.waiting.get()] == ["c"] and handle.timers[1:] == [closed + 240_000]
