"""Bucketed scans agree with a plain sequential computation, for any bucket size."""

import random

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators import scans


def _data(spark, seed=7, n=400):
    rnd = random.Random(seed)
    # made-up keys with one hot key holding about a third of the rows, plus null keys and values
    rows = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((k, i * 3 + rnd.randint(0, 2), v))
    return spark.createDataFrame(rows, "k STRING, o BIGINT, v INT"), pd.DataFrame(rows, columns=["k", "o", "v"])


def _expected(pdf):
    out = {}
    for k, g in pdf.sort_values("o").groupby(pdf["k"].fillna("<null>"), sort=False):
        seen_max, prev, total, last = None, None, 0, None
        os_ = list(g["o"])
        for i, (o, v) in enumerate(zip(g["o"], g["v"])):
            vv = None if pd.isna(v) else int(v)
            total += 0 if vv is None else vv
            last = vv if vv is not None else last
            nxt = os_[i + 1] if i + 1 < len(os_) else None
            out[o] = dict(seq=i + 1, pmax=seen_max, prev=prev, sum=total, last=last, next=nxt)
            if vv is not None:
                seen_max = vv if seen_max is None else max(seen_max, vv)
            prev = o
    return out


def test_scans_match_sequential_model(spark):
    df, pdf = _data(spark)
    want = _expected(pdf)
    for width in (1, 7, 50, 10_000):
        b = F.floor(F.col("o") / width)
        r = scans.sequence_number(df, ["k"], ["o"], b)
        r = scans.prior_max(r, ["k"], ["o"], b, "v", "pmax")
        r = scans.previous_row(r, ["k"], ["o"], b, [], out="prev")
        r = scans.running_sum(r, ["k"], ["o"], b, F.coalesce("v", F.lit(0)), "rsum")
        r = scans.last_seen(r, ["k"], ["o"], b, ["v"])
        r = scans.next_value(r, ["k"], ["o"], b, "o", "next_o")
        for row in r.collect():
            e = want[row.o]
            assert row.seq_no == e["seq"]
            assert row.pmax == e["pmax"]
            assert (row.prev.o if row.prev else None) == e["prev"]
            assert row.rsum == e["sum"]
            assert row.last_v == e["last"]
            assert row.next_o == e["next"]


def test_global_sequence_over_buckets(spark):
    df, pdf = _data(spark, seed=3)
    r = scans.sequence_number(df, [], ["o"], F.floor(F.col("o") / 13), out="pos")
    got = [row.o for row in r.orderBy("pos").collect()]
    assert got == sorted(pdf["o"].tolist())
    assert [row.pos for row in r.orderBy("pos").collect()] == list(range(1, len(pdf) + 1))


def test_scans_over_range_blocks(spark):
    df, pdf = _data(spark, seed=11, n=600)
    want = _expected(pdf)
    from eventide.session import materialize
    blocked = materialize(scans.with_range_blocks(df, ["k"], ["o"], 7))
    assert blocked.select("_block").distinct().count() > 3
    b = F.col("_block")
    r = scans.sequence_number(blocked, ["k"], ["o"], b)
    r = scans.prior_max(r, ["k"], ["o"], b, "v", "pmax")
    r = scans.previous_row(r, ["k"], ["o"], b, [], out="prev")
    for row in r.collect():
        e = want[row.o]
        assert (row.seq_no, row.pmax, row.prev.o if row.prev else None) == (e["seq"], e["pmax"], e["prev"])


def test_jobs_agree_with_range_blocks(spark):
    from eventide.plans import cards, gaming, telemetry
    from eventide.sources.tables import read_table
    from oracle import diff, tables_dir
    folder = tables_dir("sf0.01")
    tx, scores, broker = (read_table(spark, folder, n) for n in ("card_transactions", "score_log", "broker_messages"))
    for plain, blocked in [(cards.running_spend_per_account(tx), cards.running_spend_per_account(tx, blocks=5)),
                           (gaming.score_chunks_per_player(scores), gaming.score_chunks_per_player(scores, blocks=5)),
                           (telemetry.latest_cpu_and_memory(broker),
                            telemetry.latest_cpu_and_memory(broker, blocks=5))]:
        want = plain.collect()
        assert len(want) > 0 and diff(blocked.collect(), [tuple(r) for r in want]) == []


def test_board_changelog_with_range_blocks(spark):
    from eventide.plans import gaming
    from eventide.sources.tables import read_table
    from oracle import diff, tables_dir
    s, p, g = (read_table(spark, tables_dir("sf0.01"), n) for n in ("score_log", "player_log", "games"))
    want = gaming.leaderboard_changelog(s, p, g).collect()
    got = gaming.leaderboard_changelog(s, p, g, blocks=6).collect()
    assert len(want) > 0 and diff(got, [tuple(r) for r in want]) == []
