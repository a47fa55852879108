"""Property tests: jobs against short sequential models on generated inputs."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import log
from eventide.plans import gaming, shop

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _ledger_model(rows):
    level, out = {}, []
    for article, seq, action, amount in sorted(rows, key=lambda r: r[1]):
        lvl = level.get(article, 100)
        try:
            t = (amount or "").lstrip()
            sign = -1 if t[:1] == "-" else 1
            t = t[1:] if t[:1] in "+-" else t
            digits = ""
            for ch in t:
                if not ch.isdigit():
                    break
                digits += ch
            n = sign * int(digits) if digits else 0
        except ValueError:
            n = 0
        n = n or 1
        lvl = lvl - n if action == "pick" else min(lvl + n, 100)
        level[article] = lvl
        out.append((seq, lvl))
    return sorted(out)


movements = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["pick", "restock"]),
                               st.sampled_from(["3", "0", "", "x", " 2", "3.5", None, "10", "-4", "120"])),
                     min_size=1, max_size=25)


boards = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 2), st.sampled_from([50.0, 100.0, 150.0, 200.0])),
                  min_size=1, max_size=20)


@SETTINGS
@given(boards)
def test_top_k_matches_model(spark, rows):
    players = log(spark, [("players", 0, i, 0, str(i), json.dumps({"id": i, "name": f"p{i}"})) for i in range(1, 5)])
    scores = log(spark, [("score-events", 0, i, 10 + i, None, json.dumps({"playerId": p, "productId": g, "score": s}))
                         for i, (p, g, s) in enumerate(rows)])
    games = spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, name STRING")
    want = {}
    for p, g, s in rows:
        board = want.setdefault(g, [])
        if all(b[0] != s for b in board):
            board.append((s, p))
    expected = sorted((g, i + 1, s, p) for g, b in want.items()
                      for i, (s, p) in enumerate(sorted(b, key=lambda e: -e[0])[:3]))
    got = sorted((r.game_id, r.place, r.score, r.player_id)
                 for r in gaming.leaderboard_top3(scores, players, games).collect())
    assert got == expected


carts = st.lists(st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["added-to-cart", "deleted-from-cart"]),
                           st.sampled_from(["A", "B", "Z"])), min_size=1, max_size=20)


@SETTINGS
@given(carts)
def test_cart_contents_matches_model(spark, rows):
    arts = spark.createDataFrame([("A", 1.5, "a", None), ("B", 2.0, "b", None)],
                                 "id STRING, price DOUBLE, name STRING, description STRING")
    data = []
    for i, (c, t, a) in enumerate(rows):
        msg = {"type": t, "id": c, "article": a}
        if t == "added-to-cart":
            msg.update(name=a, count=7, price=9.0)
        data.append(("cart", i % 2, i, i, c, json.dumps(msg)))
    model = {}
    for c, t, a in rows:
        lines = model.setdefault(c, {})
        if t == "added-to-cart" and a in ("A", "B"):
            lines[a] = lines.get(a, 0) + 1
        elif t == "deleted-from-cart":
            lines.pop(a, None)
    want = sorted((c, a, n) for c, lines in model.items() for a, n in lines.items())
    got = sorted((r.cart_id, r.article, r["count"]) for r in shop.cart_contents(log(spark, data), arts).collect())
    assert got == want
