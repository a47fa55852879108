"""Generic operators on small literal inputs."""

import json

import pandas as pd
from pyspark.sql import functions as F

from helpers import log
from eventide.operators import sequences, transforms, udfs
from eventide.sources import topics


def _seq(spark, values, key="k"):
    return spark.createDataFrame([(key, i, float(v)) for i, v in enumerate(values)], "k STRING, o BIGINT, v DOUBLE")


def test_count_window_means(spark):
    df = _seq(spark, [1, 5, 2, 3, 7, 2, 4, 9, 3])
    out = sequences.count_window(df, ["k"], ["o"], 3, F.floor(F.col("o") / 2), [F.avg("v").alias("m")])
    assert [round(r.m, 6) for r in out.orderBy("chunk").collect()] == [round(8 / 3, 6), 4.0, round(16 / 3, 6)]


def test_reduce_stats_and_distinct(spark):
    df = spark.createDataFrame([(x,) for x in [8, 5, 9, 8, 6, 5]], "v INT")
    r = transforms.reduce_stats(df, "v").first()
    assert (r["count"], r["sum"], r["min"], r["max"]) == (6, 41, 5, 9)
    assert sorted(x.v for x in transforms.distinct_values(df, ["v"]).collect()) == [5, 6, 8, 9]
    kept = df.filter(F.col("v") > 6)
    assert transforms.reduce_stats(kept, "v").first()["sum"] == 25


def test_runs_versus_hash_aggregation(spark):
    df = spark.createDataFrame([("f", 1, 1, 10.0), ("f", 2, 1, 20.0), ("f", 3, 2, 40.0), ("f", 4, 1, 60.0)],
                               "k STRING, o BIGINT, month INT, price DOUBLE")
    runs = sequences.aggregate_runs(df, ["k"], ["o"], F.col("o"), F.col("month"), [F.avg("price").alias("a")])
    assert [(r.run_key, r.a) for r in runs.orderBy("run").collect()] == [(1, 15.0), (2, 40.0), (1, 60.0)]
    months = df.groupBy("month").agg(F.avg("price").alias("a"))
    assert sorted((r.month, r.a) for r in months.collect()) == [(1, 30.0), (2, 40.0)]


def test_concat_ordered_and_rank(spark):
    a = spark.createDataFrame([(5,), (1,)], "o BIGINT")
    b = spark.createDataFrame([(0,), (3,)], "o BIGINT")
    c = sequences.concat_ordered([a, b], ["o"], F.floor(F.col("o") / 2)).orderBy("position").collect()
    assert [r.o for r in c] == [1, 5, 0, 3] and [r.position for r in c] == [1, 2, 3, 4]
    scores = spark.createDataFrame([(1, None), (2, 5.0), (3, 7.0)], "id INT, s DOUBLE").withColumn(
        "s", F.coalesce("s", F.lit(0.0)))
    top = sequences.rank_and_limit(scores, [F.col("s").desc(), F.col("id")], 2).collect()
    assert [(r.place, r.id) for r in top] == [(1, 3), (2, 2)]


def test_latest_first_and_followed_by(spark):
    df = spark.createDataFrame([("k", 1, True, "A"), ("k", 5, True, "B"), ("k", 8, False, None),
                                ("j", 2, True, "X")], "k STRING, o BIGINT, present BOOLEAN, v STRING")
    latest = sequences.latest_by_key(df, ["k"], ["o"], ["v"], present="present").collect()
    assert [(r.k, r.v) for r in latest] == [("j", "X")]
    first = sequences.first_seen(df, ["k"], ["o"], ["v"]).orderBy("k").collect()
    assert [(r.k, r.v) for r in first] == [("j", "X"), ("k", "A")]


def test_branch_first_match_wins(spark):
    df = spark.createDataFrame([("Ada",), (" ",), ("Bob",)], "name STRING")
    out = transforms.branch(df, [("blank", F.trim("name") == ""), ("b", F.col("name").startswith("B")),
                                 ("any", F.lit(True))]).collect()
    assert [r.branch for r in out] == ["any", "blank", "b"]
    greet = transforms.merge(df.filter(F.trim("name") != "").select(F.concat(F.lit("Hello "), "name", F.lit("!")).alias("g")),
                             df.filter(F.trim("name") == "").select(F.lit("Hello unknown!").alias("g")))
    assert sorted(r.g for r in greet.collect()) == ["Hello Ada!", "Hello Bob!", "Hello unknown!"]


def test_explode_items_line_totals(spark):
    orders = spark.createDataFrame(
        [("x", [("lamp", 3, 7.5)]), ("y", [("rug", 2, 31.0), ("vase", 5, 1.2), ("lamp", 1, 7.5)])],
        "order_id STRING, items ARRAY<STRUCT<product_id: STRING, quantity: INT, price: DOUBLE>>")
    e = transforms.explode_items(orders, "items", ["order_id"], total=("quantity", "price"))
    assert sorted((r.product_id, r.line_total) for r in e.collect()) == [
        ("lamp", 7.5), ("lamp", 22.5), ("rug", 62.0), ("vase", 6.0)]


def test_user_functions(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 3.0), ("b", 1, 5.0)], "k STRING, o INT, v DOUBLE")
    double = udfs.map_udf(lambda s: s * 2, "double")
    assert sorted(r[0] for r in df.select(double("v")).collect()) == [4.0, 6.0, 10.0]

    def explode(pdf):
        return pd.DataFrame({"k": pdf["k"].repeat(2).values})
    assert udfs.flat_map(df, explode, "k STRING").count() == 6
    folded = udfs.fold_by_key(df, "k", ["o"], lambda: 0.0, lambda acc, r: acc + r.v,
                              lambda r, acc: (r.k, r.o, acc), "k STRING, o INT, total DOUBLE")
    assert sorted(tuple(r) for r in folded.collect()) == [("a", 1, 2.0), ("a", 2, 5.0), ("b", 1, 5.0)]


def test_tagged_decode_and_keyed_records(spark):
    rows = [("cart", 0, 0, 0, "c", json.dumps({"type": "added-to-cart", "id": "c"})),
            ("cart", 0, 1, 1, "c", json.dumps({"id": "c"})),
            ("cart", 0, 2, 2, "c", json.dumps({"type": "Added-To-Cart", "id": "c"})),
            ("cart", 0, 3, 3, "c", "{oops")]  # made up for the test: a broken payload
    d = topics.decode_tagged(log(spark, rows), "type", ["added-to-cart", "deleted-from-cart"])
    assert [r.kind for r in d.orderBy("offset").collect()] == ["added-to-cart", "unknown", "unknown", None]
    recs = topics.keyed_records(spark.createDataFrame([("h", None)], "k STRING, v DOUBLE"), "k", ["k", "v"])
    assert recs.first().value == '{"k":"h","v":null}'
    extended = topics.insert_rows(spark.createDataFrame([(1, "a")], "uuid INT, t STRING"), [{"uuid": 2}],
                                  "uuid INT, t STRING")
    assert sorted((r.uuid, r.t) for r in extended.collect()) == [(1, "a"), (2, None)]
