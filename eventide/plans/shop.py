"""Online-shop jobs over the shop message log (cart, order, payment, shipping).

Every order change republishes the whole order, payments and shipments refer
to it by ``orderRef``, and carts are keyed by cart id. Jobs follow these
feeds in record order (timestamp, partition, offset). Per-order state
machines and per-cart logic are written as aggregations and joins on the
key, so the monitoring cart, which holds a large share of cart rows, and an
order republished many times are combined map-side, never gathered whole.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.functions.numbers import cents, money_sum
from eventide.operators import scans
from eventide.operators.joins import asof_join, versions_from_changelog
from eventide.plans import telemetry
from eventide.sources.logs import RECORD_ORDER, decode, is_json_object, records, text_of
from eventide.sources.tables import read_table

CART_SCHEMA = "type STRING, id STRING, article STRING, name STRING, count INT, price DOUBLE"
ORDER_SCHEMA = ("id STRING, firstName STRING, lastName STRING, street STRING, zipCode STRING, city STRING, "
                "status STRING, price DOUBLE, "
                "items ARRAY<STRUCT<article: STRING, name: STRING, price: DOUBLE, count: INT>>")
PAYMENT_SCHEMA = "id STRING, orderRef STRING, status STRING, statusBefore STRING"
SHIPPING_SCHEMA = ("status STRING, shippingIdentifier STRING, orderRef STRING, "
                   "items ARRAY<STRUCT<article: STRING, count: INT>>")
SCHEMAS = {"cart": CART_SCHEMA, "order": ORDER_SCHEMA, "payment": PAYMENT_SCHEMA, "shipping": SHIPPING_SCHEMA}
CART_KINDS = ["added-to-cart", "deleted-from-cart", "created-cart"]
ORDER_STEPS = ["CREATED", "PLACED", "PAYED", "SHIPPED"]


def record_order():
    """The record order as one comparable struct."""
    return F.struct(*[F.col(c) for c in RECORD_ORDER])


def feed(shop_log: DataFrame, topic: str, with_copies: bool = False) -> DataFrame:
    """Decoded records of one shop topic: partition, offset, timestamp and the message fields.

    Only the columns the decoding needs are read; the record key is not (the
    messages carry their ids). ``with_copies`` leaves records that landed twice to the caller.
    """
    columns = ["topic", "partition", "offset", "timestamp", "value"]
    df = shop_log.filter(F.col("topic") == topic).select(*columns) if with_copies else records(shop_log, topic, columns)
    d = decode(df, SCHEMAS[topic])
    return d.select("partition", "offset", "timestamp", "v.*")


def orders(shop_log: DataFrame) -> DataFrame:
    return feed(shop_log, "order").filter(F.col("id").isNotNull())


def payments(shop_log: DataFrame) -> DataFrame:
    return feed(shop_log, "payment")


def first_paid_orders(shop_log: DataFrame) -> DataFrame:
    """Each order's first order record with status PAYED, in record order."""
    o = orders(shop_log).filter(F.col("status") == "PAYED")
    cols = [c for c in o.columns if c not in RECORD_ORDER]
    first = o.groupBy("id").agg(F.min(F.struct(*RECORD_ORDER, *[c for c in cols if c != "id"])).alias("f"))
    return first.select("id", "f.*")


def first_paid_payments(shop_log: DataFrame) -> DataFrame:
    """Each orderRef's first payment record with status PAYED."""
    p = payments(shop_log).filter((F.col("status") == "PAYED") & F.col("orderRef").isNotNull())
    return (p.groupBy("orderRef").agg(F.min(F.struct(*RECORD_ORDER)).alias("f"))
             .select("orderRef", "f.*"))


def units_of(items: str = "items"):
    return F.aggregate(F.col(items), F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.coalesce(e["count"].cast("bigint"), F.lit(0).cast("bigint")))


# ---------------------------------------------------------------- decoding and feeds

def shop_feed_decode(shop_log: DataFrame) -> DataFrame:
    """Per record: whether it decodes, and its message kind (cart type or topic)."""
    df = records(shop_log, None, ["value"]).withColumn("_t", text_of("value"))
    ok = is_json_object(F.col("_t"))
    ctype = F.from_json("_t", "type STRING")["type"]
    kind = (F.when(~ok, None)
             .when(F.col("topic") == "cart",
                   F.when(ctype.isin(CART_KINDS), ctype).otherwise(F.lit("unknown")))
             .otherwise(F.col("topic")))
    return df.select("topic", "partition", "offset", ok.alias("decoded"), kind.alias("kind"))


def write_typed_feeds(shop_log: DataFrame, path: str) -> None:
    """One table per topic and cart kind, plus undecoded records with raw bytes."""
    df = records(shop_log).withColumn("_t", text_of("value"))
    ok = is_json_object(F.col("_t"))
    ctype = F.from_json("_t", "type STRING")["type"]
    df = df.withColumn("decoded", ok).withColumn(
        "kind", F.when(F.col("topic") == "cart",
                       F.when(ctype.isin(CART_KINDS), ctype).otherwise("unknown")).otherwise(F.col("topic")))
    df.filter(~F.col("decoded")).drop("_t").write.mode("errorifexists").parquet(f"{path}/quarantine")
    for topic, schema in SCHEMAS.items():
        t = df.filter(F.col("decoded") & (F.col("topic") == topic)).withColumn("v", F.from_json("_t", schema))
        out = t.select("kind", "partition", "offset", "timestamp", "key", "v.*")
        out.write.mode("errorifexists").partitionBy("kind").parquet(f"{path}/{topic}")


def order_line_items(shop_log: DataFrame) -> DataFrame:
    """One row per line item of every order message, with the line total."""
    o = feed(shop_log, "order")
    e = o.select("partition", "offset", F.col("id").alias("order_id"), "status",
                 F.posexplode("items").alias("pos", "it"))
    return e.select("partition", "offset", (F.col("pos") + 1).cast("int").alias("position"), "order_id", "status",
                    F.col("it.article").alias("article"), F.col("it.name").alias("name"),
                    F.col("it.price").alias("price"), F.col("it.count").alias("count"),
                    (F.col("it.count") * F.col("it.price")).alias("line_total"))


def array_functions(shop_log: DataFrame) -> DataFrame:
    """Item count, items total, article list, largest count and distinct articles per order message."""
    o = feed(shop_log, "order")
    items = F.col("items")
    both = F.filter(items, lambda e: e["count"].isNotNull() & e["price"].isNotNull())
    arts = F.transform(items, lambda e: e["article"])
    has = items.isNotNull()
    return o.select(
        "partition", "offset",
        F.when(has, F.size(items)).cast("int").alias("item_count"),
        F.when(has, F.aggregate(both, F.lit(0.0), lambda acc, e: acc + e["count"] * e["price"])).alias("items_total"),
        arts.alias("articles"),
        F.array_max(F.transform(items, lambda e: e["count"])).alias("max_count"),
        F.when(has, F.size(F.array_distinct(F.filter(arts, lambda a: a.isNotNull())))).cast("int")
         .alias("distinct_articles"))


def dedupe_redelivered_messages(shop_log: DataFrame) -> DataFrame:
    """First arrival of every distinct (topic, key, value) message.

    A partial aggregation keyed by the message keeps only the earliest row per
    task before the shuffle, so a message repeated all month costs one row per
    task, not one per copy.
    """
    first = (shop_log.groupBy("topic", "key", "value")
             .agg(F.min(F.struct(*RECORD_ORDER)).alias("f")))
    return first.select("topic", F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
                        F.col("f.timestamp").alias("timestamp"), "key", "value")


def tap_topic_metrics(shop_log: DataFrame, sink: str = "noop", path: str | None = None,
                      topics: list[str] | None = None) -> DataFrame:
    """Forward every row unchanged to ``sink`` and return per-topic metrics observed on the flow.

    The counts are Spark observed metrics, computed while the rows stream to
    the sink; no second pass over the data is made.
    """
    spark = shop_log.sparkSession
    if topics is None:
        topics = sorted(r[0] for r in shop_log.select("topic").distinct().collect())
    obs = Observation("shop_tap")
    exprs = []
    for i, t in enumerate(topics):
        is_t = F.col("topic") == t
        exprs += [F.count_if(is_t).alias(f"rows_{i}"),
                  F.count_if(is_t & F.col("key").isNull()).alias(f"nk_{i}"),
                  F.count_if(is_t & F.col("value").isNull()).alias(f"nv_{i}"),
                  F.coalesce(F.sum(F.when(is_t, F.coalesce(F.octet_length("value"), F.lit(0)))), F.lit(0))
                   .cast("bigint").alias(f"vb_{i}")]
    tapped = shop_log.observe(obs, *exprs)
    w = tapped.write.format(sink)
    w.mode("errorifexists").save(path) if path else w.mode("overwrite").save()
    m = obs.get
    rows = [(t, m[f"rows_{i}"], m[f"nk_{i}"], m[f"nv_{i}"], m[f"vb_{i}"]) for i, t in enumerate(topics)]
    return spark.createDataFrame(
        rows, "topic STRING, rows BIGINT, null_keys BIGINT, null_values BIGINT, value_bytes BIGINT")


def orders_latest(shop_log: DataFrame) -> DataFrame:
    """Latest version of every order (last record per order id)."""
    o = orders(shop_log)
    last = o.groupBy("id").agg(F.max(F.struct(*RECORD_ORDER, "status", "price", "items", "city")).alias("l"))
    return last.select(F.col("id").alias("order_id"), F.col("l.status").alias("status"),
                       F.col("l.price").alias("price"),
                       F.when(F.col("l.items").isNotNull(), F.size("l.items")).cast("int").alias("item_count"),
                       F.col("l.city").alias("city"), F.col("l.timestamp").alias("updated_at"))


# ---------------------------------------------------------------- payments and revenue

def paid_payment_count(shop_log: DataFrame) -> DataFrame:
    p = payments(shop_log).filter(F.col("status") == "PAYED")
    return p.agg(F.countDistinct("orderRef").alias("paid_orders"), F.count(F.lit(1)).alias("paid_messages"))


def paid_payments_per_minute(shop_log: DataFrame) -> DataFrame:
    f = first_paid_payments(shop_log)
    return (f.groupBy(F.window("timestamp", "1 minute").alias("w"))
             .agg(F.count(F.lit(1)).alias("paid_orders"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "paid_orders"))


def paid_order_revenue(shop_log: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Revenue of paid orders, each once, priced by an order message past CREATED near the payment."""
    pay = first_paid_payments(shop_log).select("orderRef", F.col("timestamp").alias("paid_ts"))
    o = orders(shop_log).filter(~F.col("status").eqNullSafe("CREATED")).select("id", *RECORD_ORDER, "price")
    j = pay.join(o, (pay["orderRef"] == o["id"])
                 & (o["timestamp"] >= pay["paid_ts"] - F.expr(f"INTERVAL {within_seconds} SECONDS"))
                 & (o["timestamp"] <= pay["paid_ts"] + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    first = j.groupBy("orderRef").agg(F.min(F.struct(*RECORD_ORDER, "price")).alias("f"))
    return first.agg(F.count(F.lit(1)).alias("orders"), money_sum(F.col("f.price")).alias("revenue"))


def paid_order_revenue_per_message(shop_log: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Revenue counting every paid payment message against every order message within a minute."""
    pay = payments(shop_log).filter(F.col("status") == "PAYED").select("orderRef", F.col("timestamp").alias("pt"))
    o = orders(shop_log).select("id", "timestamp", "price")
    j = pay.join(o, (pay["orderRef"] == o["id"])
                 & (o["timestamp"] >= pay["pt"] - F.expr(f"INTERVAL {within_seconds} SECONDS"))
                 & (o["timestamp"] <= pay["pt"] + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    return j.agg(F.count(F.lit(1)).alias("pairs"), money_sum(F.col("price")).alias("revenue"))


def article_revenue(shop_log: DataFrame) -> DataFrame:
    """Units and revenue per article over paid orders, each order once."""
    f = first_paid_orders(shop_log)
    it = f.select(F.explode("items").alias("it")).select("it.*").filter(
        F.col("article").isNotNull() & F.col("count").isNotNull() & F.col("price").isNotNull())
    return it.groupBy("article").agg(
        F.sum(F.col("count").cast("bigint")).alias("units"),
        F.sum(F.col("count").cast("decimal(10,0)") * cents(F.col("price"))).cast("decimal(20,2)").alias("revenue"))


def income_per_order_window(shop_log: DataFrame, size: str = "60 seconds", grace_seconds: int = 5,
                            offset_block_rows: int = 1 << 20) -> DataFrame:
    """Per order and minute: paid payments joined to the order price current at payment time.

    Late payments (their window closed by an earlier payment in the same
    partition, with grace) are dropped, as a stream with a grace period would.
    """
    p = payments(shop_log).filter((F.col("status") == "PAYED") & F.col("orderRef").isNotNull())
    p = p.withColumn("w", F.window("timestamp", size))
    p = scans.prior_max(p, ["partition"], ["offset"], scans.offset_block("offset", offset_block_rows),
                        "timestamp", "_st")
    p = p.filter(F.col("_st").isNull()
                 | (F.col("_st") < F.col("w.end") + F.expr(f"INTERVAL {grace_seconds} SECONDS")))
    o = orders(shop_log).select(F.col("id").alias("oid"), *RECORD_ORDER, "price")
    o = o.join(payments(shop_log).filter(F.col("status") == "PAYED").select(F.col("orderRef").alias("oid")), "oid", "left_semi")
    versions = versions_from_changelog(o.withColumn("present", F.lit(True)), "oid", RECORD_ORDER,
                                       "timestamp", "present", ["price"], numbered=False)
    j = asof_join(p.select("orderRef", *RECORD_ORDER, "w"), versions.withColumnRenamed("price", "oprice"),
                  "orderRef", "timestamp", ["oprice"], version_key="oid")
    return (j.groupBy(F.col("orderRef").alias("order_id"), F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"))
             .agg(F.count(F.lit(1)).alias("payments"), money_sum(F.col("oprice")).alias("total_price"),
                  F.max(F.struct(*RECORD_ORDER, "oprice")).alias("l"))
             .select("order_id", "window_start", "window_end", "payments", "total_price",
                     F.col("l.oprice").alias("last_price")))


def items_sold_per_window(shop_log: DataFrame, size: str = "1 hour") -> DataFrame:
    f = first_paid_orders(shop_log).withColumn("units", units_of())
    return (f.groupBy(F.window("timestamp", size).alias("w"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "units"))


def _normalise(s: pd.Series, squeeze: bool) -> pd.Series:
    def one(x):
        if x is None:
            return None
        y = unicodedata.normalize("NFC", unicodedata.normalize("NFC", x).strip().lower())
        return "".join(y.split()) if squeeze else y
    return s.map(one)


@F.pandas_udf(StringType())
def normalise_text(s: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return _normalise(s, False)


@F.pandas_udf(StringType())
def normalise_zip(s: pd.Series) -> pd.Series:
    """As normalise_text, and without any inner white space."""
    return _normalise(s, True)


def items_sold_per_address(shop_log: DataFrame) -> DataFrame:
    """Units in paid orders per normalised (street, zip code, city).

    Orders are first reduced per raw address spelling (a partial
    aggregation), so the Python normaliser only sees distinct spellings.
    """
    f = first_paid_orders(shop_log).withColumn("units", units_of())
    raw = f.groupBy("street", "zipCode", "city").agg(F.count(F.lit(1)).alias("o"), F.sum("units").alias("u"))
    norm = raw.select(normalise_text("street").alias("street"), normalise_zip("zipCode").alias("zip_code"),
                      normalise_text("city").alias("city"), "o", "u")
    return norm.groupBy("street", "zip_code", "city").agg(
        F.sum("o").cast("bigint").alias("orders"), F.sum("u").cast("bigint").alias("units"))


def abandoned_orders_per_article(shop_log: DataFrame, timeout: str = "1 hour") -> DataFrame:
    """Per article, orders still unpaid ``timeout`` after they first appeared.

    Orders younger than the timeout at the end of the log are undecided and
    left out; the end of the log is a scalar subquery.
    """
    # re-landed copies repeat a row, which changes no maximum: no de-duplication needed
    end = shop_log.select(F.max("timestamp")).scalar()
    iv = F.expr(f"INTERVAL {timeout}")
    o = orders(shop_log)
    firsts = o.groupBy("id").agg(F.min("timestamp").alias("first_at")).withColumn("deadline", F.col("first_at") + iv)
    decided = firsts.filter(F.col("deadline") <= end)
    paid = (payments(shop_log).filter(F.col("status") == "PAYED")
            .select(F.col("orderRef").alias("id"), F.col("timestamp").alias("paid_at")))
    paid_in_time = decided.join(paid, "id").filter(F.col("paid_at") <= F.col("deadline")).select("id")
    abandoned = decided.join(paid_in_time, "id", "left_anti")
    last = (o.join(abandoned, "id").filter(F.col("timestamp") <= F.col("deadline"))
             .groupBy("id").agg(F.max(F.struct(*RECORD_ORDER, "items")).alias("l")))
    arts = last.select("id", F.explode("l.items.article").alias("article")).filter(F.col("article").isNotNull())
    return arts.groupBy("article").agg(F.countDistinct("id").alias("abandoned_orders"))


def payment_reminders(shop_log: DataFrame, wait: str = "1 hour") -> DataFrame:
    """A reminder for every placed order still unpaid after ``wait``, with what the message needs.

    Orders placed less than ``wait`` before the end of the log are left for later.
    """
    end = shop_log.select(F.max("timestamp")).scalar()
    details = {"firstName": "first_name", "lastName": "last_name", "street": "street", "zipCode": "zip_code", "city": "city", "price": "price"}
    placed = (orders(shop_log).filter(F.col("status") == "PLACED").groupBy(F.col("id").alias("order_id"))
              .agg(F.min(F.struct(*RECORD_ORDER, *details)).alias("p")))
    due = placed.withColumn("due_at", F.col("p.timestamp") + F.expr(f"INTERVAL {wait}")).filter(F.col("due_at") <= end)
    paid = first_paid_payments(shop_log).select(F.col("orderRef").alias("order_id"), F.col("timestamp").alias("paid_at"))
    unpaid = due.join(paid, "order_id", "left").filter(F.col("paid_at").isNull() | (F.col("paid_at") > F.col("due_at")))
    return unpaid.select("order_id", "due_at", *[F.col(f"p.{c}").alias(name) for c, name in details.items()])


def shop_daily_kpis(shop_log: DataFrame) -> DataFrame:
    """Per UTC day: active carts, orders placed, orders paid and paid revenue."""
    # the set of days is the same with or without re-landed copies
    days = shop_log.select(F.to_date("timestamp").alias("day")).distinct()
    carts = (feed(shop_log, "cart").filter(F.col("id").isNotNull())
             .groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("id").alias("active_carts")))
    o = orders(shop_log)
    placed = (o.filter(F.col("status") == "PLACED").groupBy("id").agg(F.min(F.struct(*RECORD_ORDER)).alias("f"))
              .groupBy(F.to_date("f.timestamp").alias("day")).agg(F.count(F.lit(1)).alias("placed_orders")))
    paid = (first_paid_orders(shop_log).groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("paid_orders"), money_sum(F.col("price")).alias("paid_revenue")))
    out = days.join(carts, "day", "left").join(placed, "day", "left").join(paid, "day", "left")
    return out.select("day", F.coalesce("active_carts", F.lit(0)).alias("active_carts"),
                      F.coalesce("placed_orders", F.lit(0)).alias("placed_orders"),
                      F.coalesce("paid_orders", F.lit(0)).alias("paid_orders"),
                      F.coalesce("paid_revenue", F.lit(0).cast("decimal(20,2)")).alias("paid_revenue"))


def heavy_hitter_articles(shop_log: DataFrame, k: int = 20) -> DataFrame:
    """The k articles added to carts most often, with their add counts.

    Counting per article is a partial aggregation whose size is bounded by
    the catalogue, so the counts are exact at no extra cost over a sketch.
    """
    c = feed(shop_log, "cart").filter((F.col("type") == "added-to-cart") & F.col("article").isNotNull())
    counts = c.groupBy("article").agg(F.count(F.lit(1)).cast("double").alias("adds_estimate"))
    return counts.orderBy(F.col("adds_estimate").desc(), F.col("article")).limit(k)


# ---------------------------------------------------------------- carts and order state

def cart_contents(shop_log: DataFrame, articles: DataFrame) -> DataFrame:
    """Cart lines as the shopping service keeps them.

    Each accepted add raises a line by one and a delete removes it, so a
    line's count is the number of catalogue adds after its last delete. Adds are
    counted by hour; only those in the hour of the last delete are compared with
    it one by one, so a cart with a large share of the feed is spread over its hours.
    """
    c = (feed(shop_log, "cart")
         .filter(F.col("id").isNotNull() & F.col("article").isNotNull()
                 & F.col("type").isin("added-to-cart", "deleted-from-cart"))
         .select(F.col("id").alias("cart_id"), "article", "type", record_order().alias("ord"), F.date_trunc("hour", "timestamp").alias("hour")))
    dels = (c.filter(F.col("type") == "deleted-from-cart").groupBy("cart_id", "article")
             .agg(F.max("ord").alias("last_del"))).withColumn("del_hour", F.date_trunc("hour", "last_del.timestamp"))
    cat = articles.select(F.col("id").alias("article"), "price")
    adds = c.filter(F.col("type") == "added-to-cart").join(cat.select("article"), "article", "left_semi")
    line = ["cart_id", "article"]
    later = (adds.groupBy(*line, "hour").agg(F.count(F.lit(1)).alias("n")).join(dels, line, "left")
             .filter(F.col("del_hour").isNull() | (F.col("hour") > F.col("del_hour"))))
    same_hour = (adds.join(dels.withColumnRenamed("del_hour", "hour"), [*line, "hour"]).filter(F.col("ord") > F.col("last_del"))
                 .groupBy(*line).agg(F.count(F.lit(1)).alias("n")))
    counted = later.select(*line, "n").unionByName(same_hour).groupBy(*line).agg(F.sum("n").alias("count"))
    lines = (counted.join(cat, "article")
             .withColumn("line_total", (F.col("count").cast("decimal(20,0)") * cents(F.col("price")))
                         .cast("decimal(20,2)")))
    return lines.select("cart_id", "article", "count", "price", "line_total",
                        F.sum("line_total").over(Window.partitionBy("cart_id")).cast("decimal(20,2)")
                        .alias("cart_total"))


def orders_from_cart(shop_log: DataFrame) -> DataFrame:
    """Orders as checkout builds them from cart events (adds overwrite, deletes remove)."""
    c = feed(shop_log, "cart").filter(F.col("id").isNotNull())
    carts = c.select(F.col("id").alias("cart_id")).distinct()
    ev = c.filter(F.col("article").isNotNull() & F.col("type").isin("added-to-cart", "deleted-from-cart"))
    last = (ev.groupBy(F.col("id").alias("cart_id"), "article")
              .agg(F.max(F.struct(*RECORD_ORDER, "type", "count", "price")).alias("l"))
              .filter(F.col("l.type") == "added-to-cart")
              .select("cart_id", "article", F.col("l.count").alias("count"), F.col("l.price").alias("price")))
    per_cart = last.groupBy("cart_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.sum(F.col("count").cast("bigint")).alias("units"),
        F.round(F.sum((F.col("count") * F.col("price")).cast("decimal(38,10)")), 2).cast("decimal(20,2)")
         .alias("total"),
        F.sort_array(F.collect_list("article")).alias("articles"))
    out = carts.join(per_cart, "cart_id", "left")
    return out.select("cart_id", F.coalesce("lines", F.lit(0)).alias("lines"),
                      F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
                      F.coalesce("total", F.lit(0).cast("decimal(20,2)")).alias("total"),
                      F.coalesce("articles", F.array().cast("array<string>")).alias("articles"))


def with_steps(order_records: DataFrame) -> DataFrame:
    """Order records (``id, ord, status``) with the places ``t1, t2, t3`` of those that placed, paid and shipped the order.

    Each step is a minimum over the order's records that follow the step before.
    """
    order = Window.partitionBy("id")
    reached = F.lit(True)
    for step, status in (("t1", "PLACED"), ("t2", "PAYED"), ("t3", "SHIPPED")):
        order_records = order_records.withColumn(step, F.min(F.when((F.col("status") == status) & reached, F.col("ord"))).over(order))
        reached = F.col("ord") > F.col(step)
    return order_records


def order_status(shop_log: DataFrame) -> DataFrame:
    """Final status and address per order under CREATED, PLACED, PAYED, SHIPPED.

    The first PLACED record advances the order, then the first PAYED record after it, then the
    first SHIPPED record after that; the address is the last one sent while the order was
    still CREATED (up to and including the record that placed it). Each step is a minimum over
    the order's records, so the feed is exchanged by order once.
    """
    details = ["firstName", "lastName", "street", "zipCode", "city"]
    o = with_steps(orders(shop_log).select("id", "timestamp", record_order().alias("ord"), "status", *details))
    has_address = F.col("street").isNotNull() | F.col("zipCode").isNotNull() | F.col("city").isNotNull()
    open_still = F.col("t1").isNull() | (F.col("ord") <= F.col("t1"))
    j = o.groupBy("id").agg(F.min("timestamp").alias("first_at"), *[F.min(t).alias(t) for t in ("t1", "t2", "t3")],
                            F.max(F.when(has_address & open_still, F.struct("ord", *details))).alias("a"))
    status = (F.when(F.col("t3").isNotNull(), "SHIPPED").when(F.col("t2").isNotNull(), "PAYED")
               .when(F.col("t1").isNotNull(), "PLACED").otherwise("CREATED"))
    last = F.greatest(F.col("t1"), F.col("t2"), F.col("t3"), F.col("a.ord"))
    return j.select(F.col("id").alias("order_id"), status.alias("status"),
                    F.col("a.firstName").alias("first_name"), F.col("a.lastName").alias("last_name"),
                    F.col("a.street").alias("street"), F.col("a.zipCode").alias("zip_code"),
                    F.col("a.city").alias("city"), F.coalesce(last["timestamp"], "first_at").alias("updated_at"))


def order_backlog_daily(shop_log: DataFrame) -> DataFrame:
    """How many orders, worth how much, stood at each step at the end of every day with order records.

    Each order gives one row per day on which it has records, with its step and last known price at
    the end of it. Its changes from day to day are added up by day and step, and their running sum is
    the backlog, so no order is repeated for the days on which nothing happens to it.
    """
    o = with_steps(orders(shop_log).select("id", "timestamp", record_order().alias("ord"), "status", "price"))
    done = lambda t: F.coalesce(F.to_date(F.col(t)["timestamp"]) <= F.col("day"), F.lit(False)).cast("int")
    ends = (o.groupBy("id", F.to_date("timestamp").alias("day"))
            .agg(*[F.first(t).alias(t) for t in ("t1", "t2", "t3")], F.max(F.when(F.col("price").isNotNull(), F.struct("ord", "price")))["price"].alias("price"))
            .withColumn("step", done("t1") + done("t2") + done("t3")))
    by_day = Window.partitionBy("id").orderBy("day")
    ends = ends.withColumn("value", F.coalesce(cents(F.last("price", ignorenulls=True).over(by_day)), F.lit(0).cast("decimal(20,2)")))
    before = F.struct(F.lag("step").over(by_day).alias("step"), F.lit(-1).alias("n"), (-F.lag("value").over(by_day)).cast("decimal(20,2)").alias("value"))
    moves = ends.withColumn("before", before).select(
        "day", F.explode(F.array(F.struct("step", F.lit(1).alias("n"), "value"), "before")).alias("m")).select("day", "m.*")
    moves = moves.filter(F.col("step").isNotNull()).groupBy("day", "step").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    grid = moves.select("day").distinct().select("day", F.posexplode(F.array(*map(F.lit, ORDER_STEPS))).alias("step", "status"))
    so_far = Window.partitionBy("status").orderBy("day")  # one row a day
    running = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias({"n": "orders"}.get(c, c))
    return grid.join(moves, ["day", "step"], "left").select("day", "status", running("n", "bigint"), running("value", "decimal(22,2)"))


def _payment_events(shop_log: DataFrame, bucket: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What sets an order's payment: all order ids, the payment that paid each, and order messages before it.

    Each order message carries the one before it as ``prev``, found with a bucketed scan.
    """
    rank = lambda is_pay: F.struct(*[F.col(c) for c in RECORD_ORDER], F.lit(is_pay).alias("is_pay"))
    o = (orders(shop_log).filter(~F.col("status").eqNullSafe("CREATED"))
         .select(F.col("id").alias("order_id"), *RECORD_ORDER, "price", rank(0).alias("ord")))
    p = (payments(shop_log).filter(F.col("orderRef").isNotNull())
         .select(F.col("orderRef").alias("order_id"), "status", rank(1).alias("ord")))
    ids = o.select("order_id").union(p.select("order_id")).distinct()
    paid = (p.filter(F.col("status") == "PAYED").groupBy("order_id").agg(F.min("ord").alias("tpay")))
    before = o.join(paid, "order_id", "left").filter(F.col("tpay").isNull() | (F.col("ord") < F.col("tpay")))
    before = scans.previous_row(before, ["order_id"], RECORD_ORDER, F.date_trunc(bucket, "timestamp"), ["price"],
                                out="prev")
    return ids, paid, before


def payment_ledger(shop_log: DataFrame, bucket: str = "day") -> DataFrame:
    """One payment per order: order messages set price and PAYABLE, a paid payment makes it PAYED for good.

    The first PAYED payment fixes the outcome; order messages before it set
    the price, and each one that changes the price (or the first one) counts
    as a change.
    """
    ids, paid, before = _payment_events(shop_log, bucket)
    changed = F.when(F.col("prev").isNull() | ~F.col("prev.price").eqNullSafe(F.col("price")), 1).otherwise(0)
    per = before.groupBy("order_id").agg(F.max(F.struct("ord", "price")).alias("last"),
                                         F.sum(changed).alias("n"))
    j = ids.join(paid, "order_id", "left").join(per, "order_id", "left")
    status = (F.when(F.col("tpay").isNotNull(), "PAYED").when(F.col("last").isNotNull(), "PAYABLE")
               .otherwise("CREATED"))
    changes = F.coalesce(F.col("n"), F.lit(0)) + F.when(F.col("tpay").isNotNull(), 1).otherwise(0)
    return j.select("order_id", status.alias("status"), F.col("last.price").alias("price"),
                    F.col("tpay.timestamp").alias("paid_at"), changes.cast("int").alias("changes"))


def payment_status_changes(shop_log: DataFrame, bucket: str = "day") -> DataFrame:
    """Every record that changed an order's payment, with the status before it.

    An order message changes the payment when it is the order's first or brings another
    price; the first PAYED payment is the last change.
    """
    _, paid, before = _payment_events(shop_log, bucket)
    by_order = before.filter(F.col("prev").isNull() | ~F.col("prev.price").eqNullSafe(F.col("price"))).select(
        "order_id", F.lit("order").alias("topic"), "partition", "offset",
        F.when(F.col("prev").isNull(), "CREATED").otherwise("PAYABLE").alias("status_before"), F.lit("PAYABLE").alias("status"),
        "price", F.col("timestamp").alias("changed_at"))
    last = before.groupBy("order_id").agg(F.max(F.struct("ord", "price")).alias("last"))
    by_payment = paid.join(last, "order_id", "left").select(
        "order_id", F.lit("payment").alias("topic"), "tpay.partition", "tpay.offset",
        F.when(F.col("last").isNull(), "CREATED").otherwise("PAYABLE").alias("status_before"), F.lit("PAYED").alias("status"),
        F.col("last.price").alias("price"), F.col("tpay.timestamp").alias("changed_at"))
    return by_order.unionByName(by_payment)


def shipments(shop_log: DataFrame) -> DataFrame:
    """One shipment per order: latest count per article ever listed, latest city, shipped flag."""
    o = orders(shop_log)
    lines = (o.select("id", *RECORD_ORDER, F.explode("items").alias("it"))
              .filter(F.col("it.article").isNotNull())
              .groupBy("id", F.col("it.article").alias("article"))
              .agg(F.max(F.struct(*RECORD_ORDER, F.col("it.count").alias("count"))).alias("l")))
    city = (o.filter(F.col("city").isNotNull()).groupBy("id")
             .agg(F.max(F.struct(*RECORD_ORDER, "city")).alias("c")))
    shipped = (feed(shop_log, "shipping").filter((F.col("status") == "SHIPPED") & F.col("orderRef").isNotNull())
               .select(F.col("orderRef").alias("id")).distinct().withColumn("shipped", F.lit(True)))
    out = lines.join(city, "id", "left").join(shipped, "id", "left")
    return out.select(F.col("id").alias("order_id"), "article", F.col("l.count").alias("count"),
                      F.col("c.city").alias("city"),
                      F.when(F.col("shipped"), F.lit("SHIPPED")).otherwise(F.lit("CREATED")).alias("status"))


def picked_items(shop_log: DataFrame) -> DataFrame:
    """One row per item of a shipping message: its place, time, warehouse topic and count."""
    s = feed(shop_log, "shipping").filter(F.col("orderRef").isNotNull())
    e = s.select(*RECORD_ORDER, F.posexplode("items").alias("pos", "it")).filter(F.col("it.article").isNotNull())
    return e.select(*RECORD_ORDER, (F.col("pos") + 1).cast("int").alias("position"),
                    F.concat(F.lit("article/"), F.col("it.article"), F.lit("/picked")).alias("out_topic"), F.col("it.count").alias("count"))


def picked_item_messages(shop_log: DataFrame) -> DataFrame:
    """Warehouse pick messages ``article/<id>/picked`` carrying each item count."""
    return picked_items(shop_log).select("partition", "offset", "position", "out_topic",
                                         F.coalesce(F.col("count").cast("string"), F.lit("null")).alias("payload"))


def articles_bought_together(shop_log: DataFrame, block: int = 64) -> DataFrame:
    """For each pair of articles, the paid orders that hold both, and those that hold each.

    An order's sorted articles are cut into blocks, and pairs of blocks are spread over the
    cluster before they are paired, so an order with very many articles is worked on by
    many tasks.
    """
    held = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda i: i["article"]), lambda a: a.isNotNull())))
    baskets = first_paid_orders(shop_log).select("id", held.alias("articles")).filter(F.size("articles") > 0)
    orders_of = baskets.select(F.explode("articles").alias("article")).groupBy("article").agg(F.count(F.lit(1)).alias("n"))
    last = F.floor((F.size("articles") - 1) / block).cast("int")
    tiles = (baskets.filter(F.size("articles") > 1).withColumn("i", F.explode(F.sequence(F.lit(0), last)))
             .withColumn("j", F.explode(F.sequence(F.col("i"), last))))
    part = lambda k: F.slice("articles", F.col(k) * block + 1, F.lit(block))
    tiles = tiles.select("id", "i", "j", part("i").alias("a"), part("j").alias("b")).repartition("id", "i", "j")
    pairs = tiles.select(F.explode("a").alias("article_a"), "b").select("article_a", F.explode("b").alias("article_b"))
    pairs = pairs.filter("article_a < article_b").groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders_of.select(F.col("article").alias(f"article_{side}"), F.col("n").alias(f"orders_{side}")), f"article_{side}")
    return pairs.select("article_a", "article_b", "orders", "orders_a", "orders_b")


def order_reconciliation(shop_log: DataFrame) -> DataFrame:
    """Per order, the status last published next to the one that all services' messages add up to.

    The three feeds are merged and aggregated once by order, so an order known to a single
    service appears too.
    """
    null = F.lit(None).cast("string")
    o = orders(shop_log).select(F.col("id").alias("order_id"), F.lit("order").alias("service"), "status", *RECORD_ORDER)
    for topic in ("payment", "shipping"):
        f = feed(shop_log, topic).filter(F.col("orderRef").isNotNull())
        o = o.unionByName(f.select(F.col("orderRef").alias("order_id"), F.lit(topic).alias("service"), "status", *RECORD_ORDER))
    reached = lambda service, status: F.coalesce(F.bool_or((F.col("service") == service) & (F.col("status") == status)), F.lit(False))
    g = o.groupBy("order_id").agg(
        F.max(F.when((F.col("service") == "order") & F.col("status").isNotNull(), F.struct(*RECORD_ORDER, "status")))["status"].alias("published_status"),
        F.bool_or(F.col("service") == "order").alias("ordered"), reached("order", "PLACED").alias("placed"),
        reached("payment", "PAYED").alias("paid"), reached("shipping", "SHIPPED").alias("shipped"))
    expected = (F.when(~F.col("ordered"), null).when(~F.col("placed"), "CREATED").when(~F.col("paid"), "PLACED")
                .when(~F.col("shipped"), "PAYED").otherwise("SHIPPED"))
    g = g.select("order_id", "published_status", expected.alias("expected_status"))
    return g.withColumn("agrees", F.coalesce(F.col("published_status") == F.col("expected_status"), F.lit(False)))


def fulfilment_latency(shop_log: DataFrame) -> DataFrame:
    """Seconds from placing an order to its payment and to its shipping."""
    placed = (orders(shop_log).filter(F.col("status") == "PLACED").groupBy(F.col("id").alias("order_id"))
              .agg(F.min("timestamp").alias("placed_at")))
    paid = (payments(shop_log).filter(F.col("status") == "PAYED").groupBy(F.col("orderRef").alias("order_id"))
            .agg(F.min("timestamp").alias("paid_at")))
    shipped = (feed(shop_log, "shipping").filter(F.col("status") == "SHIPPED")
               .groupBy(F.col("orderRef").alias("order_id")).agg(F.min("timestamp").alias("shipped_at")))
    j = placed.join(paid, "order_id", "left").join(shipped, "order_id", "left")
    secs = lambda c: F.floor((F.unix_micros(c) - F.unix_micros("placed_at")) / 1_000_000).cast("bigint")
    return j.select("order_id", "placed_at", "paid_at", "shipped_at", secs(F.col("paid_at")).alias("pay_seconds"),
                    secs(F.col("shipped_at")).alias("ship_seconds"))


def article_sales_vs_stock(articles: DataFrame, shop_log: DataFrame, broker: DataFrame) -> DataFrame:
    """Per catalogue article: units sold, units picked and latest stock."""
    sold = article_revenue(shop_log).select("article", F.col("units").alias("units_sold"))
    picked = telemetry.picked_units(broker)
    stock = telemetry.current_stock(broker).select("article", "stock")
    a = articles.select(F.col("id").alias("article"), "name")
    j = a.join(sold, "article", "left").join(picked, "article", "left").join(stock, "article", "left")
    return j.select("article", "name", F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
                    F.coalesce("picked_units", F.lit(0).cast("bigint")).alias("picked_units"), "stock")


# ---------------------------------------------------------------- jobs on a folder of tables

def _s(spark, d):
    return read_table(spark, d, "shop_log")


def shop_feed_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_feed_decode(_s(spark, tables_dir))


def order_line_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_line_items(_s(spark, tables_dir))


def array_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return array_functions(_s(spark, tables_dir))


def dedupe_redelivered_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_redelivered_messages(_s(spark, tables_dir))


def tap_topic_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tap_topic_metrics(_s(spark, tables_dir))


def orders_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_latest(_s(spark, tables_dir))


def paid_payment_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_payment_count(_s(spark, tables_dir))


def paid_payments_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_payments_per_minute(_s(spark, tables_dir))


def paid_order_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_order_revenue(_s(spark, tables_dir))


def paid_order_revenue_per_message_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_order_revenue_per_message(_s(spark, tables_dir))


def article_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_revenue(_s(spark, tables_dir))


def income_per_order_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_per_order_window(_s(spark, tables_dir))


def items_sold_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_sold_per_window(_s(spark, tables_dir))


def items_sold_per_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_sold_per_address(_s(spark, tables_dir))


def abandoned_orders_per_article_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abandoned_orders_per_article(_s(spark, tables_dir))


def shop_daily_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_daily_kpis(_s(spark, tables_dir))


def heavy_hitter_articles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_articles(_s(spark, tables_dir))


def cart_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_contents(_s(spark, tables_dir), read_table(spark, tables_dir, "articles"))


def orders_from_cart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_from_cart(_s(spark, tables_dir))


def order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status(_s(spark, tables_dir))


def payment_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_ledger(_s(spark, tables_dir))


def payment_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_status_changes(_s(spark, tables_dir))


def articles_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles_bought_together(_s(spark, tables_dir))


def order_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_reconciliation(_s(spark, tables_dir))


def payment_reminders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_reminders(_s(spark, tables_dir))


def order_backlog_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_backlog_daily(_s(spark, tables_dir))


def shipments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipments(_s(spark, tables_dir))


def picked_item_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return picked_item_messages(_s(spark, tables_dir))


def fulfilment_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment_latency(_s(spark, tables_dir))


def article_sales_vs_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_sales_vs_stock(read_table(spark, tables_dir, "articles"), _s(spark, tables_dir),
                                  read_table(spark, tables_dir, "broker_messages"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SHOP_SQL = """
r AS (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM shop_log),
j AS (SELECT topic, partition, "offset", "timestamp", try(decode(value)) AS t FROM r),
ok AS (SELECT * FROM j WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
ord AS (SELECT partition, "offset", "timestamp", json_extract_string(t, '$.id') AS id,
               json_extract_string(t, '$.status') AS status, json_extract_string(t, '$.city') AS city,
               json_extract_string(t, '$.street') AS street, json_extract_string(t, '$.zipCode') AS zip,
               json_extract_string(t, '$.firstName') AS fn, json_extract_string(t, '$.lastName') AS ln,
               CASE WHEN json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract(t, '$.price') AS DOUBLE) END AS price,
               from_json(json_extract(t, '$.items'),
                         '[{"article":"VARCHAR","name":"VARCHAR","price":"DOUBLE","count":"INTEGER"}]') AS items
        FROM ok WHERE topic = 'order'),
pay AS (SELECT partition, "offset", "timestamp", json_extract_string(t, '$.orderRef') AS orderRef,
               json_extract_string(t, '$.status') AS status FROM ok WHERE topic = 'payment'),
shp AS (SELECT partition, "offset", "timestamp", json_extract_string(t, '$.orderRef') AS orderRef,
               json_extract_string(t, '$.status') AS status,
               from_json(json_extract(t, '$.items'), '[{"article":"VARCHAR","count":"INTEGER"}]') AS items
        FROM ok WHERE topic = 'shipping'),
crt AS (SELECT partition, "offset", "timestamp", json_extract_string(t, '$.type') AS type,
               json_extract_string(t, '$.id') AS id, json_extract_string(t, '$.article') AS article,
               TRY_CAST(json_extract(t, '$.count') AS INTEGER) AS cnt,
               CASE WHEN json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract(t, '$.price') AS DOUBLE) END AS price
        FROM ok WHERE topic = 'cart'),
fpo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
                       FROM ord WHERE id IS NOT NULL AND status = 'PAYED') WHERE rn = 1),
fpp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderRef ORDER BY "timestamp", partition, "offset")
                              AS rn FROM pay WHERE orderRef IS NOT NULL AND status = 'PAYED') WHERE rn = 1)
"""


def _cents_sql(x: str) -> str:
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), 2)"


ORDER_LINE_ITEMS_SQL = "WITH " + _SHOP_SQL + """
SELECT partition, "offset", CAST(u.pos AS INTEGER) AS position, id AS order_id, status, u.it.article, u.it.name,
       u.it.price, u.it.count, u.it.count * u.it.price AS line_total
FROM ord, LATERAL (SELECT unnest(items) AS it, generate_subscripts(items, 1) AS pos) AS u
"""

ARRAY_FUNCTIONS_SQL = "WITH " + _SHOP_SQL + """
SELECT partition, "offset", CAST(len(items) AS INTEGER) AS item_count,
       CASE WHEN items IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(
            list_filter(items, lambda e: e.count IS NOT NULL AND e.price IS NOT NULL),
            lambda e: e.count * e.price)), 0.0) END AS items_total,
       list_transform(items, lambda e: e.article) AS articles,
       list_max(list_transform(items, lambda e: e.count)) AS max_count,
       CAST(len(list_distinct(list_filter(list_transform(items, lambda e: e.article), lambda a: a IS NOT NULL)))
            AS INTEGER) AS distinct_articles
FROM ord
"""

ARTICLE_REVENUE_SQL = "WITH " + _SHOP_SQL + """,
it AS (SELECT unnest(items) AS e FROM fpo)
SELECT e.article, CAST(sum(e.count) AS BIGINT) AS units, CAST(sum(e.count * """ + _cents_sql("e.price") + """) AS DECIMAL(20,2))
       AS revenue
FROM it WHERE e.article IS NOT NULL AND e.count IS NOT NULL AND e.price IS NOT NULL GROUP BY 1
"""

ITEMS_SOLD_PER_WINDOW_SQL = "WITH " + _SHOP_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS orders,
       CAST(sum(coalesce(list_sum(list_transform(items, lambda e: coalesce(e.count, 0))), 0)) AS BIGINT) AS units
FROM fpo GROUP BY 1, 2
"""

PAID_PAYMENT_COUNT_SQL = "WITH " + _SHOP_SQL + """
SELECT count(DISTINCT orderRef) AS paid_orders, count(*) AS paid_messages FROM pay WHERE status = 'PAYED'
"""

PAID_PAYMENTS_PER_MINUTE_SQL = "WITH " + _SHOP_SQL + """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end, count(*) AS paid_orders
FROM fpp GROUP BY 1, 2
"""

PAID_ORDER_REVENUE_SQL = "WITH " + _SHOP_SQL + """,
m AS (SELECT p.orderRef, o.price, row_number() OVER (PARTITION BY p.orderRef
                                                     ORDER BY o."timestamp", o.partition, o."offset") AS rn
      FROM fpp p JOIN ord o ON o.id = p.orderRef AND o.status <> 'CREATED'
       AND o."timestamp" BETWEEN p."timestamp" - INTERVAL 60 SECOND AND p."timestamp" + INTERVAL 60 SECOND)
SELECT count(*) AS orders, CAST(sum(""" + _cents_sql("price") + """) AS DECIMAL(20,2)) AS revenue
FROM m WHERE rn = 1
"""

PAID_ORDER_REVENUE_PER_MESSAGE_SQL = "WITH " + _SHOP_SQL + """
SELECT count(*) AS pairs, CAST(sum(""" + _cents_sql("o.price") + """) AS DECIMAL(20,2)) AS revenue
FROM pay p JOIN ord o ON o.id = p.orderRef AND p.status = 'PAYED'
 AND o."timestamp" BETWEEN p."timestamp" - INTERVAL 60 SECOND AND p."timestamp" + INTERVAL 60 SECOND
"""

FULFILMENT_LATENCY_SQL = "WITH " + _SHOP_SQL + """,
pl AS (SELECT id AS order_id, min("timestamp") AS placed_at FROM ord WHERE status = 'PLACED' GROUP BY 1),
pd AS (SELECT orderRef AS order_id, min("timestamp") AS paid_at FROM pay WHERE status = 'PAYED' GROUP BY 1),
sh AS (SELECT orderRef AS order_id, min("timestamp") AS shipped_at FROM shp WHERE status = 'SHIPPED' GROUP BY 1)
SELECT order_id, placed_at, paid_at, shipped_at,
       CAST(floor((epoch_us(paid_at) - epoch_us(placed_at)) / 1000000) AS BIGINT) AS pay_seconds,
       CAST(floor((epoch_us(shipped_at) - epoch_us(placed_at)) / 1000000) AS BIGINT) AS ship_seconds
FROM pl LEFT JOIN pd USING (order_id) LEFT JOIN sh USING (order_id)
"""

PICKED_ITEM_MESSAGES_SQL = "WITH " + _SHOP_SQL + """
SELECT partition, "offset", CAST(u.pos AS INTEGER) AS position, 'article/' || u.it.article || '/picked' AS out_topic,
       coalesce(CAST(u.it.count AS VARCHAR), 'null') AS payload
FROM shp, LATERAL (SELECT unnest(items) AS it, generate_subscripts(items, 1) AS pos) AS u
WHERE orderRef IS NOT NULL AND u.it.article IS NOT NULL
"""

ARTICLES_BOUGHT_TOGETHER_SQL = "WITH " + _SHOP_SQL + """,
h AS (SELECT DISTINCT id, u.it.article AS article FROM fpo, LATERAL (SELECT unnest(items) AS it) AS u WHERE u.it.article IS NOT NULL),
n AS (SELECT article, count(*) AS n FROM h GROUP BY 1)
SELECT a.article AS article_a, b.article AS article_b, count(*) AS orders, any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b
FROM h a JOIN h b ON a.id = b.id AND a.article < b.article JOIN n na ON na.article = a.article JOIN n nb ON nb.article = b.article
GROUP BY 1, 2
"""
ORDER_RECONCILIATION_SQL = "WITH " + _SHOP_SQL + """,
ids AS (SELECT id FROM ord WHERE id IS NOT NULL UNION SELECT orderRef FROM pay WHERE orderRef IS NOT NULL
        UNION SELECT orderRef FROM shp WHERE orderRef IS NOT NULL),
pub AS (SELECT id, arg_max(status, ("timestamp", partition, "offset")) AS status FROM ord WHERE status IS NOT NULL GROUP BY 1),
e AS (SELECT id, CASE WHEN id NOT IN (SELECT id FROM ord WHERE id IS NOT NULL) THEN NULL
                      WHEN id NOT IN (SELECT id FROM ord WHERE status = 'PLACED' AND id IS NOT NULL) THEN 'CREATED'
                      WHEN id NOT IN (SELECT orderRef FROM pay WHERE status = 'PAYED' AND orderRef IS NOT NULL) THEN 'PLACED'
                      WHEN id NOT IN (SELECT orderRef FROM shp WHERE status = 'SHIPPED' AND orderRef IS NOT NULL) THEN 'PAYED'
                      ELSE 'SHIPPED' END AS expected FROM ids)
SELECT id AS order_id, status AS published_status, expected AS expected_status, coalesce(status = expected, false) AS agrees
FROM e LEFT JOIN pub USING (id)
"""
PAYMENT_REMINDERS_SQL = "WITH " + _SHOP_SQL + """,
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
                     FROM ord WHERE id IS NOT NULL AND status = 'PLACED') WHERE rn = 1)
SELECT id AS order_id, "timestamp" + INTERVAL 1 HOUR AS due_at, fn AS first_name, ln AS last_name, street, zip AS zip_code, city, price
FROM p WHERE "timestamp" + INTERVAL 1 HOUR <= (SELECT max("timestamp") FROM shop_log)
  AND NOT EXISTS (SELECT 1 FROM pay WHERE orderRef = p.id AND pay.status = 'PAYED' AND pay."timestamp" <= p."timestamp" + INTERVAL 1 HOUR)
"""
ORDER_BACKLOG_DAILY_SQL = "WITH " + _SHOP_SQL + """,
e AS (SELECT id, ("timestamp", partition, "offset") AS o, CAST("timestamp" AS DATE) AS day, status, price FROM ord WHERE id IS NOT NULL),
a1 AS (SELECT id, min(o) AS t1 FROM e WHERE status = 'PLACED' GROUP BY 1),
a2 AS (SELECT id, min(o) AS t2 FROM e JOIN a1 USING (id) WHERE status = 'PAYED' AND o > t1 GROUP BY 1),
a3 AS (SELECT id, min(o) AS t3 FROM e JOIN a2 USING (id) WHERE status = 'SHIPPED' AND o > t2 GROUP BY 1),
d AS (SELECT DISTINCT day FROM e),
f AS (SELECT id, min(day) AS first_day FROM e GROUP BY 1),
x AS (SELECT d.day, f.id, CASE WHEN CAST(t3[1] AS DATE) <= d.day THEN 'SHIPPED' WHEN CAST(t2[1] AS DATE) <= d.day THEN 'PAYED'
                               WHEN CAST(t1[1] AS DATE) <= d.day THEN 'PLACED' ELSE 'CREATED' END AS status
      FROM d JOIN f ON f.first_day <= d.day LEFT JOIN a1 USING (id) LEFT JOIN a2 USING (id) LEFT JOIN a3 USING (id)),
p AS (SELECT d.day, id, arg_max(price, o) AS price FROM d JOIN e ON e.day <= d.day WHERE price IS NOT NULL GROUP BY 1, 2),
s AS (SELECT unnest(['CREATED', 'PLACED', 'PAYED', 'SHIPPED']) AS status)
SELECT d.day, s.status, count(x.id) AS orders, CAST(coalesce(sum(""" + _cents_sql("price") + """), 0) AS DECIMAL(22,2)) AS value
FROM d CROSS JOIN s LEFT JOIN x ON x.day = d.day AND x.status = s.status LEFT JOIN p ON p.day = x.day AND p.id = x.id GROUP BY 1, 2
"""
SHIPMENTS_SQL = "WITH " + _SHOP_SQL + """,
li AS (SELECT id, u.it.article AS article, u.it.count AS cnt, "timestamp", partition, "offset"
       FROM ord, LATERAL (SELECT unnest(items) AS it) AS u WHERE id IS NOT NULL AND u.it.article IS NOT NULL),
lc AS (SELECT id, article, arg_max(cnt, ("timestamp", partition, "offset")) AS cnt FROM li GROUP BY 1, 2),
ct AS (SELECT id, arg_max(city, ("timestamp", partition, "offset")) AS city FROM ord
       WHERE id IS NOT NULL AND city IS NOT NULL GROUP BY 1),
sd AS (SELECT DISTINCT orderRef AS id FROM shp WHERE status = 'SHIPPED' AND orderRef IS NOT NULL)
SELECT lc.id AS order_id, article, cnt AS count, ct.city,
       CASE WHEN sd.id IS NOT NULL THEN 'SHIPPED' ELSE 'CREATED' END AS status
FROM lc LEFT JOIN ct USING (id) LEFT JOIN sd ON sd.id = lc.id
"""

ORDERS_LATEST_SQL = "WITH " + _SHOP_SQL + """,
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
      FROM ord WHERE id IS NOT NULL)
SELECT id AS order_id, status, price, CAST(len(items) AS INTEGER) AS item_count, city, "timestamp" AS updated_at
FROM l WHERE rn = 1
"""

SHOP_DAILY_KPIS_SQL = "WITH " + _SHOP_SQL + """,
days AS (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM shop_log),
ac AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT id) AS active_carts
       FROM crt WHERE id IS NOT NULL GROUP BY 1),
fpl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
                       FROM ord WHERE id IS NOT NULL AND status = 'PLACED') WHERE rn = 1),
pl AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS placed_orders FROM fpl GROUP BY 1),
pd AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS paid_orders,
              CAST(sum(""" + _cents_sql("price") + """) AS DECIMAL(20,2)) AS paid_revenue FROM fpo GROUP BY 1)
SELECT day, coalesce(active_carts, 0) AS active_carts, coalesce(placed_orders, 0) AS placed_orders,
       coalesce(paid_orders, 0) AS paid_orders, coalesce(paid_revenue, CAST(0 AS DECIMAL(20,2))) AS paid_revenue
FROM days LEFT JOIN ac USING (day) LEFT JOIN pl USING (day) LEFT JOIN pd USING (day)
"""

CART_CONTENTS_SQL = "WITH " + _SHOP_SQL + """,
c AS (SELECT * FROM crt WHERE id IS NOT NULL AND article IS NOT NULL
        AND type IN ('added-to-cart', 'deleted-from-cart')),
ld AS (SELECT id, article, max(("timestamp", partition, "offset")) AS last_del FROM c
       WHERE type = 'deleted-from-cart' GROUP BY 1, 2),
n AS (SELECT c.id, c.article, count(*) AS cnt FROM c LEFT JOIN ld USING (id, article)
      WHERE c.type = 'added-to-cart' AND c.article IN (SELECT id FROM articles)
        AND (ld.last_del IS NULL OR (c."timestamp", c.partition, c."offset") > ld.last_del)
      GROUP BY 1, 2),
l AS (SELECT n.id AS cart_id, n.article, n.cnt AS count, a.price,
             CAST(n.cnt * """ + _cents_sql("a.price") + """ AS DECIMAL(20,2)) AS line_total
      FROM n JOIN articles a ON a.id = n.article)
SELECT *, CAST(sum(line_total) OVER (PARTITION BY cart_id) AS DECIMAL(20,2)) AS cart_total FROM l
"""

ORDERS_FROM_CART_SQL = "WITH " + _SHOP_SQL + """,
c AS (SELECT * FROM crt WHERE id IS NOT NULL),
carts AS (SELECT DISTINCT id FROM c),
last AS (SELECT id, article, arg_max((type, cnt, price), ("timestamp", partition, "offset")) AS l FROM c
         WHERE article IS NOT NULL AND type IN ('added-to-cart', 'deleted-from-cart') GROUP BY 1, 2),
lines AS (SELECT id, article, l[2] AS cnt, l[3] AS price FROM last WHERE l[1] = 'added-to-cart'),
agg AS (SELECT id, count(*) AS lines, CAST(sum(cnt) AS BIGINT) AS units,
               round(sum(CAST(CAST(cnt * price AS VARCHAR) AS DECIMAL(38,10))), 2) AS total,
               list_sort(list(article)) AS articles FROM lines GROUP BY 1)
SELECT carts.id AS cart_id, CAST(coalesce(lines, 0) AS INTEGER) AS lines, coalesce(units, 0) AS units,
       CAST(coalesce(total, 0) AS DECIMAL(20,2)) AS total, coalesce(articles, []) AS articles
FROM carts LEFT JOIN agg USING (id)
"""

DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT topic, arg_min(partition, ("timestamp", partition, "offset")) AS partition,
       arg_min("offset", ("timestamp", partition, "offset")) AS "offset", min("timestamp") AS "timestamp", key, value
FROM shop_log GROUP BY topic, key, value
"""

SHOP_FEED_DECODE_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", value FROM shop_log),
j AS (SELECT *, try(decode(value)) AS t FROM r),
d AS (SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END, false) AS decoded FROM j)
SELECT topic, partition, "offset", decoded,
       CASE WHEN NOT decoded THEN NULL
            WHEN topic = 'cart' THEN CASE WHEN json_extract_string(t, '$.type') IN
                 ('added-to-cart', 'deleted-from-cart', 'created-cart') THEN json_extract_string(t, '$.type')
                 ELSE 'unknown' END
            ELSE topic END AS kind
FROM d
"""

INCOME_PER_ORDER_WINDOW_SQL = "WITH " + _SHOP_SQL + """,
pp AS (SELECT *, time_bucket(INTERVAL 60 SECOND, "timestamp") AS ws,
              max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
       FROM pay WHERE status = 'PAYED' AND orderRef IS NOT NULL),
k AS (SELECT * FROM pp WHERE st IS NULL OR st < ws + INTERVAL 65 SECOND),
m AS (SELECT k.orderRef, k.ws, k."timestamp", k.partition, k."offset", o.price,
             row_number() OVER (PARTITION BY k.partition, k."offset"
                                ORDER BY o."timestamp" DESC, o.partition DESC, o."offset" DESC) AS rn
      FROM k JOIN ord o ON o.id = k.orderRef AND o."timestamp" <= k."timestamp")
SELECT orderRef AS order_id, ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, count(*) AS payments,
       CAST(sum(""" + _cents_sql("price") + """) AS DECIMAL(20,2)) AS total_price,
       arg_max(price, ("timestamp", partition, "offset")) AS last_price
FROM m WHERE rn = 1 GROUP BY 1, 2, 3
"""

_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

ITEMS_SOLD_PER_ADDRESS_SQL = "WITH " + _SHOP_SQL + f""",
n AS (SELECT nfc_normalize(lower(regexp_replace(nfc_normalize(street), '^{_WS}+|{_WS}+$', '', 'g'))) AS street,
             regexp_replace(nfc_normalize(lower(nfc_normalize(zip))), '{_WS}', '', 'g') AS zip_code,
             nfc_normalize(lower(regexp_replace(nfc_normalize(city), '^{_WS}+|{_WS}+$', '', 'g'))) AS city,
             coalesce(list_sum(list_transform(items, lambda e: coalesce(e.count, 0))), 0) AS units
      FROM fpo)
SELECT street, zip_code, city, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units FROM n GROUP BY 1, 2, 3
"""

ABANDONED_ORDERS_PER_ARTICLE_SQL = "WITH " + _SHOP_SQL + """,
fa AS (SELECT id, min("timestamp") + INTERVAL 1 HOUR AS deadline FROM ord WHERE id IS NOT NULL GROUP BY 1),
dec AS (SELECT * FROM fa WHERE deadline <= (SELECT max("timestamp") FROM shop_log)),
ab AS (SELECT * FROM dec WHERE NOT EXISTS (SELECT 1 FROM pay WHERE pay.orderRef = dec.id AND pay.status = 'PAYED'
                                            AND pay."timestamp" <= dec.deadline)),
lst AS (SELECT o.id, arg_max(o.items, (o."timestamp", o.partition, o."offset")) AS items
        FROM ord o JOIN ab ON ab.id = o.id AND o."timestamp" <= ab.deadline GROUP BY 1),
arts AS (SELECT id, unnest(items).article AS article FROM lst)
SELECT article, count(DISTINCT id) AS abandoned_orders FROM arts WHERE article IS NOT NULL GROUP BY 1
"""

HEAVY_HITTER_ARTICLES_APPROX_SQL = "WITH " + _SHOP_SQL + """
SELECT article, CAST(count(*) AS DOUBLE) AS adds_estimate FROM crt
WHERE type = 'added-to-cart' AND article IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

TAP_TOPIC_METRICS_SQL = """
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT)
       AS value_bytes
FROM shop_log GROUP BY 1
"""

ORDER_STATUS_SQL = "WITH " + _SHOP_SQL + """,
o AS (SELECT *, ("timestamp", partition, "offset") AS ord FROM ord WHERE id IS NOT NULL),
f AS (SELECT id, min("timestamp") AS first_at FROM o GROUP BY 1),
t1 AS (SELECT id, min(ord) AS t1 FROM o WHERE status = 'PLACED' GROUP BY 1),
t2 AS (SELECT o.id, min(ord) AS t2 FROM o JOIN t1 USING (id) WHERE status = 'PAYED' AND ord > t1 GROUP BY 1),
t3 AS (SELECT o.id, min(ord) AS t3 FROM o JOIN t2 USING (id) WHERE status = 'SHIPPED' AND ord > t2 GROUP BY 1),
ad AS (SELECT o.id, arg_max((fn, ln, street, zip, city, ord), ord) AS a FROM o LEFT JOIN t1 USING (id)
       WHERE (street IS NOT NULL OR zip IS NOT NULL OR city IS NOT NULL) AND (t1 IS NULL OR ord <= t1)
       GROUP BY 1)
SELECT f.id AS order_id,
       CASE WHEN t3 IS NOT NULL THEN 'SHIPPED' WHEN t2 IS NOT NULL THEN 'PAYED' WHEN t1 IS NOT NULL THEN 'PLACED'
            ELSE 'CREATED' END AS status,
       a[1] AS first_name, a[2] AS last_name, a[3] AS street, a[4] AS zip_code, a[5] AS city,
       coalesce(greatest(t1, t2, t3, a[6])[1], first_at) AS updated_at
FROM f LEFT JOIN t1 USING (id) LEFT JOIN t2 USING (id) LEFT JOIN t3 USING (id) LEFT JOIN ad USING (id)
"""

_PAYMENT_EVENTS_SQL = "WITH " + _SHOP_SQL + """,
ev AS (SELECT id AS order_id, ("timestamp", partition, "offset", 0) AS ord, "timestamp", false AS is_pay,
              status, price FROM ord WHERE status IS DISTINCT FROM 'CREATED' AND id IS NOT NULL
       UNION ALL
       SELECT orderRef, ("timestamp", partition, "offset", 1), "timestamp", true, status, NULL FROM pay
       WHERE orderRef IS NOT NULL),
tp AS (SELECT order_id, min(ord) AS tpay FROM ev WHERE is_pay AND status = 'PAYED' GROUP BY 1),
b AS (SELECT ev.*, lag(price) OVER (PARTITION BY order_id ORDER BY ord) AS prev_price,
             row_number() OVER (PARTITION BY order_id ORDER BY ord) AS rn
      FROM ev LEFT JOIN tp USING (order_id) WHERE NOT is_pay AND (tpay IS NULL OR ord < tpay))
"""
PAYMENT_LEDGER_SQL = _PAYMENT_EVENTS_SQL + """,
per AS (SELECT order_id, arg_max(price, ord) AS price,
               sum(CASE WHEN rn = 1 OR prev_price IS DISTINCT FROM price THEN 1 ELSE 0 END) AS n FROM b GROUP BY 1),
ids AS (SELECT DISTINCT order_id FROM ev)
SELECT ids.order_id, CASE WHEN tpay IS NOT NULL THEN 'PAYED' WHEN per.order_id IS NOT NULL THEN 'PAYABLE'
                          ELSE 'CREATED' END AS status,
       per.price, tpay[1] AS paid_at, CAST(coalesce(n, 0) + CASE WHEN tpay IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
       AS changes
FROM ids LEFT JOIN tp USING (order_id) LEFT JOIN per USING (order_id)
"""

PAYMENT_STATUS_CHANGES_SQL = _PAYMENT_EVENTS_SQL + """,
last AS (SELECT order_id, arg_max(struct_pack(p := price), ord).p AS price FROM b GROUP BY 1)
SELECT order_id, 'order' AS topic, ord[2] AS partition, ord[3] AS "offset",
       CASE WHEN rn = 1 THEN 'CREATED' ELSE 'PAYABLE' END AS status_before, 'PAYABLE' AS status, price, "timestamp" AS changed_at
FROM b WHERE rn = 1 OR prev_price IS DISTINCT FROM price
UNION ALL
SELECT tp.order_id, 'payment', tpay[2], tpay[3], CASE WHEN last.order_id IS NULL THEN 'CREATED' ELSE 'PAYABLE' END, 'PAYED',
       last.price, tpay[1]
FROM tp LEFT JOIN last USING (order_id) WHERE tpay IS NOT NULL
"""
ARTICLE_SALES_VS_STOCK_SQL = "WITH " + _SHOP_SQL + """,
it AS (SELECT unnest(items) AS e FROM fpo),
sold AS (SELECT e.article, CAST(sum(e.count) AS BIGINT) AS units FROM it
         WHERE e.article IS NOT NULL AND e.count IS NOT NULL AND e.price IS NOT NULL GROUP BY 1),
m AS (SELECT DISTINCT topic, payload, qos, retained, received_at FROM broker_messages),
pk AS (SELECT regexp_extract(topic, '^article/([^/]+)/picked$', 1) AS article,
              regexp_replace(try(decode(payload)), '^[\\x00-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\x00-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS tx
       FROM m WHERE regexp_full_match(topic, 'article/[^/]+/picked')),
pu AS (SELECT article, CAST(sum(TRY_CAST(tx AS BIGINT)) AS BIGINT) AS picked_units FROM pk
       WHERE regexp_full_match(tx, '[+-]?[0-9]+') GROUP BY 1),
mt AS (SELECT *, regexp_replace(try(decode(payload)), '^' || '[\\x00-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\x00-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS pt FROM m),
st AS (SELECT regexp_extract(topic, '^article/([^/]+)/stock$', 1) AS article, received_at,
              coalesce(CASE WHEN regexp_full_match(pt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                            THEN TRY_CAST(pt AS DOUBLE) END,
                       CASE WHEN CASE WHEN json_valid(pt) THEN json_type(pt) = 'OBJECT' ELSE false END
                             AND json_type(pt, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            THEN CAST(json_extract(pt, '$.value') AS DOUBLE) END) AS stock
       FROM mt WHERE regexp_full_match(topic, 'article/[^/]+/stock')),
cs AS (SELECT article, arg_max(stock, (received_at, stock)) AS stock FROM st WHERE stock IS NOT NULL GROUP BY 1)
SELECT a.id AS article, a.name, coalesce(sold.units, 0) AS units_sold, coalesce(pu.picked_units, 0) AS picked_units,
       cs.stock
FROM articles a LEFT JOIN sold ON sold.article = a.id LEFT JOIN pu ON pu.article = a.id
LEFT JOIN cs ON cs.article = a.id
"""
