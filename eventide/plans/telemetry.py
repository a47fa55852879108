"""Broker telemetry and warehouse-topic jobs: routing, matching, readings.

Server agents publish ``servers/<host>/<metric>`` readings and the warehouse
publishes ``article/<id>/stock`` and ``article/<id>/picked``. Topic routing,
wildcard subscriptions and alerting are plain column expressions and
aggregations; subscription fan-out is an equi-join on the filter's literal
prefix, so no message is compared with every subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_whole, plain_double_text
from eventide.functions.text import trim_space
from eventide.functions.topics import filter_matches, level_prefixes, levels, literal_prefix
from eventide.operators import scans
from eventide.sources.broker import messages, payload_number, stock_value
from eventide.sources.logs import text_of
from eventide.sources.tables import read_table

CPU_TOPIC = r"^servers/([^/]+)/cpu-usage$"
STOCK_TOPIC = r"^article/([^/]+)/stock$"
PICKED_TOPIC = r"^article/([^/]+)/picked$"
METRIC_TOPIC = r"^servers/([^/]*)/(.+)$"

# Named branches tried in order; the first whose filter matches wins.
TELEMETRY_BRANCHES = [
    ("cpu", ["servers/+/cpu-usage", "servers/+/cpu-free"]),
    ("memory", ["servers/+/free-mem", "servers/+/total-mem", "servers/+/freemem-percentage",
                "servers/+/process/#"]),
    ("stock", ["article/+/stock"]),
    ("picked", ["article/+/picked"]),
]


def cpu_readings(broker: DataFrame) -> DataFrame:
    """Every parseable CPU-usage reading: host, received_at, cpu_usage."""
    m = messages(broker).filter(F.col("topic").rlike(CPU_TOPIC))
    return (m.select(F.regexp_extract("topic", CPU_TOPIC, 1).alias("host"), "received_at",
                     payload_number().alias("cpu_usage"))
             .filter(F.col("cpu_usage").isNotNull()))


def cpu_alerts(broker: DataFrame, limit: float = 0.8) -> DataFrame:
    """CPU-usage readings strictly above ``limit``."""
    return cpu_readings(broker).filter(F.col("cpu_usage") > limit)


def last_cpu_per_minute(broker: DataFrame) -> DataFrame:
    """The last CPU reading per host and minute (equal times: larger value)."""
    r = cpu_readings(broker)
    return (r.groupBy("host", F.date_trunc("minute", "received_at").alias("minute_start"))
             .agg(F.max(F.struct("received_at", "cpu_usage")).alias("l"))
             .select("host", "minute_start", F.col("l.cpu_usage").alias("cpu_usage"),
                     F.col("l.received_at").alias("received_at")))


def host_metrics_per_minute(broker: DataFrame) -> DataFrame:
    """Count, mean, min and max of every host metric per minute."""
    m = messages(broker).filter(F.col("topic").rlike(METRIC_TOPIC))
    r = (m.select(F.regexp_extract("topic", METRIC_TOPIC, 1).alias("host"),
                  F.regexp_extract("topic", METRIC_TOPIC, 2).alias("metric"),
                  F.date_trunc("minute", "received_at").alias("minute_start"),
                  payload_number().alias("x"))
          .filter(F.col("x").isNotNull()))
    return r.groupBy("host", "metric", "minute_start").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("x").alias("mean_value"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"))


def latest_cpu_and_memory(broker: DataFrame, bucket: str = "hour", blocks: int | None = None) -> DataFrame:
    """On each CPU or free-memory reading, the latest value of both per host.

    The running "latest value" is a bucketed scan, so a host that sends a
    large share of all readings is processed by one task per hour.
    """
    pat = r"^servers/([^/]+)/(cpu-usage|freemem-percentage)$"
    m = messages(broker).filter(F.col("topic").rlike(pat))
    r = (m.select(F.regexp_extract("topic", pat, 1).alias("host"), "received_at",
                  F.regexp_extract("topic", pat, 2).alias("metric"), "payload",
                  payload_number().alias("x"))
          .filter(F.col("x").isNotNull())
          .withColumn("kind", F.when(F.col("metric") == "cpu-usage", 0).otherwise(1))
          .withColumn("cpu", F.when(F.col("kind") == 0, F.col("x")))
          .withColumn("mem", F.when(F.col("kind") == 1, F.col("x"))))
    order = ["received_at", "kind", "payload"]
    b = F.date_trunc(bucket, "received_at")
    if blocks:
        r, b = scans.with_range_blocks(r, ["host"], order, blocks), F.col("_block")
    r = scans.last_seen(r, ["host"], order, b, ["cpu", "mem"])
    return (r.filter(F.col("last_cpu").isNotNull() & F.col("last_mem").isNotNull())
             .select("host", "received_at", "metric", F.col("last_cpu").alias("cpu_usage"),
                     F.col("last_mem").alias("freemem_percentage")))


def stock_readings(broker: DataFrame) -> DataFrame:
    """Parseable stock readings: article, stock, received_at."""
    m = messages(broker).filter(F.col("topic").rlike(STOCK_TOPIC))
    return (m.select(F.regexp_extract("topic", STOCK_TOPIC, 1).alias("article"), "received_at",
                     stock_value().alias("stock"))
             .filter(F.col("stock").isNotNull()))


def current_stock(broker: DataFrame) -> DataFrame:
    """Latest stock reading per article (equal times: the larger stock)."""
    return (stock_readings(broker).groupBy("article")
            .agg(F.max(F.struct("received_at", "stock")).alias("l"))
            .select("article", F.col("l.stock").alias("stock"), F.col("l.received_at").alias("updated_at")))


def stock_change_records(broker: DataFrame) -> DataFrame:
    """One keyed ``{"value":N}`` record per stock reading, for the stock-changes topic."""
    r = stock_readings(broker)
    return r.select(F.col("article").alias("record_key"),
                    F.concat(F.lit('{"value":'), plain_double_text(F.col("stock")), F.lit("}"))
                     .alias("record_value"), "received_at")


def picked_units(broker: DataFrame) -> DataFrame:
    """Units picked per article from ``article/<id>/picked`` messages."""
    m = messages(broker).filter(F.col("topic").rlike(PICKED_TOPIC))
    return (m.select(F.regexp_extract("topic", PICKED_TOPIC, 1).alias("article"),
                     parse_whole(trim_space(text_of("payload"))).alias("n"))
             .filter(F.col("n").isNotNull())
             .groupBy("article").agg(F.sum("n").alias("picked_units")))


def topic_path_functions(broker: DataFrame) -> DataFrame:
    """Levels, first level, entity, rest and pick topic per distinct topic."""
    t = broker.select("topic").distinct()
    lv = levels(F.col("topic"))
    first = F.element_at(lv, 1)
    entity = F.when(F.size(lv) >= 2, F.element_at(lv, 2))
    return t.select(
        "topic", F.size(lv).cast("int").alias("levels"), first.alias("first_level"), entity.alias("entity"),
        F.when(F.size(lv) >= 3, F.regexp_extract("topic", r"^[^/]*/[^/]*/(.*)$", 1)).alias("rest"),
        F.when((first == "article") & entity.isNotNull() & (entity != ""),
               F.concat(F.lit("article/"), entity, F.lit("/picked"))).alias("pick_topic"))


def topic_filter_match(broker: DataFrame, topic_filter: str = "article/+/stock") -> DataFrame:
    """Messages whose topic matches a wildcard filter."""
    return (messages(broker).filter(filter_matches(F.col("topic"), topic_filter))
            .select("topic", "payload", "received_at"))


def branch_of(topic, branches=TELEMETRY_BRANCHES, default: str = "default"):
    """Name of the first branch with a matching filter, else ``default``."""
    expr = F.lit(default)
    for name, filters in reversed(branches):
        cond = None
        for f in filters:
            c = filter_matches(topic, f)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def routed(broker: DataFrame) -> DataFrame:
    """Distinct messages labelled with their branch; write with partitionBy('branch')."""
    return messages(broker).withColumn("branch", branch_of(F.col("topic")))


def write_branches(broker: DataFrame, path: str) -> None:
    """Write each branch's messages to its own folder (``branch=<name>``)."""
    routed(broker).write.mode("errorifexists").partitionBy("branch").parquet(path)


def route_telemetry_branches(broker: DataFrame) -> DataFrame:
    """Messages per branch."""
    return routed(broker).groupBy("branch").agg(F.count(F.lit(1)).alias("messages"))


def topic_filter_pairs(topics: DataFrame, filters: DataFrame) -> DataFrame:
    """(topic, topic_filter) for every distinct topic and filter that match.

    Topics are repeated once per level prefix and joined on the filters'
    literal prefixes (the levels before the first wildcard); only those
    candidates are checked with the full wildcard rule. Both inputs are
    distinct values, so the work grows with the topic namespace, not with
    the number of messages.
    """
    t = topics.select("topic").distinct().withColumn("_p", F.explode(level_prefixes(F.col("topic"))))
    f = filters.select("topic_filter").distinct().withColumn("_fp", literal_prefix(F.col("topic_filter")))
    return (t.join(f, t["_p"] == f["_fp"], "inner")
             .filter(filter_matches(F.col("topic"), F.col("topic_filter")))
             .select("topic", "topic_filter"))


def merged_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """The periods ``valid_from, valid_to`` of each key with those that overlap or touch made one.

    A period includes its start but not its end, and one without an end stays open.
    """
    p = periods.filter("valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)")
    w = Window.partitionBy(*keys).orderBy("valid_from")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.max("valid_to").over(earlier) < F.col("valid_from"), F.lit(True))
    begins = F.when(F.max(F.col("valid_to").isNull()).over(earlier), False).otherwise(apart)
    p = p.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return p.groupBy(*keys, "_run").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(~F.max(F.col("valid_to").isNull()), F.max("valid_to")).alias("valid_to")).drop("_run")


def deliver_to_subscribers(broker: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One delivery per message and subscriber with a covering active subscription.

    Wildcards are resolved once per distinct (topic, filter) pair. A subscriber's
    periods on a topic are merged before messages join them on their exact topic,
    so a message meets each subscriber once and deliveries need no shuffle.
    """
    m = messages(broker)
    pairs = topic_filter_pairs(broker, subscriptions)
    covering = pairs.join(subscriptions.select("subscriber", "topic_filter", "valid_from", "valid_to"), "topic_filter")
    covering = merged_periods(covering.select("subscriber", F.col("topic").alias("_t"), "valid_from", "valid_to"), ["subscriber", "_t"])
    j = m.join(covering, (m["topic"] == covering["_t"]) & (covering["valid_from"] <= m["received_at"])
               & (covering["valid_to"].isNull() | (m["received_at"] < covering["valid_to"])), "inner")
    return j.select("subscriber", "topic", "payload", "received_at")


def write_deliveries(deliveries: DataFrame, path: str) -> None:
    """Write deliveries partitioned by subscriber, one folder per subscriber."""
    deliveries.write.mode("errorifexists").partitionBy("subscriber").parquet(path)


def message_count_per_topic(broker: DataFrame) -> DataFrame:
    return messages(broker).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def distinct_broker_topics(broker: DataFrame) -> DataFrame:
    return broker.select("topic").distinct()


def sensor_measurements(responses: DataFrame) -> DataFrame:
    """Temperature and humidity measured in the same second at the same station.

    Each sensor is polled at its own pace and answers with its last readings, so answers
    overlap and a second can come many times; the last answer with a value for it counts.
    Both series are rebuilt in one aggregation. Seconds that only one sensor covers are
    left out.
    """
    r = responses.select("station", "sensor", "polled_at", F.inline("readings")).filter("time IS NOT NULL AND value IS NOT NULL")
    of = lambda sensor: F.max(F.when(F.col("sensor") == sensor, F.struct("polled_at", "value")))["value"].alias(sensor)
    both = r.filter(F.col("sensor").isin("temperature", "humidity")).groupBy("station", "time").agg(of("temperature"), of("humidity"))
    return both.filter("temperature IS NOT NULL AND humidity IS NOT NULL").select(
        "station", F.timestamp_seconds("time").alias("measured_at"), "temperature", "humidity")


# ---------------------------------------------------------------- jobs on a folder of tables

def _b(spark, d):
    return read_table(spark, d, "broker_messages")


def cpu_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cpu_alerts(_b(spark, tables_dir))


def last_cpu_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_cpu_per_minute(_b(spark, tables_dir))


def host_metrics_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_metrics_per_minute(_b(spark, tables_dir))


def latest_cpu_and_memory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_cpu_and_memory(_b(spark, tables_dir))


def current_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_stock(_b(spark, tables_dir))


def stock_change_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_change_records(_b(spark, tables_dir))


def topic_path_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_path_functions(_b(spark, tables_dir))


def topic_filter_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_filter_match(_b(spark, tables_dir))


def route_telemetry_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_telemetry_branches(_b(spark, tables_dir))


def deliver_to_subscribers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliver_to_subscribers(_b(spark, tables_dir), read_table(spark, tables_dir, "subscriptions"))


def message_count_per_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_count_per_topic(_b(spark, tables_dir))


def distinct_broker_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_broker_topics(_b(spark, tables_dir))


def sensor_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_measurements(read_table(spark, tables_dir, "sensor_responses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MSG_SQL = """
m AS (SELECT DISTINCT topic, payload, qos, retained, received_at FROM broker_messages),
mt AS (SELECT *, regexp_replace(try(decode(payload)), '^' || '[\\x00-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\x00-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g') AS pt FROM m),
mn AS (SELECT *, CASE WHEN regexp_full_match(pt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(pt AS DOUBLE) END AS x FROM mt)
"""

CPU_ALERTS_SQL = "WITH " + _MSG_SQL + """
SELECT regexp_extract(topic, '^servers/([^/]+)/cpu-usage$', 1) AS host, received_at, x AS cpu_usage
FROM mn WHERE regexp_full_match(topic, 'servers/[^/]+/cpu-usage') AND x IS NOT NULL AND x > 0.8
"""

LAST_CPU_PER_MINUTE_SQL = "WITH " + _MSG_SQL + """,
r AS (SELECT regexp_extract(topic, '^servers/([^/]+)/cpu-usage$', 1) AS host, received_at, x
      FROM mn WHERE regexp_full_match(topic, 'servers/[^/]+/cpu-usage') AND x IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY host, date_trunc('minute', received_at)
                                   ORDER BY received_at DESC, x DESC) AS rn FROM r)
SELECT host, date_trunc('minute', received_at) AS minute_start, x AS cpu_usage, received_at
FROM k WHERE rn = 1
"""

HOST_METRICS_PER_MINUTE_SQL = "WITH " + _MSG_SQL + """
SELECT regexp_extract(topic, '^servers/([^/]*)/(.+)$', 1) AS host,
       regexp_extract(topic, '^servers/([^/]*)/(.+)$', 2) AS metric,
       date_trunc('minute', received_at) AS minute_start,
       count(*) AS readings, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM mn WHERE regexp_full_match(topic, 'servers/[^/]*/.+') AND x IS NOT NULL
GROUP BY 1, 2, 3
"""

LATEST_CPU_AND_MEMORY_SQL = "WITH " + _MSG_SQL + """,
r AS (SELECT regexp_extract(topic, '^servers/([^/]+)/([^/]+)$', 1) AS host, received_at,
             regexp_extract(topic, '^servers/([^/]+)/([^/]+)$', 2) AS metric, payload, x
      FROM mn WHERE regexp_full_match(topic, 'servers/[^/]+/(cpu-usage|freemem-percentage)')
        AND x IS NOT NULL),
s AS (SELECT *,
        last_value(CASE WHEN metric = 'cpu-usage' THEN x END IGNORE NULLS) OVER w AS cpu_usage,
        last_value(CASE WHEN metric <> 'cpu-usage' THEN x END IGNORE NULLS) OVER w AS freemem_percentage
      FROM r WINDOW w AS (PARTITION BY host ORDER BY received_at,
                          CASE WHEN metric = 'cpu-usage' THEN 0 ELSE 1 END, payload
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT host, received_at, metric, cpu_usage, freemem_percentage FROM s
WHERE cpu_usage IS NOT NULL AND freemem_percentage IS NOT NULL
"""

_STOCK_SQL = _MSG_SQL + """,
st AS (SELECT regexp_extract(topic, '^article/([^/]+)/stock$', 1) AS article, received_at,
              coalesce(x, CASE WHEN CASE WHEN json_valid(pt) THEN json_type(pt) = 'OBJECT' ELSE false END
                                AND json_type(pt, '$.value') IN ('BIGINT','UBIGINT','DOUBLE')
                               THEN CAST(json_extract(pt, '$.value') AS DOUBLE) END) AS stock
       FROM mn WHERE regexp_full_match(topic, 'article/[^/]+/stock'))
"""

CURRENT_STOCK_SQL = "WITH " + _STOCK_SQL + """,
k AS (SELECT *, row_number() OVER (PARTITION BY article ORDER BY received_at DESC, stock DESC) AS rn
      FROM st WHERE stock IS NOT NULL)
SELECT article, stock, received_at AS updated_at FROM k WHERE rn = 1
"""

TOPIC_PATH_FUNCTIONS_SQL = """
WITH t AS (SELECT DISTINCT topic FROM broker_messages),
l AS (SELECT topic, string_split(topic, '/') AS lv FROM t)
SELECT topic, CAST(len(lv) AS INTEGER) AS levels, lv[1] AS first_level,
       CASE WHEN len(lv) >= 2 THEN lv[2] END AS entity,
       CASE WHEN len(lv) >= 3 THEN regexp_extract(topic, '^[^/]*/[^/]*/(.*)$', 1) END AS rest,
       CASE WHEN lv[1] = 'article' AND len(lv) >= 2 AND lv[2] <> '' THEN 'article/' || lv[2] || '/picked' END
         AS pick_topic
FROM l
"""

TOPIC_FILTER_MATCH_SQL = """
WITH m AS (SELECT DISTINCT topic, payload, qos, retained, received_at FROM broker_messages)
SELECT topic, payload, received_at FROM m WHERE regexp_full_match(topic, 'article/[^/]*/stock')
"""

ROUTE_TELEMETRY_BRANCHES_SQL = """
WITH m AS (SELECT DISTINCT topic, payload, qos, retained, received_at FROM broker_messages),
b AS (SELECT CASE
  WHEN regexp_full_match(topic, 'servers/[^/]*/(cpu-usage|cpu-free)') THEN 'cpu'
  WHEN regexp_full_match(topic, 'servers/[^/]*/(free-mem|total-mem|freemem-percentage)')
    OR regexp_full_match(topic, 'servers/[^/]*/process(/.*)?') THEN 'memory'
  WHEN regexp_full_match(topic, 'article/[^/]*/stock') THEN 'stock'
  WHEN regexp_full_match(topic, 'article/[^/]*/picked') THEN 'picked'
  ELSE 'default' END AS branch FROM m)
SELECT branch, count(*) AS messages FROM b GROUP BY 1
"""

MESSAGE_COUNT_PER_TOPIC_SQL = """
WITH m AS (SELECT DISTINCT topic, payload, qos, retained, received_at FROM broker_messages)
SELECT topic, count(*) AS messages FROM m GROUP BY 1
"""

DISTINCT_BROKER_TOPICS_SQL = "SELECT DISTINCT topic FROM broker_messages"

DELIVER_TO_SUBSCRIBERS_SQL = """
WITH m AS (SELECT DISTINCT topic, payload, qos, retained, received_at FROM broker_messages),
s0 AS (SELECT *, string_split(topic_filter, '/') AS fl FROM subscriptions),
s AS (SELECT subscriber, valid_from, valid_to, fl[-1] = '#' AS hash,
             CASE WHEN fl[-1] = '#' THEN fl[1:len(fl) - 1] ELSE fl END AS f2 FROM s0),
mm AS (SELECT *, string_split(topic, '/') AS tl FROM m),
d AS (SELECT DISTINCT s.subscriber, mm.topic, mm.payload, mm.qos, mm.retained, mm.received_at
      FROM mm JOIN s ON s.valid_from <= mm.received_at
                   AND (s.valid_to IS NULL OR mm.received_at < s.valid_to)
                   AND (CASE WHEN s.hash THEN len(mm.tl) >= len(s.f2) ELSE len(mm.tl) = len(s.f2) END)
                   AND coalesce(list_bool_and(list_transform(range(1, len(s.f2) + 1),
                                lambda i: s.f2[i] = '+' OR s.f2[i] = mm.tl[i])), true))
SELECT subscriber, topic, payload, received_at FROM d
"""

STOCK_CHANGE_RECORDS_SQL = "WITH " + _STOCK_SQL + """
SELECT article AS record_key, '{"value":' || CAST(stock AS VARCHAR) || '}' AS record_value, received_at
FROM st WHERE stock IS NOT NULL
"""
SENSOR_MEASUREMENTS_SQL = """
WITH r AS (SELECT station, sensor, polled_at, unnest(readings) AS r FROM sensor_responses),
s AS (SELECT station, sensor, r.time AS t, arg_max(r.value, (polled_at, r.value)) AS v FROM r WHERE r.value IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.station, make_timestamptz(a.t * 1000000) AS measured_at, a.v AS temperature, b.v AS humidity
FROM s a JOIN s b ON a.station = b.station AND a.t = b.t AND a.sensor = 'temperature' AND b.sensor = 'humidity'
"""
