"""Reading and writing keyed message topics, batch or streaming.

Topics are either landed log files (Parquet with the columns ``topic,
partition, offset, timestamp, key, value``) or, when the Kafka connector is on
the classpath, live Kafka topics with the same columns. Writers produce keyed
records with a JSON value that keeps null fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.sources.logs import is_json_object, text_of

LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"


def read_topic(spark: SparkSession, path: str, topics: Iterable[str] | None = None, stream: bool = False,
               files_per_trigger: int | None = None) -> DataFrame:
    """Landed log records of some topics, as a table or as a stream read from the earliest file."""
    if stream:
        r = spark.readStream.schema(LOG_SCHEMA)
        if files_per_trigger:
            r = r.option("maxFilesPerTrigger", files_per_trigger)
        df = r.parquet(path)
    else:
        df = spark.read.schema(LOG_SCHEMA).parquet(path)
    return df.filter(F.col("topic").isin(list(topics))) if topics is not None else df


def read_kafka(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest",
               options: dict | None = None) -> DataFrame:
    """Subscribe to Kafka topics from ``starting`` offsets (needs the Kafka connector).

    ``options`` passes ``kafka.*`` settings such as SASL; the result has the
    log columns, so every job accepts it in place of landed files.
    """
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select("topic", "partition", "offset", "timestamp", "key", "value")


def keyed_records(df: DataFrame, key: Column | str, value_cols: Sequence[str],
                  topic: Column | str | None = None) -> DataFrame:
    """Records ``(topic, key, value)`` with a JSON value that keeps null fields."""
    k = F.col(key) if isinstance(key, str) else key
    value = F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"})
    cols = [k.cast("string").alias("key"), value.alias("value")]
    if topic is not None:
        cols.insert(0, (F.lit(topic) if isinstance(topic, str) else topic).alias("topic"))
    return df.select(*cols)


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append keyed records to landed topic files, one folder per topic."""
    w = records.write.mode(mode)
    (w.partitionBy("topic") if "topic" in records.columns else w).parquet(path)


def decode_tagged(df: DataFrame, tag_field: str, variants: Sequence[str], source: str = "value",
                  unknown: str = "unknown") -> DataFrame:
    """Label each JSON record with its variant tag; a missing or unrecognised tag becomes ``unknown``.

    Adds ``decoded`` (the value is a JSON object) and ``kind`` (null when not
    decoded). Split the typed feeds with ``filter`` or ``partitionBy('kind')``.
    """
    t = text_of(source)
    d = df.withColumn("_t", t).withColumn("decoded", is_json_object(F.col("_t")))
    tag = F.from_json("_t", f"`{tag_field}` STRING")[tag_field]
    kind = F.when(~F.col("decoded"), None).when(tag.isin(list(variants)), tag).otherwise(F.lit(unknown))
    return d.withColumn("kind", kind).drop("_t")


def insert_rows(df: DataFrame, rows: Sequence[dict], ddl: str) -> DataFrame:
    """``df`` plus literal rows; columns a literal omits are null."""
    spark = df.sparkSession
    names = [c.strip().split()[0] for c in ddl.split(",")]
    lit = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)
    return df.unionByName(lit, allowMissingColumns=True)


def tap(df: DataFrame, name: str, metrics: Sequence[Column]) -> tuple[DataFrame, Observation]:
    """Observe aggregate metrics on a flow without changing it.

    Returns the flow and an ``Observation`` whose ``get`` holds the metrics
    once an action (or a streaming micro-batch) has run over the flow.
    """
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def declare_stream(df: DataFrame, name: str) -> DataFrame:
    """Name a (streaming or batch) DataFrame so SQL can query it."""
    df.createOrReplaceTempView(name)
    return df


def derive_stream(spark: SparkSession, name: str, sql: str, path: str, checkpoint: str,
                  available_now: bool = True):
    """Run ``sql`` over declared streams continuously, writing the derived stream to ``path``.

    The derived stream is also declared as ``name`` for later queries.
    """
    derived = spark.sql(sql)
    derived.createOrReplaceTempView(name)
    w = derived.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def publish(df: DataFrame, path: str, key: str, topic: str, value_cols: Sequence[str] | None = None) -> None:
    """Append ``df`` to a topic folder as keyed JSON records (nulls kept)."""
    write_topic(keyed_records(df, key, value_cols or df.columns, topic), path)
