"""Landed message-log records: identity, order and JSON decoding.

A log table has the columns ``topic, partition, offset, timestamp, key,
value``. ``(topic, partition, offset)`` identifies a record (a record landed
twice appears as identical rows), offsets rise in arrival order within a
partition, and ``value`` is UTF-8 JSON or null (a tombstone).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
# Record order used by every job that replays a log: producer time first,
# then partition and offset, which makes the order total.
RECORD_ORDER = ["timestamp", "partition", "offset"]


def records(log: DataFrame, topics: Iterable[str] | str | None = None,
            columns: Iterable[str] | None = None) -> DataFrame:
    """Distinct records of a log, optionally restricted to some topics.

    The topic filter and the column list are applied before the de-duplicating
    shuffle so that they reach the Parquet scan. Rows equal in (topic,
    partition, offset) are identical copies, so de-duplicating whole projected
    rows is the same as de-duplicating record ids, and it plans as a hash
    aggregation with a map-side partial step.
    """
    if isinstance(topics, str):
        topics = [topics]
    df = log
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if columns is not None:
        keep = list(dict.fromkeys([*RECORD_ID, *columns]))
        df = df.select(*keep)
    return df.distinct()


def text_of(col: str | Column) -> Column:
    """Binary payload as text, or null when it is not valid UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.is_valid_utf8(c), c.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the text holds a JSON object (false for null text)."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


CORRUPT = "_corrupt_record"


def decode(df: DataFrame, schema: str, source: str = "value", out: str = "v",
           objects_only: bool = True, on_error: str | None = None) -> DataFrame:
    """Decode a JSON payload column into the struct column ``out``.

    Field names are case-sensitive and unknown fields are ignored. With
    ``objects_only`` rows whose payload is not a JSON object are dropped;
    otherwise they keep a null struct and ``is_json`` tells them apart.
    ``on_error`` overrides this: ``"drop"``, ``"null"`` (keep a null struct),
    ``"empty"`` (keep a struct of null fields) or ``"fail"`` (stop the job at
    the first payload that is not a JSON object). ``rejected`` gives the
    dropped rows with their raw bytes.

    The payload is parsed once; only the rare rows the parser flags (bad JSON,
    or a field of the wrong type) are parsed again to tell a JSON object with
    an odd field from text that is not an object.
    """
    text = text_of(source)
    parsed = F.from_json(F.col("_text"), f"{schema}, {CORRUPT} STRING", {"columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"})
    df = df.withColumn("_text", text).withColumn("_p", parsed)
    is_json = (F.when(F.col("_p").isNull(), F.lit(False))
                .when(F.col(f"_p.{CORRUPT}").isNull(), F.lit(True))
                .otherwise(is_json_object(F.col("_text"))))
    df = df.withColumn("is_json", is_json)
    mode = on_error or ("drop" if objects_only else "null")
    if mode == "drop":
        df = df.filter("is_json")
    elif mode == "fail":
        df = df.withColumn("is_json", F.coalesce(F.assert_true(F.col("is_json"), "payload is not a JSON object"),
                                                 F.col("is_json")))
    value = F.col("_p").dropFields(CORRUPT)
    if mode == "empty":
        empty = F.from_json(F.lit("{}"), schema)
        return df.withColumn(out, F.when(F.col("is_json"), value).otherwise(empty)).drop("_text", "_p")
    return df.withColumn(out, F.when(F.col("is_json"), value)).drop("_text", "_p")


def rejected(df: DataFrame, source: str = "value") -> DataFrame:
    """Rows whose payload is not a JSON object (tombstones excluded), raw bytes kept."""
    return (df.filter(F.col(source).isNotNull())
              .filter(~is_json_object(text_of(source))))


def key_text(col: str = "key") -> Column:
    """Record key as text (keys are UTF-8 or null)."""
    return text_of(col)


def key_number(col: str = "key") -> Column:
    """Record key as a whole number, null when it is not one."""
    return F.expr(f"try_cast(CAST({col} AS STRING) AS BIGINT)")
