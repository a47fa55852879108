"""Builders for small log tables used by the tests."""

import datetime as dt

LOG_DDL = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def log(spark, rows):
    """rows: (topic, partition, offset, seconds after T0, key text or None, value text or None)."""
    data = [(t, p, o, at(s), None if k is None else k.encode(), None if v is None else v.encode())
            for t, p, o, s, k, v in rows]
    return spark.createDataFrame(data, LOG_DDL)
