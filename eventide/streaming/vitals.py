"""Vital alerts as patients' pulses and temperatures stream in.

Two states follow each other. By partition, records get their event time, and pulses that arrive
after their window has closed are marked. By patient, pulses and temperatures wait until the
watermark has passed everything that can touch a window; then the window is judged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans.health import ISO_INSTANT, PULSES, TEMPS, VITAL_SCHEMA
from eventide.sources.logs import decode, key_text

VITAL = "patient STRING, is_temperature BOOLEAN, partition INT, offset BIGINT, event_time TIMESTAMP, temperature DOUBLE, in_time BOOLEAN"
ALERT = ("patient STRING, window_start TIMESTAMP, window_end TIMESTAMP, beats BIGINT, temperature DOUBLE, temperature_time TIMESTAMP")
MINUTE = pd.Timedelta("1min")
NEVER = -(1 << 62)


def event_times(grace_us: int = 5_000_000):
    """State function: event times of one partition's records, and whether each one's minute was open on arrival.

    A record without a time of its own takes the highest time seen before it, in offset order.
    """
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        own, reached = state.get if state.exists else (NEVER, NEVER)
        rows = pd.concat(list(pdfs)).sort_values("offset", ignore_index=True)
        micros = lambda c: rows[c].astype("datetime64[us]").astype("int64").to_numpy()
        timed = rows["payload_time"].notna().to_numpy()
        seen = np.maximum.accumulate(np.r_[own, np.where(timed, micros("payload_time"), NEVER)])
        at = np.where(timed, micros("payload_time"), np.where(seen[:-1] > NEVER, seen[:-1], micros("timestamp")))
        before = np.maximum.accumulate(np.r_[reached, at])
        rows["event_time"] = at.astype("datetime64[us]")
        rows["in_time"] = before[:-1] < at - at % 60_000_000 + 60_000_000 + grace_us
        state.update((int(seen[-1]), int(before[-1])))
        yield rows[["patient", "is_temperature", "partition", "offset", "event_time", "temperature", "in_time"]]

    return fn


class PatientMonitor(StatefulProcessor):
    """Judges each minute of a patient once no pulse or temperature near it can follow."""

    def __init__(self, min_beats: int, min_temperature: float, within: pd.Timedelta) -> None:
        self.min_beats, self.min_temperature, self.within = min_beats, min_temperature, within

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", VITAL)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            useful = pdf[np.where(pdf["is_temperature"], pdf["temperature"] >= self.min_temperature, pdf["in_time"])]
            if len(useful):
                self.waiting.appendList([tuple(None if pd.isna(v) else v for v in r) for r in useful.itertuples(index=False)])
                for minute in useful["event_time"].dt.floor("min").unique():
                    self.handle.registerTimer(int((minute + MINUTE + self.within).timestamp() * 1000))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        final = (pd.Timestamp(timerValues.getCurrentWatermarkInMs(), unit="ms") - self.within).floor("min")
        records = {(r[1], r[2], r[3]): (pd.Timestamp(r[4]), r[5]) for r in self.waiting.get()}  # a copy of a record counts once
        temperatures = [v for k, v in records.items() if k[0]]
        minutes: dict[pd.Timestamp, list[pd.Timestamp]] = {}
        for (is_temperature, *_), (at, _) in records.items():
            if not is_temperature and at < final:
                minutes.setdefault(at.floor("min"), []).append(at)
        out = [(key[0], start, start + MINUTE, len(pulses), degrees, at) for start, pulses in minutes.items() if len(pulses) >= self.min_beats
               for at, degrees in temperatures if abs(at - max(pulses)) <= self.within]
        left = [(key[0], *k, at, degrees, True) for k, (at, degrees) in records.items() if at >= (final - self.within - MINUTE if k[0] else final)]
        if left:
            self.waiting.put(left)
            self.handle.registerTimer(int((final + MINUTE + self.within).timestamp() * 1000))
        else:
            self.waiting.clear()
        if out:
            yield pd.DataFrame(out, columns=["patient", "window_start", "window_end", "beats", "temperature", "temperature_time"])

    def close(self) -> None:
        pass


def vital_alert_stream(log_stream: DataFrame, min_beats: int = 90, min_temperature: float = 38.0, within_seconds: int = 60,
                       lateness: str = "5 minutes") -> DataFrame:
    """Vital alerts of a log stream, each once; start the query within ``state_on_disk``.

    ``lateness`` bounds how far the partitions of the two topics lie apart in time.
    """
    d = decode(log_stream.filter(F.col("topic").isin(PULSES, TEMPS)), VITAL_SCHEMA, objects_only=False)
    text = F.col("v.timestamp")
    rows = d.select("topic", key_text("key").alias("patient"), (F.col("topic") == TEMPS).alias("is_temperature"), "partition", "offset", "timestamp",
                    F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text)).alias("payload_time"), F.col("v.temperature").alias("temperature"))
    timed = rows.groupBy("topic", "partition").applyInPandasWithState(event_times(), VITAL, "own BIGINT, reached BIGINT", "append", GroupStateTimeout.NoTimeout)
    monitor = PatientMonitor(min_beats, min_temperature, pd.Timedelta(seconds=within_seconds))
    return timed.withWatermark("event_time", lateness).groupBy("patient").transformWithStateInPandas(monitor, ALERT, "append", "EventTime")
