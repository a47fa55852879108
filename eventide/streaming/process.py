"""Keyed process functions over a stream, with Spark's own state and event-time timers.

The functions are those of ``operators.udfs``. Rows wait until the watermark has passed them,
so a function sees each key's rows in order, however they were cut into batches.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from eventide.operators.udfs import KeyedProcess


class ProcessRunner(StatefulProcessor):
    """Runs a keyed process function on the rows that the watermark has passed."""

    def __init__(self, fn: KeyedProcess, order: Sequence[str], ts: str, rows: StructType, out: StructType) -> None:
        self.fn, self.order, self.ts, self.rows, self.out = fn, list(order), ts, rows, out

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.rows)
        self.memory = handle.getValueState("memory", "memory BINARY")
        self.row_type = namedtuple("Row", self.rows.names)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for pdf in rows:
            new = [tuple(None if pd.isna(v) else v for v in r) for r in pdf[self.rows.names].itertuples(index=False)]
            self.waiting.appendList(new)
            first = min([int(t) for t in pdf[self.ts]] + ([first] if first is not None else []))
        self.handle.registerTimer(first + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed, out = timerValues.getCurrentWatermarkInMs(), []
        state, timers = pickle.loads(self.memory.get()[0]) if self.memory.exists() else ({}, set())
        rows = [self.row_type(*r) for r in self.waiting.get()]
        rows.sort(key=lambda r: [(getattr(r, c) is not None, getattr(r, c) if getattr(r, c) is not None else 0) for c in self.order])

        def fire(until: int) -> None:
            for when in sorted(w for w in timers if w <= until):
                timers.discard(when)
                self.fn.on_timer(key[0], when, state, out.append)

        left = [r for r in rows if getattr(r, self.ts) >= passed]
        for r in rows[:len(rows) - len(left)]:
            fire(getattr(r, self.ts))
            self.fn.process(key[0], r, state, timers, out.append)
        fire(passed - 1)
        if left:
            self.waiting.put([tuple(r) for r in left])
        else:
            self.waiting.clear()
        self.memory.update((pickle.dumps((state, timers)),))
        following = [int(getattr(r, self.ts)) for r in left] + [int(w) for w in timers]
        if following:
            self.handle.registerTimer(min(following) + 1)
        if out:
            yield pd.DataFrame(out, columns=self.out.names)

    def close(self) -> None:
        pass


def process_stream_by_key(df: DataFrame, key: str, order: Sequence[str], ts: str, fn: KeyedProcess, schema: str,
                          lateness: str = "1 minute") -> DataFrame:
    """Run a keyed process function over a stream; start the query within ``state_on_disk``.

    ``ts`` names the event time in milliseconds, which ``order`` begins with, and timers are in the same
    unit. Rows without a time are ignored, exact copies count once, and rows may arrive up to ``lateness``
    after later ones. Unlike in a batch, a timer also fires when time passes it without a further row.
    """
    rows = df.filter(F.col(ts).isNotNull()).withColumn("_event_time", F.timestamp_millis(ts)).withWatermark("_event_time", lateness)
    runner = ProcessRunner(fn, order, ts, df.schema, StructType.fromDDL(schema))
    return rows.dropDuplicates().groupBy(key).transformWithStateInPandas(runner, schema, "append", "EventTime")
