"""User functions where columns cannot express the rule.

* ``map_udf``: one value in, one out, vectorised with Arrow (a pandas UDF).
* ``flat_map``: zero or more rows per row, per Arrow batch (``mapInPandas``).
* ``fold_by_key``: a user fold (initial value and step) over each key's rows
  in order, emitting the folded value after each row.
* ``process_by_key``: a keyed function with value state and event-time
  timers, emitting free-form rows.

The keyed runners hash-partition by key and sort within partitions, then
stream through each partition holding only the current key's state; a key
is never gathered into one in-memory group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_udf(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorised function of pandas Series as a column function."""
    return F.pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it may return any number of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def _names(schema: str) -> list[str]:
    return [c.strip().split()[0] for c in schema.split(",")]


def fold_by_key(df: DataFrame, key: str, order: Sequence[str], init: Callable[[], object],
                step: Callable[[object, object], object], out: Callable[[object, object], tuple],
                schema: str) -> DataFrame:
    """Fold each key's rows in order; ``out(key_row, acc)`` gives the output row after each step."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, acc = object(), None
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                k = getattr(r, key)
                if k != cur:
                    cur, acc = k, init()
                acc = step(acc, r)
                rows.append(out(r, acc))
            yield pd.DataFrame(rows, columns=_names(schema))
    return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, schema)


class KeyedProcess:
    """A user keyed function with value state and event-time timers.

    Subclasses implement ``process(key, row, state, timers, emit)`` and
    optionally ``on_timer(key, when, state, emit)``. ``state`` is a dict kept
    per key; ``timers`` is a set of event times; ``emit`` appends an output
    row (a tuple in the output schema). Timers fire before the first row
    whose event time reaches them.
    """

    def process(self, key, row, state: dict, timers: set, emit: Callable) -> None:
        raise NotImplementedError

    def on_timer(self, key, when, state: dict, emit: Callable) -> None:
        state.clear()


def process_by_key(df: DataFrame, key: str, order: Sequence[str], ts: str, fn: KeyedProcess,
                   schema: str) -> DataFrame:
    """Run a keyed process function over a batch in key and event-time order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, state, timers = object(), {}, set()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                k = getattr(r, key)
                if k != cur:
                    cur, state, timers = k, {}, set()
                t = getattr(r, ts)
                for when in sorted(w for w in timers if w <= t):
                    timers.discard(when)
                    fn.on_timer(k, when, state, out.append)
                fn.process(k, r, state, timers, out.append)
            yield pd.DataFrame(out, columns=_names(schema))

    return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, schema)
