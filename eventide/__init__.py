"""eventide: event-stream analytics as Spark DataFrame jobs.

Landed message logs (shop, leaderboard, vitals, media, telemetry, card
payments, price files) are decoded, joined, windowed and aggregated with
Spark's DataFrame API so Catalyst plans every job and the same code runs
on a laptop or a large cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

# Functions of this package that run inside Python workers (pandas UDFs,
# grouped maps, state functions) are shipped by value, so executors need no
# installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
