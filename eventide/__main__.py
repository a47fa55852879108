"""Run one batch job over a folder of landed tables and write its result as Parquet.

    python -m eventide <job> <tables_dir> <output_path>

``<job>`` is a job name such as ``leaderboard_top3`` or ``vital_alerts``.
"""

from __future__ import annotations

import sys

from eventide.plans import cards, gaming, health, media, prices, quality, shop, telemetry, warehouse
from eventide.session import build_session

MODULES = [gaming, shop, health, cards, media, telemetry, prices, warehouse, quality]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit(__doc__)
    name, tables_dir, out = argv
    spark = build_session()
    find_job(name)(spark, tables_dir).write.mode("errorifexists").parquet(out)


if __name__ == "__main__":
    main(sys.argv[1:])
