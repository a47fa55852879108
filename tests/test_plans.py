"""Batch plans stay JVM-side and never pair all rows of two inputs."""

import importlib

import pytest

from oracle import tables_dir

PYTHON_ALLOWED = {"leaderboard_changelog", "custom_keyed_process", "items_sold_per_address"}
MODULES = ["gaming", "telemetry", "shop", "health", "cards", "media", "prices", "warehouse", "quality"]
SKIP = {"avro_player_roundtrip", "land_scores_partitioned", "tap_topic_metrics"}


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_job") and attr[:-4] not in SKIP:
                out.append((m, attr[:-4]))
    return out


@pytest.mark.parametrize("module,name", _jobs())
def test_plan_shape(spark, module, name):
    mod = importlib.import_module(f"eventide.plans.{module}")
    df = getattr(mod, f"{name}_job")(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
