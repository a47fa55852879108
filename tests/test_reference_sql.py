"""Every job that has reference SQL agrees with it on the sf0.01 tables."""

import importlib

import pytest

from oracle import diff, duck_rows, tables_dir

MODULES = ["gaming", "telemetry", "shop", "health", "cards", "media", "prices", "warehouse", "quality"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, f"{name}_job"):
                    out.append((m, name))
    return out


@pytest.mark.parametrize("module,name", _cases())
def test_matches_reference_sql(spark, module, name):
    mod = importlib.import_module(f"eventide.plans.{module}")
    folder = tables_dir("sf0.01")
    got = getattr(mod, f"{name}_job")(spark, folder).collect()
    want = duck_rows(getattr(mod, f"{name.upper()}_SQL"), folder)
    assert len(got) > 0
    assert diff(got, want) == []


@pytest.mark.parametrize("module,name", [c for c in _cases() if c[1] not in ("custom_keyed_process",)])
def test_matches_reference_sql_on_odd_rows(spark, module, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    mod = importlib.import_module(f"eventide.plans.{module}")
    folder = tables_dir("odd")
    got = getattr(mod, f"{name}_job")(spark, folder).collect()
    want = duck_rows(getattr(mod, f"{name.upper()}_SQL"), folder)
    assert diff(got, want) == []
