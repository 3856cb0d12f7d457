"""Every job that has result SQL returns what the SQL returns (DuckDB)."""

import importlib
import inspect
import os
import pkgutil

import pytest

import subfunnel.plans
from compare import compare, duck

ORDERED = {"subscription_name_counts", "payment_type_counts", "region_conversions", "sankey_edges", "summary_metrics", "write_sankey_csv"}


def _pairs():
    out = []
    for m in pkgutil.iter_modules(subfunnel.plans.__path__):
        mod = importlib.import_module(f"subfunnel.plans.{m.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                out.append((name, fn, sql))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) > 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_result_sql(spark, data_root, scale, name, fn, sql):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    compare(fn(spark, root), duck(root), sql, ordered=name in ORDERED)
