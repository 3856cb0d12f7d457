"""Comparison of Spark results with result SQL run in DuckDB."""

import datetime
import math
import os
from collections import Counter
from decimal import Decimal

TABLES = ["payment_events", "payment_exports", "price_plans", "experiment_assignments", "ad_spend", "price_history", "store_receipts"]


def data_dir(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str):
    """A DuckDB connection with the tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, con, sql, ordered=False, rel=1e-9):
    """Assert equal schemas (names) and equal rows; floats compared to ~1e-9."""
    got_cols = spark_df.columns
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    g, w = normalise(got), normalise(want)
    if ordered:
        assert g == w, _diff(g, w)
    else:
        cg, cw = Counter(g), Counter(w)
        assert cg == cw, _diff(sorted(cg - cw, key=repr)[:5], sorted(cw - cg, key=repr)[:5])
    return len(got)


def _diff(a, b):
    return f"spark-only/first={a[:5]!r}\nsql-only/first={b[:5]!r}"
