"""Batch-by-batch merges and streams: results, restarts and reruns."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import compare, duck
from events import event
from subfunnel.plans import merges
from subfunnel.schema import EVENT_SCHEMA
from subfunnel.sources import progress
from subfunnel.streaming import jobs as streaming

BASE = dt.datetime(2025, 3, 1, 8, 0, 0)


def _feed_rows():
    """Made-up deliveries over six days: copies, late redeliveries with other values, a NULL user."""
    rows = []
    for d in range(6):
        for k in range(4):
            txn = f"txn_{d:02d}{k:02d}"
            rows.append(event(f"u{k}", "recurrent" if k else "free_trial", 7 * d, transaction_id=txn,
                              received_at=BASE + dt.timedelta(days=d, hours=k)))
    rows.append(rows[0])  # exact copy
    rows.append(event("u1", "recurrent", 7, refund=True, transaction_id="txn_0101", received_at=BASE + dt.timedelta(days=4)))
    rows.append(event(None, "recurrent", 0, transaction_id="txn_0300", received_at=BASE + dt.timedelta(days=5)))
    return rows


def _earliest(rows):
    best = {}
    for r in rows:
        t, ts = r[12], r[13]
        if t not in best or ts < best[t][13]:
            best[t] = r
    return sorted(best.values(), key=lambda r: r[12])


def _as_tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[12])


def _append(spark, scratch, table, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(scratch, f"{table}.parquet"))


def test_event_merge_stop_resume_rerun(spark, scratch, monkeypatch):
    rows = _feed_rows()
    _append(spark, scratch, "payment_events", rows, EVENT_SCHEMA)
    commit, days = progress.commit, []

    def stop_after_two(*args):
        if len(days) == 2:
            raise RuntimeError("stopped")
        days.append(args[2])
        commit(*args)

    monkeypatch.setattr(progress, "commit", stop_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        merges.event_feed_incremental_merge(spark, scratch)
    monkeypatch.undo()
    assert [d[:10] for d in days] == ["2025-03-01", "2025-03-02"]
    full = merges.event_feed_incremental_merge(spark, scratch)
    assert _as_tuples(full) == _earliest(rows)
    again = merges.event_feed_incremental_merge(spark, scratch)
    assert _as_tuples(again) == _earliest(rows)


def test_event_merge_takes_rows_that_reach_a_merged_day_later(spark, scratch):
    rows = _feed_rows()
    _append(spark, scratch, "payment_events", rows, EVENT_SCHEMA)
    assert merges.event_feed_incremental_merge(spark, scratch).count() == len(_earliest(rows))
    # A new transaction of a merged day, an earlier and a later copy of known ones, and a new day.
    late = [
        event("u9", "recurrent", 7, transaction_id="txn_new", received_at=BASE + dt.timedelta(days=1, hours=9)),
        event("u3", "recurrent", 35, transaction_id="txn_0503", received_at=BASE + dt.timedelta(days=2)),
        event("u1", "recurrent", 99, transaction_id="txn_0001", received_at=BASE + dt.timedelta(days=3)),
        event("u1", "recurrent", 42, transaction_id="txn_0600", received_at=BASE + dt.timedelta(days=6)),
    ]
    _append(spark, scratch, "payment_events", late, EVENT_SCHEMA)
    for _ in range(2):
        assert _as_tuples(merges.event_feed_incremental_merge(spark, scratch)) == _earliest(rows + late)


def test_ad_spend_upsert_takes_new_reports_of_a_merged_month(spark, scratch):
    schema = "campaign_id long, spend_date date, spend double, reported_at timestamp"
    day = dt.date(2025, 1, 2)

    def report(spend, reported):
        return (1, day, spend, dt.datetime(2025, 1, reported, 12))

    _append(spark, scratch, "ad_spend", [report(10.0, 5)], schema)
    assert [r["spend"] for r in merges.ad_spend_latest_upsert(spark, scratch).collect()] == [10.0]
    _append(spark, scratch, "ad_spend", [report(99.0, 20)], schema)
    assert [r["spend"] for r in merges.ad_spend_latest_upsert(spark, scratch).collect()] == [99.0]
    _append(spark, scratch, "ad_spend", [report(50.0, 10)], schema)
    assert [r["spend"] for r in merges.ad_spend_latest_upsert(spark, scratch).collect()] == [99.0]


def test_ad_spend_upsert_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    compare(merges.ad_spend_latest_upsert(spark, root), duck(root), merges.AD_SPEND_LATEST_UPSERT_SQL)
    compare(merges.ad_spend_latest_upsert(spark, root), duck(root), merges.AD_SPEND_LATEST_UPSERT_SQL)


def test_stream_keeps_the_first_received_copy_whatever_file_it_is_in(spark, scratch):
    def copy(day):
        return event("u1", "recurrent", 7, transaction_id="txn_1", received_at=BASE + dt.timedelta(days=day))

    for day in (3, 1, 2):
        spark.createDataFrame([copy(day)], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "payment_events.parquet"))
        rows = streaming.streaming_transaction_dedup(spark, scratch, max_files_per_trigger=1).collect()
        assert [r["received_at"] for r in rows] == [copy(3 if day == 3 else 1)[13]]


STREAMS = [
    "streaming_late_arrivals",
    "streaming_transaction_dedup",
    "streaming_user_payment_counts",
    "streaming_daily_net_revenue",
    "streaming_funnel_counts",
]


@pytest.fixture(scope="module")
def split_feed(spark, data_root):
    """sf0.01 events as five files in arrival order, the first three landed."""
    src = spark.read.parquet(os.path.join(data_root, "sf0.01", "payment_events.parquet"))
    bounds = src.select(F.percentile_approx("received_at", [0.2, 0.4, 0.6, 0.8], 10000)).collect()[0][0]
    edges = [None] + list(bounds) + [None]
    staged = tempfile.mkdtemp(prefix="subfunnel-staged-", dir="/tmp")
    parts = []
    for i in range(5):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("received_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("received_at") < F.lit(edges[i + 1]))
        out = os.path.join(staged, f"part{i}")
        src.where(cond).coalesce(1).write.parquet(out)
        parts.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    root = tempfile.mkdtemp(prefix="subfunnel-feed-", dir="/tmp")
    table = os.path.join(root, "payment_events.parquet")
    os.makedirs(table)
    return root, table, parts


def _land(table, parts, upto):
    import shutil
    import time

    for i, p in enumerate(parts[:upto]):
        dst = os.path.join(table, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            shutil.copyfile(p, dst)
            time.sleep(0.05)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_restart_counts_nothing_twice(spark, data_root, split_feed, name):
    root, table, parts = split_feed
    _land(table, parts, 3)
    job = getattr(streaming, name)
    job(spark, root, max_files_per_trigger=1)
    _land(table, parts, 5)
    result = job(spark, root, max_files_per_trigger=1)
    compare(result, duck(os.path.join(data_root, "sf0.01")), getattr(streaming, f"{name.upper()}_SQL"))
