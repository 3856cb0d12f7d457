"""Lapse alerts of a stream that is stopped, restarted and corrected by late rows; all events are made up."""

import datetime as dt
import os

from compare import compare, duck
from events import INSTALL, event, frame

from subfunnel.streaming import lapses
from subfunnel.workspace import job_dir


def day(offset):
    return INSTALL + dt.timedelta(days=offset)


def written(spark, root):
    """Every alert row written so far."""
    base = job_dir(spark, "streaming_lapse_alerts", os.path.join(root, "payment_events.parquet"))
    return sorted((r["user_id"], r["last_active_date"], r["payment_days"], r["withdrawn"]) for r in lapses.LapseAlerts(spark, base).alerts.read_all(lapses.ALERT_SCHEMA).collect())


def test_alerts_fall_due_and_late_payments_correct_them(spark, scratch):
    batches = [
        [event("a", "free_trial", 0), event("b", "free_trial", 0), event("b", "recurrent", 7), event(None, "free_trial", 0)],
        [event("c", "free_trial", 9)],  # nobody has been idle for more than nine days
        [event("c", "other", 10)],  # moves the last day on: a lapsed in the trial
        [event("c", "recurrent", 18), event("b", "recurrent", 7)],
        [event("a", "recurrent", 9)],  # late: a had paid in time, and has lapsed by now or not
        [event("b", "recurrent", 5)],  # late: b paid once more before lapsing
    ]
    alerts = [
        set(), set(), {("a", day(0), 0)}, {("a", day(0), 0), ("b", day(7), 1)}, {("b", day(7), 1)}, {("b", day(7), 2)},
    ]
    for rows, want in zip(batches, alerts):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "payment_events.parquet"))
        for _ in range(2):
            got = lapses.streaming_lapse_alerts(spark, scratch, max_files_per_trigger=1).collect()
            assert {(r["user_id"], r["last_active_date"], r["payment_days"]) for r in got} == want
            assert all(r["alert_date"] == r["last_active_date"] + dt.timedelta(days=10) for r in got)
    assert written(spark, scratch) == [("a", day(0), 0, False), ("a", day(0), 0, True), ("b", day(7), 1, False), ("b", day(7), 2, False)]


def test_a_batch_is_read_once(spark, scratch):
    rows = [event("a", "free_trial", 0), event("a", "recurrent", 7), event("a", "recurrent", 7), event(None, "recurrent", 8), event("b", None, 30), event("b", "recurrent", 40, refund=True), event("b", "recurrent", None)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    events = frame(spark, rows)
    alerts = lapses.LapseAlerts(spark, scratch)
    for batch_id in range(2):
        alerts.merge(spark.createDataFrame(events.rdd.map(counted), events.schema), batch_id)
        assert read.value == len(rows) * (batch_id + 1)
        # The latest clean day is that of an event which is neither trial nor payment.
        assert alerts.clock.read_all(lapses.CLOCK_SCHEMA).agg({"last_day": "max"}).first()[0] == day(30)
        assert [tuple(r) for r in alerts.current().collect()] == [("a", day(7), day(17), 1)]


def test_whole_feed_equals_sql(spark, data_root, scratch):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_root, scale)
        compare(lapses.streaming_lapse_alerts(spark, root), duck(root), lapses.STREAMING_LAPSE_ALERTS_SQL)
    # In arrival order and in small files, nothing is different.
    root = os.path.join(data_root, "sf0.001")
    spark.read.parquet(os.path.join(root, "payment_events.parquet")).repartitionByRange(6, "received_at").write.parquet(os.path.join(scratch, "payment_events.parquet"))
    compare(lapses.streaming_lapse_alerts(spark, scratch, max_files_per_trigger=1), duck(root), lapses.STREAMING_LAPSE_ALERTS_SQL)


def test_a_batch_stopped_before_its_alerts_is_caught_up(spark, scratch, monkeypatch):
    frame(spark, [event("a", "free_trial", 0), event("b", "recurrent", 30)]).coalesce(1).write.parquet(os.path.join(scratch, "payment_events.parquet"))

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(lapses, "find_lapses", stop)
    try:
        lapses.streaming_lapse_alerts(spark, scratch)
        raise AssertionError
    except Exception as error:
        assert "stopped" in str(error)
    monkeypatch.undo()
    assert lapses.streaming_lapse_alerts(spark, scratch).count() == 1
    assert written(spark, scratch) == [("a", day(0), 0, False)]
