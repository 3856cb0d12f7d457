"""Edge values of single jobs on small built tables (all values are made up)."""

import os

from events import event, frame

from subfunnel.operators import quality
from subfunnel.plans import approx, revenue, value
from subfunnel.plans import quality as quality_jobs
from subfunnel.schema import EVENT_COLUMNS


def table(spark, scratch, rows):
    frame(spark, rows).write.parquet(os.path.join(scratch, "payment_events.parquet"))
    return scratch


def test_audit_of_an_empty_table_has_its_totals(spark):
    rows = {(r["check"], r["item"]): r["value"] for r in quality.payment_data_audit(frame(spark, [])).collect()}
    assert rows == {("rows", None): 0, ("before_install", None): 0, ("duplicate_keys", None): 0} | {("nulls", c): 0 for c in EVENT_COLUMNS}


def test_sketches_count_an_empty_user_id(spark, scratch):
    root = table(spark, scratch, [event(u, "recurrent", 7) for u in ("", "a", "a", None)])
    assert [r["users"] for r in approx.approx_users_by_theme(spark, root).collect()] == [2]
    assert [r["users"] for r in approx.approx_distinct_users_by_country(spark, root).collect()] == [2]
    assert [r["payers"] for r in approx.approx_daily_distinct_payers(spark, root).collect()] == [2]


def test_revenue_triangle_keeps_late_weeks(spark, scratch):
    root = table(spark, scratch, [event("a", "free_trial", 0), event("a", "recurrent", 7 * 40)])
    assert [(r["week_offset"], r["payments"]) for r in revenue.install_cohort_revenue_triangle(spark, root).collect()] == [(40, 1)]


def test_six_week_value_counts_to_day_42_and_leaves_recent_users_out(spark, scratch):
    rows = [event("a", "free_trial", 0), event("a", "recurrent", 7), event("a", "recurrent", 42), event("a", "recurrent", 43)]
    rows += [event("b", "free_trial", 1), *(event("b", "recurrent", 8, copy=k) for k in range(6)), event(None, "free_trial", 0)]
    rows += [event("c", "free_trial", 2), event("c", "recurrent", 9)]
    got = value.six_week_ltv(spark, table(spark, scratch, rows)).first()
    assert tuple(got)[:-1] == (2, 1, 2, 2, 1, 1, 1) and abs(got["ltv"] - 3.493 * 7 / 2) < 1e-12


def test_six_week_value_of_an_empty_table(spark, scratch):
    assert tuple(value.six_week_ltv(spark, table(spark, scratch, [])).first()) == (0, 0, 0, 0, 0, 0, 0, None)


def test_preview_shows_ten_rows_of_the_table(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows, events = quality_jobs.preview_rows(spark, root), spark.read.parquet(os.path.join(root, "payment_events.parquet"))
    assert rows.columns == events.columns[: len(rows.columns)] and rows.count() == 10
    assert rows.exceptAll(events.select(*rows.columns)).count() == 0
