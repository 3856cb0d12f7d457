"""The SQL report job: which failures leave a section out, and which fail the job."""

import pytest
from events import edge_case_rows, event, frame, golden_rows
from pyspark.errors import PySparkException

from subfunnel.plans import report_job


def test_an_empty_stage_leaves_out_its_section_and_says_why(spark, scratch):
    # Made-up users of whom none has a second payment.
    events = frame(spark, [event("a", "free_trial", 0), event("a", "recurrent", 7)])
    rows, status = report_job.run_report(spark, events, scratch)
    states = {r["section"]: (r["state"], r["error"]) for r in status.collect()}
    assert {k for k, (state, _) in states.items() if state == "failed"} == {"expected_ltv"}
    assert "expected" in states["expected_ltv"][1]
    assert {r["report"] for r in rows.select("report").distinct().collect()} == set(report_job.SECTIONS) - {"expected_ltv"}


def test_all_sections_appear_on_a_full_funnel(spark, scratch):
    rows, status = report_job.run_report(spark, frame(spark, golden_rows()[:9000] + edge_case_rows()), scratch)
    assert all(r["state"] == "ok" for r in status.collect())
    assert {r["report"] for r in rows.select("report").distinct().collect()} == set(report_job.SECTIONS)


def test_a_missing_column_fails_the_job(spark, scratch):
    with pytest.raises(PySparkException):
        report_job.run_report(spark, frame(spark, edge_case_rows()).drop("country"), scratch)
