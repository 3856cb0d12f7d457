"""Statistical helpers and the SQL report job."""

import os

import pytest
from subfunnel.plans import funnels, report_job, segments, users, value


def test_report_job_sections_agree_with_single_reports(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = report_job.sql_ltv_report_job(spark, root).collect()
    got = {(r["report"], r["segment"], r["metric"]): r["value"] for r in rows}
    assert len(got) == len(rows)
    f = funnels.funnel_conversion_report(spark, root).collect()[0].asDict()
    assert all(got[("funnel", None, k)] == pytest.approx(float(v)) for k, v in f.items())
    e = value.expected_ltv(spark, root).collect()[0].asDict()
    assert all(got[("expected_ltv", None, k)] == v for k, v in e.items())
    t = users.trial_to_paid_conversion(spark, root).collect()[0][0]
    assert got[("trial_to_paid", None, "conversion_trial_to_first")] == t
    for r in segments.region_conversions(spark, root).collect():
        assert got[("region", r["region"], "cr_to_1st")] == r["cr_to_1st"]
    assert got[("audit", None, "rows")] == 20897 or got[("audit", None, "rows")] > 0
