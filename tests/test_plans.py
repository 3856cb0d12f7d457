"""Physical plans: pruned scans, pushed filters, few exchanges, no Python in the hot path."""

import contextlib
import io
import os
import re

import pytest

from subfunnel.plans import funnels, quality, reports, value


def nodes(p: str, name: str) -> int:
    """Number of physical nodes called ``name`` in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", p, re.M))


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [funnels.funnel_counts, funnels.funnel_counts_cohort, reports.sankey_edges,
                                 value.expected_ltv, value.ltv_steps])
def test_funnel_plan_is_one_scan_two_exchanges(spark, root, job):
    p = plan(job(spark, root))
    assert nodes(p, "Scan parquet") == 1
    assert nodes(p, "Exchange") == 2
    assert "PushedFilters: [Not(EqualNullSafe(refund,true)), IsNotNull(event_date), IsNotNull(install_date)]" in p
    assert "ReadSchema: struct<user_id:string,install_date:date,payment_type:string,event_date:date,refund:boolean>" in p
    assert "Python" not in p and "Join" not in p


def test_audit_scans_once(spark, root):
    p = plan(quality.payment_data_audit(spark, root))
    assert nodes(p, "Scan parquet") == 1
    assert "Python" not in p


def test_null_profile_is_a_single_aggregate(spark, root):
    p = plan(quality.null_profile(spark, root))
    assert nodes(p, "Scan parquet") == 1 and nodes(p, "Exchange") == 1
