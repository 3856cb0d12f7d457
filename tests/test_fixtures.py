"""Hand-built inputs with known answers: the stored flow diagram, edge cases, zero policies."""

import pytest

from events import edge_case_rows, event, frame, golden_rows
from subfunnel.operators import cleaning, funnel, quality, reports, segments, users, value
from subfunnel.plans.funnels import S

GOLDEN_EDGES = [
    ("Trial", "1st Payment", 1117, 0.3504863508001255),
    ("Trial", "Churn after Trial", 2070, 0.6495136491998745),
    ("1st Payment", "2nd Payment", 831, 0.7439570277529096),
    ("1st Payment", "Churn after 1st", 286, 0.2560429722470904),
    ("2nd Payment", "3rd Payment", 690, 0.8303249097472925),
    ("2nd Payment", "Churn after 2nd", 141, 0.16967509025270755),
    ("3rd Payment", "4th Payment", 591, 0.8565217391304348),
    ("3rd Payment", "Churn after 3rd", 99, 0.14347826086956517),
    ("4th Payment", "5th Payment", 524, 0.8866328257191202),
    ("4th Payment", "Churn after 4th", 67, 0.11336717428087983),
]


def _funnel(df, population):
    return funnel.funnel_counts(users.user_rollup(cleaning.clean_events(df)), population)


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_golden_flow_edges_exact(spark):
    f = _funnel(frame(spark, golden_rows()), "cohort")
    got = [tuple(r) for r in reports.sankey_edges(f).collect()]
    assert got == GOLDEN_EDGES


def test_golden_summary_metrics(spark):
    f = _funnel(frame(spark, golden_rows()), "cohort")
    m = dict((r["Metric"], r["Value"]) for r in reports.summary_metrics(f).collect())
    assert [r["Metric"] for r in reports.summary_metrics(f).collect()][:2] == ["Trials", "1st payment"]
    assert m["Trials"] == 3187
    assert m["Expected payments"] == pytest.approx(3753 / 3187, rel=1e-12)
    assert m["Expected LTV"] == pytest.approx(3.49 * 3753 / 3187, rel=1e-12)


@pytest.fixture(scope="module")
def edge(spark):
    return frame(spark, edge_case_rows())


def test_edge_profile(edge):
    assert _row(quality.row_count(edge))["total_rows"] == 23
    assert cleaning.events_before_install(edge).count() == 1
    assert quality.duplicate_events(edge).count() == 1
    assert _row(quality.null_profile(edge))["system_theme_nulls"] == 1
    assert cleaning.clean_events(edge).count() == 20
    assert _row(quality.clean_user_count(cleaning.clean_events(edge)))["users"] == 8
    assert users.trial_cohort_events(cleaning.clean_events(edge)).count() == 16


def test_edge_funnels(edge):
    assert tuple(_row(_funnel(edge, "mixed"))) == (6, 6, 3, 1, 1, 1)
    assert tuple(_row(_funnel(edge, "all_users"))) == (9, 6, 3, 1, 1, 1)
    assert tuple(_row(_funnel(edge, "cohort"))) == (6, 3, 2, 1, 1, 1)


def test_edge_regions(edge):
    labelled = segments.assign_region(cleaning.clean_events(edge))
    f = funnel.funnel_counts(users.user_rollup(labelled, by=("region",)), "mixed", depth=2, by=("region",),
                             names=["trials", "first_purchase", "second_purchase"])
    got = {r["region"]: (r["trials"], r["first_purchase"], r["second_purchase"]) for r in f.collect()}
    assert got == {"Other": (2, 3, 1), "RW": (2, 0, 0), "Spanish": (1, 0, 0), "Tier1": (1, 3, 2)}


def test_edge_values(edge):
    assert _row(value.ltv_steps(_funnel(edge, "mixed"), S))["ltv"] == pytest.approx(6.986, abs=1e-9)
    assert _row(value.expected_ltv(_funnel(edge, "all_users"), S))["expected_ltv"] == 4.66
    cohort = _funnel(edge, "cohort")
    assert _row(cohort.select(value.expected_payments_column(S)))[0] == pytest.approx(4 / 3, rel=1e-12)
    assert _row(value.cohort_ltv(cohort, S))["ltv"] == pytest.approx(3.49 * 4 / 3, rel=1e-12)
    assert _row(value.capped_average_ltv(edge))["ltv"] == pytest.approx(7.3353, abs=1e-9)


def _trial_to_paid(df):
    return _row(users.trial_to_paid_conversion(df))[0]


def test_edge_trial_to_paid(edge):
    assert _trial_to_paid(edge) == pytest.approx(5 / 7, rel=1e-12)


ZERO_CASES = {
    "no rows": [],
    "one trial, no payment": [event("u", "free_trial", 0)],
    "one trial, two payments": [event("u", "free_trial", 0), event("u", "recurrent", 7), event("u", "recurrent", 14)],
    "no trial, five payments": [event("u", "recurrent", 7 * k) for k in range(1, 6)],
}
# step_conversions, ltv_steps total, expected_ltv, cohort_ltv, capped_average_ltv, trial_to_paid ("error" = fails)
ZERO_EXPECTED = {
    "no rows": ([None] * 5, None, "error", 0.0, None, "error"),
    "one trial, no payment": ([0.0, None, None, None, None], None, "error", 0.0, 3.493, 0.0),
    "one trial, two payments": ([1.0, 1.0, 0.0, None, None], None, "error", 6.98, 10.479, 1.0),
    "no trial, five payments": ([None, 1.0, 1.0, 1.0, 1.0], None, 17.47, 0.0, 17.465, "error"),
}


@pytest.mark.parametrize("case", list(ZERO_CASES))
def test_zero_policies(spark, case):
    df = frame(spark, ZERO_CASES[case])
    steps, ltv, exp_ltv, coh, capped, t2p = ZERO_EXPECTED[case]
    mixed = _funnel(df, "mixed")
    assert list(_row(mixed.select(funnel.step_rates(S, "null")))) == steps
    assert _row(value.ltv_steps(mixed, S))["ltv"] == ltv
    if exp_ltv == "error":
        with pytest.raises(Exception):
            value.expected_ltv(_funnel(df, "all_users"), S).collect()
    else:
        assert _row(value.expected_ltv(_funnel(df, "all_users"), S))["expected_ltv"] == exp_ltv
    assert _row(value.cohort_ltv(_funnel(df, "cohort"), S))["ltv"] == pytest.approx(coh, abs=1e-12)
    got_capped = _row(value.capped_average_ltv(df))["ltv"]
    assert got_capped == (None if capped is None else pytest.approx(capped, abs=1e-12))
    if t2p == "error":
        with pytest.raises(Exception):
            _trial_to_paid(df)
    else:
        assert _trial_to_paid(df) == t2p


def test_empty_stage_has_churn_rate_one(spark):
    f = _funnel(frame(spark, [event("u", "free_trial", 0)]), "cohort")
    edges = reports.sankey_edges(f).collect()
    assert len(edges) == 10
    assert edges[3]["value"] == 0 and edges[3]["conversion_rate"] == 1.0
