"""Approximate profiles, retention models and propensity scores against exact checks."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from subfunnel.operators import churn_model
from subfunnel.plans import approx, models, propensity, value


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _within(approx_v, exact, rel=0.03):
    return approx_v == exact if exact < 100 else abs(approx_v - exact) <= rel * exact


def test_approx_distinct_counts_within_tolerance(spark, root):
    con = duck(root)
    exact = dict(con.execute("SELECT system_theme, COUNT(DISTINCT user_id) FROM payment_events GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.approx_users_by_theme(spark, root).collect()}
    assert set(got) == set(exact) and all(_within(got[k], exact[k]) for k in exact)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT country, COUNT(DISTINCT user_id), COUNT(*) FROM payment_events GROUP BY 1").fetchall()}
    got = {r[0]: (r[1], r[2]) for r in approx.approx_distinct_users_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k][0], exact[k][0]) and got[k][1] == exact[k][1] for k in exact)


def test_approx_daily_payers(spark, root):
    con = duck(root)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        """SELECT event_date, COUNT(DISTINCT user_id), COUNT(*) FROM payment_events
           WHERE refund IS NOT TRUE AND install_date IS NOT NULL AND event_date IS NOT NULL
             AND event_date >= install_date AND payment_type = 'recurrent' GROUP BY 1""").fetchall()}
    got = {r[0]: (r[1], r[2]) for r in approx.approx_daily_distinct_payers(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k][0], exact[k][0]) and got[k][1] == exact[k][1] for k in exact)


def test_approx_quantile_ranks(spark, root):
    from subfunnel.operators import cleaning, segments, users
    from subfunnel.sources.tables import payment_events

    r = users.user_rollup(segments.assign_region(cleaning.clean_events(payment_events(spark, root))), by=("region",))
    counts = {}
    for row in r.select("region", "recurrent_count").collect():
        counts.setdefault(row[0], []).append(row[1])
    for row in approx.approx_payment_count_quantiles(spark, root).collect():
        vals = sorted(counts[row["region"]])
        n = len(vals)
        assert row["users"] == n
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sbg_fit_is_a_maximum(spark, root):
    fit = models.sbg_churn_fit(spark, root).collect()[0]
    from subfunnel.plans.funnels import population_funnel

    counts = list(population_funnel(spark, root, "cohort").collect()[0])
    a, b, ll = fit["alpha"], fit["beta"], fit["log_likelihood"]
    assert fit["trials"] == counts[0]
    assert ll == pytest.approx(churn_model.log_likelihood(a, b, counts), rel=1e-12)
    for da, db in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 1.001), (0.999, 0.999)):
        assert churn_model.log_likelihood(a * da, b * db, counts) <= ll + 1e-9


def test_sbg_beta_function_identities():
    p, s = churn_model.churn_probabilities(0.7, 1.9, 10)
    direct = churn_model.survival(0.7, 1.9, 10)
    assert list(s) == pytest.approx(list(direct), rel=1e-12)

    def lb(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    for t in range(1, 11):
        assert p[t - 1] == pytest.approx(math.exp(lb(1.7, 1.9 + t - 1) - lb(0.7, 1.9)), rel=1e-12)


def test_sbg_projection_sums_survival(spark, root):
    fit = models.sbg_churn_fit(spark, root).collect()[0]
    surv = churn_model.survival(fit["alpha"], fit["beta"], 52)
    rows = {r["horizon_payments"]: r for r in models.sbg_ltv_projection(spark, root).collect()}
    for h in (5, 26, 52):
        assert rows[h]["expected_payments"] == pytest.approx(sum(surv[:h]), rel=1e-12)
        assert rows[h]["ltv_per_trial"] == pytest.approx(3.493 * sum(surv[:h]), rel=1e-12)


def test_sbg_fails_without_finite_maximum():
    with pytest.raises(ValueError):
        churn_model.fit([10, 10, 10, 10, 10, 10])
    with pytest.raises(ValueError):
        churn_model.fit([10, 0, 0, 0, 0, 0])


def test_bootstrap_interval_brackets_cohort_ltv(spark, root):
    b = models.cohort_ltv_bootstrap_interval(spark, root, replicates=500).collect()[0]
    ltv = value.cohort_ltv(spark, root).collect()[0]["ltv"]
    assert b["ltv"] == pytest.approx(ltv, rel=1e-12)
    assert b["lower"] < ltv < b["upper"]
    again = models.cohort_ltv_bootstrap_interval(spark, root, replicates=500).collect()[0]
    assert (again["lower"], again["upper"]) == (b["lower"], b["upper"])


def test_trial_conversion_model_quality(spark, root):
    scores = propensity.trial_conversion_model(spark, root)
    ev = propensity.latest_evaluation(spark, root, "trial_conversion_model").collect()[0]
    assert ev["holdout_auc"] >= 0.55
    s = scores.agg(F.count("*"), F.min("score"), F.max("score"), F.count_distinct("user_id")).collect()[0]
    assert s[0] == s[3] and 0.0 <= s[1] <= s[2] <= 1.0


def test_renewal_model_beats_base_rate(spark, root):
    scores = propensity.renewal_propensity_model(spark, root)
    ev = propensity.latest_evaluation(spark, root, "renewal_propensity_model").collect()[0]
    assert ev["holdout_log_loss"] <= ev["baseline_log_loss"]
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
