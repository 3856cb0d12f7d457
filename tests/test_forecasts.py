"""The backtest against the value reports themselves, and the renewal forecast against one sum per user."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from events import event, frame
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from subfunnel.plans import forecasts, value

TOTALS = {"ltv_steps": "ltv", "expected_ltv": "expected_ltv", "cohort_ltv": "ltv", "capped_average_ltv": "ltv"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_predictions_are_the_reports_on_earlier_rows(spark, data_root, scratch, scale):
    root = os.path.join(data_root, scale)
    rows = forecasts.ltv_forecast_backtest(spark, root).collect()
    got = {(r["cutoff"], r["method"]): r["predicted_ltv"] for r in rows}
    cutoffs = {r["cutoff"] for r in rows}
    assert len(got) == 4 * len(cutoffs) and len(cutoffs) > 2
    events = spark.read.parquet(os.path.join(root, "payment_events.parquet"))
    for cutoff in (min(cutoffs), max(cutoffs)):
        folder = os.path.join(scratch, str(cutoff))
        start = dt.datetime(cutoff.year, cutoff.month, 1, tzinfo=dt.timezone.utc)
        events.where(F.col("received_at") < F.lit(start)).write.parquet(os.path.join(folder, "payment_events.parquet"))
        for method, column in TOTALS.items():
            try:
                want = getattr(value, method)(spark, folder).first()[column]
            except PySparkException:
                want = None
            assert got[cutoff, method] == (None if want is None else pytest.approx(want, abs=1e-9)), (cutoff, method)


def test_forecast_equals_one_sum_per_payer(spark, scratch):
    # Made-up payers: a third are active, many stop after some payments.
    payments, last = Counter(), {}
    rows = [event("trial", "free_trial", 200), event(None, "recurrent", 200)]
    for k in range(400):
        count, end = 1 + k * k % 17, 200 - (0, 6, 7, 13, 14, 60)[k % 6]
        rows += [event(f"u{k}", "recurrent", end - 7 * i) for i in range(count)]
        payments[k], last[k] = count, end
    frame(spark, rows).write.parquet(os.path.join(scratch, "payment_events.parquet"))
    rate = {}
    for k in range(1, 13):
        renewed = sum(n > k for n in payments.values())
        lapsed = sum(n == k and last[u] <= 186 for u, n in payments.items())
        rate[k] = renewed / (renewed + lapsed) if renewed + lapsed else 0.0
    want = defaultdict(float)
    for user, n in payments.items():
        chance = 1.0 if last[user] > 193 else 0.0
        for week in range(1, 53):
            chance *= rate[min(n + week - 1, 12)]
            want[week] += chance
    got = forecasts.renewal_revenue_forecast(spark, scratch).orderBy("week").collect()
    assert [r["expected_payments"] for r in got] == pytest.approx([want[w] for w in range(1, 53)])
    assert [r["week_start"] - got[0]["week_start"] for r in got] == [dt.timedelta(days=7 * k) for k in range(52)]
    assert got[0]["week_start"] == dt.date(2024, 1, 1) + dt.timedelta(days=201)
    expected = [r["expected_payments"] for r in got]
    assert expected == sorted(expected, reverse=True)


def test_payers_who_all_renew_give_a_level_forecast(spark, scratch):
    rows = [event(f"u{k}", "recurrent", 200 - 7 * i) for k in range(30) for i in range(13 + k)]
    frame(spark, rows).write.parquet(os.path.join(scratch, "payment_events.parquet"))
    assert {r["expected_payments"] for r in forecasts.renewal_revenue_forecast(spark, scratch).collect()} == {30.0}


def test_forecast_of_an_empty_table_has_no_rows(spark, scratch):
    frame(spark, []).write.parquet(os.path.join(scratch, "payment_events.parquet"))
    assert forecasts.renewal_revenue_forecast(spark, scratch).count() == 0
    assert forecasts.ltv_forecast_backtest(spark, scratch).count() == 0
