"""Conversion drivers against plain statistics; all events are made up."""

import math
import os
from collections import defaultdict

import pytest
from events import event, frame

from subfunnel.plans import drivers


def rejected(p_values, rate):
    """The Benjamini-Hochberg procedure over sorted p-values."""
    order = sorted(p_values)
    limit = max((p for k, p in enumerate(order, 1) if p <= k / len(order) * rate), default=-1.0)
    return [p <= limit for p in p_values]


def test_benjamini_hochberg(spark):
    for values in ([], [0.5], [0.05, 0.05], [0.001, 0.02, 0.02, 0.04, 0.9], [0.04, 0.045, 0.05, 0.05], [0.0, 0.0, 0.03, 0.2, 0.2, 1.0]):
        table = spark.createDataFrame([(p,) for p in [*values, None]], "p double")
        got = [r["significant"] for r in drivers.reject_at_rate(table.coalesce(1), "p").collect()]
        assert got == [*rejected(values, 0.05), None]


def test_scan(spark, scratch):
    rows = []
    for k in range(300):
        country, theme = ("Spain", "Chile", None)[k % 3], ("dark", None)[k % 2]
        rows += [event(f"u{k}", "free_trial", 0, country, theme=theme), event(f"u{k}", "free_trial", 3, "Peru")]
        rows += [event(f"u{k}", "recurrent", 7, "Cuba")] * (country == "Spain" or k % 5 == 0)
    frame(spark, [*rows, event(None, "free_trial", 0), event("x", "recurrent", 7)]).write.parquet(os.path.join(scratch, "payment_events.parquet"))
    got = {(r["attribute"], r["value"]): r for r in drivers.conversion_driver_scan(spark, scratch).collect()}
    counts = defaultdict(lambda: [0, 0])
    for k in range(300):
        for key in (("country", ("Spain", "Chile", None)[k % 3]), ("system_theme", ("dark", None)[k % 2])):
            counts[key][0] += 1
            counts[key][1] += k % 3 == 0 or k % 5 == 0
    paid = sum(k % 3 == 0 or k % 5 == 0 for k in range(300))
    for key, (n, payers) in counts.items():
        p, row = paid / 300, got[key]
        z = (payers / n - (paid - payers) / (300 - n)) / math.sqrt(p * (1 - p) * (1 / n + 1 / (300 - n)))
        assert (row["trial_users"], row["payers"]) == (n, payers) and row["z"] == pytest.approx(z)
    assert got["country", "Spain"]["significant"] and not got["system_theme", "dark"]["significant"]
    # One value for all users leaves nobody to compare with.
    alone = got["language", "en"]
    assert (alone["trial_users"], alone["rest_conversion"], alone["z"], alone["significant"]) == (300, None, None, None)
    assert len(got) == 3 + 2 + 5
