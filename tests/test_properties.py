"""Laws of the funnel, checked on generated event tables (values are made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from events import event, frame
from subfunnel.operators import cleaning, funnel, users, value
from subfunnel.plans.funnels import S

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", None]),
        st.sampled_from(["free_trial", "recurrent", "recurrent", "Recurrent", "upgrade"]),
        st.one_of(st.none(), st.integers(min_value=-2, max_value=40)),
        st.sampled_from([True, False, None]),
    ),
    max_size=25,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _events(spark, generated):
    return frame(spark, [event(u, t, o, refund=r, copy=i) for i, (u, t, o, r) in enumerate(generated)])


def _counts(generated):
    """Plain-Python cohort funnel for the same rows."""
    install = dt.date(2024, 1, 1)
    clean = [(u, t) for u, t, o, r in generated if r is not True and o is not None and o >= 0]
    del install
    cohort = {u for u, t in clean if t == "free_trial"}
    pay = {}
    for u, t in clean:
        if t == "recurrent" and u is not None:
            pay[u] = pay.get(u, 0) + 1
    n = [len(cohort)] + [sum(1 for u in cohort if u is not None and pay.get(u, 0) >= k) for k in range(1, 6)]
    return n, [min(pay.get(u, 0), 5) if u is not None else 0 for u in cohort]


@SETTINGS
@given(rows)
def test_cohort_funnel_matches_plain_python(spark, generated):
    df = _events(spark, generated)
    f = funnel.funnel_counts(users.user_rollup(cleaning.clean_events(df)), "cohort")
    got = list(f.collect()[0])
    want, capped = _counts(generated)
    assert got == want
    assert all(got[k] >= got[k + 1] for k in range(5))
    e = f.select(value.expected_payments_column(S)).collect()[0][0]
    if capped:
        assert abs(e - sum(capped) / len(capped)) < 1e-9
    else:
        assert e == 0.0


@SETTINGS
@given(rows)
def test_cleaning_is_idempotent_and_partition_blind(spark, generated):
    df = _events(spark, generated)
    once = cleaning.clean_events(df)
    assert sorted(map(tuple, cleaning.clean_events(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    a = funnel.funnel_counts(users.user_rollup(once), "mixed").collect()
    b = funnel.funnel_counts(users.user_rollup(cleaning.clean_events(df.repartition(3))), "mixed").collect()
    assert a == b


@SETTINGS
@given(rows)
def test_population_order(spark, generated):
    r = users.user_rollup(cleaning.clean_events(_events(spark, generated)))
    mixed = list(funnel.funnel_counts(r, "mixed").collect()[0])
    allu = list(funnel.funnel_counts(r, "all_users").collect()[0])
    cohort = list(funnel.funnel_counts(r, "cohort").collect()[0])
    assert allu[0] >= mixed[0] == cohort[0]
    assert all(mixed[k] == allu[k] >= cohort[k] for k in range(1, 6))
