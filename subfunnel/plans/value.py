"""Lifetime-value jobs: the four report variants and their segmentations."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.ratios import ratio
from subfunnel.operators import cleaning, funnel, segments, users, value
from subfunnel.plans.funnels import S, clean_rollup, population_funnel
from subfunnel.plans.segments import REGION_CASE_SQL
from subfunnel.plans.sql import ALL_USERS_FUNNEL_CTE, CLEAN_CTE, COHORT_FUNNEL_CTE, MIXED_FUNNEL_CTE
from subfunnel.sources.tables import PRICE_PLANS, payment_events, read_table

# Weekly prices and store commissions of the price sensitivity grid.
PRICE_GRID = [Decimal("2.99"), Decimal("3.99"), Decimal("4.99"), Decimal("5.99"), Decimal("6.99")]
COMMISSION_GRID = [Decimal("0.15"), Decimal("0.30")]
# Projection horizons: months and the weekly payments they span.
PROJECTION_HORIZONS = [(6, 26), (12, 52)]

# Days after the trial that the dated lifetime value covers.
HORIZON_DAYS = 42

E_SQL = "c1 * (1 + c2 * (1 + c3 * (1 + c4 * (1 + c5))))"


def ltv_steps(spark: SparkSession, root: str) -> DataFrame:
    """Per-step and total probabilistic LTV over the mixed funnel, unrounded."""
    return value.ltv_steps(population_funnel(spark, root, "mixed"), S)


LTV_STEPS_SQL = f"""WITH {MIXED_FUNNEL_CTE},
c AS (SELECT CASE WHEN n0 = 0 THEN NULL ELSE CAST(n1 AS DOUBLE) / n0 END AS c1,
             CASE WHEN n1 = 0 THEN NULL ELSE CAST(n2 AS DOUBLE) / n1 END AS c2,
             CASE WHEN n2 = 0 THEN NULL ELSE CAST(n3 AS DOUBLE) / n2 END AS c3,
             CASE WHEN n3 = 0 THEN NULL ELSE CAST(n4 AS DOUBLE) / n3 END AS c4,
             CASE WHEN n4 = 0 THEN NULL ELSE CAST(n5 AS DOUBLE) / n4 END AS c5 FROM f),
s AS (SELECT 3.493::DOUBLE * c1 AS step_1, 3.493::DOUBLE * c1 * c2 AS step_2, 3.493::DOUBLE * c1 * c2 * c3 AS step_3,
             3.493::DOUBLE * c1 * c2 * c3 * c4 AS step_4, 3.493::DOUBLE * c1 * c2 * c3 * c4 * c5 AS step_5 FROM c)
SELECT *, step_1 + step_2 + step_3 + step_4 + step_5 AS ltv FROM s"""


def expected_ltv(spark: SparkSession, root: str) -> DataFrame:
    """All-users expected LTV with every amount rounded to cents on its own."""
    return value.expected_ltv(population_funnel(spark, root, "all_users"), S)


EXPECTED_LTV_SQL = f"""WITH {ALL_USERS_FUNNEL_CTE}
SELECT 3.49::DOUBLE AS dev_proceeds, """ + ", ".join(
    f"CAST((2 * 3493 * n{k} * 100 + 1000 * n0) // (2 * 1000 * n0) AS DOUBLE) / 100 AS step_{k}" for k in range(1, 6)
) + ", CAST((2 * 3493 * (n1 + n2 + n3 + n4 + n5) * 100 + 1000 * n0) // (2 * 1000 * n0) AS DOUBLE) / 100 AS expected_ltv FROM f"


def expected_payments(spark: SparkSession, root: str) -> DataFrame:
    """Expected paid weeks per trial-cohort member, capped at five."""
    f = population_funnel(spark, root, "cohort")
    return f.select(value.expected_payments_column(S).alias("expected_payments"))


EXPECTED_PAYMENTS_SQL = f"WITH {COHORT_FUNNEL_CTE} SELECT {E_SQL} AS expected_payments FROM r"


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort expected payments times 3.49."""
    return value.cohort_ltv(population_funnel(spark, root, "cohort"), S)


COHORT_LTV_SQL = f"WITH {COHORT_FUNNEL_CTE} SELECT 3.49 * ({E_SQL}) AS ltv FROM r"


def capped_average_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Mean over users of min(raw rows, 5) times 3.493."""
    return value.capped_average_ltv(payment_events(spark, root))


CAPPED_AVERAGE_LTV_SQL = """SELECT 3.493 * AVG(LEAST(rows, 5)) AS ltv
FROM (SELECT user_id, COUNT(*) AS rows FROM payment_events GROUP BY user_id) u"""


def segment_expected_payments(spark: SparkSession, root: str, by) -> DataFrame:
    """Per segment: trials (cohort members) and expected payments."""
    f = funnel.funnel_counts(clean_rollup(spark, root, by=by), "cohort", by=by)
    return f.select(*by, F.col("trials"), value.expected_payments_column(S).alias("expected_payments"))


SEGMENT_COHORT_CTE = CLEAN_CTE + """,
p AS (
  SELECT {seg}, user_id, COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n,
         COUNT(*) FILTER (WHERE payment_type = 'free_trial') > 0 AS has_trial
  FROM clean GROUP BY {seg}, user_id),
f AS (
  SELECT {seg}, COUNT(*) AS n0,
    COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 1) AS n1, COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 2) AS n2,
    COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 3) AS n3, COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 4) AS n4,
    COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 5) AS n5
  FROM p WHERE has_trial GROUP BY {seg}),
r AS (
  SELECT *, CASE WHEN n0 = 0 THEN 0.0 ELSE n1 / n0 END AS c1, CASE WHEN n1 = 0 THEN 0.0 ELSE n2 / n1 END AS c2,
    CASE WHEN n2 = 0 THEN 0.0 ELSE n3 / n2 END AS c3, CASE WHEN n3 = 0 THEN 0.0 ELSE n4 / n3 END AS c4,
    CASE WHEN n4 = 0 THEN 0.0 ELSE n5 / n4 END AS c5 FROM f)"""


def ltv_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort expected payments and LTV (x 3.49) per country."""
    e = segment_expected_payments(spark, root, ("country",))
    return e.select("country", "trials", "expected_payments",
                    (F.lit(float(value.ROUNDED_NET_PROCEEDS)) * F.col("expected_payments")).alias("ltv"))


LTV_BY_COUNTRY_SQL = "WITH " + SEGMENT_COHORT_CTE.format(seg="country") + f"""
SELECT country, n0 AS trials, {E_SQL} AS expected_payments, 3.49 * ({E_SQL}) AS ltv FROM r"""


def ltv_by_subscription_plan(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort LTV per plan at that plan's own price and commission.

    Both sides of the join are one row per plan; Spark's size estimate picks
    a broadcast for them, with no hint that would force it for a large list.
    """
    e = segment_expected_payments(spark, root, ("subscription_name",))
    plans = read_table(spark, root, PRICE_PLANS).select(
        "subscription_name",
        (F.col("price_usd") * (F.lit(1) - F.col("store_commission"))).cast("double").alias("net_proceeds"),
    )
    return e.join(plans, "subscription_name", "left").select(
        "subscription_name", "trials", "expected_payments", "net_proceeds",
        (F.col("net_proceeds") * F.col("expected_payments")).alias("ltv"),
    )


LTV_BY_SUBSCRIPTION_PLAN_SQL = "WITH " + SEGMENT_COHORT_CTE.format(seg="subscription_name") + f"""
SELECT r.subscription_name, n0 AS trials, {E_SQL} AS expected_payments,
  CAST(pp.price_usd * (1 - pp.store_commission) AS DOUBLE) AS net_proceeds,
  CAST(pp.price_usd * (1 - pp.store_commission) AS DOUBLE) * ({E_SQL}) AS ltv
FROM r LEFT JOIN price_plans pp ON pp.subscription_name = r.subscription_name"""


def ltv_price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort LTV over a grid of weekly prices and store commissions."""
    f = population_funnel(spark, root, "cohort")
    e = value.expected_payments_column(S)
    grid = [
        F.struct(F.lit(float(p)).alias("price"), F.lit(float(c)).alias("commission"),
                 F.lit(float(p * (1 - c))).alias("net_proceeds"))
        for p in PRICE_GRID for c in COMMISSION_GRID
    ]
    return f.select(e.alias("_e"), F.inline(F.array(*grid))).select(
        "price", "commission", "net_proceeds", (F.col("net_proceeds") * F.col("_e")).alias("ltv")
    )


LTV_PRICE_SENSITIVITY_SQL = f"""WITH {COHORT_FUNNEL_CTE},
g AS (SELECT * FROM (VALUES (2.99), (3.99), (4.99), (5.99), (6.99)) p(price),
                    (VALUES (0.15), (0.30)) c(commission))
SELECT CAST(price AS DOUBLE) AS price, CAST(commission AS DOUBLE) AS commission,
  CAST(price * (1 - commission) AS DOUBLE) AS net_proceeds,
  CAST(price * (1 - commission) AS DOUBLE) * ({E_SQL}) AS ltv
FROM g, r"""


def revenue_projection_6m_12m(spark: SparkSession, root: str) -> DataFrame:
    """Expected payments and revenue per trial over 26 and 52 weeks.

    Rates beyond the fifth payment repeat the fifth: pk = c1 x ... x ck with
    ck = c5 for k > 5.
    """
    f = population_funnel(spark, root, "cohort")
    rates = F.array(*funnel.step_rates(S, "zero"))
    last = len(S) - 1

    def horizon_sum(h: int):
        # Left-to-right running product p_k = p_(k-1) * c_min(k, 5) and its sum.
        start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("s"))

        def step(acc, k):
            p = acc["p"] * F.element_at(rates, F.least(k, F.lit(last)))
            return F.struct(p.alias("p"), (acc["s"] + p).alias("s"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(h)), start, step)["s"]

    m = F.lit(float(value.NET_PROCEEDS))
    rows = [
        F.struct(F.lit(months).alias("horizon_months"), F.lit(h).alias("payments_horizon"),
                 horizon_sum(h).alias("expected_payments"))
        for months, h in PROJECTION_HORIZONS
    ]
    return f.select("trials", F.inline(F.array(*rows))).select(
        "horizon_months", "payments_horizon", "expected_payments",
        (m * F.col("expected_payments")).alias("ltv_per_trial"),
        (m * F.col("expected_payments") * F.col("trials").cast("double")).alias("projected_revenue"),
    )


REVENUE_PROJECTION_6M_12M_SQL = f"""WITH RECURSIVE {COHORT_FUNNEL_CTE},
k AS (
  SELECT 1 AS k, c1 AS p, c1 AS s FROM r
  UNION ALL
  SELECT k.k + 1, k.p * CASE k.k + 1 WHEN 2 THEN r.c2 WHEN 3 THEN r.c3 WHEN 4 THEN r.c4 ELSE r.c5 END,
         k.s + k.p * CASE k.k + 1 WHEN 2 THEN r.c2 WHEN 3 THEN r.c3 WHEN 4 THEN r.c4 ELSE r.c5 END
  FROM k, r WHERE k.k < 52),
h AS (SELECT * FROM (VALUES (6, 26), (12, 52)) v(horizon_months, payments_horizon))
SELECT CAST(h.horizon_months AS INTEGER) AS horizon_months, CAST(h.payments_horizon AS INTEGER) AS payments_horizon,
  k.s AS expected_payments, 3.493 * k.s AS ltv_per_trial, 3.493 * k.s * r.n0 AS projected_revenue
FROM h JOIN k ON k.k = h.payments_horizon, r"""


def ltv_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort expected payments and LTV (x 3.49) per marketing region.

    Members are (region, user) pairs with a clean trial row, the region taken
    per row from its country, so a user with rows in two regions counts in
    both, as in the regional funnel.
    """
    labelled = segments.assign_region(cleaning.clean_events(payment_events(spark, root)))
    f = funnel.funnel_counts(users.user_rollup(labelled, by=("region",)), "cohort", by=("region",))
    e = value.expected_payments_column(S)
    return f.select("region", "trials", e.alias("expected_payments"),
                    (F.lit(float(value.ROUNDED_NET_PROCEEDS)) * e).alias("ltv"))


LTV_BY_REGION_SQL = "WITH " + SEGMENT_COHORT_CTE.replace(
    "SELECT * FROM payment_events\n", "SELECT *, " + REGION_CASE_SQL + " AS region FROM payment_events\n", 1
).format(seg="region") + f"""
SELECT region, n0 AS trials, {E_SQL} AS expected_payments, 3.49 * ({E_SQL}) AS ltv FROM r"""


def six_week_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per trial user within six weeks of the trial, from users old enough to show it.

    A user counts if the first clean trial is at least 42 days before the last
    clean event day of the table; the others are only counted in ``too_recent``. Up to five payments from the
    trial day to 42 days after it count, so that recent users are not taken as churned.
    """
    clean = cleaning.clean_events(payment_events(spark, root))
    last_day = clean.agg(F.max("event_date")).scalar()
    seen = users.payments_after_trial(clean, HORIZON_DAYS)
    old_enough = F.date_add("trial_day", HORIZON_DAYS) <= last_day
    totals = seen.agg(
        F.count_if(old_enough).alias(S[0]),
        F.count_if(~old_enough).alias("too_recent"),
        *[F.count_if(old_enough & (F.col("payments") >= k)).alias(S[k]) for k in range(1, 6)],
    )
    payments = sum((F.col(c) for c in S[2:]), F.col(S[1]))
    ltv = F.lit(float(value.NET_PROCEEDS)) * ratio(payments, S[0])
    return totals.select(F.col(S[0]).alias("trial_users"), "too_recent", *S[1:], ltv.alias("ltv"))


SIX_WEEK_LTV_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT user_id, MIN(event_date) AS trial_day FROM clean
      WHERE payment_type = 'free_trial' AND user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT user_id, trial_day + 42 <= (SELECT MAX(event_date) FROM clean) AS old,
        COUNT(*) FILTER (WHERE payment_type = 'recurrent' AND event_date BETWEEN trial_day AND trial_day + 42) AS n
      FROM t JOIN clean USING (user_id) GROUP BY user_id, trial_day),
c AS (SELECT COUNT(*) FILTER (WHERE old) AS trial_users, COUNT(*) FILTER (WHERE NOT old) AS too_recent,
        COUNT(*) FILTER (WHERE old AND n >= 1) AS first_purchase, COUNT(*) FILTER (WHERE old AND n >= 2) AS second_purchase,
        COUNT(*) FILTER (WHERE old AND n >= 3) AS third_purchase, COUNT(*) FILTER (WHERE old AND n >= 4) AS fourth_purchase,
        COUNT(*) FILTER (WHERE old AND n >= 5) AS fifth_purchase FROM u)
SELECT *, 3.493::DOUBLE * CASE WHEN trial_users > 0 THEN
  CAST(first_purchase + second_purchase + third_purchase + fourth_purchase + fifth_purchase AS DOUBLE) / trial_users END AS ltv FROM c"""
