"""What subscribers will pay: a forecast of renewals, and a test of the lifetime values against what was paid later."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_clean, is_payment, is_trial, utc_date
from subfunnel.functions.ratios import ratio, round_ratio_half_up
from subfunnel.operators import cleaning, users, value
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.plans.value import HORIZON_DAYS
from subfunnel.sources.tables import payment_events

# Renewal rates are told apart up to this payment; later payments renew at the last rate.
RATED_PAYMENTS = 12
FORECAST_WEEKS = 52
# A payer without a payment for so many days has lapsed; one with a payment within a week is active.
LAPSED_DAYS = 14
ACTIVE_DAYS = 7


def renewal_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected renewals and net revenue of the next 52 weeks from the subscribers active on the last event day.

    Payers are reduced to a histogram of active ones by number of payments and to a renewal
    rate per number. Each week moves the histogram on by one payment. Users
    are read once; the weeks cost the same however many there are.
    """
    clean = cleaning.clean_events(payment_events(spark, root))
    last_day = clean.agg(F.max("event_date")).scalar()
    payers = clean.where(is_payment() & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("payments"), F.datediff(last_day, F.max("event_date")).alias("idle")
    )
    numbers, n, idle = range(1, RATED_PAYMENTS + 1), F.col("payments"), F.col("idle")
    counts = payers.agg(
        *[F.count_if(n > k).alias(f"renewed_{k}") for k in numbers],
        *[F.count_if((n == k) & (idle >= LAPSED_DAYS)).alias(f"lapsed_{k}") for k in numbers],
        *[F.count_if((n == k if k < RATED_PAYMENTS else n >= k) & (idle < ACTIVE_DAYS)).cast("double").alias(f"active_{k}") for k in numbers],
    )
    rates = [ratio(f"renewed_{k}", F.col(f"renewed_{k}") + F.col(f"lapsed_{k}"), "zero") for k in numbers]
    start = counts.select(F.array(*rates).alias("rates"), F.array(*[f"active_{k}" for k in numbers]).alias("active"))

    def next_week(state, week):
        paid = F.transform(state["active"], lambda a, k: a * F.get("rates", k))
        last = RATED_PAYMENTS - 1
        # Who pays for the k-th time is among those with k - 1 payments before; the last group keeps its members.
        moved = F.concat(F.array(F.lit(0.0)), F.slice(paid, 1, last - 1), F.array(F.get(paid, F.lit(last - 1)) + F.get(paid, F.lit(last))))
        # The sum is of other terms every week, so rounding alone could let it rise.
        total = F.least(state["total"], F.aggregate(paid, F.lit(0.0), lambda a, b: a + b))
        return F.struct(moved.alias("active"), total.alias("total"), F.concat(state["weeks"], F.array(total)).alias("weeks"))

    first = F.struct(F.col("active"), F.aggregate("active", F.lit(0.0), lambda a, b: a + b).alias("total"), F.array().cast("array<double>").alias("weeks"))
    weeks = F.aggregate(F.sequence(F.lit(1), F.lit(FORECAST_WEEKS)), first, next_week)["weeks"]
    return start.where(last_day.isNotNull()).select(F.posexplode(weeks).alias("k", "expected_payments")).select(
        (F.col("k") + 1).alias("week"),
        F.date_add(last_day, F.col("k") * 7 + 1).alias("week_start"),
        "expected_payments",
        (F.lit(float(value.NET_PROCEEDS)) * F.col("expected_payments")).alias("net_revenue"),
    )


RENEWAL_REVENUE_FORECAST_SQL = f"""WITH RECURSIVE {CLEAN_CTE},
e AS (SELECT MAX(event_date) AS last_day FROM clean),
p AS (SELECT user_id, COUNT(*) AS n, (SELECT last_day FROM e) - MAX(event_date) AS idle FROM clean
      WHERE payment_type = 'recurrent' AND user_id IS NOT NULL GROUP BY user_id),
k AS (SELECT UNNEST(generate_series(1, 12)) AS k),
r AS (SELECT k, COALESCE((SELECT COUNT(*) FILTER (WHERE n > k) / NULLIF(COUNT(*) FILTER (WHERE n > k OR (n = k AND idle >= 14)), 0) FROM p), 0) AS rate FROM k),
a AS (SELECT n, COUNT(*) AS users FROM p WHERE idle < 7 GROUP BY n),
x AS (
  SELECT 1 AS week, n, CAST(users AS DOUBLE) * rate AS expected FROM a JOIN r ON k = LEAST(n, 12)
  UNION ALL
  SELECT week + 1, n, expected * rate FROM x JOIN r ON k = LEAST(n + week, 12) WHERE week < 52),
w AS (SELECT UNNEST(generate_series(1, 52)) AS week)
SELECT w.week::INTEGER AS week, (last_day + 7 * w.week::INTEGER - 6)::DATE AS week_start,
  COALESCE((SELECT SUM(expected) FROM x WHERE x.week = w.week), 0) AS expected_payments,
  3.493 * COALESCE((SELECT SUM(expected) FROM x WHERE x.week = w.week), 0) AS net_revenue
FROM w, e WHERE last_day IS NOT NULL"""


def stages_by_month(events: DataFrame, depth: int = 5) -> DataFrame:
    """How many users reached each stage with the rows received up to the start of each month.

    One row per ``month`` after one with arrivals: ``trials`` and ``users`` with a clean row, ``payers_k`` of k clean payments,
    ``cohort_k`` of these with a trial and a non-NULL id, ``rows_k`` with k rows of any kind.

    Stages are never left again, so each user adds one to a stage in the month that reaches
    it, and running totals give every month from one scan. A user has one
    row per month with arrivals, however many rows stand behind it.
    """
    month = F.add_months(F.trunc(utc_date("received_at"), "month"), 1).alias("month")
    per_month = events.groupBy("user_id", month).agg(
        F.count("*").alias("rows"), F.count_if(is_clean()).alias("clean"),
        F.count_if(is_clean() & is_trial()).alias("trials"), F.count_if(is_clean() & is_payment()).alias("payments"),
    )
    of_user = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ["rows", "clean", "trials", "payments"]
    now = {c: F.col(f"all_{c}") for c in counted}
    before = {c: now[c] - F.col(c) for c in counted}
    known = F.col("user_id").isNotNull()
    stages = {"trials": lambda n: n["trials"] > 0, "users": lambda n: n["clean"] > 0}
    for k in range(1, depth + 1):
        stages[f"payers_{k}"] = lambda n, k=k: n["payments"] >= k
        stages[f"cohort_{k}"] = lambda n, k=k: known & (n["trials"] > 0) & (n["payments"] >= k)
        stages[f"rows_{k}"] = lambda n, k=k: n["rows"] >= k
    reached = per_month.withColumns({f"all_{c}": F.sum(c).over(of_user) for c in counted}).groupBy("month").agg(
        *[F.count_if(stage(now) & ~stage(before)).alias(name) for name, stage in stages.items()]
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    return reached.select("month", *[F.sum(name).over(so_far).alias(name) for name in stages])


def _predictions() -> dict[str, "F.Column"]:
    """Each lifetime value over the columns of stages_by_month; NULL where its own report has no result."""
    payers, cohort = ([f"{kind}_{k}" for k in range(1, 6)] for kind in ("payers", "cohort"))
    total = sum((F.col(c) for c in payers[1:]), F.col(payers[0]))
    filled = F.least("users", *payers[:-1]) > 0
    mean_rows = ratio(sum((F.col(f"rows_{k}") for k in range(2, 6)), F.col("rows_1")), "rows_1")
    return {
        "ltv_steps": value.ltv_step_columns(["trials", *payers])[1],
        "expected_ltv": F.when(filled, round_ratio_half_up(total, "users", 2, value.NET_PROCEEDS)),
        "cohort_ltv": F.lit(float(value.ROUNDED_NET_PROCEEDS)) * value.expected_payments_column(["trials", *cohort]),
        "capped_average_ltv": F.lit(float(value.NET_PROCEEDS)) * mean_rows,
    }


def ltv_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each lifetime value as it stood at the start of a month, against what that month's trial users then paid in six weeks.

    Predictions use only rows received before the month began. A month is left out if it has no
    trial users or if six weeks after its last day have not passed by the last event day.
    """
    events = payment_events(spark, root)
    clean = cleaning.clean_events(events)
    first_day, last_day = (clean.agg(f("event_date")).scalar() for f in (F.min, F.max))
    paid = F.least("payments", F.lit(value.PAYMENT_CAP))
    outcomes = (
        users.payments_after_trial(clean, HORIZON_DAYS)
        .groupBy(F.trunc("trial_day", "month").alias("cutoff"))
        .agg(F.count("*").alias("trial_users"), F.sum(paid).alias("paid"))
        .where((F.col("cutoff") > first_day) & (F.date_add(F.last_day("cutoff"), HORIZON_DAYS) <= last_day))
        .withColumn("actual_ltv", F.lit(float(value.NET_PROCEEDS)) * ratio("paid", "trial_users"))
    )
    stages = stages_by_month(events)
    # Nothing need have arrived in the month before: the latest earlier state holds. Both sides have one row per month.
    held = outcomes.select("cutoff").join(stages.select("month"), F.col("month") <= F.col("cutoff"), "left").groupBy("cutoff").agg(F.max("month").alias("month"))
    known = outcomes.join(held, "cutoff").join(stages, "month", "left").na.fill(0)
    rows = [F.struct(F.lit(name).alias("method"), p.alias("predicted_ltv")) for name, p in _predictions().items()]
    return known.select("cutoff", "trial_users", "actual_ltv", F.inline(F.array(*rows))).select(
        "cutoff", "method", "trial_users", "predicted_ltv", "actual_ltv", (F.col("predicted_ltv") - F.col("actual_ltv")).alias("error")
    )


LTV_FORECAST_BACKTEST_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT user_id, MIN(event_date) AS trial_day FROM clean WHERE payment_type = 'free_trial' AND user_id IS NOT NULL GROUP BY user_id),
o AS (SELECT user_id, trial_day, LEAST(5, COUNT(*) FILTER (WHERE payment_type = 'recurrent' AND event_date BETWEEN trial_day AND trial_day + 42)) AS n
      FROM t JOIN clean USING (user_id) GROUP BY user_id, trial_day),
a AS (SELECT date_trunc('month', trial_day)::DATE AS cutoff, COUNT(*) AS trial_users, 3.493::DOUBLE * SUM(n) / COUNT(*) AS actual_ltv
      FROM o GROUP BY 1 HAVING date_trunc('month', trial_day)::DATE > (SELECT MIN(event_date) FROM clean)
        AND last_day(date_trunc('month', trial_day)::DATE) + 42 <= (SELECT MAX(event_date) FROM clean)),
u AS (SELECT cutoff, user_id, COUNT(*) AS rows_seen, COUNT(*) FILTER (WHERE ok) AS seen,
        COUNT(*) FILTER (WHERE ok AND payment_type = 'recurrent') AS n, COUNT(*) FILTER (WHERE ok AND payment_type = 'free_trial') > 0 AS has_trial
      FROM a JOIN (SELECT *, refund IS NOT TRUE AND COALESCE(event_date >= install_date, FALSE) AS ok FROM payment_events) e
        ON e.received_at < CAST(a.cutoff AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY cutoff, user_id),
f AS (SELECT a.cutoff, COUNT(*) FILTER (WHERE has_trial) AS n0, COUNT(*) FILTER (WHERE seen > 0) AS m0, AVG(LEAST(rows_seen, 5)) AS mean_rows,
        COUNT(*) FILTER (WHERE n >= 1) AS n1, COUNT(*) FILTER (WHERE n >= 2) AS n2, COUNT(*) FILTER (WHERE n >= 3) AS n3,
        COUNT(*) FILTER (WHERE n >= 4) AS n4, COUNT(*) FILTER (WHERE n >= 5) AS n5,
        SUM(LEAST(n, 5)) FILTER (WHERE has_trial AND user_id IS NOT NULL) AS paid
      FROM a LEFT JOIN u USING (cutoff) GROUP BY a.cutoff),
p AS (
  SELECT cutoff, 'ltv_steps' AS method, CASE WHEN LEAST(n0, n1, n2, n3, n4) > 0 THEN 3.493::DOUBLE * (n1 + n2 + n3 + n4 + n5) / n0 END AS predicted_ltv FROM f
  UNION ALL SELECT cutoff, 'expected_ltv', CASE WHEN LEAST(m0, n1, n2, n3, n4) > 0 THEN CAST((2 * 3493 * (n1 + n2 + n3 + n4 + n5) + 10 * m0) // (20 * m0) AS DOUBLE) / 100 END FROM f
  UNION ALL SELECT cutoff, 'cohort_ltv', CASE WHEN n0 > 0 THEN 3.49::DOUBLE * COALESCE(paid, 0) / n0 ELSE 0 END FROM f
  UNION ALL SELECT cutoff, 'capped_average_ltv', 3.493::DOUBLE * mean_rows FROM f)
SELECT cutoff, method, trial_users, predicted_ltv, actual_ltv, predicted_ltv - actual_ltv AS error FROM a JOIN p USING (cutoff)"""
