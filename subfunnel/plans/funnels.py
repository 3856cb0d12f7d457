"""Funnel count and conversion jobs over the three populations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_payment, is_trial, utc_date, week_start
from subfunnel.functions.ratios import ratio, round_ratio_half_up
from subfunnel.operators import cleaning, funnel, users
from subfunnel.operators.dedup import earliest_per_key
from subfunnel.plans.sql import (
    ALL_USERS_FUNNEL_CTE,
    CLEAN_CTE,
    COHORT_FUNNEL_CTE,
    MIXED_FUNNEL_CTE,
    STAGES_AS,
    round_half_up_sql,
)
from subfunnel.schema import STAGE_COLUMNS
from subfunnel.sources.tables import payment_events

S = STAGE_COLUMNS
RATE_NAMES = ["conv_trial_to_1", "conv_1_to_2", "conv_2_to_3", "conv_3_to_4", "conv_4_to_5"]
# Two-sided 95% normal quantile.
Z95 = 1.959963984540054


def clean_rollup(spark: SparkSession, root: str, by=()) -> DataFrame:
    """Per-user (and segment) rollup of the clean event rows."""
    return users.user_rollup(cleaning.clean_events(payment_events(spark, root)), by=by)


def population_funnel(spark: SparkSession, root: str, population: str, depth: int = 5) -> DataFrame:
    """Funnel counts of one population over the clean rows."""
    return funnel.funnel_counts(clean_rollup(spark, root), population=population, depth=depth)


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-population funnel: trial users, then payers among all users."""
    return population_funnel(spark, root, "mixed")


FUNNEL_COUNTS_SQL = f"WITH {MIXED_FUNNEL_CTE} SELECT {STAGES_AS} FROM f"


def funnel_counts_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Funnel whose base is every clean user."""
    return population_funnel(spark, root, "all_users")


FUNNEL_COUNTS_ALL_USERS_SQL = f"WITH {ALL_USERS_FUNNEL_CTE} SELECT {STAGES_AS} FROM f"


def funnel_counts_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Funnel of the trial cohort only."""
    return population_funnel(spark, root, "cohort")


FUNNEL_COUNTS_COHORT_SQL = f"WITH {COHORT_FUNNEL_CTE} SELECT {STAGES_AS} FROM f"


def step_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mixed-population step rates, NULL on an empty stage."""
    f = population_funnel(spark, root, "mixed")
    return f.select(*[c.alias(n) for c, n in zip(funnel.step_rates(S, "null"), RATE_NAMES)])


STEP_CONVERSIONS_SQL = f"WITH {MIXED_FUNNEL_CTE} SELECT " + ", ".join(
    f"CASE WHEN n{k - 1} = 0 THEN NULL ELSE CAST(n{k} AS DOUBLE) / n{k - 1} END AS {RATE_NAMES[k - 1]}" for k in range(1, 6)
) + " FROM f"


def _rounded_report(f: DataFrame) -> DataFrame:
    rates = [round_ratio_half_up(S[k], S[k - 1], 4).alias(RATE_NAMES[k - 1]) for k in range(1, 6)]
    return f.select(*S, *rates)


def funnel_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """Mixed funnel counts with step rates rounded half up to four places."""
    return _rounded_report(population_funnel(spark, root, "mixed"))


FUNNEL_CONVERSION_REPORT_SQL = f"WITH {MIXED_FUNNEL_CTE} SELECT {STAGES_AS}, " + ", ".join(
    f"{round_half_up_sql(f'n{k}', f'n{k - 1}', 4)} AS {RATE_NAMES[k - 1]}" for k in range(1, 6)
) + " FROM f"


def step_conversions_all_users(spark: SparkSession, root: str) -> DataFrame:
    """All-users funnel counts and rates c1..c5; an empty stage fails the job."""
    f = population_funnel(spark, root, "all_users")
    rates = funnel.step_rates(S, "error", "all-users step conversion")
    return f.select(*S, *[c.alias(f"c{k}") for k, c in enumerate(rates, start=1)])


STEP_CONVERSIONS_ALL_USERS_SQL = f"WITH {ALL_USERS_FUNNEL_CTE} SELECT {STAGES_AS}, " + ", ".join(
    f"CAST(n{k} AS DOUBLE) / n{k - 1} AS c{k}" for k in range(1, 6)
) + " FROM f"


def step_conversions_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort step rates cr1..cr5, 0.0 on an empty stage."""
    f = population_funnel(spark, root, "cohort")
    return f.select(*[c.alias(f"cr{k}") for k, c in enumerate(funnel.step_rates(S, "zero"), start=1)])


STEP_CONVERSIONS_COHORT_SQL = f"WITH {COHORT_FUNNEL_CTE} SELECT c1 AS cr1, c2 AS cr2, c3 AS cr3, c4 AS cr4, c5 AS cr5 FROM r"


def reach_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Chance of reaching each payment over all clean users, with net proceeds."""
    from subfunnel.operators.value import NET_PROCEEDS

    f = population_funnel(spark, root, "all_users")
    ps = funnel.reach_probabilities(S, "error")
    return f.select(F.lit(float(NET_PROCEEDS)).alias("dev_proceeds"), *[p.alias(f"p{k}") for k, p in enumerate(ps, start=1)])


REACH_PROBABILITIES_SQL = f"WITH {ALL_USERS_FUNNEL_CTE} SELECT 3.493::DOUBLE AS dev_proceeds, " + ", ".join(
    f"CAST(n{k} AS DOUBLE) / n0 AS p{k}" for k in range(1, 6)
) + " FROM f"


def stage_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort users lost at each step."""
    return funnel.stage_dropoff(population_funnel(spark, root, "cohort"))


STAGE_DROPOFF_SQL = f"WITH {COHORT_FUNNEL_CTE} SELECT " + ", ".join(
    f"n{k - 1} - n{k} AS drop_{k}" for k in range(1, 6)
) + " FROM f"


def conversion_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort step rates with 95% Wilson score intervals."""
    f = population_funnel(spark, root, "cohort")
    steps = [
        F.struct(F.lit(k).alias("step"), F.col(S[k - 1]).alias("base"), F.col(S[k]).alias("converted"))
        for k in range(1, 6)
    ]
    t = f.select(F.inline(F.array(*steps)))
    n = F.col("base").cast("double")
    p = F.try_divide(F.col("converted").cast("double"), n)
    z2 = Z95 * Z95
    centre = p + F.lit(z2) / (F.lit(2.0) * n)
    half = F.lit(Z95) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n))
    denom = F.lit(1.0) + F.lit(z2) / n
    return t.select(
        "step", "base", "converted", p.alias("rate"),
        F.when(n > 0, (centre - half) / denom).alias("lower"),
        F.when(n > 0, (centre + half) / denom).alias("upper"),
    )


CONVERSION_CONFIDENCE_INTERVALS_SQL = f"""WITH {COHORT_FUNNEL_CTE},
s AS (
  SELECT * FROM (VALUES (1), (2), (3), (4), (5)) v(step)
),
b AS (
  SELECT step,
    CASE step WHEN 1 THEN n0 WHEN 2 THEN n1 WHEN 3 THEN n2 WHEN 4 THEN n3 ELSE n4 END AS base,
    CASE step WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4 ELSE n5 END AS converted
  FROM s, f
),
p AS (SELECT step, base, converted, CASE WHEN base = 0 THEN NULL ELSE CAST(converted AS DOUBLE) / base END AS rate FROM b)
SELECT CAST(step AS INTEGER) AS step, base, converted, rate,
  CASE WHEN base > 0 THEN (rate + {Z95}*{Z95} / (2.0 * base) - {Z95} * sqrt(rate * (1 - rate) / base + {Z95}*{Z95} / (4.0 * base * base))) / (1 + {Z95}*{Z95} / base) END AS lower,
  CASE WHEN base > 0 THEN (rate + {Z95}*{Z95} / (2.0 * base) + {Z95} * sqrt(rate * (1 - rate) / base + {Z95}*{Z95} / (4.0 * base * base))) / (1 + {Z95}*{Z95} / base) END AS upper
FROM p"""


def retention_curve(spark: SparkSession, root: str, horizon: int = 12) -> DataFrame:
    """Share of the trial cohort reaching each payment number 0..horizon."""
    names = [f"n{k}" for k in range(horizon + 1)]
    f = funnel.funnel_counts(clean_rollup(spark, root), population="cohort", depth=horizon, names=names)
    rows = [F.struct(F.lit(k).alias("payment_number"), F.col(names[k]).alias("users")) for k in range(horizon + 1)]
    return f.select(F.col("n0").alias("_n0"), F.inline(F.array(*rows))).select(
        "payment_number", "users", F.try_divide(F.col("users").cast("double"), F.col("_n0").cast("double")).alias("retention")
    )


RETENTION_CURVE_SQL = f"""WITH {CLEAN_CTE},
rollup AS (
  SELECT user_id, COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n,
         COUNT(*) FILTER (WHERE payment_type = 'free_trial') > 0 AS has_trial
  FROM clean GROUP BY user_id),
k AS (SELECT CAST(range AS INTEGER) AS payment_number FROM range(0, 13)),
c AS (
  SELECT k.payment_number,
    (SELECT COUNT(*) FROM rollup WHERE has_trial AND (k.payment_number = 0 OR (user_id IS NOT NULL AND n >= k.payment_number))) AS users
  FROM k)
SELECT payment_number, users,
  CASE WHEN (SELECT COUNT(*) FROM rollup WHERE has_trial) = 0 THEN NULL
       ELSE CAST(users AS DOUBLE) / (SELECT COUNT(*) FROM rollup WHERE has_trial) END AS retention
FROM c"""


def install_week_cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort funnel per install week (Monday start)."""
    clean = cleaning.clean_events(payment_events(spark, root)).withColumn("install_week", week_start("install_date"))
    return funnel.funnel_counts(users.user_rollup(clean, by=("install_week",)), "cohort", by=("install_week",))


INSTALL_WEEK_COHORT_FUNNEL_SQL = f"""WITH {CLEAN_CTE},
p AS (
  SELECT date_trunc('week', install_date)::DATE AS install_week, user_id,
         COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n,
         COUNT(*) FILTER (WHERE payment_type = 'free_trial') > 0 AS has_trial
  FROM clean GROUP BY 1, 2)
SELECT install_week, COUNT(*) AS trials,
  COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 1) AS first_purchase,
  COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 2) AS second_purchase,
  COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 3) AS third_purchase,
  COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 4) AS fourth_purchase,
  COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 5) AS fifth_purchase
FROM p WHERE has_trial GROUP BY install_week"""


def funnel_by_device_and_theme(spark: SparkSession, root: str) -> DataFrame:
    """Depth-two trial-cohort funnel and rates per device family and theme."""
    by = ("device_family", "system_theme")
    f = funnel.funnel_counts(clean_rollup(spark, root, by=by), "cohort", depth=2, by=by, names=S[:3])
    return f.select(
        *by, *S[:3],
        ratio(S[1], S[0], "null").alias("conv_trial_to_1"),
        ratio(S[2], S[1], "null").alias("conv_1_to_2"),
    )


FUNNEL_BY_DEVICE_AND_THEME_SQL = f"""WITH {CLEAN_CTE},
p AS (
  SELECT device_family, system_theme, user_id,
         COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n,
         COUNT(*) FILTER (WHERE payment_type = 'free_trial') > 0 AS has_trial
  FROM clean GROUP BY 1, 2, 3),
g AS (
  SELECT device_family, system_theme, COUNT(*) AS trials,
    COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 1) AS first_purchase,
    COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 2) AS second_purchase
  FROM p WHERE has_trial GROUP BY 1, 2)
SELECT *, CAST(first_purchase AS DOUBLE) / NULLIF(trials, 0) AS conv_trial_to_1,
  CAST(second_purchase AS DOUBLE) / NULLIF(first_purchase, 0) AS conv_1_to_2
FROM g"""


def deduplicated_funnel_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """The rounded mixed funnel report after keeping one row per transaction."""
    # Copies sharing transaction and arrival time are identical, so keeping only the
    # columns the funnel reads before collapsing them changes nothing.
    needed = ["transaction_id", "received_at", "user_id", "install_date", "event_date", "payment_type", "refund"]
    ev = earliest_per_key(payment_events(spark, root).select(*needed), ["transaction_id"], "received_at")
    r = users.user_rollup(cleaning.clean_events(ev))
    return _rounded_report(funnel.funnel_counts(r, "mixed"))


DEDUPLICATED_FUNNEL_CONVERSION_REPORT_SQL = (
    FUNNEL_CONVERSION_REPORT_SQL.replace(
        "FROM payment_events\n",
        "FROM (SELECT * FROM payment_events QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1) e\n",
        1,
    )
)


def funnel_as_of_received(spark: SparkSession, root: str, depth: int = 5) -> DataFrame:
    """The mixed funnel as it stood at the end of every arrival day.

    Instead of recomputing the funnel per day, each user contributes the day
    on which it first had a clean trial row and the day its k-th clean payment
    row arrived.  Those are found from (user, arrival day) partial counts --
    at most one row per user and calendar day, so even a placeholder id shared
    by many devices stays small -- and a running sum over the calendar turns
    daily increments into the funnel as of each day.
    """
    ev = payment_events(spark, root).withColumn("_day", utc_date("received_at"))
    days = ev.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("as_of_date")
    )
    per_day = (
        cleaning.clean_events(ev)
        .groupBy("user_id", "_day")
        .agg(F.count_if(is_payment()).alias("p"), F.count_if(is_trial()).alias("t"))
    )
    w = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = per_day.withColumn("cp", F.sum("p").over(w)).withColumn("ct", F.sum("t").over(w))
    reached = [((F.col("t") > 0) & (F.col("ct") == F.col("t"))).alias("s0")]
    reached += [((F.col("cp") - F.col("p") < k) & (F.col("cp") >= k)).alias(f"s{k}") for k in range(1, depth + 1)]
    inc = per_day.select("_day", *reached).groupBy("_day").agg(
        *[F.count_if(F.col(f"s{k}")).alias(f"d{k}") for k in range(depth + 1)]
    )
    cal = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stage = funnel.stage_names(depth)
    joined = days.join(inc, days["as_of_date"] == inc["_day"], "left")
    return joined.select(
        "as_of_date",
        *[F.sum(F.coalesce(F.col(f"d{k}"), F.lit(0))).over(cal).cast("long").alias(stage[k]) for k in range(depth + 1)],
    )


FUNNEL_AS_OF_RECEIVED_SQL = f"""WITH d AS (
  SELECT UNNEST(generate_series(MIN(CAST(received_at AT TIME ZONE 'UTC' AS DATE)),
                                MAX(CAST(received_at AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY))::DATE AS as_of_date
  FROM payment_events),
clean AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS rday FROM payment_events
  WHERE refund IS NOT TRUE AND install_date IS NOT NULL AND event_date IS NOT NULL AND event_date >= install_date),
u AS (
  SELECT d.as_of_date, c.user_id,
    COUNT(*) FILTER (WHERE c.payment_type = 'recurrent') AS n,
    COUNT(*) FILTER (WHERE c.payment_type = 'free_trial') > 0 AS has_trial
  FROM d JOIN clean c ON c.rday <= d.as_of_date GROUP BY d.as_of_date, c.user_id)
SELECT d.as_of_date,
  COUNT(*) FILTER (WHERE has_trial) AS trials,
  COUNT(*) FILTER (WHERE n >= 1) AS first_purchase, COUNT(*) FILTER (WHERE n >= 2) AS second_purchase,
  COUNT(*) FILTER (WHERE n >= 3) AS third_purchase, COUNT(*) FILTER (WHERE n >= 4) AS fourth_purchase,
  COUNT(*) FILTER (WHERE n >= 5) AS fifth_purchase
FROM d LEFT JOIN u ON u.as_of_date = d.as_of_date GROUP BY d.as_of_date"""
