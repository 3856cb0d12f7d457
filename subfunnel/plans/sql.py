"""Shared pieces of the SQL statements of what the jobs return.

The statements run on any engine with standard SQL over tables registered
under their own names; they document results and back the tests.
"""

# Clean rows: refund not true, both dates present, event not before install.
CLEAN_CTE = """clean AS (
  SELECT * FROM payment_events
  WHERE refund IS NOT TRUE AND install_date IS NOT NULL AND event_date IS NOT NULL
    AND event_date >= install_date
)"""

# Per-user rollup of clean rows: payment count and trial flag.
ROLLUP_CTE = CLEAN_CTE + """,
rollup AS (
  SELECT user_id,
         COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n,
         COUNT(*) FILTER (WHERE payment_type = 'free_trial') > 0 AS has_trial
  FROM clean GROUP BY user_id
)"""

# Trial-cohort funnel n0..n5 (NULL id a member with no payments).
COHORT_FUNNEL_CTE = ROLLUP_CTE + """,
f AS (
  SELECT COUNT(*) AS n0,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 1) AS n1,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 2) AS n2,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 3) AS n3,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 4) AS n4,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND n >= 5) AS n5
  FROM rollup WHERE has_trial
),
r AS (
  SELECT *,
         CASE WHEN n0 = 0 THEN 0.0 ELSE n1 / n0 END AS c1,
         CASE WHEN n1 = 0 THEN 0.0 ELSE n2 / n1 END AS c2,
         CASE WHEN n2 = 0 THEN 0.0 ELSE n3 / n2 END AS c3,
         CASE WHEN n3 = 0 THEN 0.0 ELSE n4 / n3 END AS c4,
         CASE WHEN n4 = 0 THEN 0.0 ELSE n5 / n4 END AS c5
  FROM f
)"""

# Mixed-population funnel: trial users as the base, payers among all users.
MIXED_FUNNEL_CTE = ROLLUP_CTE + """,
f AS (
  SELECT COUNT(*) FILTER (WHERE has_trial) AS n0,
         COUNT(*) FILTER (WHERE n >= 1) AS n1, COUNT(*) FILTER (WHERE n >= 2) AS n2,
         COUNT(*) FILTER (WHERE n >= 3) AS n3, COUNT(*) FILTER (WHERE n >= 4) AS n4,
         COUNT(*) FILTER (WHERE n >= 5) AS n5
  FROM rollup
)"""

# All-users funnel: every clean user as the base.
ALL_USERS_FUNNEL_CTE = ROLLUP_CTE + """,
f AS (
  SELECT COUNT(*) AS n0,
         COUNT(*) FILTER (WHERE n >= 1) AS n1, COUNT(*) FILTER (WHERE n >= 2) AS n2,
         COUNT(*) FILTER (WHERE n >= 3) AS n3, COUNT(*) FILTER (WHERE n >= 4) AS n4,
         COUNT(*) FILTER (WHERE n >= 5) AS n5
  FROM rollup
)"""

STAGES_AS = ("n0 AS trials, n1 AS first_purchase, n2 AS second_purchase, n3 AS third_purchase, "
             "n4 AS fourth_purchase, n5 AS fifth_purchase")


def round_half_up_sql(num: str, den: str, places: int) -> str:
    """Exact integer rounding of num/den, halves away from zero, as a double."""
    s = 10**places
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST((2 * {num} * {s} + {den}) // (2 * {den}) AS DOUBLE) / {s} END"
