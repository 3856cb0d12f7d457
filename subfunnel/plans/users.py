"""User sets and per-user rollups."""

from pyspark.sql import DataFrame, SparkSession

from subfunnel.operators import cleaning, users
from subfunnel.plans.sql import CLEAN_CTE, ROLLUP_CTE
from subfunnel.sources.tables import payment_events


def _clean(spark, root):
    return cleaning.clean_events(payment_events(spark, root))


def trial_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with a clean trial row."""
    return users.trial_users(_clean(spark, root))


TRIAL_USERS_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT user_id FROM clean WHERE payment_type = 'free_trial'"


def paid_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with any raw recurrent row, refunded or not."""
    return users.paid_users(payment_events(spark, root))


PAID_USERS_SQL = "SELECT DISTINCT user_id FROM payment_events WHERE payment_type = 'recurrent'"


def user_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment count of every clean user, zeros included."""
    return users.user_payment_counts(_clean(spark, root))


USER_PAYMENT_COUNTS_SQL = f"WITH {ROLLUP_CTE} SELECT user_id, n AS recurrent_count FROM rollup"


def cohort_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment count of every trial-cohort user; the NULL member has 0."""
    return users.cohort_payment_counts(_clean(spark, root))


COHORT_PAYMENT_COUNTS_SQL = f"""WITH {ROLLUP_CTE}
SELECT user_id, CASE WHEN user_id IS NULL THEN 0 ELSE n END AS recurrent_count FROM rollup WHERE has_trial"""


def cohort_payer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment count of paying, non-NULL trial-cohort users."""
    return users.cohort_payer_counts(_clean(spark, root))


COHORT_PAYER_COUNTS_SQL = f"""WITH {ROLLUP_CTE}
SELECT user_id, n AS recurrent_count FROM rollup WHERE has_trial AND user_id IS NOT NULL AND n > 0"""


def trial_to_paid_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw trial users who also have a raw payment row."""
    return users.trial_to_paid_conversion(payment_events(spark, root))


TRIAL_TO_PAID_CONVERSION_SQL = """WITH t AS (SELECT DISTINCT user_id FROM payment_events
  WHERE payment_type = 'free_trial' AND user_id IS NOT NULL),
p AS (SELECT DISTINCT user_id FROM payment_events WHERE payment_type = 'recurrent' AND user_id IS NOT NULL)
SELECT CAST(COUNT(p.user_id) AS DOUBLE) / COUNT(t.user_id) AS conversion_trial_to_first
FROM t LEFT JOIN p ON t.user_id = p.user_id"""
