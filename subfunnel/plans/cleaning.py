"""Cleaning jobs: the validity filters and the trial-cohort selection."""

from pyspark.sql import DataFrame, SparkSession

from subfunnel.operators import cleaning, users
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.sources.tables import payment_events


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows minus refunded and misdated ones; repeats kept."""
    return cleaning.clean_events(payment_events(spark, root))


CLEAN_EVENTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def drop_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose refund flag is false or missing."""
    return cleaning.drop_refunds(payment_events(spark, root))


DROP_REFUNDS_SQL = "SELECT * FROM payment_events WHERE refund IS NOT TRUE"


def drop_pre_install(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows dated on or after install, both dates present."""
    return cleaning.drop_pre_install(payment_events(spark, root))


DROP_PRE_INSTALL_SQL = """SELECT * FROM payment_events
WHERE install_date IS NOT NULL AND event_date IS NOT NULL AND event_date >= install_date"""


def trial_cohort_events(spark: SparkSession, root: str) -> DataFrame:
    """Every clean row of users with a clean trial row."""
    return users.trial_cohort_events(cleaning.clean_events(payment_events(spark, root)))


TRIAL_COHORT_EVENTS_SQL = f"""WITH {CLEAN_CTE}
SELECT * FROM clean c
WHERE EXISTS (SELECT 1 FROM clean t WHERE t.payment_type = 'free_trial' AND t.user_id IS NOT DISTINCT FROM c.user_id)"""
