"""Data-quality jobs over the raw event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_clean, is_payment, is_trial, utc_date
from subfunnel.operators import cleaning, quality
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.sources.tables import payment_events


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored rows of the event table."""
    return quality.row_count(payment_events(spark, root))


ROW_COUNT_SQL = "SELECT COUNT(*) AS total_rows FROM payment_events"


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each of the twelve event columns, as one wide row."""
    return quality.null_profile(payment_events(spark, root))


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}_nulls"
    for c in ["user_id", "install_date", "subscription_name", "payment_type", "event_date", "country",
              "device_family", "device_type", "os_version", "language", "system_theme", "refund"]
) + " FROM payment_events"


def users_by_theme(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per system theme, NULL theme included."""
    return quality.users_by_theme(payment_events(spark, root))


USERS_BY_THEME_SQL = "SELECT system_theme, COUNT(DISTINCT user_id) AS users FROM payment_events GROUP BY system_theme"


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """(user_id, event_date) keys held by more than one raw row."""
    return quality.duplicate_events(payment_events(spark, root))


DUPLICATE_EVENTS_SQL = """SELECT user_id, event_date, COUNT(*) AS duplicate_count
FROM payment_events GROUP BY user_id, event_date HAVING COUNT(*) > 1"""


def refund_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per refund value."""
    return quality.refund_distribution(payment_events(spark, root))


REFUND_DISTRIBUTION_SQL = "SELECT refund, COUNT(*) AS count_rows FROM payment_events GROUP BY refund"


def subscription_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per subscription product, most frequent first."""
    return quality.category_counts(payment_events(spark, root), "subscription_name")


SUBSCRIPTION_NAME_COUNTS_SQL = """SELECT subscription_name, COUNT(*) AS cnt FROM payment_events
GROUP BY subscription_name ORDER BY cnt DESC, subscription_name ASC NULLS LAST"""


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact payment type spelling, most frequent first."""
    return quality.category_counts(payment_events(spark, root), "payment_type")


PAYMENT_TYPE_COUNTS_SQL = """SELECT payment_type, COUNT(*) AS cnt FROM payment_events
GROUP BY payment_type ORDER BY cnt DESC, payment_type ASC NULLS LAST"""


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest install and event dates."""
    return quality.date_coverage(payment_events(spark, root))


DATE_COVERAGE_SQL = """SELECT MIN(install_date) AS min_install_date, MAX(install_date) AS max_install_date,
MIN(event_date) AS min_event_date, MAX(event_date) AS max_event_date FROM payment_events"""


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ten unchanged rows of the event table."""
    return quality.preview_rows(payment_events(spark, root))


def events_before_install(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows dated before their install date."""
    return cleaning.events_before_install(payment_events(spark, root))


EVENTS_BEFORE_INSTALL_SQL = """SELECT * FROM payment_events
WHERE install_date IS NOT NULL AND event_date IS NOT NULL AND event_date < install_date"""


def unmapped_country_values(spark: SparkSession, root: str) -> DataFrame:
    """Country values outside the named region groups."""
    return quality.unmapped_country_values(payment_events(spark, root))


UNMAPPED_COUNTRY_VALUES_SQL = """SELECT country, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users
FROM payment_events
WHERE country IS NULL OR country NOT IN ('Australia', 'Canada', 'United Kingdom', 'United States',
  'Austria', 'Belgium', 'Denmark', 'Finland', 'France', 'Germany', 'Iceland', 'Ireland', 'Italy',
  'Luxembourg', 'Netherlands', 'New Zealand', 'Norway', 'Sweden', 'Switzerland', 'Bolivia', 'Chile',
  'Dominican Republic', 'Ecuador', 'Panama', 'Paraguay', 'Puerto Rico', 'Spain', 'Uruguay', 'Venezuela')
GROUP BY country"""


def refund_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw recurrent payments refunded, per country."""
    return quality.refund_rate_by_country(payment_events(spark, root))


REFUND_RATE_BY_COUNTRY_SQL = """SELECT country, COUNT(*) AS payments,
  COUNT(*) FILTER (WHERE refund) AS refunded, COUNT(*) FILTER (WHERE refund IS NULL) AS unknown,
  CAST(COUNT(*) FILTER (WHERE refund) AS DOUBLE) / COUNT(*) AS refund_rate
FROM payment_events WHERE payment_type = 'recurrent' GROUP BY country"""


def payment_data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw-table check as one long (check, item, value) table."""
    return quality.payment_data_audit(payment_events(spark, root))


PAYMENT_DATA_AUDIT_SQL = (
    "SELECT 'rows' AS \"check\", CAST(NULL AS VARCHAR) AS item, COUNT(*) AS value FROM payment_events\n"
    + "".join(
        f"UNION ALL SELECT 'nulls', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM payment_events\n"
        for c in ["user_id", "install_date", "subscription_name", "payment_type", "event_date", "country",
                  "device_family", "device_type", "os_version", "language", "system_theme", "refund"]
    )
    + """UNION ALL SELECT 'theme_users', system_theme, COUNT(DISTINCT user_id) FROM payment_events GROUP BY system_theme
UNION ALL SELECT 'duplicate_keys', NULL, COUNT(*) FROM (
  SELECT 1 FROM payment_events GROUP BY user_id, event_date HAVING COUNT(*) > 1) d
UNION ALL SELECT 'before_install', NULL, COUNT(*) FROM payment_events
  WHERE install_date IS NOT NULL AND event_date IS NOT NULL AND event_date < install_date
UNION ALL SELECT 'refund', CASE WHEN refund THEN 'true' WHEN NOT refund THEN 'false' END, COUNT(*)
  FROM payment_events GROUP BY refund
UNION ALL SELECT 'subscription_name', subscription_name, COUNT(*) FROM payment_events GROUP BY subscription_name
UNION ALL SELECT 'payment_type', payment_type, COUNT(*) FROM payment_events GROUP BY payment_type"""
)


def clean_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL users left after cleaning."""
    return quality.clean_user_count(cleaning.clean_events(payment_events(spark, root)))


CLEAN_USER_COUNT_SQL = f"WITH {CLEAN_CTE} SELECT COUNT(DISTINCT user_id) AS users FROM clean"


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: rows, rows received a day or a week late, and the largest lag."""
    ev = payment_events(spark, root).where(F.col("event_date").isNotNull())
    lag = F.datediff(utc_date("received_at"), F.col("event_date"))
    return (
        ev.select("event_date", lag.alias("lag"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("lag") >= 1).alias("late_1d"),
            F.count_if(F.col("lag") >= 7).alias("late_7d"),
            F.max("lag").cast("long").alias("max_lag_days"),
        )
    )


LATE_ARRIVAL_PROFILE_SQL = """WITH l AS (
  SELECT event_date, CAST(received_at AT TIME ZONE 'UTC' AS DATE) - event_date AS lag
  FROM payment_events WHERE event_date IS NOT NULL)
SELECT event_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag >= 1) AS late_1d,
  COUNT(*) FILTER (WHERE lag >= 7) AS late_7d, CAST(MAX(lag) AS BIGINT) AS max_lag_days
FROM l GROUP BY event_date"""


def shared_device_ids(spark: SparkSession, root: str) -> DataFrame:
    """User ids whose own rows contradict one device: several installs or trials.

    One aggregation per user; distinct counts inside it are reduced map-side,
    and the table total is a scalar subquery computed once.
    """
    ev = payment_events(spark, root)
    total = ev.select(F.count("*")).scalar()
    per_user = (
        ev.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("install_date").alias("install_dates"),
            F.count_distinct(F.when(is_trial(), F.col("transaction_id"))).alias("trials"),
            F.count_distinct("country").alias("countries"),
            F.count("*").alias("rows"),
        )
        .where((F.col("install_dates") > 1) | (F.col("trials") > 1))
    )
    return per_user.select(
        "user_id", "install_dates", "trials", "countries", "rows",
        (F.col("rows").cast("double") / total.cast("double")).alias("share"),
    )


SHARED_DEVICE_IDS_SQL = """WITH u AS (
  SELECT user_id, COUNT(DISTINCT install_date) AS install_dates,
    COUNT(DISTINCT CASE WHEN payment_type = 'free_trial' THEN transaction_id END) AS trials,
    COUNT(DISTINCT country) AS countries, COUNT(*) AS rows
  FROM payment_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, install_dates, trials, countries, rows,
  CAST(rows AS DOUBLE) / (SELECT COUNT(*) FROM payment_events) AS share
FROM u WHERE install_dates > 1 OR trials > 1"""


def user_subscription_summary(spark: SparkSession, root: str) -> DataFrame:
    """One reporting row per non-NULL user: install, trial, payments, refunds, dates, countries."""
    ev = payment_events(spark, root).where(F.col("user_id").isNotNull())
    clean = is_clean()
    return ev.groupBy("user_id").agg(
        F.min("install_date").alias("install_date"),
        F.count_if(is_trial()).alias("trial_rows"),
        F.count_if(clean & is_payment()).alias("payments"),
        F.count_if(F.col("refund").eqNullSafe(True)).alias("refunds"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count_distinct("country").alias("countries"),
        (F.count_if(clean & is_trial()) > 0).alias("has_clean_trial"),
    )


USER_SUBSCRIPTION_SUMMARY_SQL = """SELECT user_id, MIN(install_date) AS install_date,
  COUNT(*) FILTER (WHERE payment_type = 'free_trial') AS trial_rows,
  COUNT(*) FILTER (WHERE payment_type = 'recurrent' AND refund IS NOT TRUE AND install_date IS NOT NULL
                   AND event_date IS NOT NULL AND event_date >= install_date) AS payments,
  COUNT(*) FILTER (WHERE refund) AS refunds,
  MIN(event_date) AS first_event_date, MAX(event_date) AS last_event_date,
  COUNT(DISTINCT country) AS countries,
  COUNT(*) FILTER (WHERE payment_type = 'free_trial' AND refund IS NOT TRUE AND install_date IS NOT NULL
                   AND event_date IS NOT NULL AND event_date >= install_date) > 0 AS has_clean_trial
FROM payment_events WHERE user_id IS NOT NULL GROUP BY user_id"""
