"""Marketing-region jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.ratios import round_ratio_half_up
from subfunnel.operators import cleaning, funnel, segments, users
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.sources.tables import payment_events

REGION_CASE_SQL = """CASE
    WHEN country IN ('Australia', 'Canada', 'United Kingdom', 'United States') THEN 'Tier1'
    WHEN country IN ('Austria', 'Belgium', 'Denmark', 'Finland', 'France', 'Germany', 'Iceland', 'Ireland',
                     'Italy', 'Luxembourg', 'Netherlands', 'New Zealand', 'Norway', 'Sweden', 'Switzerland') THEN 'RW'
    WHEN country IN ('Bolivia', 'Chile', 'Dominican Republic', 'Ecuador', 'Panama', 'Paraguay', 'Puerto Rico',
                     'Spain', 'Uruguay', 'Venezuela') THEN 'Spanish'
    ELSE 'Other' END"""


def _labelled(spark, root):
    return segments.assign_region(cleaning.clean_events(payment_events(spark, root)))


def assign_region(spark: SparkSession, root: str) -> DataFrame:
    """Every clean row as (user_id, region, payment_type)."""
    return _labelled(spark, root)


ASSIGN_REGION_SQL = f"WITH {CLEAN_CTE} SELECT user_id, {REGION_CASE_SQL} AS region, payment_type FROM clean"

REGION_ROLLUP_CTE = f"""{CLEAN_CTE},
g AS (SELECT user_id, {REGION_CASE_SQL} AS region, payment_type FROM clean),
u AS (
  SELECT region, user_id, COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS recurrent_count,
         CAST(COUNT(*) FILTER (WHERE payment_type = 'free_trial') > 0 AS INTEGER) AS has_trial
  FROM g GROUP BY region, user_id),
a AS (
  SELECT region, COUNT(*) FILTER (WHERE has_trial = 1) AS trials,
         COUNT(*) FILTER (WHERE recurrent_count >= 1) AS first_purchase,
         COUNT(*) FILTER (WHERE recurrent_count >= 2) AS second_purchase
  FROM u GROUP BY region)"""


def region_user_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment count and 0/1 trial flag per (region, user)."""
    return users.region_user_payments(_labelled(spark, root))


REGION_USER_PAYMENTS_SQL = f"WITH {REGION_ROLLUP_CTE} SELECT * FROM u"


def _region_funnel(spark, root):
    r = users.user_rollup(_labelled(spark, root), by=("region",))
    return funnel.funnel_counts(r, "mixed", depth=2, by=("region",), names=["trials", "first_purchase", "second_purchase"])


def region_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Depth-two mixed funnel per region; a user in two regions counts in both."""
    return _region_funnel(spark, root)


REGION_FUNNEL_COUNTS_SQL = f"WITH {REGION_ROLLUP_CTE} SELECT * FROM a"


def region_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Trial-to-first and first-to-second conversion per region, four places, by region."""
    f = _region_funnel(spark, root)
    return f.select(
        "region",
        round_ratio_half_up("first_purchase", "trials", 4).alias("cr_to_1st"),
        round_ratio_half_up("second_purchase", "first_purchase", 4).alias("cr_to_2nd"),
    ).orderBy("region")


REGION_CONVERSIONS_SQL = f"""WITH {REGION_ROLLUP_CTE}
SELECT region,
  CASE WHEN trials = 0 THEN NULL ELSE CAST((2 * first_purchase * 10000 + trials) // (2 * trials) AS DOUBLE) / 10000 END AS cr_to_1st,
  CASE WHEN first_purchase = 0 THEN NULL
       ELSE CAST((2 * second_purchase * 10000 + first_purchase) // (2 * first_purchase) AS DOUBLE) / 10000 END AS cr_to_2nd
FROM a ORDER BY region"""
