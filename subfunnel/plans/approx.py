"""Approximate profiles for very large event tables.

Distinct counts use mergeable HLL sketches (lgK = 14, about 0.8% relative
error, exact while a group holds few distinct values); quantiles use
percentile_approx with a rank error of 1/10000.  Both aggregate map-side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_payment
from subfunnel.operators import cleaning, segments, users
from subfunnel.sources.tables import payment_events

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> F.Column:
    """Approximate distinct non-NULL values of ``col`` from an HLL sketch.

    Sketches skip the empty string, so every value gets a letter in front.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), F.col(col)), HLL_LG_K))


def approx_users_by_theme(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per system theme."""
    return payment_events(spark, root).groupBy("system_theme").agg(approx_distinct("user_id").alias("users"))


def approx_distinct_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users and exact rows per country value."""
    return payment_events(spark, root).groupBy("country").agg(
        approx_distinct("user_id").alias("users"), F.count("*").alias("rows")
    )


def approx_daily_distinct_payers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct payers and exact payment rows per event day."""
    pay = cleaning.clean_events(payment_events(spark, root)).where(is_payment())
    return pay.groupBy("event_date").agg(approx_distinct("user_id").alias("payers"), F.count("*").alias("payments"))


def approx_payment_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payments per (region, user)."""
    labelled = segments.assign_region(cleaning.clean_events(payment_events(spark, root)))
    r = users.user_rollup(labelled, by=("region",))
    q = F.percentile_approx("recurrent_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return r.groupBy("region").agg(F.count("*").alias("users"), q.alias("_q")).select(
        "region", "users", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["q50", "q90", "q99"])]
    )
