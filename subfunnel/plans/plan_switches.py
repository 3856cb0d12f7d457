"""Plan switches of the trial cohort: which plan users start on, which they pay for, and how long they stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.operators import cleaning, users
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.sources.tables import PRICE_PLANS, payment_events, read_table

# Payment numbers whose reach is reported per path.
RETAINED_AT = (2, 3, 4, 5)


def plan_switch_paths(spark: SparkSession, root: str) -> DataFrame:
    """Trial-cohort users per (trial plan, latest paid plan) path, with their retention.

    switched is true when the user paid last for another plan than the one
    its trial started on (for example a promo trial renewing at the regular
    plan).  Per path: users, payments_per_user (clean payment rows, repeats
    included) and retained_k, the share of the path's users with at least k
    payments.  paid_plan is NULL for users who never paid (and for the few
    whose latest payment row names no plan).
    """
    paths = users.plan_paths(cleaning.clean_events(payment_events(spark, root)))
    n = F.col("recurrent_count")
    grouped = paths.groupBy("trial_plan", "paid_plan").agg(
        F.count("*").alias("users"),
        F.avg(n.cast("double")).alias("payments_per_user"),
        *[F.count_if(n >= k).alias(f"_r{k}") for k in RETAINED_AT],
    )
    switched = F.col("paid_plan").isNotNull() & ~F.col("trial_plan").eqNullSafe(F.col("paid_plan"))
    return grouped.select(
        "trial_plan", "paid_plan", switched.alias("switched"), "users", "payments_per_user",
        *[(F.col(f"_r{k}").cast("double") / F.col("users").cast("double")).alias(f"retained_{k}") for k in RETAINED_AT],
    )


PLAN_SWITCH_PATHS_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT user_id, subscription_name AS trial_plan,
        ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_date, subscription_name NULLS LAST) AS r
      FROM clean WHERE payment_type = 'free_trial' AND user_id IS NOT NULL),
p AS (SELECT user_id, subscription_name AS paid_plan,
        ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_date DESC, subscription_name NULLS LAST) AS r
      FROM clean WHERE payment_type = 'recurrent' AND user_id IS NOT NULL),
n AS (SELECT user_id, COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n FROM clean
      WHERE user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT t.trial_plan, p.paid_plan, n.n FROM t JOIN n ON n.user_id = t.user_id
      LEFT JOIN p ON p.user_id = t.user_id AND p.r = 1 WHERE t.r = 1)
SELECT trial_plan, paid_plan, paid_plan IS NOT NULL AND trial_plan IS DISTINCT FROM paid_plan AS switched,
  COUNT(*) AS users, AVG(n) AS payments_per_user,
  COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS retained_2, COUNT(*) FILTER (WHERE n >= 3) / COUNT(*) AS retained_3,
  COUNT(*) FILTER (WHERE n >= 4) / COUNT(*) AS retained_4, COUNT(*) FILTER (WHERE n >= 5) / COUNT(*) AS retained_5
FROM u GROUP BY trial_plan, paid_plan"""


def plan_switch_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Realised value per (trial plan, latest paid plan) path, each payment at its own plan's price.

    A clean payment row is worth price_usd x (1 - store_commission) of its
    subscription_name in the price list; rows whose plan is not listed are
    counted as unpriced_payments and add nothing.  Sums are exact decimals,
    turned into doubles once per path.  Paths are as in
    plan_switch_paths.  Per path: users, net_revenue and ltv (net_revenue
    per user, to date).  Payments are first
    reduced to (user, plan) counts, so a user id holding a large share of all
    rows reaches the price join as a few rows, and the events are scanned
    once; the price list has one row per plan, and Spark's size estimate
    decides whether it is broadcast.
    """
    prices = read_table(spark, root, PRICE_PLANS).select(
        "subscription_name",
        (F.col("price_usd") * (F.lit(1) - F.col("store_commission"))).alias("_net"),
    )
    rollup = users.plan_rollup(cleaning.clean_events(payment_events(spark, root))).join(
        prices, "subscription_name", "left"
    )
    k = F.col("recurrent_count")
    paths = users.paths_from_rollup(
        rollup,
        F.sum(F.coalesce(k * F.col("_net"), F.lit(0))).alias("_rev"),
        F.sum(F.when(F.col("_net").isNull(), k).otherwise(F.lit(0))).alias("_unpriced"),
    )
    grouped = paths.groupBy("trial_plan", "paid_plan").agg(
        F.count("*").alias("users"),
        F.sum("_rev").cast("double").alias("net_revenue"),
        F.sum("_unpriced").cast("long").alias("unpriced_payments"),
    )
    switched = F.col("paid_plan").isNotNull() & ~F.col("trial_plan").eqNullSafe(F.col("paid_plan"))
    return grouped.select(
        "trial_plan", "paid_plan", switched.alias("switched"), "users", "net_revenue",
        (F.col("net_revenue") / F.col("users").cast("double")).alias("ltv"), "unpriced_payments",
    )


PLAN_SWITCH_LTV_SQL = f"""WITH {CLEAN_CTE},
t AS (SELECT user_id, subscription_name AS trial_plan,
        ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_date, subscription_name NULLS LAST) AS r
      FROM clean WHERE payment_type = 'free_trial' AND user_id IS NOT NULL),
p AS (SELECT user_id, subscription_name AS paid_plan,
        ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_date DESC, subscription_name NULLS LAST) AS r
      FROM clean WHERE payment_type = 'recurrent' AND user_id IS NOT NULL),
v AS (SELECT c.user_id,
        SUM(COALESCE(pp.price_usd * (1 - pp.store_commission), 0)) AS rev,
        COUNT(*) FILTER (WHERE pp.subscription_name IS NULL) AS unpriced
      FROM clean c LEFT JOIN price_plans pp ON pp.subscription_name = c.subscription_name
      WHERE c.payment_type = 'recurrent' AND c.user_id IS NOT NULL GROUP BY c.user_id),
u AS (SELECT t.trial_plan, p.paid_plan, COALESCE(v.rev, 0) AS rev, COALESCE(v.unpriced, 0) AS unpriced
      FROM t LEFT JOIN p ON p.user_id = t.user_id AND p.r = 1 LEFT JOIN v ON v.user_id = t.user_id WHERE t.r = 1)
SELECT trial_plan, paid_plan, paid_plan IS NOT NULL AND trial_plan IS DISTINCT FROM paid_plan AS switched,
  COUNT(*) AS users, CAST(SUM(rev) AS DOUBLE) AS net_revenue, CAST(SUM(rev) AS DOUBLE) / COUNT(*) AS ltv, CAST(SUM(unpriced) AS BIGINT) AS unpriced_payments
FROM u GROUP BY trial_plan, paid_plan"""
