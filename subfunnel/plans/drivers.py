"""Which attributes of trial users go with better or worse conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.functions.ratios import ratio
from subfunnel.functions.stats import two_sided_normal_p
from subfunnel.operators import cleaning, users
from subfunnel.sources.tables import payment_events
from subfunnel.workspace import checkpointed

ATTRIBUTES = ["subscription_name", "country", "device_family", "device_type", "os_version", "language", "system_theme"]
# Of the differences called significant, this share is expected to be chance.
FALSE_DISCOVERY_RATE = 0.05


def reject_at_rate(tests: DataFrame, p_value: str, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Adds ``significant`` by the Benjamini-Hochberg procedure over all rows with a p-value; NULL where there is none.

    The k-th smallest of m p-values may be at most k/m of ``rate``; the largest that is, and all
    smaller ones, are rejected. Ties count as the last of them. Only p-values up to ``rate`` can be, so only those are
    ranked, and one row per distinct p-value comes together for it.
    """
    m = tests.agg(F.count(p_value)).scalar()
    counts = tests.where(F.col(p_value) <= rate).groupBy(F.col(p_value).alias("p")).agg(F.count("*").alias("n"))
    ranked = counts.withColumn("rank", F.sum("n").over(Window.orderBy("p")))
    limit = ranked.where(F.col("p") * m <= F.col("rank") * F.lit(rate)).agg(F.max("p")).scalar()
    return tests.withColumn("significant", F.when(F.col(p_value).isNotNull(), F.coalesce(F.col(p_value) <= limit, F.lit(False))))


def conversion_driver_scan(spark: SparkSession, root: str) -> DataFrame:
    """Trial-to-paid conversion of every attribute value against all other trial users, with a test that allows for so many comparisons.

    Attributes come from each user's first clean trial row. Users are turned into one row
    per attribute and counted before the shuffle; everything after that runs on one row per value.
    """
    members = users.first_trial_rows(cleaning.clean_events(payment_events(spark, root)), ATTRIBUTES)
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]
    counts = members.select((F.col("recurrent_count") > 0).alias("paid"), F.inline(F.array(*pairs))).groupBy("attribute", "value").agg(
        F.count("*").alias("trial_users"), F.count_if("paid").alias("payers")
    )
    # Every member has one value of each attribute, so each attribute adds up to all members.
    whole = Window.partitionBy("attribute")
    n, rest = F.col("trial_users"), F.col("all_users") - F.col("trial_users")
    conversion, others = ratio("payers", n), ratio(F.col("all_payers") - F.col("payers"), rest)
    p = F.col("all_payers") / F.col("all_users")
    spread = F.sqrt(p * (1 - p) * (1 / n + F.try_divide(F.lit(1.0), rest)))
    tested = counts.withColumns({"all_users": F.sum("trial_users").over(whole), "all_payers": F.sum("payers").over(whole)}).select(
        "attribute", "value", "trial_users", "payers",
        conversion.alias("conversion"), others.alias("rest_conversion"), F.try_divide(conversion - others, spread).alias("z"),
    )
    # The ranks need these rows three times, and they are few.
    tested = checkpointed(tested.withColumn("p_value", two_sided_normal_p(F.col("z"))))
    return reject_at_rate(tested, "p_value").drop("p_value")
