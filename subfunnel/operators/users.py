"""User sets and per-user rollups.

All rollups are one ``groupBy`` on the user key with conditional counts.
Spark computes them as a partial aggregation before the shuffle, so a hot
key -- such as a placeholder id shared by many devices, or the NULL id --
reaches the exchange as one row per map task, not as all of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_payment, is_trial
from subfunnel.functions.ratios import ratio

# Users with so many rows are few: at most one per so many rows of the table.
LARGE_USER_ROWS = 20_000


def trial_users(events: DataFrame) -> DataFrame:
    """Distinct users with a trial row; the NULL id is one user."""
    return events.where(is_trial()).select("user_id").distinct()


def paid_users(events: DataFrame) -> DataFrame:
    """Distinct users with a recurrent payment row; the NULL id is one user."""
    return events.where(is_payment()).select("user_id").distinct()


def user_rollup(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by..., user_id): recurrent_count and has_trial.

    recurrent_count counts payment rows, repeats included and uncapped;
    has_trial is true when the group holds a trial row.
    """
    return events.groupBy(*by, "user_id").agg(
        F.count_if(is_payment()).alias("recurrent_count"),
        (F.count_if(is_trial()) > F.lit(0)).alias("has_trial"),
    )


def user_payment_counts(clean: DataFrame) -> DataFrame:
    """Payment count of every user present, zero for users without payments."""
    return clean.groupBy("user_id").agg(F.count_if(is_payment()).alias("recurrent_count"))


def cohort_payment_counts(clean: DataFrame) -> DataFrame:
    """Payment count of every trial-cohort user; the NULL member counts 0."""
    r = user_rollup(clean)
    return r.where("has_trial").select(
        "user_id",
        F.when(F.col("user_id").isNull(), F.lit(0).cast("long")).otherwise(F.col("recurrent_count")).alias("recurrent_count"),
    )


def cohort_payer_counts(clean: DataFrame) -> DataFrame:
    """Payment count of paying, non-NULL trial-cohort users only."""
    r = user_rollup(clean)
    return r.where(F.col("has_trial") & F.col("user_id").isNotNull() & (F.col("recurrent_count") > 0)).select(
        "user_id", "recurrent_count"
    )


def trial_cohort_events(clean: DataFrame) -> DataFrame:
    """Every clean row of a user who has a clean trial row.

    Null-safe semi joins against the trial users. That set is as large as
    the data, so it is shuffled rather than broadcast. The few ids with very many
    rows, such as a placeholder or the NULL id, are broadcast, and their rows
    stay where they are instead of meeting in one task.
    """
    per_user = clean.groupBy(F.col("user_id").alias("_user")).agg(F.count("*").alias("_rows"), (F.count_if(is_trial()) > 0).alias("_trial"))
    large = F.broadcast(per_user.where(F.col("_rows") >= LARGE_USER_ROWS))
    same = clean["user_id"].eqNullSafe(F.col("_user"))
    of_large = clean.join(large.where("_trial"), same, "left_semi")
    others = clean.join(large, same, "left_anti")
    return of_large.unionByName(others.join(per_user.where(F.col("_trial") & (F.col("_rows") < LARGE_USER_ROWS)), same, "left_semi"))


def region_user_payments(labelled: DataFrame) -> DataFrame:
    """Per (region, user_id): recurrent_count and has_trial as 0/1."""
    return user_rollup(labelled, by=("region",)).select(
        "region", "user_id", "recurrent_count", F.col("has_trial").cast("int").alias("has_trial")
    )


def trial_to_paid_conversion(events: DataFrame) -> DataFrame:
    """Share of non-NULL trial users who also have a payment row; no trial user fails the job.

    One rollup per user with two flags replaces the join of two user sets.
    Dates and order are not checked.
    """
    ev = events.where(F.col("user_id").isNotNull())
    flags = ev.groupBy("user_id").agg((F.count_if(is_trial()) > 0).alias("t"), (F.count_if(is_payment()) > 0).alias("p"))
    counts = flags.agg(F.count_if(F.col("t") & F.col("p")).alias("tp"), F.count_if(F.col("t")).alias("t"))
    return counts.select(ratio("tp", "t", on_zero="error", what="trial to paid conversion").alias("conversion_trial_to_first"))


def payments_after_trial(clean: DataFrame, days: int) -> DataFrame:
    """``user_id``, ``trial_day`` (first clean trial) and ``payments`` dated 0 to ``days`` days after it.

    One row per non-NULL user with a trial. Rows are reduced to one per user and
    day first, so an id that holds many rows stays small in the window over a user's days.
    """
    per_day = clean.where(F.col("user_id").isNotNull()).groupBy("user_id", "event_date").agg(
        F.count_if(is_payment()).alias("payments"), F.count_if(is_trial()).alias("trials")
    )
    started = F.min(F.when(F.col("trials") > 0, F.col("event_date"))).over(Window.partitionBy("user_id"))
    within = F.col("event_date").between(F.col("trial_day"), F.date_add("trial_day", days))
    return (
        per_day.withColumn("trial_day", started)
        .where(F.col("trial_day").isNotNull())
        .groupBy("user_id", "trial_day")
        .agg(F.coalesce(F.sum(F.when(within, F.col("payments"))), F.lit(0)).alias("payments"))
    )


def first_trial_rows(clean: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each non-NULL user's first clean trial row, and ``recurrent_count``, its clean payments.

    First by event date, then arrival, then transaction. One aggregation, so copies
    and the rows of a hot id are combined before the shuffle.
    """
    order = F.struct(F.struct("event_date", "received_at", "transaction_id").alias("_order"), *columns)
    first = clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.when(is_trial(), order)).alias("_first"), F.count_if(is_payment()).alias("recurrent_count")
    )
    return first.where(F.col("_first").isNotNull()).select("user_id", *[F.col(f"_first.{c}").alias(c) for c in columns], "recurrent_count")


def _first_by_date(date: Column, name: Column) -> Column:
    """Ordering key: date, then a present name before a missing one, then the name."""
    return F.struct(date.alias("d"), name.isNull().alias("missing"), name.alias("name"))


def plan_rollup(clean: DataFrame) -> DataFrame:
    """One row per non-NULL (user_id, subscription_name): first trial day, last payment day, payments.

    The first stage of the plan paths; a user id holding a large share of
    all rows becomes one row per plan it used.
    """
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "subscription_name")
        .agg(
            F.min(F.when(is_trial(), F.col("event_date"))).alias("first_trial_day"),
            F.max(F.when(is_payment(), F.col("event_date"))).alias("last_payment_day"),
            F.count_if(is_payment()).alias("recurrent_count"),
        )
    )


def paths_from_rollup(rollup: DataFrame, *extra: Column) -> DataFrame:
    """Per trial-cohort user: trial_plan, paid_plan, recurrent_count and any extra per-user aggregates.

    trial_plan is the plan of the earliest clean trial row, paid_plan that of
    the latest clean payment row; ties on the day go to the smallest name, a
    missing name last.  paid_plan is NULL when the user never paid or its
    latest payment row names no plan.
    """
    name = F.col("subscription_name")
    trial_key = F.when(F.col("first_trial_day").isNotNull(), _first_by_date(F.col("first_trial_day"), name))
    # Latest payment first: order by the negated day number.
    pay_key = F.when(F.col("last_payment_day").isNotNull(), _first_by_date(-F.unix_date("last_payment_day"), name))
    return (
        rollup.groupBy("user_id")
        .agg(
            F.min(trial_key).alias("_t"),
            F.min(pay_key).alias("_p"),
            F.sum("recurrent_count").alias("recurrent_count"),
            *extra,
        )
        .where(F.col("_t").isNotNull())
        .withColumns({"trial_plan": F.col("_t.name"), "paid_plan": F.col("_p.name")})
        .drop("_t", "_p")
    )


def plan_paths(clean: DataFrame) -> DataFrame:
    """Per non-NULL trial-cohort user: trial_plan, paid_plan and recurrent_count (see paths_from_rollup)."""
    return paths_from_rollup(plan_rollup(clean)).select("user_id", "trial_plan", "paid_plan", "recurrent_count")
