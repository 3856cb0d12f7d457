"""Trial-conversion and renewal propensity scores with held-out evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_payment, is_trial
from subfunnel.operators import cleaning
from subfunnel.operators.propensity import fit_and_score
from subfunnel.sources.outputs import current_table, replace_table
from subfunnel.sources.tables import PAYMENT_EVENTS, payment_events, table_path
from subfunnel.workspace import job_dir

ATTRIBUTES = ["country", "device_family", "system_theme", "subscription_name", "language", "os_version"]
# Renewal examples need this many days between first payment and the last event day.
RENEWAL_MIN_DAYS = 28
RENEWAL_TARGET = 4


def _publish(spark, root, job, scores, evaluation) -> DataFrame:
    base = job_dir(spark, job, table_path(root, PAYMENT_EVENTS))
    scores_path = replace_table(scores, f"{base}/scores")
    replace_table(evaluation, f"{base}/evaluation")
    return spark.read.parquet(scores_path)


def trial_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every trial user's chance of a first payment from device, locale and plan.

    Features come from the user's earliest clean trial row; the label (any
    clean payment) is never a feature.  The held-out AUC is stored with the
    scores.
    """
    clean = cleaning.clean_events(payment_events(spark, root)).where(F.col("user_id").isNotNull())
    first_trial = F.min(F.when(is_trial(), F.struct("event_date", *ATTRIBUTES)))
    ex = (
        clean.groupBy("user_id")
        .agg(first_trial.alias("_t"), (F.count_if(is_payment()) > 0).cast("int").alias("label"))
        .where(F.col("_t").isNotNull())
        .select("user_id", "label", *[F.col(f"_t.{c}").alias(c) for c in ATTRIBUTES])
    )
    scores, ev = fit_and_score(ex, ATTRIBUTES)
    return _publish(spark, root, "trial_conversion_model", scores, ev)


def renewal_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Score paying users' chance of a fourth payment from attributes and first-payment timing."""
    clean = cleaning.clean_events(payment_events(spark, root))
    last_day = clean.select(F.max("event_date")).scalar()
    pay = clean.where(is_payment() & F.col("user_id").isNotNull())
    first = F.min(F.struct("event_date", "install_date", *ATTRIBUTES))
    per_user = pay.groupBy("user_id").agg(first.alias("_p"), F.count("*").alias("_n"))
    ex = (
        per_user.where(F.datediff(last_day, F.col("_p.event_date")) >= RENEWAL_MIN_DAYS)
        .select(
            "user_id",
            (F.col("_n") >= RENEWAL_TARGET).cast("int").alias("label"),
            F.datediff("_p.event_date", "_p.install_date").alias("days_to_first_payment"),
            *[F.col(f"_p.{c}").alias(c) for c in ATTRIBUTES],
        )
    )
    scores, ev = fit_and_score(ex, ATTRIBUTES, numeric=["days_to_first_payment"])
    return _publish(spark, root, "renewal_propensity_model", scores, ev)


def latest_evaluation(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The held-out evaluation stored with the newest scores of ``job``."""
    return spark.read.parquet(current_table(spark, f"{job_dir(spark, job, table_path(root, PAYMENT_EVENTS))}/evaluation"))
