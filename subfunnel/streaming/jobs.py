"""The streaming jobs over the payment event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.functions.predicates import is_clean, is_payment, is_trial, utc_date
from subfunnel.operators import funnel
from subfunnel.operators.dedup import earliest_per_key, first_seen
from subfunnel.operators.value import NET_PROCEEDS, WEEKLY_PRICE
from subfunnel.plans.funnels import FUNNEL_COUNTS_COHORT_SQL
from subfunnel.schema import EVENT_SCHEMA
from subfunnel.sources.tables import PAYMENT_EVENTS, table_path
from subfunnel.streaming.sinks import BatchTable, run_to_end
from subfunnel.streaming.sources import parquet_stream
from subfunnel.workspace import job_dir

# Rows received more than this many days after their event day are late.
LATE_AFTER_DAYS = 3


def _setup(spark: SparkSession, root: str, job: str, max_files_per_trigger: int | None):
    source = table_path(root, PAYMENT_EVENTS)
    base = job_dir(spark, job, source)
    return parquet_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger), base


def streaming_late_arrivals(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append rows received more than three days after their event day to a late-data table.

    A stateless filter into Spark's file sink, whose commit log makes the
    output exactly-once across restarts.
    """
    events, base = _setup(spark, root, "streaming_late_arrivals", max_files_per_trigger)
    lag = F.datediff(utc_date("received_at"), F.col("event_date"))
    late = events.where(F.col("event_date").isNotNull()).select(
        "transaction_id", "user_id", "event_date", "received_at", lag.alias("lag_days")
    ).where(F.col("lag_days") > LATE_AFTER_DAYS)
    run_to_end(late.writeStream.format("parquet").option("path", f"{base}/late").outputMode("append"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/late")


def streaming_transaction_dedup(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The first-received copy of every transaction; redeliveries are dropped however late.

    Each micro-batch appends its earliest copy per transaction unless the
    target holds one received no later. Files may land in another order than
    their rows were received, so a copy that replaces a held one stands
    beside it until the table is read.
    """
    events, base = _setup(spark, root, "streaming_transaction_dedup", max_files_per_trigger)
    table = BatchTable(spark, f"{base}/target")
    columns = [f.name for f in EVENT_SCHEMA.fields]

    def merge(batch: DataFrame, batch_id: int) -> None:
        paths = table.paths()
        held = spark.read.schema("transaction_id string, received_at timestamp").parquet(*paths) if paths else None
        table.write(first_seen(batch, held).select(*columns), batch_id)

    run_to_end(events.writeStream.foreachBatch(merge), f"{base}/checkpoint")
    return earliest_per_key(table.read_all(EVENT_SCHEMA).select(*columns), ["transaction_id"], "received_at")


def _upserting(spark, root, job, max_files_per_trigger, build, keys, schema):
    events, base = _setup(spark, root, job, max_files_per_trigger)
    table = BatchTable(spark, f"{base}/target")
    agg = build(events)
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(table.write), f"{base}/checkpoint")
    return table, table.read_upserted(schema, keys)


def streaming_user_payment_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's kept payment count and last payment date, upserted as events stream in."""
    schema = T.StructType(
        [T.StructField("user_id", T.StringType()), T.StructField("payments", T.LongType()),
         T.StructField("last_payment_date", T.DateType())]
    )

    def build(events):
        pay = events.where(is_clean() & is_payment() & F.col("user_id").isNotNull())
        return pay.groupBy("user_id").agg(F.count("*").alias("payments"), F.max("event_date").alias("last_payment_date"))

    _, out = _upserting(spark, root, "streaming_user_payment_counts", max_files_per_trigger, build, ["user_id"], schema)
    return out


def streaming_daily_net_revenue(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily payments and revenue, upserted per event day; late rows update their own day."""
    schema = T.StructType(
        [T.StructField("event_date", T.DateType()), T.StructField("payments", T.LongType()),
         T.StructField("gross_revenue", T.DoubleType()), T.StructField("net_revenue", T.DoubleType())]
    )

    def build(events):
        pay = events.where(is_clean() & is_payment())
        d = pay.groupBy("event_date").agg(F.count("*").alias("payments"))
        return d.select(
            "event_date", "payments",
            (F.lit(WEEKLY_PRICE) * F.col("payments")).cast("double").alias("gross_revenue"),
            (F.lit(NET_PROCEEDS) * F.col("payments")).cast("double").alias("net_revenue"),
        )

    _, out = _upserting(spark, root, "streaming_daily_net_revenue", max_files_per_trigger, build, ["event_date"], schema)
    return out


def streaming_funnel_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trial-cohort funnel kept current from per-user streaming state.

    The stream keeps one state row per user (payment count, trial flag) in
    Spark's state store and upserts changed users into a user table after
    every micro-batch; the funnel is one aggregation over that table, so a
    user's membership and count can change long after its first rows.
    """
    schema = T.StructType(
        [T.StructField("user_id", T.StringType()), T.StructField("recurrent_count", T.LongType()),
         T.StructField("has_trial", T.BooleanType())]
    )

    def build(events):
        clean = events.where(is_clean())
        return clean.groupBy("user_id").agg(
            F.count_if(is_payment()).alias("recurrent_count"), (F.count_if(is_trial()) > 0).alias("has_trial")
        )

    _, users = _upserting(spark, root, "streaming_funnel_counts", max_files_per_trigger, build, ["user_id"], schema)
    return funnel.funnel_counts(users, "cohort")


STREAMING_LATE_ARRIVALS_SQL = """SELECT transaction_id, user_id, event_date, received_at,
  CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - event_date AS INTEGER) AS lag_days
FROM payment_events WHERE event_date IS NOT NULL AND CAST(received_at AT TIME ZONE 'UTC' AS DATE) - event_date > 3"""

STREAMING_TRANSACTION_DEDUP_SQL = """SELECT * FROM payment_events
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1"""

STREAMING_USER_PAYMENT_COUNTS_SQL = """SELECT user_id, COUNT(*) AS payments, MAX(event_date) AS last_payment_date
FROM payment_events
WHERE refund IS NOT TRUE AND install_date IS NOT NULL AND event_date IS NOT NULL AND event_date >= install_date
  AND payment_type = 'recurrent' AND user_id IS NOT NULL
GROUP BY user_id"""

STREAMING_DAILY_NET_REVENUE_SQL = """SELECT event_date, COUNT(*) AS payments,
  CAST(4.99 * COUNT(*) AS DOUBLE) AS gross_revenue, CAST(3.493 * COUNT(*) AS DOUBLE) AS net_revenue
FROM payment_events
WHERE refund IS NOT TRUE AND install_date IS NOT NULL AND event_date IS NOT NULL AND event_date >= install_date
  AND payment_type = 'recurrent'
GROUP BY event_date"""

STREAMING_FUNNEL_COUNTS_SQL = FUNNEL_COUNTS_COHORT_SQL
