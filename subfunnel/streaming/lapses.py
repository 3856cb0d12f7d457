"""Alerts for users who stop paying, kept right while events stream in."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.functions.predicates import is_clean, is_payment, is_trial
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.schema import EVENT_SCHEMA
from subfunnel.sources.tables import PAYMENT_EVENTS, table_path
from subfunnel.streaming.sinks import BATCH_COLUMN, BatchTable, run_to_end
from subfunnel.streaming.sources import parquet_stream
from subfunnel.workspace import job_dir

# A weekly subscriber has lapsed after so many days without a trial or payment.
LAPSE_DAYS = 9

# What active_days needs of an event.
EVENT_FIELDS = ["user_id", "install_date", "event_date", "payment_type", "refund"]
ACTIVITY_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("event_date", T.DateType()), T.StructField("paid", T.BooleanType())])
CLOCK_SCHEMA = T.StructType([T.StructField("last_day", T.DateType())])
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("last_active_date", T.DateType()),
        T.StructField("alert_date", T.DateType()),
        T.StructField("payment_days", T.LongType()),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)
ALERT_KEY = ["user_id", "last_active_date"]


def active_days(events: DataFrame) -> DataFrame:
    """``user_id``, ``event_date`` and ``paid`` for every day on which a user started a trial or paid.

    The days of all other clean events come without a ``user_id``: they only move the latest event day on.
    """
    user = F.when(is_trial() | is_payment(), F.col("user_id")).alias("user_id")
    return events.where(is_clean()).groupBy(user, "event_date").agg(F.bool_or(is_payment()).alias("paid"))


def find_lapses(days: DataFrame, last_day: dt.date) -> DataFrame:
    """Every lapse up to ``last_day`` of users whose active days are all in ``days``."""
    by_day = Window.partitionBy("user_id").orderBy("event_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = days.select(
        "user_id", F.col("event_date").alias("last_active_date"), F.date_add("event_date", LAPSE_DAYS + 1).alias("alert_date"),
        F.count_if("paid").over(so_far).alias("payment_days"), F.lead("event_date").over(by_day).alias("next"),
    )
    return seen.where((F.col("alert_date") <= F.lit(last_day)) & (F.col("next").isNull() | (F.col("next") >= F.col("alert_date")))).drop("next")


class LapseAlerts:
    """The alert table and what it is made from: each user's active days, and the latest event day after every batch.

    A batch looks again at the users it has rows of and at those whose alerts fall due because
    the latest event day moved on. Only alerts that differ from those written before are appended: new ones,
    ones with another number of payments, and ones that a late payment withdraws. A batch replayed after a
    restart finds its own days already stored and writes the same alerts, once.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.days, self.clock, self.alerts = (BatchTable(spark, f"{base}/{name}") for name in ("days", "clock", "alerts"))

    def _last_days(self, batch_id: int) -> tuple[dt.date | None, dt.date | None]:
        """The latest clean event day before a batch and after it."""
        clock, last_day = self.clock.read_all(CLOCK_SCHEMA).where(F.col(BATCH_COLUMN) <= batch_id), F.col("last_day")
        return tuple(clock.agg(F.max(F.when(F.col(BATCH_COLUMN) < batch_id, last_day)), F.max(last_day)).first())

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.days.write(active_days(batch), batch_id)
        stored = self.days.read_all(ACTIVITY_SCHEMA)
        self.clock.write(stored.where(F.col(BATCH_COLUMN) == batch_id).agg(F.max("event_date").alias("last_day")), batch_id)
        was, now = self._last_days(batch_id)
        if now is None:
            return
        days, held = stored.where(F.col("user_id").isNotNull()), self.current()
        # The first batch with clean events holds all days there are, each once.
        if was is not None:
            fell_due = F.col("event_date").between(F.lit(was - dt.timedelta(days=LAPSE_DAYS)), F.lit(now - dt.timedelta(days=LAPSE_DAYS + 1)))
            users = days.where(fell_due | (F.col(BATCH_COLUMN) == batch_id)).select("user_id").distinct()
            days = days.join(users, "user_id", "left_semi").groupBy("user_id", "event_date").agg(F.bool_or("paid").alias("paid"))
            held = held.join(users, "user_id", "left_semi")
        held = held.select(*ALERT_KEY, F.col("payment_days").alias("held"))
        both = find_lapses(days, now).join(held, ALERT_KEY, "full_outer").where(~F.col("payment_days").eqNullSafe(F.col("held")))
        changes = both.select(
            *ALERT_KEY, F.date_add("last_active_date", LAPSE_DAYS + 1).alias("alert_date"), F.coalesce("payment_days", "held").alias("payment_days"), F.col("payment_days").isNull().alias("withdrawn")
        )
        self.alerts.write(changes, batch_id)

    def current(self) -> DataFrame:
        """The alerts that stand."""
        return self.alerts.read_upserted(ALERT_SCHEMA, ALERT_KEY).where("not withdrawn").drop("withdrawn")


def streaming_lapse_alerts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per user and lapse: no trial or payment in the nine days after ``last_active_date``.

    ``payment_days`` counts the days paid until then; 0 means that the trial was never followed by a payment.
    """
    source = table_path(root, PAYMENT_EVENTS)
    base = job_dir(spark, "streaming_lapse_alerts", source)
    alerts = LapseAlerts(spark, base)
    events = parquet_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger).select(*EVENT_FIELDS)
    run_to_end(events.writeStream.foreachBatch(alerts.merge), f"{base}/checkpoint")
    return alerts.current()


STREAMING_LAPSE_ALERTS_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT user_id, event_date, bool_or(payment_type = 'recurrent') AS paid FROM clean
      WHERE user_id IS NOT NULL AND payment_type IN ('free_trial', 'recurrent') GROUP BY user_id, event_date)
SELECT user_id, event_date AS last_active_date, event_date + 10 AS alert_date,
  (SELECT COUNT(*) FROM d p WHERE p.user_id = d.user_id AND p.event_date <= d.event_date AND p.paid) AS payment_days
FROM d WHERE (SELECT MAX(event_date) FROM clean) - event_date > 9
  AND NOT EXISTS (SELECT 1 FROM d n WHERE n.user_id = d.user_id AND n.event_date BETWEEN d.event_date + 1 AND d.event_date + 9)"""
