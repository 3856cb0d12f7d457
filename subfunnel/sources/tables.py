"""Parquet tables of a data folder, one file or folder per table name."""

from pyspark.sql import DataFrame, SparkSession

PAYMENT_EVENTS = "payment_events"
PAYMENT_EXPORTS = "payment_exports"
PRICE_PLANS = "price_plans"
EXPERIMENT_ASSIGNMENTS = "experiment_assignments"
AD_SPEND = "ad_spend"
PRICE_HISTORY = "price_history"
STORE_RECEIPTS = "store_receipts"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of a Parquet table; filters and projections push into it."""
    return spark.read.parquet(table_path(root, name))


def payment_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw payment event feed: one row per trial start or payment."""
    return read_table(spark, root, PAYMENT_EVENTS)
