"""The event table as a job input and the flow-diagram CSV as a job output."""

from pyspark.sql import DataFrame, SparkSession

from subfunnel.plans import reports
from subfunnel.plans.exports import EDGE_SCHEMA
from subfunnel.sources.csv_files import write_one_csv
from subfunnel.sources.tables import PAYMENT_EVENTS, payment_events, table_path
from subfunnel.workspace import job_dir


def scan_payments(spark: SparkSession, root: str) -> DataFrame:
    """The raw payment event table, every row and column, as a lazy Parquet scan."""
    return payment_events(spark, root)


SCAN_PAYMENTS_SQL = "SELECT * FROM payment_events"


def write_sankey_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the trial-cohort flow edges as one CSV file with a header; return the file read back.

    Each run replaces the earlier file; a run that fails leaves it as it was.
    """
    base = job_dir(spark, "write_sankey_csv", table_path(root, PAYMENT_EVENTS))
    path = write_one_csv(reports.sankey_edges(spark, root), f"{base}/sankey_edges")
    return spark.read.schema(EDGE_SCHEMA).option("header", "true").csv(path)


WRITE_SANKEY_CSV_SQL = reports.SANKEY_EDGES_SQL
