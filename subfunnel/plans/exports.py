"""Jobs over the raw CSV export lines: ingest, validation report, flow export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.functions.predicates import is_clean
from subfunnel.operators import funnel, reports, users
from subfunnel.sources import exports
from subfunnel.sources.csv_files import write_one_csv
from subfunnel.sources.outputs import replace_table
from subfunnel.sources.tables import PAYMENT_EXPORTS, read_table, table_path
from subfunnel.workspace import job_dir

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)


def _lines(spark, root):
    return read_table(spark, root, PAYMENT_EXPORTS)


def ingest_exports(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Replace the tables of typed events and of quarantined export lines; returns their paths.

    Each write parses the lines it keeps, so no copy of the parsed feed is held.
    """
    parsed = exports.parse_export_lines(lines)
    events = replace_table(exports.good_events(parsed), f"{out_dir}/events")
    return events, replace_table(exports.quarantine(parsed), f"{out_dir}/quarantine")


def csv_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every export line that parses; bad lines are quarantined."""
    out = job_dir(spark, "csv_export_ingest", table_path(root, PAYMENT_EXPORTS))
    events, _ = ingest_exports(spark, _lines(spark, root), out)
    return spark.read.parquet(events)


def export_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines, blank, field_count, bad_date, bad_refund and good counts."""
    return exports.line_quality(_lines(spark, root))


def sankey_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Exports -> typed events -> clean -> trial-cohort funnel -> flow CSV and summary.

    Cleaning compares full timestamps, so an event earlier on the install day
    is dropped.  The one-row funnel is computed once and both outputs derive
    from it; the ten edges are written as a single CSV file with a header.
    """
    out = job_dir(spark, "sankey_export_job", table_path(root, PAYMENT_EXPORTS))
    events_path, _ = ingest_exports(spark, _lines(spark, root), f"{out}/ingest")
    events = spark.read.parquet(events_path)
    clean = events.where(is_clean())
    f = funnel.funnel_counts(users.user_rollup(clean), "cohort")
    f_path = replace_table(f, f"{out}/funnel")
    f = spark.read.parquet(f_path)
    replace_table(reports.summary_metrics(f), f"{out}/summary_metrics")
    edges_path = write_one_csv(reports.sankey_edges(f), f"{out}/sankey_edges")
    return spark.read.schema(EDGE_SCHEMA).option("header", "true").csv(edges_path)
