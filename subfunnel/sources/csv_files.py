"""Event tables stored as CSV files with a header, and results written as one CSV file.

Spark's CSV reader takes the column order of the first file for all of them, so
files are read together only if their headers are equal; every column is read as text (no inference, so '17.10' stays '17.10')
and typed by name afterwards with the same rules as the export-line parser.
Unlike the export ingest, a malformed date or refund flag here fails the job.
A quoted field may hold line breaks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.schema import EVENT_COLUMNS
from subfunnel.sources.exports import DATE_COLUMNS, parse_refund, parse_timestamp
from subfunnel.sources.outputs import replace_table


def parse_event_dates(events: DataFrame, columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Text date columns as timestamp_ntz, in place; an empty or missing value stays missing.

    Accepts 'YYYY-MM-DD' (midnight) and 'YYYY-MM-DD HH:MM:SS'.  Any other
    non-empty text fails the job with the offending value, so a changed
    export format is noticed instead of silently becoming missing dates.
    """
    out = {}
    for c in columns:
        v = F.when(F.col(c) != F.lit(""), F.col(c))
        parsed = parse_timestamp(v)
        out[c] = F.when(v.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"malformed {c}: "), v))).otherwise(parsed)
    return events.withColumns(out)


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Header line -> the files that begin with it."""
    # The path comes as a URI, where a plus sign stands for itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path")
    lines = spark.read.text(path).select("value", file_path, F.col("_metadata.file_block_start").alias("start"))
    # Lines of one block are read in order, and the first one of a file is in its first block.
    numbered = lines.where("start = 0").withColumn("line", F.monotonically_increasing_id())
    first = numbered.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect()}


def _read_text_columns(spark: SparkSession, files: list[str], line_breaks: bool) -> DataFrame:
    """The event columns, as text, of CSV files that share a header."""
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("enforceSchema", "false")
    raw = reader.option("quote", '"').option("escape", '"').option("mode", "FAILFAST").option("multiLine", line_breaks).csv(files)
    present = set(raw.columns)
    return raw.select(*[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in EVENT_COLUMNS])


def read_payment_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Typed events from CSV files, each bound by its own header; missing columns are NULL, unknown ones dropped.

    Where a line ends can only be told by reading a file from its start, so each
    file is one task. If no field holds a line break, ``line_breaks=False`` lets Spark split large files.
    """
    raw = None
    for _, files in sorted(_files_by_header(spark, path).items()):
        part = _read_text_columns(spark, files, line_breaks)
        raw = part if raw is None else raw.unionByName(part)
    if raw is None:
        raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in EVENT_COLUMNS))
    text = {c: F.col(c) for c in EVENT_COLUMNS}
    text = {c: F.when(v != F.lit(""), v) for c, v in text.items()}
    refund = text["refund"]
    parsed_refund = parse_refund(refund)
    text["refund"] = F.when(
        refund.isNotNull() & parsed_refund.isNull(), F.raise_error(F.concat(F.lit("malformed refund: "), refund))
    ).otherwise(parsed_refund)
    return parse_event_dates(raw.select(*[v.alias(c) for c, v in text.items()]))


def write_one_csv(rows: DataFrame, location: str) -> str:
    """Replace the CSV file with a header in the folder ``location``.

    For results of a few rows that already come in their order: they go through a single task.
    """
    return replace_table(rows.coalesce(1), location, fmt="csv", header="true", escape='"')
