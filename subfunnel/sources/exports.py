"""Typed payment events from raw lines of store CSV export files.

Each file's first line is its header; columns bind by name, in any order, and
unknown columns are ignored.  Parsing is built from Spark string expressions
(match the fields from left to right, unquote, cast), so it runs in
whole-stage code on the executors.  Every line gets a status:

``header``       the first line of its file
``blank``        empty once a trailing carriage return is removed (skipped)
``field_count``  not as many fields as the header, or no header
``bad_date``     a non-empty date that is not a valid 'YYYY-MM-DD' or
                 'YYYY-MM-DD HH:MM:SS'
``bad_refund``   a non-empty refund flag outside the accepted spellings
``good``         everything parses

Only ``good`` lines become events; the others form the quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.schema import EVENT_COLUMNS

# Accepted spellings of the refund flag.
REFUND_TRUE = ["True", "true", "TRUE", "t", "1", "1.0"]
REFUND_FALSE = ["False", "false", "FALSE", "f", "0", "0.0"]
DATE_COLUMNS = ("install_date", "event_date")
# A comma and the field behind it: in double quotes, where "" is a quote and text may follow
# the closing one, or plain. Nothing is tried twice, so long fields cost no more than their length.
FIELD = r'(?s),((?:"(?:[^"]++|"")*+(?:"[^,]*+|$))|[^,]*+)'
QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'
DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?)$"

STATUSES = ["blank", "field_count", "bad_date", "bad_refund", "good"]


def split_fields(text: Column) -> Column:
    """CSV fields of one line: commas inside double quotes do not split; "" is a quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, QUOTED, 2))).otherwise(f)

    # A line without a quote needs no pattern.
    return F.when(text.contains('"'), F.transform(raw, unquote)).otherwise(F.split(text, ",", -1))


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD HH:MM:SS' as timestamp_ntz; NULL if invalid."""
    return F.regexp_extract(text, DATE_PATTERN, 1).try_cast("timestamp_ntz")


def parse_refund(text: Column) -> Column:
    """Accepted true/false spellings as a boolean; NULL otherwise."""
    return F.when(text.isin(REFUND_TRUE), F.lit(True)).when(text.isin(REFUND_FALSE), F.lit(False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line (file_name, line_no, line) with its status and typed event columns."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    parsed = lines.select("file_name", "line_no", text.alias("_text"))
    parsed = parsed.withColumn("_fields", split_fields(F.col("_text")))
    headers = parsed.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min("_fields").alias("_header"))
    # Names are looked up once per file; a column that the header lacks has the place -1.
    places = [(F.array_position("_header", F.lit(c)) - 1).cast("int").alias(f"_at_{c}") for c in EVENT_COLUMNS]
    data = parsed.join(headers.select("file_name", F.size("_header").alias("_width"), *places), "file_name", "left")
    raw = [F.nullif(F.get("_fields", F.col(f"_at_{c}")), F.lit("")).alias(f"_raw_{c}") for c in EVENT_COLUMNS]
    data = data.select("file_name", "line_no", "_text", "_fields", "_width", *raw)
    typed = {c: F.col(f"_raw_{c}") for c in EVENT_COLUMNS}
    for c in DATE_COLUMNS:
        typed[c] = parse_timestamp(F.col(f"_raw_{c}"))
    typed["refund"] = parse_refund(F.col("_raw_refund"))
    bad_date = None
    for c in DATE_COLUMNS:
        b = F.col(f"_raw_{c}").isNotNull() & typed[c].isNull()
        bad_date = b if bad_date is None else bad_date | b
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_text") == F.lit(""), F.lit("blank"))
        .when(F.col("_width").isNull() | (F.size("_fields") != F.col("_width")), F.lit("field_count"))
        .when(bad_date, F.lit("bad_date"))
        .when(F.col("_raw_refund").isNotNull() & typed["refund"].isNull(), F.lit("bad_refund"))
        .otherwise(F.lit("good"))
    )
    return data.select(
        "file_name", "line_no", status.alias("status"), F.col("_text").alias("line"),
        *[typed[c].alias(c) for c in EVENT_COLUMNS],
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers with its status and typed event columns."""
    return classify_lines(lines).where(~F.col("line_no").eqNullSafe(1))


def good_events(parsed: DataFrame) -> DataFrame:
    """Typed events of the lines that parsed."""
    return parsed.where(F.col("status") == "good").select("file_name", "line_no", *EVENT_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that could not be parsed, with the reason (blank lines are skipped, not quarantined)."""
    return parsed.where(~F.col("status").isin("good", "blank")).select(
        "file_name", "line_no", F.col("status").alias("reason"), "line"
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Per file: all lines, and blank / field_count / bad_date / bad_refund / good data lines."""
    return classify_lines(lines).groupBy("file_name").agg(
        F.count("*").alias("lines"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    )
