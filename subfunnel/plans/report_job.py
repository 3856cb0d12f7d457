"""The SQL LTV report end to end, as one long result table.

The event table is resolved once and handed to every section.  Each section
follows its own definition (cleaning, population, zero policy), is written as
its own table. A section that its definition rules out -- such as an expected-LTV
report over an empty funnel stage -- is recorded with its error while the others
still appear; any other failure fails the job. The sections over users share one
stored rollup of the event table.
"""

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.functions.ratios import round_ratio_half_up
from subfunnel.operators import cleaning, funnel, quality, segments, users, value
from subfunnel.schema import STAGE_COLUMNS
from subfunnel.sources.outputs import replace_table, retire_table
from subfunnel.sources.tables import PAYMENT_EVENTS, read_table, table_path
from subfunnel.workspace import checkpointed, job_dir

S = STAGE_COLUMNS
RATE_NAMES = ["conv_trial_to_1", "conv_1_to_2", "conv_2_to_3", "conv_3_to_4", "conv_4_to_5"]
ITEMLESS_CHECKS = ("rows", "duplicate_keys", "before_install")

SECTION_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _long(report: str, wide: DataFrame, segment: str | None = None) -> DataFrame:
    """Wide rows -> (report, segment, metric, value) rows."""
    metrics = [c for c in wide.columns if c != segment]
    seg = F.col(segment) if segment else F.lit(None).cast("string")
    items = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metrics]
    return wide.select(F.lit(report).alias("report"), seg.alias("segment"), F.inline(F.array(*items)))


def audit_section(events: DataFrame) -> DataFrame:
    a = quality.payment_data_audit(events)
    metric = F.when(F.col("check").isin(*ITEMLESS_CHECKS), F.col("check")).otherwise(
        F.concat(F.col("check"), F.lit(":"), F.coalesce(F.col("item"), F.lit("NULL")))
    )
    return a.select(F.lit("audit").alias("report"), F.lit(None).cast("string").alias("segment"),
                    metric.alias("metric"), F.col("value").cast("double").alias("value"))


def trial_to_paid_section(events: DataFrame) -> DataFrame:
    return _long("trial_to_paid", users.trial_to_paid_conversion(events))


def funnel_section(rollup: DataFrame) -> DataFrame:
    f = funnel.funnel_counts(rollup, "mixed")
    rates = [round_ratio_half_up(S[k], S[k - 1], 4).alias(RATE_NAMES[k - 1]) for k in range(1, 6)]
    return _long("funnel", f.select(*S, *rates))


def ltv_steps_section(rollup: DataFrame) -> DataFrame:
    return _long("ltv_steps", value.ltv_steps(funnel.funnel_counts(rollup, "mixed"), S))


def expected_ltv_section(rollup: DataFrame) -> DataFrame:
    return _long("expected_ltv", value.expected_ltv(funnel.funnel_counts(rollup, "all_users"), S))


def region_section(events: DataFrame) -> DataFrame:
    r = users.user_rollup(segments.assign_region(cleaning.clean_events(events)), by=("region",))
    f = funnel.funnel_counts(r, "mixed", depth=2, by=("region",), names=["trials", "first_purchase", "second_purchase"])
    wide = f.select(
        "region",
        round_ratio_half_up("first_purchase", "trials", 4).alias("cr_to_1st"),
        round_ratio_half_up("second_purchase", "first_purchase", 4).alias("cr_to_2nd"),
    )
    return _long("region", wide, segment="region")


# Sections over the events, and those over the rollup of their users.
SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "audit": audit_section,
    "trial_to_paid": trial_to_paid_section,
    "funnel": funnel_section,
    "ltv_steps": ltv_steps_section,
    "expected_ltv": expected_ltv_section,
    "region": region_section,
}


OVER_USERS = {"funnel", "ltv_steps", "expected_ltv"}
# Errors by which a report says that it has no result, as opposed to a failed job.
REPORT_ERRORS = ("[USER_RAISED_EXCEPTION]", "[DIVIDE_BY_ZERO]")


def run_report(spark: SparkSession, events: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write every section as its own table; returns (report rows, section status)."""
    written, status = [], []
    rollup = checkpointed(users.user_rollup(cleaning.clean_events(events)))
    for name, build in SECTIONS.items():
        try:
            path = replace_table(build(rollup if name in OVER_USERS else events), f"{out_dir}/sections/{name}")
            written.append(path)
            status.append((name, "ok", None))
        except PySparkException as err:
            if not any(e in str(err) for e in REPORT_ERRORS):
                raise
            retire_table(spark, f"{out_dir}/sections/{name}")
            status.append((name, "failed", str(err)))
    status_df = spark.createDataFrame(status, "section string, state string, error string")
    replace_table(status_df, f"{out_dir}/status")
    rows = spark.read.schema(SECTION_SCHEMA).parquet(*written) if written else spark.createDataFrame([], SECTION_SCHEMA)
    return rows, status_df


def sql_ltv_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every SQL report section over the event table as (report, segment, metric, value)."""
    source = table_path(root, PAYMENT_EVENTS)
    rows, _ = run_report(spark, read_table(spark, root, PAYMENT_EVENTS), job_dir(spark, "sql_ltv_report_job", source))
    return rows
