"""The extract that feeds the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.ratios import ratio
from subfunnel.functions.regions import region_of
from subfunnel.operators import cleaning, users
from subfunnel.operators.value import ROUNDED_NET_PROCEEDS
from subfunnel.plans.segments import REGION_CASE_SQL
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.schema import STAGE_COLUMNS
from subfunnel.sources.csv_files import write_one_csv
from subfunnel.sources.tables import PAYMENT_EVENTS, payment_events, table_path
from subfunnel.workspace import job_dir

DIMENSIONS = ["trial_month", "region", "subscription_name", "device_family"]


def funnel_cube(members: DataFrame) -> DataFrame:
    """Funnel counts and LTV for every combination of DIMENSIONS and all subtotals.

    ``level`` names the columns that a row is broken down by, so a subtotal can be told from a NULL
    value. Members are counted per full combination first, so the sixteen levels are made from those few rows.
    """
    n = F.col("recurrent_count")
    cells = members.groupBy(*DIMENSIONS).agg(F.count("*").alias("trials"), *[F.count_if(n >= k).alias(STAGE_COLUMNS[k]) for k in range(1, 6)])
    cube = cells.cube(*DIMENSIONS).agg(F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in STAGE_COLUMNS])
    named = [F.when(F.col("left_out").bitwiseAND(F.lit(8 >> k)) == 0, F.lit(d)) for k, d in enumerate(DIMENSIONS)]
    payments = sum((F.col(c) for c in STAGE_COLUMNS[2:]), F.col(STAGE_COLUMNS[1]))
    return cube.select(
        F.concat_ws(",", *named).alias("level"), *DIMENSIONS, *STAGE_COLUMNS,
        (F.lit(float(ROUNDED_NET_PROCEEDS)) * ratio(payments, "trials")).alias("ltv"),
    )


def dashboard_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Trial funnel and LTV by trial month, region, plan and device with all subtotals, written as one CSV file.

    A user belongs to the month, region, plan and device of its first clean trial row. The file
    replaces that of the run before; its rows are returned with their types.
    """
    clean = cleaning.clean_events(payment_events(spark, root))
    first = users.first_trial_rows(clean, ["event_date", "country", "subscription_name", "device_family"])
    members = first.withColumns({"trial_month": F.trunc("event_date", "month"), "region": region_of("country")})
    cube = funnel_cube(members)
    out = job_dir(spark, "dashboard_extract_job", table_path(root, PAYMENT_EVENTS))
    location = write_one_csv(cube.orderBy("level", *DIMENSIONS), f"{out}/extract")
    # Empty text is written in quotes. Any other text for missing values keeps the two apart on reading.
    reader = spark.read.schema(cube.schema).option("header", "true").option("multiLine", "true").option("nullValue", "\0")
    return reader.option("escape", '"').csv(location)


DASHBOARD_EXTRACT_JOB_SQL = f"""WITH {CLEAN_CTE},
m AS (
  SELECT user_id, arg_min(struct_pack(event_date, country, subscription_name, device_family), (event_date, received_at, transaction_id))
      FILTER (WHERE payment_type = 'free_trial') AS t,
    COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n
  FROM clean WHERE user_id IS NOT NULL GROUP BY user_id),
d AS (SELECT date_trunc('month', t.event_date)::DATE AS trial_month, {REGION_CASE_SQL.replace("country", "t.country")} AS region,
        t.subscription_name AS subscription_name, t.device_family AS device_family, n FROM m WHERE t IS NOT NULL)
SELECT concat_ws(',', CASE WHEN GROUPING(trial_month) = 0 THEN 'trial_month' END, CASE WHEN GROUPING(region) = 0 THEN 'region' END,
    CASE WHEN GROUPING(subscription_name) = 0 THEN 'subscription_name' END, CASE WHEN GROUPING(device_family) = 0 THEN 'device_family' END) AS level,
  trial_month, region, subscription_name, device_family, COUNT(*) AS trials,
  COUNT(*) FILTER (WHERE n >= 1) AS first_purchase, COUNT(*) FILTER (WHERE n >= 2) AS second_purchase, COUNT(*) FILTER (WHERE n >= 3) AS third_purchase,
  COUNT(*) FILTER (WHERE n >= 4) AS fourth_purchase, COUNT(*) FILTER (WHERE n >= 5) AS fifth_purchase,
  3.49::DOUBLE * SUM(LEAST(n, 5)) / COUNT(*) AS ltv
FROM d GROUP BY CUBE (trial_month, region, subscription_name, device_family)"""
