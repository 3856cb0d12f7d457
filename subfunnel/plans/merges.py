"""Incremental tables maintained from feeds: payment events and ad spend.

Each run looks for periods of the feed whose row count differs from the one
recorded when they were merged, merges all of those in one job into a new
folder, and then records them. The table is what the progress record lists, so
a run stopped at any point and started again reaches the same table: recorded
periods are skipped, and output that was not recorded is ignored and written afresh.
Rows that reach an already merged period later change its count and are merged too.
"""

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.predicates import received_between, utc_date
from subfunnel.operators.acquisition import latest_reports
from subfunnel.operators.dedup import earliest_per_key, first_seen
from subfunnel.sources import progress
from subfunnel.sources.tables import AD_SPEND, PAYMENT_EVENTS, read_table, table_path
from subfunnel.workspace import job_dir

# Files that a day's transactions are written to, so that a large day is spread.
FILES_PER_DAY = 4


def event_feed_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the event feed into a table keyed by transaction_id, updated once per received day.

    All days not merged yet, or with rows that came since, are deduplicated in one
    job and written by day; then the days are recorded one by one, oldest first. The
    earliest-received copy of a transaction wins, whenever it came.
    """
    base = job_dir(spark, "event_feed_incremental_merge", table_path(root, PAYMENT_EVENTS))
    events = read_table(spark, root, PAYMENT_EVENTS)
    columns = events.columns
    counts = {r["day"]: r["count"] for r in events.groupBy(utc_date("received_at").alias("day")).count().collect()}
    # One record for each time that a day was merged, named by the day and its row count then.
    done = progress.committed(spark, f"{base}/progress")
    pending = sorted(day for day, n in counts.items() if f"{day}.{n}" not in done)
    paths = [p for p in done.values() if p]
    target = spark.read.schema(events.schema).parquet(*paths) if paths else None
    if pending:
        backlog = events.where(received_between("received_at", pending[0], pending[-1] + dt.timedelta(days=1)))
        backlog = backlog.where(utc_date("received_at").isin(pending))
        out = f"{base}/target/run={uuid.uuid4().hex[:12]}"
        day = F.date_format(utc_date("received_at"), "yyyy-MM-dd")
        held = None if target is None else target.select("transaction_id", "received_at")
        spread = F.pmod(F.xxhash64("transaction_id"), F.lit(FILES_PER_DAY))
        new = first_seen(backlog, held).withColumn("received_day", day).repartition("received_day", spread)
        new.write.partitionBy("received_day").parquet(out)
        filled = progress.folders(spark, out)
        for d in pending:
            folder = f"received_day={d}"
            progress.commit(spark, f"{base}/progress", f"{d}.{counts[d]}", f"{out}/{folder}" if folder in filled else "")
        done = progress.committed(spark, f"{base}/progress")
        paths = [p for p in done.values() if p]
    if not paths:
        return spark.createDataFrame([], events.schema)
    merged = spark.read.schema(events.schema).parquet(*paths).select(*columns)
    # A copy that came late for an earlier day stands beside the one it replaces.
    late = len(done) > len({record.partition(".")[0] for record in done})
    return earliest_per_key(merged, ["transaction_id"], "received_at") if late else merged


def ad_spend_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest report per campaign day, maintained by upserting what is new in the feed.

    Months whose row count has changed are merged into the current table in one
    job, latest report first on (campaign_id, spend_date), so an older report
    never overwrites a newer one and the order of arrival does not matter.
    """
    base = job_dir(spark, "ad_spend_latest_upsert", table_path(root, AD_SPEND))
    feed = read_table(spark, root, AD_SPEND)
    columns = feed.columns
    month = F.date_format(utc_date("reported_at"), "yyyy-MM")
    counts = {r["month"]: r["count"] for r in feed.groupBy(month.alias("month")).count().collect()}
    # One record per run: the table's folder and the rows of every month merged so far.
    done = progress.committed(spark, f"{base}/progress")
    state = json.loads(done[max(done)]) if done else {"path": None, "months": {}}
    current = spark.read.schema(feed.schema).parquet(state["path"]) if state["path"] else None
    pending = sorted(m for m, n in counts.items() if state["months"].get(m) != n)
    if pending:
        new = feed.where(month.isin(pending))
        out = f"{base}/target/run={uuid.uuid4().hex[:12]}"
        latest_reports(new if current is None else current.select(*columns).unionByName(new)).write.parquet(out)
        progress.commit(spark, f"{base}/progress", f"{len(done):09d}", json.dumps({"path": out, "months": state["months"] | counts}))
        current = spark.read.schema(feed.schema).parquet(out)
    return spark.createDataFrame([], feed.schema) if current is None else current.select(*columns)


AD_SPEND_LATEST_UPSERT_SQL = """SELECT * FROM ad_spend
QUALIFY ROW_NUMBER() OVER (PARTITION BY campaign_id, spend_date ORDER BY reported_at DESC) = 1"""

EVENT_FEED_INCREMENTAL_MERGE_SQL = """SELECT * FROM payment_events
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY received_at) = 1"""
