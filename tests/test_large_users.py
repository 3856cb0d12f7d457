"""Users that stand for very many rows, such as a placeholder id (all rows are made up)."""

import pytest
from events import event, frame
from pyspark.sql import functions as F

from subfunnel.operators import users


@pytest.mark.parametrize("user", ["many", None])
def test_rows_of_a_large_user_do_not_meet_in_one_task(spark, user):
    rows = frame(spark, [event(user, "recurrent", 7)]).crossJoin(spark.range(0, 30_000, 1, 4)).drop("id")
    others = [event(user, "free_trial", 0), event("few", "free_trial", 0), event("few", "recurrent", 7), event("none", "recurrent", 7)]
    found = users.trial_cohort_events(rows.unionByName(frame(spark, others)))
    counts = {r.user_id: r for r in found.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert {u: r.n for u, r in counts.items()} == {user: 30_001, "few": 2}
    spread = found.where(F.col("user_id").eqNullSafe(F.lit(user))).select(F.spark_partition_id().alias("task")).distinct()
    assert spread.count() > 1
