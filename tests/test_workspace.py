"""Tables kept in the shared folder between the steps of a job."""

from pyspark.sql import functions as F

from subfunnel.workspace import checkpointed


def test_estimated_sizes_do_not_grow_from_round_to_round(spark):
    df = spark.range(3)
    for _ in range(6):
        df = checkpointed(df.join(df.withColumnRenamed("id", "same"), F.col("id") == F.col("same")).select("id"))
    assert df.count() == 3
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() <= 64
