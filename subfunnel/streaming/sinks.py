"""Idempotent micro-batch sinks and the tables they maintain.

``BatchTable`` writes each micro-batch to its own folder and records the
batch id once the folder is complete.  Spark replays an uncommitted batch
with the same id after a restart; a batch already recorded is skipped, so no
row is written twice.  An upserted table is read back as the newest row per
key across the recorded batches (merge on read).
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subfunnel.operators.dedup import latest_per_key
from subfunnel.sources import progress

BATCH_COLUMN = "_batch_id"


class BatchTable:
    """A table made of one folder per committed micro-batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.progress = f"{self.base}/progress"

    def committed(self) -> dict[str, str]:
        return progress.committed(self.spark, self.progress)

    def paths(self) -> list[str]:
        done = self.committed()
        return [done[k] for k in sorted(done)]

    def write(self, df: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if key in self.committed():
            return
        out = f"{self.base}/batches/{key}/run={uuid.uuid4().hex[:12]}"
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.parquet(out)
        progress.commit(self.spark, self.progress, key, out)

    def read_all(self, schema) -> DataFrame:
        """Every committed row, with its batch id."""
        paths = self.paths()
        fields = [f for f in schema.fields if f.name != BATCH_COLUMN]
        full = T.StructType(fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def read_upserted(self, schema, keys: Sequence[str]) -> DataFrame:
        """Newest row per key across committed batches."""
        rows = self.read_all(schema)
        return latest_per_key(rows, list(keys), BATCH_COLUMN).drop(BATCH_COLUMN)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
