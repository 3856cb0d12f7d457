"""Streaming readers."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    ``path`` is a folder (new files are picked up as they land) or a single
    file, streamed once from its folder with a name filter.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return r.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return r.option("pathGlobFilter", name).parquet(folder)
