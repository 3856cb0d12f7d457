"""Where jobs keep the tables, checkpoints and progress records they write.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder), so that
written tables and streaming checkpoints survive the loss of any executor.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Layout version of job folders; a change of checkpoint or table layout bumps it
# so that a new release never resumes from state it cannot read.
STATE_LAYOUT = "3"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one source, so reruns and restarts find their state."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/subfunnel/{STATE_LAYOUT}/{job}/{tag}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the session's shared folder from then on, whatever executors are lost.

    Spark hands on the estimated size of a checkpointed table, which is the product of the sizes that were joined. In
    jobs of many rounds that number itself would grow until it fills the driver's memory, so the result starts without one.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    written = df.checkpoint()._jdf
    return DataFrame(df.sparkSession._jsparkSession.internalCreateDataFrame(written.queryExecution().toRdd(), written.schema(), False), df.sparkSession)
