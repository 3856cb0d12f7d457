"""Progress records of batch-by-batch jobs.

One small marker file per committed batch, created only after the batch's
output is complete.  A restarted job reads the markers and resumes after the
last committed batch; a batch with a marker is never applied again.
"""

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """Batch key -> the output path recorded for it."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        stream = fs.open(st.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            out[name] = reader.readLine() or ""
        finally:
            stream.close()
    return out


def folders(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders right below ``path``."""
    fs, p = _jvm_path(spark, path)
    return {st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()}


def commit(spark: SparkSession, folder: str, key: str, value: str) -> None:
    """Record batch ``key`` as committed with ``value`` (its output path)."""
    fs, p = _jvm_path(spark, f"{folder.rstrip('/')}/{key}")
    tmp_fs, tmp = _jvm_path(spark, f"{folder.rstrip('/')}/_{key}.tmp")
    out = tmp_fs.create(tmp, True)
    try:
        out.write(bytearray(value.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not commit batch {key} in {folder}")
