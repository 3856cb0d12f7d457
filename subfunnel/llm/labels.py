"""Labelled texts to learn from, and those kept aside to measure with."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of up to ``per_class`` documents of each class that are not held out.

    The ids are drawn from ``labels`` alone by a hash, so the texts of the
    documents are read once and only those of the sample reach the driver.
    Rows without an id, text or label are left out; of an id with several
    labels or texts, one counts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)").where(~held_out("id"))
    known = known.groupBy("id").agg(F.max("label").alias("label")).withColumn("draw", F.xxhash64("id"))
    drawn = known.where("label = 1").orderBy("draw", "id").limit(per_class).union(known.where("label = 0").orderBy("draw", "id").limit(per_class))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    # At most 2 * per_class ids.
    rows = texts.join(F.broadcast(drawn), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label")).orderBy("id").toArrow()
    return rows.column("text").to_pylist(), np.array(rows.column("label").to_pylist(), np.int64)


def class_weights(labels: DataFrame, label: str, sample: np.ndarray) -> np.ndarray:
    """Weight of each sampled row that gives the classes the shares they have among all labels not held out."""
    known = labels.where(F.col(label).cast("int").isin(0, 1)).where(~held_out("doc_id"))
    counts = dict(known.groupBy(F.col(label).cast("int")).count().collect())
    weights = np.array([counts.get(k, 0) / max(1, int((sample == k).sum())) for k in (0, 1)])[sample]
    return weights / max(1e-9, weights.mean()) if len(weights) else weights
