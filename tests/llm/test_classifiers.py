import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import quality_model, toxicity

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def area(label, score):
    """Chance that a row of label 1 scores above one of label 0."""
    rank = np.argsort(np.argsort(score)) + 1
    n = label.sum()
    return (rank[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n))


@pytest.mark.parametrize(("query", "label", "threshold", "least"), [(toxicity.document_toxicity, "toxic", 0.5, 0.85), (quality_model.document_quality, "quality", 0.3, 0.93)])
def test_held_out_accuracy(spark, query, label, threshold, least):
    rows = query(spark, DATA).toPandas()
    docs = spark.read.parquet(f"{DATA}/documents.parquet")
    assert len(rows) == docs.count() and rows.score.between(0, 1).all()
    assert (rows.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in rows.doc_id]).all()
    assert (rows.predicted == (rows.score >= threshold)).all()
    kept_aside = rows[rows.held_out].merge(spark.read.parquet(f"{DATA}/labels.parquet").toPandas(), on="doc_id")
    assert area(kept_aside[label].to_numpy(), kept_aside.score.to_numpy()) >= least


@pytest.mark.parametrize(("work", "label"), [(toxicity.score_toxicity, "toxic"), (quality_model.score_quality, "quality")])
def test_odd_tables(spark, work, label):
    docs = clashing(documents(spark, ODD), "score", "toxic", "quality", "held_out")
    labels = spark.createDataFrame([(0, 1), (4, 1), (4, 1), (4, 0), (5, 0), (6, None), (None, 1), (99, 0)], f"doc_id long, {label} int")
    for used in (labels, labels.where("false")):
        rows = work(docs, used).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert work(docs.where("false"), labels).count() == 0


def test_misspelt_words_share_the_score_of_known_ones():
    rng = random.Random(0)
    texts = [prose(rng, 60) for _ in range(400)]
    toxic = np.array([k % 2 for k in range(400)])
    texts = [t + " blockhead" * 2 if y else t for t, y in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts, toxic)
    clean = prose(rng, 60)
    scores = toxicity.score(pa.array([clean, clean + " blockheaad blokhead", None]), model)
    assert scores[0] < 0.5 < scores[1]


def test_interactions_are_learned():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = quality_model.train(x, y, np.ones(len(y)))
    z = rng.random((1000, 3))
    assert area(((z[:, 0] > 0.5) ^ (z[:, 1] > 0.5)).astype(int), quality_model.score(z, model)) > 0.9
