"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of its words' character n-grams (3 to 6 bytes, word borders
included). Every n-gram has an embedding; the mean of all of them goes through
a linear layer and a softmax over "harmless" and "toxic". Embeddings and layer
are trained together, so a misspelt or inflected insult that was never seen
still shares most of its n-grams with known ones.

Labels are learned from a bounded sample: ``SAMPLE_PER_CLASS`` labelled texts of
each class, or all if there are fewer, never from rows held out by
``held_out``. A quarter of the sample is kept from training and fits the scale of the
scores to how common toxic texts are among the labels. Only the text is an input of the score.

Once trained, an n-gram counts only by the difference it makes between the two
classes, so scoring a text is one table look-up per n-gram and a mean. A missing
or empty text gets the score of no evidence, which the bias gives. Without any
labels every score is one half. Only ``doc_id`` and ``text`` of the documents
are read.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.labels import class_weights, held_out, labelled_sample
from subfunnel.llm.texts import ALPHANUMERIC, LOWER, map_texts, runs, text_bytes
from subfunnel.sources.tables import read_table

SAMPLE_PER_CLASS = 1000
BUCKET_BITS = 17
DIMENSIONS = 2
STEPS = 40
RATE = 0.03
DECAY = 0.08
# A text's mean includes so many n-grams of weight 0, so that a few words alone don't decide.
EVEN_NGRAMS = 3000
# N-grams of fewer sample texts have no weight; in a sample of under 600 texts, of fewer than one in fifty.
MIN_TEXTS = 12
SIZES = (3, 4, 5, 6)

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_BORDER = np.uint8(32)
_PLAIN = np.where(ALPHANUMERIC, LOWER, _BORDER).astype(np.uint8)
_CODES = np.random.default_rng(6).integers(1, 1 << 63, 256, dtype=np.uint64)


class Model(NamedTuple):
    """What each n-gram bucket adds to the log-odds of "toxic", and the bias."""

    weights: np.ndarray
    bias: float


def _ngrams(column: pa.Array):
    """Buckets of all n-grams of a batch of texts with their rows' offsets, one pair for each size."""
    data, at = text_bytes(column)
    # A border between rows, so that no n-gram crosses one.
    text = np.full(len(data) + len(at), _BORDER)
    text[np.arange(len(data)) + np.repeat(np.arange(1, len(at)), np.diff(at))] = _PLAIN[data]
    rows = at + np.arange(len(at))
    word = text != _BORDER
    hashed = np.zeros(len(text), np.uint64)
    inner = np.ones(len(text), bool)
    for k in range(max(SIZES)):
        n = len(text) - k
        if n <= 0:
            break
        hashed = hashed[:n] * _RADIX + _CODES[text[k:]]
        if k >= 2:
            inner = inner[:n] & word[k - 1 : k - 1 + n]
        else:
            inner = inner[:n]
        if k + 1 in SIZES:
            start = np.flatnonzero(inner)
            yield (hashed[start] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.searchsorted(start, rows)


def train(texts: list[str | None], toxic: np.ndarray, steps: int = STEPS, seed: int = 1) -> Model:
    """Fit embeddings and softmax together on whole texts by gradient descent over all of them."""
    size, count = 1 << BUCKET_BITS, len(texts)
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(size, np.float32), 0.0)
    doc, bucket, share = [], [], []
    for k, text in enumerate(texts):
        found, n = np.unique(np.concatenate([b for b, _ in _ngrams(pa.array([text], pa.string()))] or [np.zeros(0, np.int32)]), return_counts=True)
        doc.append(np.full(len(found), k, np.int32))
        bucket.append(found)
        share.append((n / (n.sum() + EVEN_NGRAMS)).astype(np.float32))
    doc, bucket, share = map(np.concatenate, (doc, bucket, share))
    texts_with = np.bincount(bucket, minlength=size)
    least = max(2, min(MIN_TEXTS, count // 50))
    often = texts_with[bucket] >= least
    doc, bucket, share = doc[often], bucket[often], share[often] * 1000
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (size, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (embeddings, layer, bias)]
    target = np.stack([1 - toxic, toxic], 1).astype(np.float32)
    weight = (target / target.sum(0)).sum(1, keepdims=True) / 2
    for step in range(1, steps + 1):
        mean = np.stack([np.bincount(doc, share * embeddings[bucket, d], count) for d in range(DIMENSIONS)], 1).astype(np.float32)
        logits = mean @ layer + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        wrong = weight * (chance / chance.sum(1, keepdims=True) - target)
        back = wrong @ layer.T
        slope = np.stack([np.bincount(bucket, share * back[doc, d], size) for d in range(DIMENSIONS)], 1).astype(np.float32)
        for x, g, (m, v) in zip((embeddings, layer, bias), (slope, mean.T @ wrong, wrong.sum(0)), moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
        embeddings *= 1 - DECAY
    embeddings[texts_with < least] = 0
    return Model(1000 * (embeddings @ (layer[:, 1] - layer[:, 0])), float(bias[1] - bias[0]))


def calibrate(model: Model, texts: list[str | None], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """The model with its log-odds stretched and shifted so that they fit weighted texts it was not trained on."""
    if len(set(toxic.tolist())) < 2:
        return model
    odds = np.concatenate([log_odds(part, model) for _, part in runs(pa.array(texts, pa.string()))])
    x = np.stack([odds, np.ones(len(odds))], 1)
    fit = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        fit += np.linalg.solve(curve, x.T @ (weight * (toxic - p)) - 0.1 * (fit - [1, 0]))
    return Model((model.weights * fit[0]).astype(np.float32), float(model.bias * fit[0] + fit[1])) if fit[0] > 0 else model


def fit_model(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Train on three of four texts and calibrate on the fourth."""
    last = np.arange(len(texts)) % 4 == 3
    kept, aside = ([t for t, x in zip(texts, last, strict=True) if x == side] for side in (False, True))
    return calibrate(train(kept, toxic[~last]), aside, toxic[last], weight[last])


def log_odds(column: pa.Array, model: Model) -> np.ndarray:
    """The log-odds of "toxic" for every text of a batch, within plus and minus 30."""
    total, count = np.zeros(len(column)), np.zeros(len(column), np.int64)
    for buckets, at in _ngrams(column):
        summed = np.concatenate([[0], np.cumsum(model.weights[buckets], dtype=np.float64)])
        total += np.diff(summed[at])
        count += np.diff(at)
    return np.clip(total / (count + EVEN_NGRAMS) + model.bias, -30, 30)


def score(column: pa.Array, model: Model) -> np.ndarray:
    """The chance of "toxic" for every text of a batch."""
    return 1 / (1 + np.exp(-log_odds(column, model)))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``; ``labels`` has ``doc_id`` and ``toxic``."""
    texts, toxic = labelled_sample(docs, labels, "toxic", per_class)
    model = docs.sparkSession.sparkContext.broadcast(fit_model(texts, toxic, class_weights(labels, "toxic", toxic)))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [score(part, model.value) for _, part in runs(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "score"])

    scored = map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id", "text"], work, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
