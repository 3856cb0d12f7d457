"""Text quality scores from a generalised additive model with pairwise interactions.

Every text has a dozen numbers, such as the share of capitals or of repeated
words. Each number is cut into bins, and the log-odds of "good" are the sum of
one table entry per number and one per pair of numbers. The tables are learned
by boosting in turn: a shallow tree on one number at a time takes a small step
towards the labels, over and over; then the pairs that explain most of what is
left get two-way tables in the same way. Scoring is a bin search and additions.

Labels are learned from a bounded sample: ``SAMPLE_PER_CLASS`` labelled texts of
each class, or all if there are fewer, never from held-out rows. The classes are
weighted as they are in the labels. Only the text is an input of the score. A
missing or empty text has the numbers of a text without words. Without labels of both
classes every score is one half. Only ``doc_id`` and ``text`` of the documents are read.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.labels import class_weights, held_out, labelled_sample
from subfunnel.llm.quality_rules import count_texts, per_row
from subfunnel.llm.texts import NOT_SPACE, find_words, map_texts, range_hashes, runs, text_bytes
from subfunnel.sources.tables import read_table

SAMPLE_PER_CLASS = 1500
BINS = 24
PAIR_BINS = 6
PAIRS = 6
ROUNDS = 60
RATE = 0.15
MIN_SCORE = 0.3

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _CAPITAL | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_STOP = np.isin(_CODES, [ord(c) for c in ".,;:"])
_SHOUT = np.isin(_CODES, [ord(c) for c in "!?"])


class Model(NamedTuple):
    """Bin borders and tables of log-odds, for single numbers and for pairs of them."""

    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_borders: list[np.ndarray]
    pair_tables: list[np.ndarray]
    base: float


def text_numbers(column: pa.Array) -> np.ndarray:
    """The numbers of every text, one row each."""
    data, at = text_bytes(column)
    counts = count_texts(column)
    found = find_words(data, at, NOT_SPACE)
    hashes, row = range_hashes(data, found.starts, found.ends), found.rows()
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    different = np.unique(np.stack([row.astype(np.uint64), hashes], 1), axis=0)[:, 0] if len(row) else row
    words, lines = np.maximum(counts["n_words"], 1), np.maximum(counts["n_lines"], 1)
    letters = np.maximum(per_row(_LETTER[data], at), 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_symbols"] / words,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            words / lines,
            per_row(_CAPITAL[data], at) / letters,
            per_row(_DIGIT[data], at) / words,
            per_row(_STOP[data], at) / words,
            per_row(_SHOUT[data], at) / words,
            per_row(same, found.first) / words,
            np.bincount(different.astype(np.int64), minlength=len(column)) / words,
        ],
        axis=1,
    )


def _borders(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _split(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of ordered bins in two."""
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, right_weight = slope.sum() - left, weight.sum() - left_weight
    gain = left**2 / (left_weight + 1) + right**2 / (right_weight + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step for every bin from a tree of up to three leaves."""
    cuts = [0, len(slope)]
    for _ in range(2):
        best = max((_split(slope[a:b], weight[a:b])[0] - slope[a:b].sum() ** 2 / (weight[a:b].sum() + 1), a, b) for a, b in zip(cuts, cuts[1:], strict=False))
        if best[2] - best[1] < 2:
            break
        cuts = sorted({*cuts, best[1] + _split(slope[best[1] : best[2]], weight[best[1] : best[2]])[1]})
    return np.concatenate([np.full(b - a, slope[a:b].sum() / (weight[a:b].sum() + 1)) for a, b in zip(cuts, cuts[1:], strict=False)])


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the step for every cell from cutting both sides of a two-way table in two."""
    i, j = _split(slope.sum(1), weight.sum(1))[1], _split(slope.sum(0), weight.sum(0))[1]
    step, gain = np.zeros_like(slope), 0.0
    for part in ((a, b) for a in (slice(0, i), slice(i, None)) for b in (slice(0, j), slice(j, None))):
        value = slope[part].sum() / (weight[part].sum() + 1)
        step[part] = value
        gain += value * slope[part].sum()
    return gain, step


def train(numbers: np.ndarray, good: np.ndarray, weight: np.ndarray) -> Model | None:
    """Fit the tables to weighted rows. None without both labels."""
    if len(set(good.tolist())) < 2:
        return None
    share = (weight * good).sum() / weight.sum()
    base = float(np.log(share / (1 - share)))
    total, width = np.full(len(good), base), numbers.shape[1]
    borders, pair_borders = ([_borders(numbers[:, k], n) for k in range(width)] for n in (BINS, PAIR_BINS))
    bins, pair_bins = ([np.searchsorted(b[k], numbers[:, k], "right") for k in range(width)] for b in (borders, pair_borders))
    tables = [np.zeros(len(b) + 1) for b in borders]

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cell, weight * (good - chance), size), np.bincount(cell, weight * chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for k, table in enumerate(tables):
            step = RATE * _tree(*sums(bins[k], len(table)))
            table += step
            total += step[bins[k]]
    shapes = {(a, b): (len(pair_borders[a]) + 1, len(pair_borders[b]) + 1) for a, b in combinations(range(width), 2)}
    cells = {(a, b): pair_bins[a] * n + pair_bins[b] for (a, b), (_, n) in shapes.items()}

    def pair_step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        slope, curve = sums(cells[pair], shapes[pair][0] * shapes[pair][1])
        return _quadrants(slope.reshape(shapes[pair]), curve.reshape(shapes[pair]))

    pairs = sorted(shapes, key=lambda pair: -pair_step(pair)[0])[:PAIRS]
    pair_tables = [np.zeros(shapes[p]) for p in pairs]
    for _ in range(ROUNDS // 2):
        for pair, table in zip(pairs, pair_tables, strict=True):
            step = RATE * pair_step(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return Model(borders, tables, pairs, pair_borders, pair_tables, base)


def score(numbers: np.ndarray, model: Model | None) -> np.ndarray:
    """The chance of "good" for every row of numbers."""
    if model is None:
        return np.full(len(numbers), 0.5)
    total = np.full(len(numbers), model.base)
    for k, table in enumerate(model.tables):
        total += table[np.searchsorted(model.borders[k], numbers[:, k], "right")]
    for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[np.searchsorted(model.pair_borders[a], numbers[:, a], "right"), np.searchsorted(model.pair_borders[b], numbers[:, b], "right")]
    return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``; ``labels`` has ``doc_id`` and ``quality``."""
    texts, good = labelled_sample(docs, labels, "quality", per_class)
    numbers = [text_numbers(part) for _, part in runs(pa.array(texts, pa.string()))]
    model = train(np.concatenate(numbers), good, class_weights(labels, "quality", good)) if numbers else None

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(text_numbers(batch.column(1)), model))], ["doc_id", "score"])

    scored = map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id", "text"], work, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from ``labels``."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
