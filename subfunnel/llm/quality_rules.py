"""Rule-based quality filter: a cascade of cheap tests that stops at the first rejection.

Every text gets the base counts (words, characters in words, symbols, repeated
lines, words in repeated windows). Texts that pass the two base limits then go
through further rules. All rules must pass, so their order changes only the
work: cost and share of rejections of every rule are measured on a sample, and
the rule that rejects most per second runs first, on all rows; the next one
runs on what is left.

A missing text has no words and is rejected; so is every text of fewer than
20 words. Repeated rows are judged alike, and a very long text is judged whole, by itself. Only ``doc_id`` and ``text`` are
read, whatever other columns the table has.
"""

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.texts import NOT_SPACE, find_words, map_texts, range_hashes, runs, sliding_hashes, text_bytes
from subfunnel.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Rows of every partition on which the order of the rules is estimated; it never changes a verdict.
SAMPLE_ROWS = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"

_CODES = np.arange(256)
_SYMBOL = np.isin(_CODES, [ord(c) for c in "#*$%&|<>"])
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_SHOUT = np.isin(_CODES, [ord("!"), ord("?")])
_FIRST_BYTE = (_CODES & 0xC0) != 0x80


def per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set in every row."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[at])


def _repeated_lines(data: np.ndarray, at: np.ndarray, word_total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per row, and how many of them equal an earlier line of the row."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([at[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    row = np.searchsorted(at, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), at[row + 1])
    ends = ends - ((ends > starts) & (data[np.maximum(ends, 1) - 1] == 10))
    full = word_total[ends] > word_total[starts]
    starts, ends, row = starts[full], ends[full], row[full]
    lines = np.bincount(row, minlength=len(at) - 1)
    key = np.stack([row.astype(np.uint64), range_hashes(data, starts, ends)], axis=1) if len(row) else np.zeros((0, 2), np.uint64)
    distinct = np.unique(key, axis=0)
    return lines, lines - np.bincount(distinct[:, 0].astype(np.int64), minlength=len(at) - 1)


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words per row that lie in a window of REPEAT_WINDOW words found twice or more in the row."""
    n_rows, n = len(first) - 1, len(hashes)
    windows = sliding_hashes(hashes, REPEAT_WINDOW)
    row = np.repeat(np.arange(n_rows), np.diff(first))
    start = np.flatnonzero(row[: len(windows)] == row[REPEAT_WINDOW - 1 :][: len(windows)]) if len(windows) else np.zeros(0, np.int64)
    value, of = windows[start], row[start]
    order = np.lexsort((value, of))
    value, of, start = value[order], of[order], start[order]
    same = (value[1:] == value[:-1]) & (of[1:] == of[:-1])
    again = np.zeros(len(value), bool)
    again[1:] |= same
    again[:-1] |= same
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, start[again], 1)
    np.add.at(edge, start[again] + REPEAT_WINDOW, -1)
    return per_row(np.cumsum(edge[:-1]) > 0, first)


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The base counts of every text, and its lines with a word."""
    data, at = text_bytes(column)
    words = find_words(data, at, NOT_SPACE)
    in_word = NOT_SPACE[data]
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(in_word, out=total[1:])
    lines, repeated = _repeated_lines(data, at, total)
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_row(in_word & _FIRST_BYTE[data], at),
        "n_symbols": per_row(_SYMBOL[data], at),
        "n_dup_lines": repeated,
        "n_repeat_words": _repeated_words(range_hashes(data, words.starts, words.ends), words.first),
        "n_lines": lines,
    }


# Each rule gets the texts still in question with their counts and returns the rejected rows.


def too_many_symbols(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """More than one symbol in five words."""
    return 5 * counts["n_symbols"] > counts["n_words"]


def mostly_repeated_lines(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """More than 30 % of the lines repeat an earlier one."""
    return 10 * counts["n_dup_lines"] > 3 * counts["n_lines"]


def odd_word_length(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Words of under 2 or over 20 characters on average."""
    return (counts["word_chars"] < 2 * counts["n_words"]) | (counts["word_chars"] > 20 * counts["n_words"])


def shouted(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """An exclamation or question mark in more than three of ten words."""
    data, at = text_bytes(texts)
    return 10 * per_row(_SHOUT[data], at) > 3 * counts["n_words"]


def mostly_capitals(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """More than half of the letters are capitals A to Z."""
    data, at = text_bytes(texts)
    return 2 * per_row(_UPPER[data], at) > per_row(_LETTER[data] & _FIRST_BYTE[data], at)


def few_words_with_letters(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than seven of ten words hold a letter."""
    data, at = text_bytes(texts)
    words = find_words(data, at, NOT_SPACE)
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LETTER[data], out=total[1:])
    return 10 * per_row(total[words.ends] > total[words.starts], words.first) < 7 * counts["n_words"]


def stuttering(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """More than three of ten words equal the word before them."""
    data, at = text_bytes(texts)
    words = find_words(data, at, NOT_SPACE)
    hashes = range_hashes(data, words.starts, words.ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][np.diff(words.first) > 0]] = False
    return 10 * per_row(same, words.first) > 3 * counts["n_words"]


Rule = Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]
RULES: list[Rule] = [too_many_symbols, mostly_repeated_lines, odd_word_length, shouted, mostly_capitals, few_words_with_letters, stuttering]


def _base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def rule_order(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[int]:
    """Positions of the rules by rejections per second of work, most first.

    Every task measures them on its own first rows, so only times and counts leave it.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in runs(batch.column(0)):
                counts = count_texts(texts)
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule(texts, counts).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [k], "seconds": [time.perf_counter() - began], "rejected": [rejected]})

    # The lower 33 bits of these ids number the rows of a partition.
    sample = docs.select("text", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row")).where(F.col("row") < sample_rows).select("text")
    measured = sample.mapInArrow(measure, "rule long, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect()
    worth = {k: (rejected + 1) / (seconds + 1e-9) for k, seconds, rejected in measured}
    return sorted(range(len(rules)), key=lambda k: (-worth.get(k, 0), k))


def judge(texts: pa.Array, cascade: list[Rule]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Base counts, base failures and the verdict of the cascade, which tests only texts that no rule has rejected yet."""
    counts = count_texts(texts)
    failed = _base_failed(counts)
    left = np.flatnonzero(~failed)
    for rule in cascade:
        if not len(left):
            break
        rejected = rule(texts.take(pa.array(left)), {k: v[left] for k, v in counts.items()})
        left = left[~rejected]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return counts, failed, kept


def score_documents(docs: DataFrame, rules: list[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed`` and ``kept`` for every row of ``docs``."""
    cascade = [rules[k] for k in rule_order(docs, rules, sample_rows)]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, failed, kept = judge(batch.column(1), cascade)
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(kept)], ["doc_id", *COUNTS, "base_failed", "kept"])

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "text"], work, _SCHEMA)


def keep_good_documents(docs: DataFrame, rules: list[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, in one pass without a shuffle."""
    cascade = [rules[k] for k in rule_order(docs, rules, sample_rows)]
    at = docs.columns.index("text")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for lo, texts in runs(batch.column(at)):
                yield batch.slice(lo, len(texts)).filter(pa.array(judge(texts, cascade)[2]))

    return docs.mapInArrow(batches, docs.schema)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and verdict for every text of ``documents``."""
    return score_documents(read_table(spark, root, "documents"))
