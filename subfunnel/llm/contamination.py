"""Benchmark passages inside training texts, found by a Wu-Manber search over words.

Every run of 13 consecutive words of a benchmark text is a pattern; a shorter
text is one pattern. Patterns of one length are searched together. A table
tells for every pair of words how far the search may jump on, as no pattern can
end sooner; where the jump is zero, the pair selects the few patterns that end
in it, and comparing the words themselves confirms an occurrence. Many searches
move through a batch of texts side by side.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A
to Z lower-cased. A missing or empty text has no words and is clean; a missing
or empty benchmark text has no patterns. Repeated rows get the same result, and
benchmark rows of one id count as one item. Only ``doc_id`` and ``text`` of the
documents and ``item_id`` and ``text`` of the benchmark are read.

The benchmark is dealt into blocks of about ``BLOCK_BYTES``; a longer text makes
its block larger. Spark tasks build the search tables of the blocks, which are then
broadcast one by one. ``BLOCKS_PER_PASS`` of them at a time mark their words in one pass over
the documents, without a shuffle. If more blocks follow, the marked documents are
written to the session's shared folder first, so a large benchmark means more passes, not more memory.
A very long document is searched whole, as a batch of its own.
"""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.texts import ALPHANUMERIC, LOWER, find_words, mix, range_hashes, runs, text_bytes
from subfunnel.sources.tables import read_table
from subfunnel.workspace import checkpointed

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
BLOCKS_PER_PASS = 2
# A document is contaminated if at least one in so many words lies in a benchmark passage.
MIN_SHARE = 20
# Positions that one search covers; searches of a batch advance together.
STRIDE = 64
_TABLE_BITS = 18
_RADIX = np.uint64(0xD6E8FEB86659FD93)


class Patterns(NamedTuple):
    """Patterns of one length, ordered by the hash of their last words: where each starts in the block, and its items."""

    length: int
    shift: np.ndarray
    last_block: np.ndarray
    first_word: np.ndarray
    start: np.ndarray
    items: np.ndarray
    items_at: np.ndarray


class Block(NamedTuple):
    """Benchmark texts as their words end to end, with the offset of each word, and the patterns in them."""

    ids: list[str | None]
    letters: bytes
    at: np.ndarray
    patterns: list[Patterns]

    def phrase(self, start: int, length: int) -> bytes:
        at = self.at[start : start + length + 1].tolist()
        return b" ".join(self.letters[lo:hi] for lo, hi in zip(at[:-1], at[1:], strict=True))


def _words(column: pa.Array):
    data, at = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, at, ALPHANUMERIC)
    return data, words, range_hashes(data, words.starts, words.ends)


def _block_hashes(hashes: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words that end at each of the positions ``end``."""
    return mix(hashes[end - 1] * _RADIX + hashes[end]) if size == 2 else hashes[end]


def compile_block(ids: list[str | None], texts: list[str | None], window: int = WINDOW_WORDS) -> Block:
    """Search tables for the word windows of ``texts``; a pattern's items are positions in ``ids``."""
    data, words, hashes = _words(pa.array(texts, pa.string()))
    letters = data[ALPHANUMERIC[data]].tobytes()
    at = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    # Equal words get equal numbers, so windows are compared as rows of numbers.
    spelled = pa.Array.from_buffers(pa.large_binary(), len(hashes), [None, pa.py_buffer(at), pa.py_buffer(letters)])
    number = spelled.dictionary_encode().indices.to_numpy()
    count = np.diff(words.first)
    lengths, out = np.minimum(count, window), []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        many = count[rows] - length + 1
        begin = np.repeat(words.first[rows] - np.cumsum(many) + many, many) + np.arange(many.sum())
        windows = np.lib.stride_tricks.sliding_window_view(number, length)[begin]
        _, first, pattern = np.unique(windows.view(f"V{windows.itemsize * length}").ravel(), return_index=True, return_inverse=True)
        start, size = begin[first], min(2, length)
        shift = np.full(1 << _TABLE_BITS, length - size + 1, np.uint8)
        for back in range(length - size, -1, -1):
            slot = _block_hashes(hashes, start + length - 1 - back, size) >> np.uint64(64 - _TABLE_BITS)
            shift[slot] = np.minimum(shift[slot], back)
        last = _block_hashes(hashes, start + length - 1, size)
        order = np.argsort(last, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        owned = np.unique(place[pattern] * len(texts) + np.repeat(rows, many))
        items_at = np.searchsorted(owned, np.arange(len(order) + 1) * len(texts))
        out.append(Patterns(length, shift, last[order], hashes[start[order]], start[order], owned % len(texts), items_at))
    return Block(ids, letters, at, out)


def _candidates(hashes: np.ndarray, p: Patterns) -> np.ndarray:
    """Positions of words at which a pattern may end."""
    size, n = min(2, p.length), len(hashes)
    at = np.arange(p.length - 1, n, STRIDE)
    stop = np.minimum(at + STRIDE, n)
    found = [np.zeros(0, np.int64)]
    while len(at):
        jump = p.shift[_block_hashes(hashes, at, size) >> np.uint64(64 - _TABLE_BITS)]
        found.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate(found)


def find_occurrences(column: pa.Array, block: Block) -> tuple[np.ndarray, np.ndarray, list[set[int]]]:
    """For a batch of texts: the first word of every row, a flag per word inside an occurrence, and the items found per row."""
    data, words, hashes = _words(column)
    raw = memoryview(data)
    hit, items = np.zeros(len(hashes), bool), [set() for _ in range(len(column))]
    for p in block.patterns:
        end = _candidates(hashes, p)
        lo = np.searchsorted(p.last_block, _block_hashes(hashes, end, min(2, p.length)), "left")
        many = np.searchsorted(p.last_block, _block_hashes(hashes, end, min(2, p.length)), "right") - lo
        end = np.repeat(end, many)
        which = np.repeat(lo - np.cumsum(many) + many, many) + np.arange(len(end))
        start = end - p.length + 1
        same = p.first_word[which] == hashes[start]
        start, which = start[same], which[same]
        row = np.searchsorted(words.first, start, "right") - 1
        for i, k, r in zip(start.tolist(), which.tolist(), row.tolist(), strict=True):
            if i + p.length <= words.first[r + 1] and b" ".join(raw[words.starts[j] : words.ends[j]] for j in range(i, i + p.length)) == block.phrase(p.start[k], p.length):
                hit[i : i + p.length] = True
                items[r].update(p.items[p.items_at[k] : p.items_at[k + 1]].tolist())
    return words.first, hit, items


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[tuple[Block, bool]]:
    """The compiled blocks of the benchmark, one at a time, and whether more follow."""
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1

    def compiled(rows: pa.Table) -> pa.Table:
        block = compile_block(rows["item_id"].to_pylist(), rows["text"].to_pylist(), window)
        return pa.table({"block": rows["block"][:1], "tables": pa.array([pickle.dumps(block)], pa.binary())})

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("long"))
    tables = checkpointed(dealt.groupBy("block").applyInArrow(compiled, "block long, tables binary"))
    for k in range(blocks):
        row = tables.where(F.col("block") == k).first()
        yield pickle.loads(row.tables) if row else compile_block([], [], window), k + 1 < blocks


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns of ``docs`` but clashing ones, with ``n_words``, ``n_hit``, ``items`` (ids of the items found) and ``contaminated``."""
    added = ["hits", "n_words", "n_hit", "items"]
    kept = [c for c in docs.columns if c.lower() not in {*added, "contaminated"}]
    out = docs.select(*kept).withColumns({"hits": F.lit(None).cast("binary"), "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    at = kept.index("text")
    context = docs.sparkSession.sparkContext
    loaded = []
    for compiled, more in _blocks(benchmark, window, block_bytes):
        shared = context.broadcast(compiled)
        loaded.append(shared)

        def mark(source: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            ids = block.ids
            for batch in source:
                for lo, column in runs(batch.column(at)):
                    part = batch.slice(lo, len(column))
                    first, hit, items = find_occurrences(column, block)
                    flags, before = [], part.column(len(kept)).to_pylist()
                    for r, old in enumerate(before):
                        own = hit[first[r] : first[r + 1]]
                        if old is not None:
                            own = own | np.unpackbits(np.frombuffer(old, np.uint8), count=len(own)).astype(bool)
                        flags.append((np.packbits(own).tobytes(), int(own.sum())) if own.any() else (None, 0))
                    names = [sorted({*old, *(ids[k] for k in new if ids[k] is not None)}) for old, new in zip(part.column(len(kept) + 3).to_pylist(), items, strict=True)]
                    new = [pa.array([b for b, _ in flags], pa.binary()), pa.array(np.diff(first), pa.int64()), pa.array([n for _, n in flags], pa.int64()), pa.array(names, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *new], [*kept, *added])

        out = out.mapInArrow(mark, out.schema)
        if more and len(loaded) == BLOCKS_PER_PASS:
            out = checkpointed(out)
            while loaded:
                loaded.pop().unpersist()
    return out.drop("hits").withColumn("contaminated", F.expr(f"n_hit > 0 and {MIN_SHARE} * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    own = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return find_contamination(own, benchmark, window).where("not contaminated").select("document.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words inside benchmark passages, and a digest of the benchmark items found, for every text of ``documents``."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
