"""Passages that several documents share, by content-defined chunks.

A gear hash rolls over the bytes of every text: each byte shifts it by one bit
and adds a random number, so it depends on the last 32 bytes only. A chunk ends
where the hash is not lower than at the ``REACH`` positions before and after; text
that repeats itself, such as one word over and over, so has a chunk for each repetition. Borders therefore follow the content: text inserted before a passage moves its chunks but does not
change them. Chunks with equal digests in different documents are repeated, and
neighbouring repeated chunks of a document make up a passage.

A shared passage is found but for the part before its first border and after
its last one, about 70 bytes on average; passages of which at least ``MIN_BYTES`` are left
are reported. Sentences of up to twenty words that many documents share stay below that. A shorter
text is one chunk as a whole and is reported if it is a copy.

Digests are counted before the shuffle. The counts are written before chunks are joined to them, so that
Spark can split a passage that very many documents have. Rows that share an id count as one document. A missing or empty text has
no passages, and neither does a row without an id. A very long text is cut by itself. Only ``doc_id`` and ``text`` are read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subfunnel.llm.texts import map_texts, range_hashes, runs, text_bytes
from subfunnel.sources.tables import read_table
from subfunnel.workspace import checkpointed

REACH = 20
MIN_BYTES = 128

_WINDOW = 32
_WHOLE = np.uint64(0x5DEECE66D)
_GEAR = np.random.default_rng(32).integers(1, 1 << 32, 256, dtype=np.uint32)


def _highest(values: np.ndarray, size: int) -> np.ndarray:
    """The maximum of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.maximum(values[:-width], values[width:])
        width *= 2
    return np.maximum(values[: len(values) - (size - width)], values[size - width :])


def chunk_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end in bytes, and digest of every chunk of a batch of texts."""
    data, at = text_bytes(column)
    gap = _WINDOW + REACH + 1  # zeros between rows keep them apart
    shift = np.arange(1, len(at)) * gap
    rolled = np.zeros(len(data) + len(at) * gap, np.uint32)
    place = np.arange(len(data)) + np.repeat(shift, np.diff(at))
    rolled[place] = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        rolled[width:] += rolled[:-width] << np.uint32(width)
    side = _highest(rolled, REACH)
    here = rolled[place]
    last = (here >= side[place - REACH]) & (here >= side[place + 1])
    last[at[1:][np.diff(at) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    row = np.searchsorted(at, starts, "right") - 1
    return row, starts - at[row], ends - at[row], range_hashes(data, starts, ends)


def _chunk_rows(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Chunks of every text, and each text of less than ``min_bytes`` as a whole."""
    row, start, end, digest = chunk_texts(batch.column(1))
    data, at = text_bytes(batch.column(1))
    size = np.diff(at)
    short = np.flatnonzero((size > 0) & (size < min_bytes))
    long = size[row] >= min_bytes
    # Changed, so that a whole text doesn't equal a chunk of another.
    whole = range_hashes(data, at[short], at[short + 1]) ^ _WHOLE
    row, start, end, digest = (np.concatenate(parts) for parts in ((row[long], short), (start[long], 0 * short), (end[long], size[short]), (digest[long], whole)))
    # Equal chunks in a row are shared or not together, so one record stands for all of them.
    first = np.ones(len(row), bool)
    first[1:] = (digest[1:] != digest[:-1]) | (row[1:] != row[:-1])
    last = np.append(first[1:], True)[: len(row)]
    row, start, end, digest = row[first], start[first], end[last], digest[first]
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(digest.view(np.int64)), pa.array(size[row] < min_bytes)], ["doc_id", "start", "end", "digest", "whole"])


def _repeated_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """The chunks that other documents have too, with ``first``, the smallest id that has the chunk."""
    chunks = map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null"), ["doc_id", "text"], lambda batch: _chunk_rows(batch, min_bytes), "doc_id long, start int, end int, digest long, whole boolean")
    shared = checkpointed(chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"))
    return chunks.join(shared, "digest").select("doc_id", "start", "end", "first", "whole")


def _passages(repeated: DataFrame, min_bytes: int) -> DataFrame:
    """Neighbouring chunks put together, if they have ``min_bytes`` at least or are a whole text."""
    # A passage goes on while a chunk begins no later than where those before it end.
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    marked = repeated.withColumn("opens", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")).withColumn("passage", F.sum("opens").over(upto))
    passages = marked.groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_doc_id"), F.bool_or("whole").alias("whole"))
    return passages.where(F.col("whole") | (F.col("end") - F.col("start") >= min_bytes)).select("doc_id", "start", "end", "first_doc_id")


def find_shared_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per passage that a document shares with others.

    ``start`` and ``end`` are byte positions in the UTF-8 text, and ``first_doc_id`` is the
    smallest id that has a part of it.
    """
    return _passages(_repeated_chunks(docs, min_bytes), min_bytes)


def remove_shared_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` without the passages that documents of smaller ids have already; all columns stay.

    Only chunks that an earlier document has are cut, so every chunk stays in the first document that has it.
    """
    later = _passages(_repeated_chunks(docs, min_bytes).where("first < doc_id"), min_bytes)
    cuts = later.groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    joined = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("id"), "text").join(cuts, F.col("id") == F.col("of"), "left").select("document", "text", "cuts")

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for lo, texts in runs(batch.column(1)):
                part, new = batch.slice(lo, len(texts)), []
                for text, spans in zip(texts.to_pylist(), part.column(2).to_pylist(), strict=True):
                    if spans:
                        raw, at, left = text.encode(), 0, []
                        for span in spans:
                            left.append(raw[at : max(at, span["start"])])
                            at = max(at, span["end"])
                        text = b"".join([*left, raw[at:]]).decode(errors="ignore")  # a border may lie inside a character
                    new.append(text)
                yield part.set_column(1, part.schema.field(1), pa.array(new, part.schema.field(1).type))

    return joined.mapInArrow(cut, joined.schema).select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``documents``, without the passages that earlier documents have."""
    return remove_shared_passages(read_table(spark, root, "documents").select("doc_id", "text"))
