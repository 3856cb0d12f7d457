"""Packs the token ids of documents into training sequences of one length.

Every partition keeps a bounded number of open sequences. What a document has beyond
whole sequences goes where it leaves the least room. If it fits nowhere, the fullest
sequence is topped up with its beginning and closed, and the rest is placed
again. At the end of the partition the emptiest open sequences are dealt out to
the others. The last one is cut into lengths that are powers of two, which need no padding.
Documents are read once and nothing is shuffled; a task that is repeated packs its
own documents anew, so no id is lost or doubled.

A missing or empty text is only the id that ends a document. A long text takes
as many sequences as it needs. Repeated rows are packed once each. Other columns are ignored.
"""

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.texts import runs
from subfunnel.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 64
END_OF_DOCUMENT = 1

# Ranks of a byte-level vocabulary, the pattern that splits texts for it, and its special token.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Sequences of different partitions are numbered from multiples of this.
_NUMBERS = 1 << 36


class Piece(NamedTuple):
    """Consecutive ids of a document."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        """The first ``at`` ids and the rest."""
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """The open sequences of one partition, fullest first: free ids, a number that tells ties apart, pieces."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open, self.count = size, most_open, 0
        self.open: list[tuple[int, int, list[Piece]]] = []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a piece and returns the sequences that are full."""
        while len(piece.ids) >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        while len(piece.ids):
            best = bisect_left(self.open, (len(piece.ids),))
            if best < len(self.open):
                free, _, pieces = self.open.pop(best)
            elif len(self.open) < self.most_open:
                free, pieces = self.size, []
            else:
                free, _, pieces = self.open.pop(0)
            first, piece = piece.cut(free)
            pieces.append(first)
            if len(first.ids) == free:
                yield pieces
            else:
                self.count += 1
                insort(self.open, (free - len(first.ids), self.count, pieces))

    def finish(self) -> Iterator[list[Piece]]:
        """Merges the open sequences, and cuts the last one into powers of two."""
        while len(self.open) > 1:
            *_, pieces = self.open.pop()
            self.most_open = len(self.open)
            for piece in pieces:
                yield from self.place(piece)
        for free, _, pieces in self.open:
            left = self.size - free
            while left:
                room = length = 1 << (left.bit_length() - 1)
                sequence = []
                while room:
                    first, rest = pieces.pop(0).cut(room)
                    sequence.append(first)
                    room -= len(first.ids)
                    if len(rest.ids):
                        pieces.insert(0, rest)
                yield sequence
                left -= length
        self.open = []


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, loaded once per Python process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def _batch(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    """Rows of numbered sequences, a piece each."""
    pieces = [p for _, s in sequences for p in s]
    sizes = np.array([len(p.ids) for p in pieces], np.int64)
    numbers = np.repeat([n for n, _ in sequences], [len(s) for _, s in sequences])
    ends = np.cumsum(sizes)
    first = np.concatenate([[0], np.cumsum([len(s) for _, s in sequences])[:-1]]).astype(np.int64)
    offsets = ends - sizes
    offsets = offsets - np.repeat(offsets[first], [len(s) for _, s in sequences])
    ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.concatenate([p.ids for p in pieces]).astype(np.int32)))
    columns = [pa.array([p.doc_id for p in pieces], pa.int64()), pa.array([p.start for p in pieces], pa.int64()), ids, pa.array([p.doc_tokens for p in pieces], pa.int64()), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """The pieces of all documents and where they stand.

    ``doc_id``, ``start`` (ids of the document before the piece), ``token_ids``,
    ``doc_tokens`` (ids of the whole document, its end included), ``sequence_id`` and ``offset``.
    ``path`` is a file of ranks, by default that in the folder TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode, number = Packer(size, most_open), tokenizer(path).encode_to_numpy, TaskContext.get().partitionId() * _NUMBERS

        def numbered(sequences: Iterator[list[Piece]]) -> list[tuple[int, list[Piece]]]:
            nonlocal number
            found = list(enumerate(sequences, number))
            number += len(found)
            return found

        for batch in source:
            for lo, texts in runs(batch.column(1)):
                full = []
                for doc_id, text in zip(batch.column(0).slice(lo, len(texts)).to_pylist(), texts.to_pylist()):
                    ids = np.append(encode(text or "", allowed_special="all"), np.uint32(END_OF_DOCUMENT))
                    full += numbered(packer.place(Piece(doc_id, 0, ids, len(ids))))
                if full:
                    yield _batch(full)
        rest = numbered(packer.finish())
        if rest:
            yield _batch(rest)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(batches, "doc_id long, start long, token_ids array<int>, doc_tokens long, sequence_id long, offset long")


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces with length and CRC-32 of their ids (little-endian, four bytes each) in place of the ids."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            lists = batch.column(2)
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            columns = [*batch.columns[:2], pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64()), *batch.columns[3:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return pieces.mapInArrow(batches, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every text of ``documents`` stands, with a check sum of its ids."""
    return describe_pieces(pack_documents(read_table(spark, root, "documents")))
