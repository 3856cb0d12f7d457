"""Token counts by greedy longest match, in one pass over each word.

Greedy tokenizers cut from the start of a word the longest entry of their
vocabulary, again and again. Here a trie of the vocabulary has, for every node, the
number of tokens that are settled when the next symbol does not go on from there,
and a link to the node of what remains. So each symbol of a word is read
once and only a count is kept; no piece is built.

The vocabulary and the rules for words come from a tokenizer file of word-level
BPE. A special token written in a text counts as one. A word with a symbol outside the
vocabulary counts as one unknown token. A missing or empty text has none. Only ``doc_id``
and ``text`` are read.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.bpe import ChunkTable, tokenizer_path
from subfunnel.llm.texts import map_texts
from subfunnel.sources.tables import read_table


class _Node(dict):
    """A trie node: maps a symbol to the next node and the tokens settled on the way there."""

    __slots__ = ("left", "link", "settled")

    def __init__(self) -> None:
        super().__init__()
        self.link: _Node | None = None
        self.settled = self.left = 0  # tokens settled on leaving for the link; tokens if the word ends here

    def __missing__(self, symbol: str) -> tuple["_Node", int]:
        if self.link is None:
            return _UNKNOWN, 0
        node, settled = self.link[symbol]
        self[symbol] = node, settled + self.settled
        return self[symbol]


class _Unknown(_Node):
    """Where a word goes that the vocabulary cannot spell; it stays there."""

    def __missing__(self, symbol: str) -> tuple[_Node, int]:
        return self, 0


_UNKNOWN = _Unknown()


def build_automaton(vocabulary: Iterable[str]) -> _Node:
    """The root of the automaton of a vocabulary."""
    root, tokens = _Node(), set()
    for token in vocabulary:
        node = root
        for symbol in token:
            if symbol not in node:
                node[symbol] = _Node(), 0
            node = node[symbol][0]
        tokens.add(id(node))
    queue = deque([(root, None, "")])
    while queue:
        node, parent, symbol = queue.popleft()
        queue.extend((child, node, s) for s, (child, _) in node.items())
        if id(node) in tokens:
            node.link, node.settled, node.left = root, 1, 1
        elif parent is not None:
            settled, link = parent.settled, parent.link
            while link is not None and symbol not in link:
                settled, link = settled + link.settled, link.link
            if link is not None:
                # A link is nearer to the root, so its own numbers are known; it may itself hold a remembered jump.
                node.link, more = link[symbol]
                node.settled = settled + more
                node.left = node.settled + node.link.left if node.link.left else 0
    return root


def count_word(root: _Node, word: str) -> int:
    """Tokens of a word; one if the vocabulary cannot spell it."""
    node, count = root, 0
    for symbol in word:
        node, settled = node[symbol]
        count += settled
    return count + node.left if node.left else 1


class TokenCounter(ChunkTable):
    """Token counts of texts."""

    def __init__(self, path: str):
        super().__init__(path)
        self.root = build_automaton(self.ids)

    def read_word(self, word: str) -> int:
        """Tokens of one word."""
        return count_word(self.root, word)

    joined = staticmethod(sum)

    def count(self, text: str) -> int:
        """Tokens of a text."""
        return sum(1 if k % 2 else sum(map(self.__getitem__, self.chunks(part))) for k, part in enumerate(self.around_special(text)))


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once per Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``."""
    path = tokenizer_path(path)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = counter(path)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([tokens.count(t or "") for t in batch.column(1).to_pylist()], pa.int64())], ["doc_id", "n_tokens"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id", "text"], work, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy token count of every text of ``documents``."""
    return count_tokens(read_table(spark, root, "documents"))
