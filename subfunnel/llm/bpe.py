"""Byte-pair encoding by dynamic programming over the prefixes of a word, and decoding.

The byte-pair encoding of every prefix of a word has a unique last token. It is
the one vocabulary entry that ends there and is compatible with the last token
of the prefix before it: merging the two tokens' symbols together would not
join anything across their border. An automaton over the vocabulary yields the
entries that end at each position, so one pass from left to right stores the
last token of every prefix, and following these back gives the exact ids that
merging by rank would produce.

Works on tokenizer files of word-level BPE with an end-of-word suffix. Splitting
into words and normalising follow the file. Special tokens written in a text
become their ids. Decoding joins the tokens as the file says that has no
decoder: by one space. A missing or empty text has no tokens; repeated words
are encoded once per task as long as they fit a bounded cache. Repeated rows are encoded alike. A very long text
takes memory in proportion to its length.
"""

import gc
import hashlib
import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subfunnel.llm.texts import map_texts
from subfunnel.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000
# Longer chunks, as in scripts without spaces, seldom come again and would fill the memory.
CACHED_CHARS = 64

_END = 0x10000  # added to the code of a word's last symbol
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to str.split but not to the tokenizer
_NEVER = 1 << 60
_NOTHING = -1  # stands before the first token


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _State(dict):
    """Automaton state: the longest end of the text read so far that begins a vocabulary entry.

    It maps a symbol to the next state, made when first needed. ``ends`` are the
    entries that end here, longest first: id, length and the ids known to be
    compatible or not as the token before it.
    """

    __slots__ = ("ends", "entries", "known", "starts", "text")

    def __init__(self, text: str, starts: set[str], entries: dict[str, tuple], known: dict[str, "_State"] | None = None):
        super().__init__()
        self.text, self.starts, self.entries, self.known = text, starts, entries, {} if known is None else known
        self.ends = [entries[text[k:]] for k in range(len(text)) if text[k:] in entries]

    def __missing__(self, symbol: str) -> "_State":
        text = self.text + symbol
        while text not in self.starts:
            text = text[1:]
        if text not in self.known:
            self.known[text] = _State(text, self.starts, self.entries, self.known)
        self[symbol] = self.known[text]
        return self[symbol]


class ChunkTable(dict):
    """What a tokenizer makes of chunks of text without white space, worked out when first asked for.

    Holds the vocabulary of a tokenizer file and its rules for words; subclasses
    say in ``read_word`` what a word becomes and in ``joined`` how several words add up.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        library = Tokenizer.from_file(path)
        self.suffix = self.spec["model"]["end_of_word_suffix"]
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.split = regex.compile(self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.symbols = _byte_symbols()
        self.ids = {self.with_end(t): k for t, k in self.spec["model"]["vocab"].items() if t not in self.special}
        self.older: dict = {}

    def with_end(self, token: str) -> str:
        """The token with its end-of-word suffix folded into the last symbol."""
        if len(token) > len(self.suffix) and token.endswith(self.suffix):
            token = token[: -len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + _END)
        return token

    def word(self, piece: str) -> str:
        """The symbols of a word, the last one marked as the end."""
        word = piece if piece.isascii() and piece.isprintable() else "".join(map(self.symbols.__getitem__, piece.encode()))
        return word[:-1] + chr(ord(word[-1]) + _END)

    def __missing__(self, chunk: str):
        found = self.older.get(chunk)
        if found is None:
            found = self.read_word(self.word(chunk.lower())) if chunk.isascii() and chunk.isalpha() else self._read_chunk(chunk)
        if len(chunk) <= CACHED_CHARS:
            self[chunk] = found
        return found

    def _read_chunk(self, chunk: str):
        """The result for a chunk that may hold several words."""
        if chunk.isascii():
            pieces = self.split(chunk.lower())
        elif max(chunk) < "ɐ":
            pieces = self.split(unicodedata.normalize("NFC", chunk).lower())
        else:  # the library knows the Unicode version that the file's rules rest on
            text = self.normalizer.normalize_str(chunk)
            pieces = [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        if len(pieces) == 1:
            return self.read_word(self.word(pieces[0]))
        return self.joined(self[p] if p.isalpha() else self.read_word(self.word(p)) for p in pieces)

    def around_special(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at odd places."""
        return self.special_split(text) if any(s in text for s in self.special) else [text]

    def chunks(self, text: str) -> list[str]:
        """The text cut into words, or at white space if it has characters beyond Latin. The table is halved first if it has grown too large."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if text.isascii():
            return self.split(text.lower())
        if max(text) < "ɐ":
            return self.split(unicodedata.normalize("NFC", text).lower())
        return regex.split(r"\s+", text) if _SEPARATORS.search(text) else text.split()


class BytePairEncoder(ChunkTable):
    """Token ids of texts."""

    def __init__(self, path: str):
        super().__init__(path)
        vocabulary = self.spec["model"]["vocab"] | self.special
        self.tokens = [""] * (1 + max(vocabulary.values()))
        for token, k in vocabulary.items():
            self.tokens[k] = token
        self.decimals = list(map(str, range(len(self.tokens))))
        self._learn_merges(self.ids, [m if isinstance(m, list) else m.split(" ") for m in self.spec["model"]["merges"]])

    def _learn_merges(self, ids: dict[str, int], merges: list[list[str]]) -> None:
        """Ranks and parts of the merged tokens, and the automaton of the tokens that encode to themselves."""
        self.rank, self.parts, self.merge_rank = {}, {}, {}
        sound = {k for t, k in ids.items() if len(t) == 1}
        for rank, (left, right) in enumerate(merges):
            a, b = ids[self.with_end(left)], ids[self.with_end(right)]
            whole = ids[self.with_end(left + right)]
            self.merge_rank[a, b] = rank
            if whole in self.parts or whole in sound:
                continue
            self.rank[whole], self.parts[whole] = rank, (a, b)
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for whole, (a, b) in self.parts.items():
            if a in sound and b in sound and self._first_join(a, b) == self.rank[whole]:
                sound.add(whole)
        self.sizes = [0] * len(self.tokens)
        entries = {}
        for token, k in ids.items():
            if k in sound:
                self.sizes[k] = len(token)
                entries[token] = (k, len(token), {_NOTHING: True})
        self.start = _State("", {t[:n] for t in entries for n in range(len(t) + 1)}, entries)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side of ``token`` while it is being merged, each with the rank at which it is merged on."""
        found = self.edges.get((token, side))
        if found is None:
            found, until, at = [], _NEVER, token
            while True:
                found.append((at, until))
                if at not in self.parts:
                    break
                until, at = self.rank[at], self.parts[at][side]
            self.edges[token, side] = found
        return found

    def _first_join(self, left: int, right: int) -> int:
        """The lowest rank at which merging would join something across the border of two adjacent tokens."""
        first = _NEVER
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.merge_rank.get((a, b), _NEVER)
                # Equal merges run from left to right, so one on the left side goes before the border.
                if rank < a_until and rank <= b_until and rank < first:
                    first = rank
        return first

    def read_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word: the last token of every prefix, then back from the end."""
        last, state = [_NOTHING], self.start
        for symbol in word:
            state = state[symbol]
            for token, size, fits in state.ends:
                before = last[-size]
                fit = fits.get(before)
                if fit is None:
                    fit = fits[before] = self._first_join(before, token) == _NEVER
                if fit:
                    last.append(token)
                    break
        ids, at, sizes = [], len(word), self.sizes
        while at:
            token = last[at]
            ids.append(token)
            at -= sizes[token]
        return tuple(reversed(ids))

    @staticmethod
    def joined(found) -> tuple[int, ...]:
        """The ids of several words."""
        return tuple(chain.from_iterable(found))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        ids: list[int] = []
        for k, part in enumerate(self.around_special(text)):
            ids += [self.special[part]] if k % 2 else chain.from_iterable(map(self.__getitem__, self.chunks(part)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones too, joined by a space."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    loaded = BytePairEncoder(path)
    gc.freeze()  # the vocabulary stays, so collections need not look through it
    return loaded


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``."""
    path = tokenizer_path(path)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = encoder(path)
        ids = [np.array(bpe.encode(t or ""), np.int32) for t in batch.column(1).to_pylist()]
        at = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))], ["doc_id", "token_ids"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id", "text"], work, "doc_id long, token_ids array<int>")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Length and SHA-256 of the ids of every text, and SHA-256 of the text decoded from them."""
    path = tokenizer_path(path)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, rows = encoder(path), []
        for text in batch.column(1).to_pylist():
            ids = bpe.encode(text or "")
            rows.append((len(ids), hashlib.sha256(" ".join(map(bpe.decimals.__getitem__, ids)).encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id", "text"], work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids and of the decoded text for every text of ``documents``."""
    return round_trip_digests(read_table(spark, root, "documents"))
