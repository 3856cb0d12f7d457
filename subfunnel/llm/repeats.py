"""Finds stretches of a text that repeat the same words over and over, and collapses them.

A run is a stretch of words with period q (words q apart are equal) that holds
the period at least twice, has at least MIN_WORDS words and cannot be
extended. Runs are read off a suffix automaton of the words. With every
appended word the path from its state to the root gets the word's position as the
latest occurrence. Where that replaces an earlier position, the distance between
the two is a period, and the length of the deepest state replaced says how far back it holds:
at least one period back makes a square. A square seen again with later words grows into the run.
Paths are recoloured as by access in a link-cut tree. All states are known by then, so
the paths that access would cut and join are the heavy paths of a fixed tree, each a stack of coloured pieces.

Every run has six consecutive words that occur twice in it, so the automaton is
built only over stretches covered by such words; the others are ruled out with NumPy.

A missing or empty text has no runs. White space between words becomes one
space. Repeated rows are treated alike. A very long text is worked on alone; the automaton
takes a few hundred bytes per word of its repeating stretches. Other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.texts import NOT_SPACE, Words, find_words, map_texts, mix, range_hashes, sliding_hashes, text_bytes

MIN_WORDS = 12
# Of a run of MIN_WORDS words or more, at least this many in a row occur again one period later.
REPEATED_WORDS = MIN_WORDS // 2

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ROW = np.uint64(0xD6E8FEB86659FD93)


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Length of the longest text and suffix link of every state, and the state of every prefix."""
    length, link, step, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        step.append({})
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = state
            at = link[at]
        if at >= 0:
            to = step[at][word]
            if length[to] != length[at] + 1:  # only the shorter texts of this state occur here: split it
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[to])
                step.append(step[to].copy())
                link[to] = copy
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = copy
                    at = link[at]
                to = copy
            link[state] = to
        prefixes.append(state)
        last = state
    return length, link, prefixes


class Occurrences:
    """The latest occurrence of every state's texts."""

    def __init__(self, length: list[int], link: list[int]):
        self.link, order = link, sorted(range(len(length)), key=length.__getitem__)
        size, heavy = [1] * len(length), [-1] * len(length)
        for state in reversed(order[1:]):
            above = link[state]
            size[above] += size[state]
            if heavy[above] < 0 or size[state] > size[heavy[above]]:
                heavy[above] = state
        # Per heavy path: its uppermost state, the lengths of its states, and pieces (last state, position), the upper ones last.
        self.paths: list[tuple[int, list[int], list[tuple[int, int]]]] = []
        self.place = [(0, 0)] * len(length)
        for state in order:
            above = link[state]
            if above >= 0 and heavy[above] == state:
                path = self.place[above][0]
            else:
                path = len(self.paths)
                self.paths.append((state, [], []))
            lengths = self.paths[path][1]
            self.place[state] = path, len(lengths)
            lengths.append(length[state])

    def access(self, state: int, position: int) -> dict[int, int]:
        """Sets the path from ``state`` to the root to ``position``.

        Returns the positions replaced that lie no further back than the longest
        text that occurred there, with the length of that text.
        """
        squares: dict[int, int] = {}
        while state >= 0:
            path, at = self.place[state]
            top, lengths, pieces = self.paths[path]
            begin = 0
            while pieces and begin <= at:
                end, before = pieces[-1]
                reach = lengths[min(end, at)]
                if reach >= position - before and reach > squares.get(before, 0):
                    squares[before] = reach
                if end > at:
                    break
                pieces.pop()
                begin = end + 1
            pieces.append((at, position))
            state = self.link[top]
        return squares


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of words, in order."""
    length, link, prefixes = _automaton(words)
    latest, last = Occurrences(length, link), {}
    for position, state in enumerate(prefixes):
        for before, reach in latest.access(state, position).items():
            last[before - reach + 1, position - before] = position
    return sorted((start, end - start + 1, period) for (start, period), end in last.items() if end - start + 1 >= min_words)


def repeating_stretches(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the stretches covered by REPEATED_WORDS words that occur twice in their text."""
    rows = words.rows()
    hashes = sliding_hashes(range_hashes(data, words.starts, words.ends), REPEATED_WORDS)
    at = np.flatnonzero(rows[: len(hashes)] == rows[REPEATED_WORDS - 1 :][: len(hashes)])
    key = mix(hashes[at] + rows[at].astype(np.uint64) * _ROW)
    order = np.argsort(key)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    again = at[order[np.union1d(same, same + 1)]] if len(same) else np.zeros(0, np.int64)
    edge = np.zeros(len(rows) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + REPEATED_WORDS, -1)
    inside = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
    begins, breaks = np.zeros(len(inside), bool), inside[1:] != inside[:-1]
    begins[words.first] = True  # a stretch ends with its text
    cut = np.flatnonzero(breaks | (begins[:-1] & inside[:-1] & inside[1:]))
    starts, ends = cut[inside[cut + 1]], cut[inside[cut]]
    long = ends - starts >= MIN_WORDS
    return starts[long], ends[long]


def _collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, at = text_bytes(batch.column(1))
    found = find_words(data, at, NOT_SPACE)
    starts, ends = repeating_stretches(data, found)
    first = np.searchsorted(starts, found.first)
    raw, runs, texts = data.tobytes(), [], []
    for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        words, mine = raw[a:b].split(), []
        for k in range(first[row], first[row + 1]):
            lo, hi = int(starts[k] - found.first[row]), int(ends[k] - found.first[row])
            mine += [(lo + start, length, period) for start, length, period in find_runs(words[lo:hi])]
        if mine:
            kept = bytearray(b"\1") * len(words)
            for start, length, period in mine:
                kept[start + period : start + length] = bytes(length - period)
            words = [w for w, k in zip(words, kept) if k]
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in mine])
        texts.append(b" ".join(words))
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(RUN_TYPE)), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start word from 0, length and period, in order) and ``text`` with only the first period of every run."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(texts, ["doc_id", "text"], _collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
