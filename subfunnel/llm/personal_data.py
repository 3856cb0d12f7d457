"""Personal data and secrets in texts.

Four fixed patterns find e-mail addresses, IPv4 addresses, payment card numbers
(with a valid check digit) and international phone numbers. A semi-Markov
conditional random field adds what they miss: it cuts the words around digits,
@ signs and values of passwords and the like into segments, scores every candidate segment by features of the
whole span, and chooses borders and types together. It finds local phone
numbers, addresses with a written-out @, card numbers and IPv6 addresses in other forms, and
secrets such as tokens and passwords. Words end at white space and at the marks
that separate values, so data without spaces is read like prose, whatever its length. Spans that overlap a pattern match are
left out. Its training sentences are made up by ``training_sentences`` and hold no real
data; training takes a second and gives the same model each time.

Positions count code points, ends are exclusive. A missing or empty text has no
spans. Rows are handled one by one, so repeated rows get the same result and a very long text
takes memory for its own words only. Only
``doc_id`` and ``text`` are read.
"""

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm import segments
from subfunnel.llm.texts import map_texts, runs
from subfunnel.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]
LONGEST = 5  # words of a segment
TRAINING_SENTENCES = 500

# An address begins where a run of its characters does, so a run without an @ behind it is passed over at once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# What is looked at: words with a digit, an @ or a written-out @, values given to a name for secrets, and up to three words on either side.
_CUE = re.compile(r"[0-9@]|[(\[]at[)\]]")
_GIVEN = re.compile(r"""=\s?["']?|:\s?["']""")
_SECRET_NAME = re.compile(r"""(?i)(?:token|secret|password|passwd|pwd|api.?key)["']?\s?$""")
_REACH = 3
_WORD = re.compile(r"""[^\s,;"'{}<>=&|]+""")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of the pattern matches, by start and kind."""
    out = []
    if "@" in text:
        out += [(*m.span(), 0) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        out += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    out.append((*m.span(), 2))
        if "+" in text:
            out += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


# Features of a whole segment: its text, and the words before it.
_CLUES = {
    "bias": r"",
    "at sign": r"^[^\s@]++@(?=[^\s@]++$)[^\s@]+\.[^\s@]",
    "written at": r"^[\w.+-]+ ?[(\[]at[)\]] ?[\w-]+(?: ?(?:[(\[]dot[)\]]|\.) ?[\w-]+)+$",
    "dotted quad": r"^\d{1,3}(?:\.\d{1,3}){3}$",
    "colon groups": r"^[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){3,7}$",
    "only digits": r"^\d+$",
    "grouped digits": r"^\(?\d+\)?(?:[ .-]\(?\d+\)?)+$",
    "area code": r"^\(\d{2,5}\)",
    "groups of four": r"^\d{4}(?:[ .]\d{4}){3}$",
    "phone groups": r"^\(?\d{2,5}\)?[ .-]\d{3}[ .-]\d{3,4}$",
    "plus": r"^\+",
    "letters and digits": r"^(?=.*[A-Za-z])(?=.*\d)[\w+/=-]{16,}$",
    "long hex": r"^[0-9a-fA-F]{24,}$",
    "one word": r"^\S+$",
    "short": r"^.{1,5}$",
    "mostly letters": r"^\D*+\d?\D*+$",
}
_CONTEXT = {
    "after a name for secrets": r"(?i)(?:token|secret|password|passwd|api.?key|key|bearer)\W*$",
    "given to a name for secrets": r"""(?i)(?:token|secret|password|passwd|pwd|api.?key)["']?\s?(?:=\s?["']?|:\s?["'])$""",
    "after a name for phones": r"(?i)(?:phone|tel|call|mobile|fax)\W*$",
    "after a name for cards": r"(?i)(?:card|visa|mastercard)\W*$",
}
_CLUE_PATTERNS = [re.compile(p) for p in _CLUES.values()]
_CONTEXT_PATTERNS = [re.compile(p) for p in _CONTEXT.values()]
_DIGIT_STEPS = [1, 7, 10, 12, 16, 20]
N_FEATURES = len(_CLUES) + len(_CONTEXT) + len(_DIGIT_STEPS) + 1


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes, marks and unmatched brackets around it."""
    closed = text.find(")", start, end) >= 0 or text.find("]", start, end) >= 0
    while start < end and (text[start] in "\"'<{=:*#&$%!|,;" or text[start] in "([" and not closed):
        start += 1
    opened = text.find("(", start, end) >= 0 or text.find("[", start, end) >= 0
    while start < end and (text[end - 1] in "\"'>}=:*#&$%!|,;.?" or text[end - 1] in ")]" and not opened):
        end -= 1
    return start, end


def _features(text: str, words: list[tuple[int, int]]) -> tuple[np.ndarray, dict[tuple[int, int], tuple[int, int]]]:
    """Features of every segment of ``words``, and its span in the text."""
    out, spans = np.zeros((len(words), LONGEST, N_FEATURES)), {}
    for i, (first, _) in enumerate(words):
        before = text[max(0, first - 24) : first]
        context = [bool(p.search(before)) for p in _CONTEXT_PATTERNS]
        for d in range(1, min(LONGEST, len(words) - i) + 1):
            start, end = spans[i, i + d] = _trim(text, first, words[i + d - 1][1])
            span = text[start:end]
            digits = "".join(_DIGIT.findall(span))
            found = [bool(p.search(span)) for p in _CLUE_PATTERNS]
            out[i, d - 1] = [*found, *context, *(len(digits) >= n for n in _DIGIT_STEPS), 12 <= len(digits) <= 19 and len(span) < 30 and passes_luhn(digits)]
    return out, spans


def training_sentences(count: int = TRAINING_SENTENCES, seed: int = 4) -> list[list[tuple[str, int]]]:
    """Made-up sentences as (words, type) pieces, where type 0 is outside and k stands for KINDS[k - 1]."""
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices(["ka", "lo", "mi", "ter", "un", "é", "s", "on"], k=rng.randint(1, 4)))

    def code(n: int) -> str:
        return "".join(rng.choices("0123456789abcdef", k=n))

    def card() -> str:
        body = "4" + digits(14)
        whole = next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))
        return rng.choice([whole, " ".join(whole[k : k + 4] for k in range(0, 16, 4)), ".".join(whole[k : k + 4] for k in range(0, 16, 4))])

    personal = [
        lambda: [(f"{word()}.{digits(2)}@{word()}{digits(1)}.example.com", 1)],
        lambda: [(f"{word()} {rng.choice(['(at)', '[at]'])} {word()}.example", 1)],
        lambda: [(".".join(str(rng.randint(0, 255)) for _ in range(4)), 2)],
        lambda: [(":".join(code(4) for _ in range(8)), 2)],
        lambda: [(card(), 3)],
        lambda: [(f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", 4)],
        lambda: [(rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}"]), 4)],
        lambda: [(rng.choice(["phone:", "call", "tel."]), 0), (rng.choice([f"{digits(3)} {digits(7)}", digits(10)]), 4)],
        lambda: [(rng.choice(["token", "password", "api_key", "secret"]), 0), (rng.choice(["=", ":"]), 0), (f'"{code(rng.choice([24, 32, 40]))}"', 5)],
        lambda: [(rng.choice(["password", "passwd", "secret"]), 0), (rng.choice(["=", ":"]), 0), (f'"{word()}{rng.choice(["", "-", "!"])}{word()}{rng.choice(["", digits(2)])}"', 5)],
    ]
    harmless = [
        lambda: [(f"{digits(1)}.{digits(1)}.", 0)],
        lambda: [("version", 0), (f"{digits(1)}.{digits(2)}.{digits(1)}", 0)],
        lambda: [(rng.choice(["19", "20"]) + digits(2), 0)],
        lambda: [(d, 0) for d in (digits(4), digits(2), digits(2))],
        lambda: [(next(d for d in iter(lambda: digits(16), "") if not passes_luhn(d)), 0)],
        lambda: [(next(d for d in iter(lambda: digits(16), "") if not passes_luhn(d)), 0), (digits(rng.randint(1, 16)), 0)],
        lambda: [(digits(rng.randint(5, 11)), 0)],
        lambda: [(digits(2) + "," + digits(3) + rng.choice(["€", "%", " km"]), 0)],
        lambda: [(code(rng.choice([8, 12, 40])), 0)],
        lambda: [(f"{digits(4)}-{digits(2)}-{digits(2)}", 0)],
        lambda: [("@" + word(), 0)],
        lambda: [(rng.choice(["password", "token", "secret"]), 0), (word(), 0), (digits(1), 0)],
        lambda: [(word(), 0), (rng.choice(["=", ":"]), 0), (f'"{word()}{rng.choice(["", digits(2)])}"', 0)],
    ]
    out = []
    for _ in range(count):
        sentence = [(word(), 0) for _ in range(rng.randint(0, 3))]
        for _ in range(rng.randint(1, 2)):
            sentence += rng.choice(rng.choice([personal, harmless]))() + [(word() + rng.choice(["", ".", ",", "***"]), 0) for _ in range(rng.randint(0, 2))]
        out.append(sentence)
    return out


@lru_cache(maxsize=1)
def trained_model(count: int = TRAINING_SENTENCES) -> segments.Model:
    """The model fitted to ``training_sentences``."""
    features, lengths, cuts = [], [], []
    for sentence in training_sentences(count):
        text, words, cut = "", [], []
        for piece, kind in sentence:
            start = len(words)
            words += [(len(text) + m.start(), len(text) + m.end()) for m in _WORD.finditer(piece)]
            text += piece + " "
            if kind:
                cut.append((start, len(words), kind))
            else:
                cut += [(k, k + 1, 0) for k in range(start, len(words))]
        features.append(_features(text, words)[0])
        lengths.append(len(words))
        cuts.append(cut)
    padded = np.zeros((len(features), max(lengths), LONGEST, N_FEATURES))
    for k, f in enumerate(features):
        padded[k, : len(f)] = f
    return segments.train(padded, np.array(lengths), cuts, 1 + len(KINDS))


def _given_secrets(text: str) -> set[int]:
    """Where values begin that are given to a name for secrets."""
    return {m.end() for m in _GIVEN.finditer(text) if _SECRET_NAME.search(text[max(0, m.start() - 12) : m.start()])}


def _stretches(text: str, given: set[int]) -> list[list[tuple[int, int]]]:
    """Runs of words that hold a cue, are a given secret or stand near one."""
    words = [m.span() for m in _WORD.finditer(text)]
    near = np.zeros(len(words) + 1, np.int64)
    for k, (a, b) in enumerate(words):
        if a in given or _CUE.search(text, a, b):
            near[max(0, k - _REACH)] += 1
            near[min(len(words), k + _REACH + 1)] -= 1
    out, last = [], -2
    for k in np.flatnonzero(np.cumsum(near[:-1])).tolist():
        if k != last + 1:
            out.append([])
        out[-1].append(words[k])
        last = k
    return out


def find_spans(text: str | None, model: segments.Model) -> list[tuple[int, int, int, bool]]:
    """Start, end, kind and whether a pattern found it, for all spans of a text by start and kind."""
    given = _given_secrets(text) if text else set()
    if not text or not given and not _CUE.search(text):
        return []
    base = pattern_spans(text)
    out = [(*s, True) for s in base]
    for words in _stretches(text, given):
        features, spans = _features(text, words)
        for i, j, kind in segments.best(model, features):
            start, end = spans[i, j]
            if start < end and not any(a < end and start < b for a, b, _ in base):
                out.append((start, end, kind - 1, False))
    return sorted(out, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, by_pattern) of every row of ``docs``."""
    model = trained_model()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, b, k, p in find_spans(t, model)] for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id", "text"], work, schema)


def redact(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
    """The text with every span, or run of overlapping spans, replaced by the first one's kind in brackets."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by tags; ``n_chars``, if there, follows the new text."""
    model, at = trained_model(), docs.columns.index("text")

    def batches(source):
        for batch in source:
            for lo, texts in runs(batch.column(at)):
                part = batch.slice(lo, len(texts))
                new = pa.array([redact(t, find_spans(t, model)) for t in texts.to_pylist()], part.schema.field(at).type)
                yield part.set_column(at, part.schema.field(at), new)

    out = docs.mapInArrow(batches, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Pattern matches by kind with their digest, and all spans, for every text of ``documents``."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base = "filter(spans, s -> s.by_pattern)"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_pattern and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.expr(f"sha2({joined(base)}, 256)").alias("base_sha256"), F.expr(joined("spans")).alias("spans"))
