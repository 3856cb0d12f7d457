"""Small made-up documents with the odd cases every text operator has to take."""

import random

ODD = [None, "", " ", "\n\n", "one", "Ünï cödé ß 漢字 🙂 words", "a b c d", "x" * 5000, "same line\nsame line\n\nsame line", "\t tabs \x0b and \x0c feeds\r\n", "nul \x00 byte"]


def prose(rng: random.Random, words: int) -> str:
    """Made-up text of so many words, with a line break here and there."""
    parts = ["th", "er", "on", "an", "re", "ing", "é", "sch", "a", "o"]
    return "".join("".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(["  ", "\n", ". ", " ", " ", " ", " "]) for _ in range(words))


def documents(spark, texts, schema="doc_id long, text string, lang string, source string, n_chars long"):
    """A documents table of ``texts``, with nulls in the other columns."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], schema)


def clashing(docs, *names):
    """The same table with further columns named as results are."""
    from pyspark.sql import functions as F

    return docs.select("*", *(F.lit("other").alias(n) for n in names))
