import random
import re
from collections import Counter

from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import quality_rules as q


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    hit = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(hit)


def texts():
    rng = random.Random(5)
    long_one = prose(rng, 3000)
    some = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    return ODD + some + [long_one + long_one[:900], some[0], "a b c d e f g h i " * 9, "w*** " * 40, "LOUD WORDS AGAIN " * 3 + prose(rng, 5).upper()]


def test_counts_equal_a_plain_count(spark):
    all_texts = texts()
    rows = {r.doc_id: r for r in q.score_documents(clashing(documents(spark, all_texts), "n_words", "kept")).collect()}
    assert len(rows) == len(all_texts)
    for i, text in enumerate(all_texts):
        r, want = rows[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (i, text and text[:50])
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    import pyarrow as pa

    column = pa.array(texts(), pa.string())
    for k in range(4):
        cascade = random.Random(k).sample(q.RULES, len(q.RULES))
        assert (q.judge(column, cascade)[2] == q.judge(column, q.RULES)[2]).all()


def test_clean_prose_stays_and_junk_goes(spark):
    rng = random.Random(1)
    clean = [prose(rng, 60) for _ in range(5)]
    junk = [" ".join(w + "***" for w in prose(rng, 60).split()), " | ".join(prose(rng, 60).split()), " ".join(w.upper() + "!!" for w in prose(rng, 60).split()), " ".join(w + " " + w for w in prose(rng, 60).split()), "too short", None]
    docs = documents(spark, clean + junk)
    kept = q.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert q.score_documents(docs).count() == 0 and q.keep_good_documents(docs).count() == 0
