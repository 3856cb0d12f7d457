"""Runs of repeated words against a search over all starts and periods."""

import random

from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import repeats


def all_runs(words, min_words):
    """Every stretch with a smallest period that it holds twice and that cannot be extended."""
    n, found = len(words), set()
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period) and not any(all(words[k] == words[k + q] for k in range(start, end - q)) for q in range(1, period)):
                found.add((start, end - start, period))
            start = end - period + 1
    return sorted(found)


def test_runs_equal_a_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 30))
        if rng.random() < 0.5:
            words += rng.choices("abcd", k=rng.randint(1, 6)) * rng.randint(1, 6) + words[:3]
        assert repeats.find_runs(words, 0) == all_runs(words, 0), words


def test_documents(spark):
    rng = random.Random(6)
    texts = list(ODD)
    for _ in range(150):
        parts = [prose(rng, rng.randint(0, 40)) for _ in range(3)]
        phrase = prose(rng, rng.choice([1, 2, 5, 6, 7, 11, 30]))
        parts[1] = " ".join([phrase] * rng.randint(1, 8))
        texts.append(" \n".join(parts))
    texts += ["to be " * 4000, texts[20], " ".join(prose(rng, 400).split() * 5), "ab " * 11, "ab " * 12, "a b c d e f " * 2]
    rows = {r.doc_id: r for r in repeats.collapse_repeats(clashing(documents(spark, texts), "runs", "start")).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        want = all_runs(words, 12) if len(words) < 3000 else [(0, 8000, 2)]
        assert [tuple(r) for r in rows[k].runs] == want, k
        dropped = {w for start, length, period in want for w in range(start + period, start + length)}
        assert rows[k].text == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert repeats.collapse_repeats(documents(spark, texts).where("false")).count() == 0
