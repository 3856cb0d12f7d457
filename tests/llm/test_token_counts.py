import random

from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import token_counts as t
from subfunnel.llm.bpe import tokenizer_path


def longest_first(word, vocabulary):
    count, at = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


def test_small_vocabularies_equal_plain_longest_match():
    rng = random.Random(4)
    for _ in range(300):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 15))} | set(rng.choice(["", "a", "abc"]))
        root = t.build_automaton(sorted(vocabulary))
        for _ in range(60):
            word = "".join(rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randint(1, 14)))
            assert t.count_word(root, word) == longest_first(word, vocabulary), (vocabulary, word)


def test_documents(spark):
    rng, counter = random.Random(8), t.counter(tokenizer_path())
    texts = [*ODD, "a<|endoftext|>b", *(prose(rng, 50) for _ in range(20)), prose(rng, 3000)]
    rows = {r.doc_id: r.n_tokens for r in t.count_tokens(clashing(documents(spark, texts), "n_tokens")).collect()}
    for i, text in enumerate(texts):
        want = 0
        for k, part in enumerate((text or "").split("<|endoftext|>")):
            pieces = [p for chunk in part.split() for p in counter.split(counter.normalizer.normalize_str(chunk))]
            want += bool(k) + sum(longest_first(counter.word(p), counter.ids) for p in pieces)
        assert rows[i] == want, text
    assert t.count_tokens(documents(spark, ["x"]).where("false")).count() == 0
