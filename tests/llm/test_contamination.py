import pickle
import random
import re

from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import contamination as c


def plain(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(13, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1) if n else ():
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(name)
    return len(words), len(hit), sorted(found)


def cases():
    rng = random.Random(3)
    items = [(str(k), prose(rng, n)) for k, n in enumerate([40, 60, 13, 12, 5, 2, 14])] + [("1", prose(rng, 20)), ("null", None), ("empty", "..."), ("same", None)]
    items[-1] = ("same", items[0][1])
    texts = list(ODD)
    for k in range(60):
        w = items[k % 8][1].split()
        part = w[: rng.randint(1, len(w))] if k % 3 else w
        texts.append(prose(rng, rng.randint(0, 80)) + " " + re.sub("[a-z]", lambda m: m[0].upper(), " ; ".join(part)) + " " + prose(rng, rng.randint(0, 400)))
    return texts + [texts[12], items[0][1] * 3], items


def test_equals_a_plain_search_with_one_block_and_with_many(spark):
    texts, items = cases()
    docs = clashing(documents(spark, texts), "items", "n_words", "hits")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {i: plain(t, items) for i, t in enumerate(texts)}
    assert sum(n > 0 for _, n, _ in want.values()) > 20
    for block_bytes in (c.BLOCK_BYTES, 150):
        rows = c.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)


def test_contaminated_rows_go_and_columns_stay(spark):
    texts, items = cases()
    docs = clashing(documents(spark, texts), "contaminated")
    kept = c.drop_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert kept.columns == docs.columns
    want = [i for i, t in enumerate(texts) if not (n := plain(t, items))[1] or 20 * n[1] < n[0]]
    assert sorted(r.doc_id for r in kept.collect()) == want


def test_empty_tables(spark):
    docs, items = documents(spark, ["some words here"]), spark.createDataFrame([], "item_id string, text string")
    assert [(r.n_words, r.n_hit) for r in c.find_contamination(docs, items).collect()] == [(3, 0)]
    assert c.find_contamination(docs.where("false"), items).count() == 0


def test_tables_of_a_block_stay_near_the_size_of_its_text():
    rng = random.Random(4)
    texts = [prose(rng, 300) for _ in range(300)]
    size = sum(len(t.encode()) for t in texts)
    block = c.compile_block([str(k) for k in range(len(texts))], texts)
    copies = c.compile_block([str(k) for k in range(2 * len(texts))], texts * 2)
    assert len(pickle.dumps(block)) < 12 * size + (1 << 20)
    # Copies add items, not patterns.
    assert [len(p.start) for p in copies.patterns] == [len(p.start) for p in block.patterns]
    assert sum(len(p.items) for p in copies.patterns) == 2 * sum(len(p.items) for p in block.patterns)
