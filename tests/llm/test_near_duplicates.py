import random
import re

from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import near_duplicates as n


def plain_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_groups(texts):
    """Every pair compared; the smallest id each text can reach."""
    sets, top = [plain_set(t) for t in texts], list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                top[y] = x
    return [len(s) for s in sets], [find(i) for i in range(len(texts))]


def changed(rng, text, words):
    w = text.split()
    for _ in range(words):
        w[rng.randrange(len(w))] = prose(rng, 1).strip()
    return " ".join(w)


def cases():
    rng = random.Random(11)
    texts = list(ODD) + ["one", "A B c D", "Same line same line same LINE"]
    for _ in range(25):
        base = prose(rng, rng.randint(80, 400))
        texts += [base, base.upper() if base.isascii() else base] + [changed(rng, base, rng.randint(1, 5)) for _ in range(rng.randint(0, 6))]
    hot = prose(rng, 150)
    texts += [changed(rng, hot, rng.randint(0, 5)) for _ in range(150)] + [hot] * 30
    growing = prose(rng, 300).split()
    texts += [" ".join(growing[: 300 - 3 * k]) for k in range(60)]
    texts += [prose(rng, 100) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = cases()
    sizes, groups = plain_groups(texts)
    rows = n.group_near_duplicates(clashing(documents(spark, texts), "n_shingles", "digest", "kept").repartition(5)).collect()
    assert len(rows) == len(texts)
    got = {r.doc_id: r for r in rows}
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_many_copies_without_a_common_original_are_one_group(spark):
    rng = random.Random(5)
    base = " ".join(prose(rng, 200).split())
    texts = [changed(rng, base, 2) for _ in range(1000)]
    _, groups = plain_groups(texts)
    assert len(set(groups)) < 5
    assert len(texts) > n.BLOCK_CLASSES
    rows = n.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups))


def test_search_of_long_lists_joins_what_typical_copies_leave_apart(spark, monkeypatch):
    rng = random.Random(1)
    base = " ".join(prose(rng, 200).split())
    texts = [changed(rng, base, 2) for _ in range(300)]
    _, want = plain_groups(texts)
    docs = documents(spark, texts)
    assert {r.doc_id: r.component_id for r in n.group_near_duplicates(docs).collect()} == dict(enumerate(want))
    monkeypatch.setattr(n, "_links_in_long_lists", lambda *_: None)
    assert len({r.component_id for r in n.group_near_duplicates(docs).collect()}) > len(set(want))


def test_a_common_notice_brings_no_texts_together(spark):
    rng = random.Random(2)
    notice = " ".join(prose(rng, 170).split())
    texts = [f"{notice} {' '.join(prose(rng, 40).split())}" for _ in range(60)]
    docs = documents(spark, texts).select("doc_id", "text")
    members = docs.selectExpr("doc_id as id", "doc_id as component")
    assert n._rare_shared_shingles(members, docs).isEmpty()
    # Where the notice is nearly all of a text, it does.
    nearly = documents(spark, [f"{notice} {' '.join(prose(rng, 10).split())}" for _ in range(60)]).select("doc_id", "text")
    assert n._rare_shared_shingles(members, nearly).select("id").distinct().count() == 60


def test_one_row_of_each_group_stays(spark):
    text = prose(random.Random(1), 50)
    docs = spark.createDataFrame([(3, text, "x"), (2, text, "y"), (2, text, "y"), (7, None, "z"), (None, text, "w")], "doc_id long, text string, kept string")
    kept = n.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.kept) for r in kept.collect()) == [(0, "w"), (2, "y"), (7, "z")]


def test_empty_table(spark):
    assert n.group_near_duplicates(documents(spark, ["x"]).where("false")).count() == 0
