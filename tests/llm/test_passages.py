import random

import numpy as np
import pyarrow as pa
from odd_texts import ODD, clashing, documents, prose

from subfunnel.llm import passages as p


def plain_chunks(text):
    raw, hashes, value = text.encode(), [], 0
    for b in raw:
        value = ((value << 1) + int(p._GEAR[b])) % (1 << 32)
        hashes.append(value)
    out, start = [], 0
    for i, h in enumerate(hashes):
        before = hashes[max(0, i - p.REACH) : i]
        tail, after = hashes[-1] if hashes else 0, hashes[i + 1 : i + 1 + p.REACH]
        while len(after) < p.REACH:
            tail = (tail << 1) % (1 << 32)
            after.append(tail)
        if i == len(hashes) - 1 or (h >= max([*before, 0]) and h >= max(after)):
            out.append((start, i + 1))
            start = i + 1
    return out


def test_chunks_equal_a_plain_roll():
    rng = random.Random(1)
    texts = ODD + [prose(rng, rng.randint(1, 300)) for _ in range(30)]
    row, start, end, digest = p.chunk_texts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert list(zip(start[row == i].tolist(), end[row == i].tolist(), strict=True)) == plain_chunks(text or ""), i
    assert len(np.unique(digest)) > 100


def cases():
    rng = random.Random(6)
    texts = [prose(rng, 200) for _ in range(60)]
    line = prose(rng, 10).strip()
    passage = [" ".join(prose(rng, 55).split()) for _ in range(10)]
    texts += [f"{line}\n{prose(rng, rng.randint(5, 80))} {passage[k % 10]} {prose(rng, 60)}" for k in range(40)]
    return texts + [f"{line}\n{prose(rng, 100)}" for _ in range(20)], passage


def test_shared_passages_are_found_and_other_texts_left(spark):
    texts, _ = cases()
    docs = clashing(documents(spark, texts + ODD), "start", "first_doc_id", "digest")
    rows = p.find_shared_passages(docs.repartition(4)).collect()
    assert {r.doc_id for r in rows} == set(range(60, 100))
    assert all(r.first_doc_id == 60 + (r.doc_id - 60) % 10 for r in rows)


def test_one_word_over_and_over_is_a_shared_passage(spark):
    rng = random.Random(3)
    docs = documents(spark, [prose(rng, 50) + "The " * n + prose(rng, 50) for n in (60, 80, 3)])
    assert {r.doc_id for r in p.find_shared_passages(docs).collect()} == {0, 1}


def test_removal_keeps_the_first_occurrence(spark):
    texts, passage = cases()
    docs = documents(spark, texts + ODD)
    kept = {r.doc_id: r.text for r in p.remove_shared_passages(docs).collect()}
    assert len(kept) == len(texts) + len(ODD)
    for i, text in enumerate(texts + ODD):
        if 70 <= i < 100:
            assert passage[i % 10] not in kept[i] and len(kept[i]) < len(text) - 60
        else:
            assert kept[i] == text


def test_copies_of_short_texts_go_as_a_whole(spark):
    long = prose(random.Random(6), 60)
    texts = ["A short notice.", "A short notice.", "A short notice. Not the same.", f"{long} A short notice.", "", None, ""]
    found = {r.doc_id: (r.start, r.end, r.first_doc_id) for r in p.find_shared_passages(documents(spark, texts)).collect()}
    assert found == {0: (0, 15, 0), 1: (0, 15, 0)}
    left = [r.text for r in p.remove_shared_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], "", *texts[2:]]


def test_the_first_of_equal_documents_keeps_what_no_earlier_one_has(spark, tmp_path):
    rng = random.Random(8)
    line, own = " ".join(prose(rng, 60).split()), " ".join(prose(rng, 150).split())
    texts = {3: f"{prose(rng, 80)} {line}", 5: f"{line} {own}", 9: f"{line} {own}", 11: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id: r.text for r in p.shared_passages(spark, str(tmp_path)).collect()}
    assert kept[3] == texts[3] and kept[9] == "" and kept[11] is None
    assert kept[5].endswith(own) and line not in kept[5]


def test_repeated_rows_and_empty_tables(spark):
    text = prose(random.Random(2), 100)
    same = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    assert p.find_shared_passages(same).count() == 0
    assert p.find_shared_passages(same.where("false")).count() == 0 and p.remove_shared_passages(same).count() == 4
