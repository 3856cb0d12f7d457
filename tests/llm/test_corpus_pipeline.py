import os
import random

from odd_texts import ODD, prose

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    item = " ".join(prose(rng, 30).split())
    clean = [" ".join(prose(rng, 120).split()) for _ in range(8)]
    # The address is made up for the test.
    texts = [*clean, clean[0], clean[1] + " end", f"{prose(rng, 30)} {item}", f"{clean[2][:200]} {prose(rng, 90)} me@mail.example.com", *ODD]
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append(sorted(r.doc_id for r in docs.collect()))
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert left == [list(range(12)), [*range(8), 10, 11], [*range(8), 11], [*range(8), 11], [*range(8), 11]]
    redacted = spark.read.parquet(f"{tmp_path}/3").where("doc_id = 11").first()
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)
    assert all(r.token_ids for r in docs.collect())


def test_run_on_the_smallest_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert 0 < corpus_pipeline.run(spark, root).count() < spark.read.parquet(f"{root}/documents.parquet").count()
