"""Connected components of made-up links."""

from subfunnel.operators import components
from subfunnel.operators.components import connected_components
from subfunnel.workspace import checkpointed


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(40, 39), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 41)} | {200: 200}


def test_links_shrink_in_every_round(spark, monkeypatch):
    sizes = []

    def counted(df):
        written = checkpointed(df)
        if written.columns == ["a", "b"]:
            sizes.append(written.count())
        return written

    monkeypatch.setattr(components, "checkpointed", counted)
    chain = spark.range(2_000).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected_components(chain).collect()} == {0}
    assert sum(sizes) < 4 * sizes[0]


def test_few_links_are_merged_in_one_task_whatever_the_shuffle_partitions(spark, monkeypatch):
    partitions = []

    def counted(df):
        written = checkpointed(df)
        partitions.append(written.rdd.getNumPartitions())
        return written

    monkeypatch.setattr(components, "checkpointed", counted)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = dict(connected_components(chain).collect())
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert found == dict.fromkeys(range(301), 0)
    assert set(partitions[1:]) == {1}


def test_many_links_are_merged_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 100)
    links = spark.range(900).where("id % 300 != 299").selectExpr("id AS a", "id + 1 AS b")
    assert dict(connected_components(links).collect()) == {i: i // 300 * 300 for i in range(900)}


def test_few_links_take_few_jobs_however_long_their_chains(spark, monkeypatch):
    written = []

    def counted(df):
        written.append(df.columns)
        return checkpointed(df)

    monkeypatch.setattr(components, "checkpointed", counted)
    chain = spark.range(5_000).selectExpr("id AS a", "id + 1 AS b")
    assert dict(connected_components(chain).collect()) == dict.fromkeys(range(5_001), 0)
    assert len(written) == 2


def test_many_links_shrink_in_every_round(spark, monkeypatch):
    sizes = []

    def counted(df):
        written = checkpointed(df)
        if written.columns == ["a", "b"]:
            sizes.append(written.count())
        return written

    monkeypatch.setattr(components, "checkpointed", counted)
    monkeypatch.setattr(components, "TASK_LINKS", 300)
    chain = spark.range(2_000).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in connected_components(chain).collect()} == {0}
    assert len(sizes) > 2
    assert sum(sizes) < 4 * sizes[0]


def test_links_of_bytes_and_no_links(spark):
    links = spark.createDataFrame([(b"b", b"c"), (b"c", b"a"), (b"x", b"y")], "a binary, b binary")
    assert {bytes(r.id): bytes(r.component) for r in connected_components(links).collect()} == {b"a": b"a", b"b": b"a", b"c": b"a", b"x": b"x", b"y": b"x"}
    assert connected_components(links.where("a = b")).isEmpty()
