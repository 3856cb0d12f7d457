"""Near-duplicate texts by an inverted join on MinHash coordinates.

A text is the set of its distinct runs of five words (A to Z lower-cased); a
text of fewer words is one such run. Two texts are linked if their sets overlap
by at least 85 % of their union, and linked texts form groups.

1. Texts with equal sets form a class, aggregated before the shuffle. From here
   on a class is one document, named by its smallest id.
2. Every class posts itself under each of its 64 (coordinate, value) pairs. Values
   that no other class has are dropped, as are classes left with fewer than
   ``MIN_MATCHES`` postings: they cannot reach the threshold. Two classes with that many
   in common share one of the first 25 already, so most classes are ruled out by these alone.
3. Among at least ``MIN_MATCHES`` common postings, one is in the prefix of both
   classes: the rarest postings of each, all but ``MIN_MATCHES - 1``. Only
   prefixes are merged, the long lists are skipped. A prefix list of up to
   ``SHORT_LIST`` classes gives its pairs. In a longer one each class is paired
   with the most typical classes of similar size in the list first.
4. Pairs with ``MIN_MATCHES`` equal coordinates are confirmed on the full sets.
5. Long lists whose classes are not all in one group by then are searched in full: of two linked
   classes, each has one of its rarest 15 % of shingles, and one more, in common with the other. Classes that so
   share one across groups are put together and cut into blocks, large groups apart
   from the rest, and every two blocks that are not of one group are compared. A notice that very many texts have
   brings none of them here unless it is most of a text. Only one
   link between two groups is returned, so the rows stay few however many pairs there are.

A pair at exactly 85 % has 40 of 64 equal coordinates but for one time in over
100,000. A missing text or one without words has an empty set and is linked with
nothing; so is a row without an id. Rows that share an id count as one document. A very long text is
one row of its shingles, eight bytes each, and is read in full.
Only ``doc_id`` and ``text`` are read.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.llm.texts import LOWER, NOT_SPACE, find_words, map_texts, mix, range_hashes, sliding_hashes, text_bytes
from subfunnel.operators.components import connected_components
from subfunnel.sources.tables import read_table
from subfunnel.workspace import checkpointed

SHINGLE_WORDS = 5
MIN_PERCENT = 85
COORDINATES = 64
MIN_MATCHES = 40
SHORT_LIST = 24
# Classes and shingles of a block, on average at most.
BLOCK_CLASSES = 256
BLOCK_SHINGLES = 1 << 20
# So many ids, or fewer, are sent to all tasks, so that whole texts needn't be shuffled to find them.
BROADCAST_IDS = 500_000

_RNG = np.random.default_rng(64)
_FACTORS = _RNG.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _RNG.integers(1, 1 << 63, 2, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, in order, and the offset of every row."""
    data, at = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, at, NOT_SPACE)
    hashes, count = range_hashes(data, words.starts, words.ends), np.diff(words.first)
    shingles = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    out = np.zeros(offsets[-1], np.uint64)
    long = np.flatnonzero(count >= SHINGLE_WORDS)
    windows = sliding_hashes(hashes, SHINGLE_WORDS)
    which = np.repeat(words.first[long] - offsets[long], shingles[long])
    target = np.flatnonzero(np.repeat(count >= SHINGLE_WORDS, shingles))
    out[target] = windows[target + which]
    for size in range(1, SHINGLE_WORDS):
        rows = np.flatnonzero(count == size)
        if len(rows):
            out[offsets[rows]] = sliding_hashes(hashes, size)[words.first[rows]]
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        out[lo:hi].sort()
    first = np.ones(len(out), bool)
    first[1:] = out[1:] != out[:-1]
    first[offsets[:-1][shingles > 0]] = True
    return out[first], np.concatenate([[0], np.cumsum(first)])[offsets]


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets, at = shingle_sets(batch.column(1))
    full = np.flatnonzero(np.diff(at))
    digest, signature = np.zeros((len(full), 2), np.uint64), np.zeros((len(full), COORDINATES), np.int64)
    if len(full):
        for k, salt in enumerate(_SALTS):
            digest[:, k] = np.add.reduceat(mix(sets ^ salt), at[full])
        for k, factor in enumerate(_FACTORS):
            signature[:, k] = np.minimum.reduceat(sets * factor, at[full]).view(np.int64)
    of = np.full(len(at) - 1, -1)
    of[full] = np.arange(len(full))
    pick = pa.array(of, mask=of < 0)
    digests = pa.array([d.tobytes() for d in digest], pa.binary())
    signatures = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * COORDINATES, pa.int32()), pa.array(signature.ravel()))
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at)), digests.take(pick), signatures.take(pick)], ["doc_id", "n_shingles", "digest", "signature"])


def _shingle_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets, at = shingle_sets(batch.column(1))
    return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sets.view(np.int64)))], ["id", "shingles"])


def _among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``ids``, a written table of distinct ids."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _postings_of_several(classes: DataFrame, coordinates: int) -> DataFrame:
    """``id``, ``n_shingles``, ``posting`` and ``length`` for the values among the first coordinates that several classes have."""
    # Every coordinate has its own factor, so a value stands for its coordinate too.
    postings = classes.select("id", "n_shingles", F.explode(F.slice("signature", 1, coordinates)).alias("posting"))
    # Written first, so that the join reads both sides anew and Spark can split a posting that very many have.
    listed = checkpointed(postings.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1"))
    return postings.join(listed, "posting")


def _shared_postings(classes: DataFrame) -> DataFrame:
    """``lists`` of every class that can reach the threshold: its postings that others have too, rarest first."""
    likely = checkpointed(_postings_of_several(classes, COORDINATES - MIN_MATCHES + 1).select("id").distinct())
    return checkpointed(
        _postings_of_several(_among(classes, likely), COORDINATES)
        .groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("length", "posting"))).alias("lists"))
        .where(F.size("lists") >= MIN_MATCHES)
        .withColumn("fame", F.expr("aggregate(lists, 0L, (s, x) -> s + x.length)"))
    )


def _prefixes(shared: DataFrame) -> DataFrame:
    return shared.select("id", "n_shingles", F.explode(F.expr(f"slice(lists, 1, size(lists) - {MIN_MATCHES - 1})")).alias("list")).select("id", "n_shingles", "list.*")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs of classes (``a`` < ``b``) with at least MIN_MATCHES equal coordinates: all of short lists, typical ones of long lists."""
    prefix = _prefixes(shared)

    def similar(x: str, y: str) -> str:
        return f"100 * least({x}.n_shingles, {y}.n_shingles) >= {MIN_PERCENT} * greatest({x}.n_shingles, {y}.n_shingles)"

    short = prefix.where(F.col("length") <= SHORT_LIST)
    merged = short.alias("x").join(short.alias("y"), F.expr(f"x.posting = y.posting and x.id < y.id and {similar('x', 'y')}")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    # Bands of sizes within 4 %: a list has a bounded number of them near any size.
    typical = (
        shared.select("id", "n_shingles", "fame", F.explode("lists").alias("list"))
        .where(F.col("list.length") > SHORT_LIST)
        .groupBy("list.posting", F.expr("floor(ln(n_shingles) / 0.04)").alias("band"))
        .agg(F.max(F.struct("fame", F.expr("-id").alias("last"), "n_shingles")).alias("top"))
        .select("posting", F.expr("-top.last").alias("id"), "top.n_shingles")
    )
    to_typical = (
        prefix.where(F.col("length") > SHORT_LIST)
        .alias("x")
        .join(typical.alias("y"), F.expr(f"x.posting = y.posting and x.id != y.id and {similar('x', 'y')}"))
        .select(F.expr("least(x.id, y.id)").alias("a"), F.expr("greatest(x.id, y.id)").alias("b"))
    )
    pairs = merged.union(to_typical).distinct()
    lists = shared.select("id", F.expr("transform(lists, x -> x.posting)").alias("postings"))
    with_a = pairs.join(lists.withColumnsRenamed({"id": "a", "postings": "of_a"}), "a")
    return with_a.join(lists.withColumnsRenamed({"id": "b", "postings": "of_b"}), "b").where(F.expr(f"size(array_intersect(of_a, of_b)) >= {MIN_MATCHES}")).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    sets = _sets_of(checkpointed(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()), docs)
    with_a = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "of_a"}), "a")
    both = with_a.join(sets.withColumnsRenamed({"id": "b", "shingles": "of_b"}), "b").withColumn("common", F.expr("size(array_intersect(of_a, of_b))"))
    return both.where(f"100 * common >= {MIN_PERCENT} * (size(of_a) + size(of_b) - common)").select("a", "b")


def _link_blocks(table: pa.Table) -> pa.Table:
    """Links between the groups of two blocks, or within one, that join all groups which any links of their classes join."""
    group, side, size = (table[k].to_numpy() for k in ("component", "side", "n_shingles"))
    label = np.unique(group, return_inverse=True)[1]
    signature = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    codes = np.unique(table["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
    at = np.concatenate([[0], np.cumsum(size)])
    seen, out = np.zeros(codes.max(initial=0) + 1, bool), []
    one = not side.any()
    right = np.arange(len(group)) if one else np.flatnonzero(side == 1)
    for x in np.flatnonzero(side == 0).tolist():
        near = right[x + 1 :] if one else right
        near = near[label[near] != label[x]]
        near = near[100 * np.minimum(size[near], size[x]) >= MIN_PERCENT * np.maximum(size[near], size[x])]
        near = near[(signature[near] == signature[x]).sum(1) >= MIN_MATCHES]
        if not len(near):
            continue
        seen[codes[at[x] : at[x + 1]]] = True
        first = np.cumsum(size[near]) - size[near]
        common = np.add.reduceat(seen[codes[np.repeat(at[near] - first, size[near]) + np.arange(size[near].sum())]], first, dtype=np.int64)
        seen[codes[at[x] : at[x + 1]]] = False
        for y in near[100 * common >= MIN_PERCENT * (size[x] + size[near] - common)].tolist():
            if label[y] != label[x]:
                out.append((group[x], group[y]))
                label[label == label[y]] = label[x]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the documents in ``ids``."""
    texts = _among(docs.select(F.col("doc_id").alias("id"), "text"), ids)
    return map_texts(texts, ["id", "text"], _shingle_rows, "id long, shingles array<long>").where(F.size("shingles") > 0).dropDuplicates(["id"])


def _rare_shared_shingles(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``id``, ``component`` and ``posting``: the shingles by which classes (``id``, ``component``) can be linked across components.

    With shingles ordered by how many classes have them, two linked classes share one of the first
    15 % and one more of each. Those that a single class has come first and link nothing.
    """
    rows = _sets_of(members.select("id"), docs).join(members, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("posting"))
    counts = rows.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1")
    ordered = rows.join(counts, "posting").groupBy("id", "component", "n").agg(F.sort_array(F.collect_list(F.struct("length", "posting"))).alias("lists"))
    left = F.expr(f"n - ceil({MIN_PERCENT} * n / 100) + 1 - (n - size(lists))").cast("int")
    first = ordered.withColumn("left", left).where("left > 0").select("id", "component", F.explode(F.slice("lists", F.lit(1), F.col("left"))).alias("list"))
    return first.select("id", "component", "list.posting")


def _links_in_long_lists(shared: DataFrame, classes: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame | None:
    """Links between different ``groups``, by their smallest ids, within long lists; None if each list is in one group."""

    def mixed_lists(listed: DataFrame) -> DataFrame:
        return checkpointed(listed.groupBy("posting").agg(F.min("id").alias("leader"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("posting", "leader"))

    listed = _prefixes(shared).where(F.col("length") > SHORT_LIST).select("id", "posting").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = mixed_lists(listed)
    if mixed.isEmpty():
        return None
    listed = checkpointed(_rare_shared_shingles(checkpointed(listed.join(mixed, "posting").select("id", "component").distinct()), docs))
    mixed = mixed_lists(listed)
    if mixed.isEmpty():
        return None
    families = connected_components(listed.join(mixed, "posting").select(F.col("id").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("component", "family")
    members = families.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).join(classes.select("id", "n_shingles", "signature"), "id")
    members = checkpointed(members)
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.withColumn("cell", F.when(F.col("n") >= BLOCK_CLASSES, F.col("component")))
    cells = sizes.groupBy("family", "cell").agg(F.ceil(F.greatest(F.sum("n") / BLOCK_CLASSES, F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    cells = checkpointed(sizes.alias("s").join(cells.alias("c"), F.expr("s.family = c.family and s.cell <=> c.cell")).select("s.component", "s.family", "s.cell", "c.blocks"))
    members = members.join(cells, ["family", "component"]).withColumn("block", F.concat_ws(" ", "family", "cell", F.expr("pmod(xxhash64(id), blocks)")))
    blocks = checkpointed(members.select("family", "cell", "block").distinct())
    pairs = blocks.alias("x").join(blocks.alias("y"), F.expr("x.family = y.family and x.block <= y.block and (x.cell is null or not x.cell <=> y.cell)"))
    sides = checkpointed(pairs.select(F.col("x.block").alias("p"), F.col("y.block").alias("q"), F.explode(F.expr("if(x.block = y.block, array((x.block as block, 0 as side)), array((x.block as block, 0 as side), (y.block as block, 1 as side)))")).alias("of")).select("p", "q", "of.*"))
    rows = members.drop("n_shingles").join(_sets_of(checkpointed(members.select("id")), docs).withColumn("n_shingles", F.size("shingles").cast("long")), "id").join(sides, "block")
    return checkpointed(rows.select("p", "q", "id", "side", "component", "n_shingles", "signature", "shingles").groupBy("p", "q").applyInArrow(_link_blocks, "a long, b long"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(map_texts(docs, ["doc_id", "text"], _sketch, "doc_id long, n_shingles long, digest binary, signature array<long>"))
    same = sketches.where("digest is not null and doc_id is not null").groupBy("digest")
    classes = checkpointed(same.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    shared = _shared_postings(classes)
    links = checkpointed(_confirmed(checkpointed(_candidates(shared)), docs))
    groups = connected_components(links)
    more = _links_in_long_lists(shared, classes, groups, docs)
    named = classes.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    if more is not None:
        joined = connected_components(more).toDF("component_id", "joined")
        named = named.join(joined, "component_id", "left").select("digest", F.coalesce("joined", "component_id").alias("component_id"))
    known = F.col("doc_id").isNotNull()
    out = sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    return out.select("doc_id", "n_shingles", F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that represent their group, one row per id, with all their columns."""
    gone = group_near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    left = docs.join(gone, docs.doc_id.cast("long") == gone.gone, "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(left.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every text of ``documents``."""
    return group_near_duplicates(read_table(spark, root, "documents"))
