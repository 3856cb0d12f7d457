"""Connected components of a table of links, by random contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.workspace import checkpointed

# Links that one task works on. So few are merged at once, without further rounds.
TASK_LINKS = 100_000


def _small_sent(table: DataFrame, rows: int) -> DataFrame:
    """``table``, sent to all tasks when joined if it has at most ``rows`` rows and those are few."""
    return F.broadcast(table) if rows <= TASK_LINKS else table


def _merged(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``into``, the same id for a whole component, of links that are given in both directions."""
    batches = list(source)
    if batches:
        links = pa.Table.from_batches(batches).drop_null()
        ids = pa.chunked_array([*links["a"].chunks, *links["b"].chunks], links["a"].type).combine_chunks().dictionary_encode()
        a, b = ids.indices.to_numpy().reshape(2, -1)
        into = np.arange(len(ids.dictionary))
        while (into[a] != into[b]).any():
            np.minimum.at(into, into[a], into[b])
            while (into[into] != into).any():
                into = into[into]
        yield pa.RecordBatch.from_arrays([ids.dictionary, ids.dictionary.take(pa.array(into))], ["id", "into"])


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``).

    In each round every id is merged into the one that comes first, in an order
    drawn anew, among itself and its neighbours. Only links between different merged ids
    go on, so the tables shrink by a constant factor per round, whatever the
    shape of the links, and all rounds together write little more than the first.
    Hot ids are aggregated before the shuffle. Once a single task can hold the links that
    are left, it merges them all: every round costs the driver memory for
    its jobs and plans, however few links it has.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    merges: list[tuple[DataFrame, int]] = []
    while (left := both.count()) > TASK_LINKS:
        tasks = 1 + left // TASK_LINKS
        both = both.coalesce(tasks)
        turn = F.lit(len(merges))
        first = F.min(F.struct(F.xxhash64("b", turn).alias("order"), F.col("b").alias("id"))).alias("first")
        own = F.struct(F.xxhash64("a", turn).alias("order"), F.col("a").alias("id"))
        merged = checkpointed(both.groupBy("a").agg(first).select(F.col("a").alias("id"), F.least("first", own)["id"].alias("into"))).coalesce(tasks)
        merges.append((merged, left))
        of_a, of_b = (merged.toDF(x, f"into_{x}") for x in "ab")
        both = checkpointed(both.join(of_a, "a").join(of_b, "b").where("into_a != into_b").select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).distinct())
    kind = both.schema["a"].dataType.simpleString()
    found, rows = both.coalesce(1).mapInArrow(_merged, f"id {kind}, into {kind}"), left
    while merges:
        later = _small_sent(found.toDF("into", "last"), rows)
        merged, rows = merges.pop()
        found = merged.join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    found = checkpointed(found)
    smallest = found.groupBy("into").agg(F.min("id").alias("component"))
    return found.join(_small_sent(smallest, rows), "into").select("id", "component")
