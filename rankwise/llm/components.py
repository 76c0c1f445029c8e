"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Point every `b` and all its `a` at the least of them."""
    least = links.groupBy("b").agg(F.min("a").alias("root"))
    joined = links.join(least, "b")
    return (
        joined.select(F.col("root").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        .filter("a < b")
        .distinct()
    )


def _spread_least(links: DataFrame) -> DataFrame:
    """Point every greater neighbour of a node at the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (
        both.join(least, "a")
        .filter("b > a")
        .select(F.col("root").alias("a"), "b")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The component of every node that `links` (`a`, `b`: long) names.

    Returns `node` and `component`, the least node reachable. Nodes link to
    their least neighbour round after round until nothing changes; the number
    of rounds grows with the logarithm of the number of nodes. Self-links,
    repeats and either order of a pair are accepted; null ends are ignored.
    """
    state = stored(
        links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .filter("a < b")
        .distinct()
    )
    mark = None
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark = seen
        state = stored(_to_least(_spread_least(state)))
    roots = state.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return state.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
