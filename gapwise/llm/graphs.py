"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import stored


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: (node, root).

    ``links`` has two columns of long node ids; direction, repeats and self-links do not matter,
    and unlinked nodes are not returned. Alternates large-star and small-star steps: each hangs
    a node's neighbours on the smallest one, so chains shorten by halves and a hub only ever
    appears as many small rows, never as one collected list. The number of passes grows with the
    logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs, before = stored(pairs), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        large = (
            both.join(_smallest_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        small = large.join(_smallest_neighbour(large), "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        pairs = stored(small.distinct())
