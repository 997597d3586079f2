"""Mix document sources to target shares that change in the course of training.

Every source has a weight, which sets how many words the mix takes from it, and a drift, which
sets when. Its rate of use changes in a straight line over training time 0..1; the integral up to a
time is the share of its words used by then. A document's place in its source's running total
of words, put through the inverse of that integral, is the time at which training reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.llm import running
from gapwise.llm.common import text_or_empty, written

WORD = r"[^\x20\x09-\x0D]+"
# By source in code point order, repeating: share of the mix, and change of the rate of use over
# the training (-1: falls to nothing, 0: constant, 1: rises from nothing).
WEIGHTS = (5.0, 2.0, 1.0)
DRIFTS = (-0.5, 0.0, 0.5)
DEMAND = 1.5
MOST_PASSES = 2


def _source_targets(cells: DataFrame) -> DataFrame:
    """(grp, source_size, target, drift): the words that the mix should take from each source.

    Targets share DEMAND times all words by weight, but none passes MOST_PASSES times its source;
    the excess goes to the others by weight. That is one common level: a source takes its weight
    times the level, or its limit. The level is the largest of the levels found by assuming that
    just the first sources by limit per weight are at their limits.
    """
    sources = cells.groupBy("grp").agg(F.sum("total").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("grp.source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1
    weighted = sources.withColumn("weight", F.element_at(F.lit(list(WEIGHTS)), turn)).withColumn(
        "drift", F.element_at(F.lit(list(DRIFTS)), turn)
    )
    limit = F.col("source_size") * F.lit(float(MOST_PASSES))
    filling = Window.orderBy(limit / F.col("weight"), F.col("grp.source")).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda x: F.coalesce(F.sum(x).over(filling), F.lit(0.0))
    level = (DEMAND * F.sum("source_size").over(everything) - sum_before(limit)) / (
        F.sum("weight").over(everything) - sum_before(F.col("weight"))
    )
    return (
        weighted.withColumn("level", level)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
        .select("grp", "source_size", "target", "drift")
    )


def _time_of(share: Column, drift: Column) -> Column:
    """The training time by which ``share`` of a source's words is used.

    Solves time + drift * (time**2 - time) = share.
    """
    rest = 1 - drift
    return 2 * share / (rest + F.sqrt(rest * rest + 4 * drift * share))


def mixture(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """When training reads each document: (row, size, source_size, target, times).

    ``row`` holds ``columns`` of ``docs``, by default all; ``size`` is its number of words, 0 for a null text.
    ``times`` has an entry in 0..1 for each pass that reads the document: none, one or two. A null
    source is a source of its own. The documents of a source are taken in a mixed order that
    is the same on every run, until half of the next one would pass the target.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD))
    rows = running.dealt(
        docs, F.col("source").alias("source"), [F.col("doc_id"), F.xxhash64("text")], size, columns
    )
    cells = running.cell_totals(rows)
    middles = F.transform(
        F.lit(list(range(MOST_PASSES))), lambda n: F.col("before") + n * F.col("source_size") + F.col("size") / 2
    )
    times = F.transform(
        F.filter(middles, lambda middle: middle <= F.col("target")),
        lambda middle: F.coalesce(_time_of(F.try_divide(middle, F.col("target")), F.col("drift")), F.lit(0.0)),
    )
    return running.placed(rows, cells.join(_source_targets(cells), "grp")).select(
        "row", "size", "source_size", "target", times.alias("times")
    )


def training_places(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``mixture`` with ``places``: where in the training order each pass reads the document, from 0.

    Places have no gaps and follow the times; at equal times the smaller ``doc_id`` comes first.
    """
    found = written(mixture(docs, columns).withColumn("n", F.monotonically_increasing_id()))
    passes = found.select("n", F.col("row.doc_id").alias("doc_id"), F.explode("times").alias("time"))
    # The low bits of such an id number the rows of a partition, and the partitions are in order.
    in_part = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    ordered = written(
        passes.orderBy("time", "doc_id", "n").select("n", F.spark_partition_id().alias("part"), in_part.alias("in_part"))
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("taken"))
    starts = parts.select("part", F.coalesce(F.sum("taken").over(earlier), F.lit(0)).alias("start"))
    places = ordered.join(F.broadcast(starts), "part").groupBy("n").agg(
        F.sort_array(F.collect_list(F.col("start") + F.col("in_part"))).alias("places")
    )
    none = F.array().cast("array<bigint>")
    return found.join(places, "n", "left").withColumn("places", F.coalesce("places", none)).drop("n")


def training_order(docs: DataFrame) -> DataFrame:
    """The mixed documents in training order, with the columns of ``docs``; repeats are rows."""
    return (
        mixture(docs)
        .select("row", F.explode("times").alias("time"))
        .orderBy("time", "row.doc_id")
        .select("row.*")
    )
