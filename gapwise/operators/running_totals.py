"""Running totals over ordered rows without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import stored_step


def running_totals(rows: DataFrame, group: str, order: str, totals: Sequence[str]) -> DataFrame:
    """``rows`` with each column of ``totals`` replaced by its sum up to and including the row.

    Sums run inside each ``group`` in ascending ``order``; rows that tie are taken in any order, so
    aggregate them first. Neither column may be null. Rows are dealt by range: a part adds up its
    own rows and starts from the total of the parts before it. That table of starts is broadcast;
    it has at most one row for each part and group together, so ``group`` should have few values.
    """
    ranged = stored_step(rows.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()))
    sums = ranged.groupBy(group, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in totals])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in totals])
    so_far = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(starts), [group, "_part"])
        .withColumns({c: F.col(f"_{c}") + F.sum(c).over(so_far) for c in totals})
        .select(*rows.columns)
    )
