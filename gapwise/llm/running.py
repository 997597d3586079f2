"""Running totals inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.llm.common import stored

# Each group is cut into so many cells by the leading bits of a hash.
CELL_BITS = 12


def dealt(
    df: DataFrame, group: Column, identity: list[Column], size: Column, columns: list[str] | None = None
) -> DataFrame:
    """Rows as (row, grp, cell, place, size): ``place`` is a struct that orders the rows of a group.

    ``row`` holds ``columns`` of ``df``, by default all.

    The order is by a hash of ``identity``, then ``identity`` itself, so it is mixed but the same
    on every run; rows equal in all of it are interchangeable. Nulls are ordinary group values.
    """
    mixed = F.xxhash64(*identity)
    return df.select(
        F.struct(*(columns or df.columns)).alias("row"),
        F.struct(group).alias("grp"),
        F.shiftrightunsigned(mixed, 64 - CELL_BITS).alias("cell"),
        F.struct(mixed, *identity).alias("place"),
        size.cast("long").alias("size"),
    )


def cell_totals(rows: DataFrame) -> DataFrame:
    """(grp, cell, total, base): the size of each cell and of all cells before it in its group."""
    totals = stored(rows.groupBy("grp", "cell").agg(F.sum("size").alias("total")))
    earlier = Window.partitionBy("grp").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("base", F.coalesce(F.sum("total").over(earlier), F.lit(0)))


def placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``before``, the total size of the earlier rows of the group, and the columns of ``cells``."""
    earlier = Window.partitionBy("grp", "cell").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(cells, ["grp", "cell"]).withColumn(
        "before", F.col("base") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    )
