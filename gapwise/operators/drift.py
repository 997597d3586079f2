"""How far the cars in pricing requests have moved from the cars that the price model learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.operators import features as fe
from gapwise.operators.requests import valid_records
from gapwise.operators.running_totals import running_totals


def _counted(cars: DataFrame, records: DataFrame, columns: tuple[str, ...], kind: str) -> DataFrame:
    """(feature, v, n_cars, n_records): how often each value occurs on each side."""

    def values(rows: DataFrame, n_cars: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("v")) for c in columns])
        return rows.select(F.inline(pairs)).where("v IS NOT NULL").select(
            "feature", "v", F.lit(n_cars).alias("n_cars"), F.lit(1 - n_cars).alias("n_records")
        )

    both = values(cars, 1).unionByName(values(records, 0))
    return both.groupBy("feature", "v").agg(F.sum("n_cars").alias("n_cars"), F.sum("n_records").alias("n_records"))


def feature_drift(cars: DataFrame, requests: DataFrame) -> DataFrame:
    """Per feature of the price model, the distance between listed and requested cars.

    Returns (feature, role, n_cars, n_records, distance, unseen_ratio). The distance is 0 for equal
    distributions and 1 for disjoint ones: the largest gap between the cumulative shares of a number,
    or half the summed difference between the shares of a category. ``unseen_ratio`` is the share
    of requested categories that no priced car has. Only valid requests count; values missing on
    either side are skipped, and a side without values leaves the distance null.
    """
    roles = fe.feature_roles(cars)
    sides = ("n_cars", "n_records")
    priced, records = fe.labelled_rows(cars), valid_records(requests)

    def shares(rows: DataFrame, totals: DataFrame) -> DataFrame:
        """The part of its side's values that each count stands for; ``totals`` has a row per feature."""
        named = totals.select("feature", *[F.col(c).alias(f"all_{c}") for c in sides])
        return rows.join(F.broadcast(named), "feature").withColumn(
            "gap", F.abs(F.try_divide("n_cars", "all_n_cars") - F.try_divide("n_records", "all_n_records"))
        )

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in sides])

    found = cars.sparkSession.createDataFrame(
        [], "feature string, n_cars bigint, n_records bigint, distance double, unseen_ratio double"
    )
    if roles.numeric:
        counts = _counted(priced, records, roles.numeric, "double")
        totals = summed(counts)
        gaps = shares(running_totals(counts, "feature", "v", sides), totals).groupBy("feature").agg(F.max("gap").alias("distance"))
        found = found.unionByName(totals.join(gaps, "feature"), allowMissingColumns=True)
    if roles.categorical:
        counts = _counted(priced, records, roles.categorical, "string")
        totals = summed(counts)
        unseen = F.sum(F.when(F.col("n_cars") == 0, F.col("n_records")).otherwise(0))
        gaps = shares(counts, totals).groupBy("feature").agg(
            (F.sum("gap") / 2).alias("distance"), F.try_divide(unseen, F.first("all_n_records")).alias("unseen_ratio")
        )
        found = found.unionByName(totals.join(gaps, "feature"))
    named = fe.feature_roles_table(cars).select(F.col("column_name").alias("feature"), "role")
    return named.join(found, "feature", "left").select(
        "feature", "role", *[F.coalesce(c, F.lit(0)).alias(c) for c in sides], "distance", "unseen_ratio"
    )
