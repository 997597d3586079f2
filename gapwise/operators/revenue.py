"""Revenue that a buffer would put at risk, estimated from listed daily prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import SCOPES, is_connect
from gapwise.operators.features import TARGET
from gapwise.operators.rentals import DEFAULT_BUFFERS
from gapwise.operators.running_totals import running_totals
from gapwise.operators.scenarios import buffer_cells, by_scope, first_blocking_buffer, ratio, scenario_grid


def _numbered(cars: DataFrame) -> DataFrame:
    """The distinct car ids with their place in ascending order."""
    ids = cars.select("car_id").distinct().select(F.lit(0).alias("one_group"), "car_id", F.lit(1).alias("number"))
    return running_totals(ids, "one_group", "car_id", ["number"]).select("car_id", "number")


def link_by_order(rentals: DataFrame, listings: DataFrame) -> DataFrame:
    """(car_id, price) per rental car, for tables that share no key: the n-th car is the n-th listing.

    ``price`` is null for cars without a listing or without a listed price.
    """
    prices = listings.dropDuplicates(["car_id"]).select("car_id", F.col(TARGET).cast("double").alias("price"))
    numbered = _numbered(listings).join(prices, "car_id").select("number", "price")
    return _numbered(rentals).join(numbered, "number", "left").select("car_id", "price")


def revenue_at_risk(
    rentals: DataFrame, times: DataFrame, prices: DataFrame, buffers: Sequence[float] = DEFAULT_BUFFERS
) -> DataFrame:
    """Per buffer and scope, the revenue of all rentals and of those that the buffer would block.

    A rental earns its car's daily price for its booked days. ``times`` has one row per rental and
    ``prices`` one per car (car_id, price). ``n_unpriced`` counts the rentals without a price, booked
    times or a positive length; they add no revenue. Booked days are summed per car before prices are
    joined, so a car with very many rentals is only a few rows there.
    """
    ordered = sorted(buffers)
    seconds = (F.unix_micros("planned_end_at") - F.unix_micros("planned_start_at")) / 1e6
    days = F.when(seconds > 0, seconds / 86400)
    per_car = (
        rentals.join(times.select("rental_id", "planned_start_at", "planned_end_at"), "rental_id", "left")
        .select("car_id", is_connect().alias("c"), first_blocking_buffer(ordered).alias("fb"), days.alias("days"))
        .groupBy("car_id", "c", "fb")
        .agg(F.count(F.lit(1)).alias("cnt"), F.count("days").alias("timed"), F.sum("days").alias("days"))
    )
    priced = per_car.join(prices, "car_id", "left").withColumns(
        {
            "revenue": F.col("days") * F.col("price"),
            "unpriced": F.col("cnt") - F.when(F.col("price").isNotNull(), F.col("timed")).otherwise(0),
        }
    )
    reduced = priced.groupBy("c", "fb").agg(
        F.sum("cnt").alias("cnt"), F.sum("revenue").alias("psum"), F.sum("unpriced").alias("unpriced"), F.lit(False).alias("k")
    )
    scoped = by_scope(reduced, SCOPES)
    cells = buffer_cells(scoped, ["scope"], ordered)
    unpriced = scoped.groupBy("scope").agg(F.sum("unpriced").alias("n_unpriced"))
    # All three tables have a row per buffer and scope at most; the grid keeps empty scopes.
    found = cells.join(F.broadcast(unpriced), "scope").withColumnsRenamed(
        {"total_revenue": "revenue", "blocked_revenue": "revenue_blocked"}
    )
    grid = scenario_grid(rentals.limit(0), ordered, SCOPES).select("buffer_hours", "scope")
    none = F.lit(0).cast("bigint")
    return (
        grid.join(F.broadcast(found), ["buffer_hours", "scope"], "left")
        .select(
            "buffer_hours", "scope",
            *[F.coalesce(c, none).alias(c) for c in ("n_rentals", "n_unpriced")],
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("revenue", "revenue_blocked")],
        )
        .withColumn("revenue_blocked_ratio", ratio("revenue_blocked", "revenue"))
    )
