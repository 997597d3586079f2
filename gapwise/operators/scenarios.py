"""Buffer what-if analysis: how a minimum gap between rentals trades blocked rentals and
revenue against resolved late-return conflicts.

Rules, per rental row (repeats count, NaN is null):

* connect: lower-cased check-in type equals 'connect' (see ``is_connect``);
* conflict: delay (0 when missing) > gap; never with a missing gap;
* blocked at buffer b: gap < 60 * b; never with a missing gap.

For a grid of buffers and scopes, each cell reports the rentals in scope and the shares
blocked, in conflict, of conflicts resolved (blocked) and of revenue blocked.

Plan shape: the rentals are scanned once. Each row is reduced to a few small keys - connect,
conflict and the index of the first buffer that blocks it - and aggregated, so the partial
aggregate on each partition emits at most 4 * (len(buffers) + 1) rows whatever the data size
or key skew. Only those rows are shuffled; they are then expanded over scopes and buffers,
summed per cell, and joined to the grid so that empty scopes keep their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.functions.rental_exprs import (
    CHECKIN,
    PRICE,
    RAW_DELAY,
    RAW_GAP,
    SCOPE_ALL,
    SCOPES,
    is_conflict,
    is_connect,
    nan_to_null,
)
from gapwise.operators.rentals import DEFAULT_BUFFERS, require_columns

SCENARIO_COLUMNS = (
    "buffer_hours",
    "scope",
    "n_rentals",
    "blocked_ratio",
    "revenue_blocked_ratio",
    "conflict_ratio",
    "conflicts_resolved_ratio",
)

# Fractional grid: 0 to 4 hours in quarter-hour steps.
QUARTER_HOUR_BUFFERS = tuple(i / 4 for i in range(17))


def _buffer_type(buffers: Sequence[float]) -> T.DataType:
    return T.LongType() if all(float(b).is_integer() for b in buffers) else T.DoubleType()


def _check_grid(buffers: Sequence[float], scopes: Sequence[str]) -> list[float]:
    if not buffers:
        raise ValueError("The buffer grid is empty")
    for scope in scopes:
        if scope not in SCOPES:
            raise ValueError(f"Unknown scope {scope!r}; expected one of {', '.join(SCOPES)}")
    ordered = sorted(set(float(b) for b in buffers))
    if len(ordered) != len(buffers):
        raise ValueError("Buffers must be distinct")
    return ordered


def first_blocking_buffer(ordered: Sequence[float]) -> F.Column:
    """Index of the first buffer (ascending) that blocks a rental; their number if none does."""
    # That is the number of buffers whose minutes do not exceed the gap: a longer buffer blocks
    # all that a shorter one does.
    gap = nan_to_null(RAW_GAP)
    return F.when(gap.isNull(), F.lit(len(ordered))).otherwise(
        sum((F.when(F.lit(60.0 * b) <= gap, 1).otherwise(0) for b in ordered), F.lit(0))
    )


def by_scope(rows: DataFrame, scopes: Sequence[str] = SCOPES) -> DataFrame:
    """Each row once for every scope it belongs to; ``c`` tells Connect rentals."""
    everywhere, elsewhere = (
        F.array(*[F.lit(s) for s in SCOPES if s in scopes and (s == SCOPE_ALL or connect)]) for connect in (True, False)
    )
    return rows.withColumn("scope", F.explode(F.when(F.col("c"), everywhere).otherwise(elsewhere)))


def buffer_cells(reduced: DataFrame, group: Sequence[str], ordered: Sequence[float]) -> DataFrame:
    """Counts and revenue per group and buffer, from rentals reduced to few rows.

    ``reduced`` has the ``group`` columns, ``k`` (conflict), ``fb`` (see ``first_blocking_buffer``),
    ``cnt`` rentals and their revenue ``psum``.
    """
    buffers = F.array(*[F.lit(b).cast(_buffer_type(ordered)) for b in ordered])
    expanded = reduced.select("*", F.posexplode(buffers).alias("j", "buffer_hours"))
    cnt, psum, conflict, blocked = F.col("cnt"), F.col("psum"), F.col("k"), F.col("fb") <= F.col("j")
    return expanded.groupBy(*group, "j", "buffer_hours").agg(
        F.sum(cnt).cast("bigint").alias("n_rentals"),
        F.sum(F.when(blocked, cnt).otherwise(0)).cast("bigint").alias("n_blocked"),
        F.sum(F.when(conflict, cnt).otherwise(0)).cast("bigint").alias("n_conflicts"),
        F.sum(F.when(conflict & blocked, cnt).otherwise(0)).cast("bigint").alias("n_resolved"),
        F.coalesce(F.sum(F.when(blocked, psum)), F.lit(0.0)).alias("blocked_revenue"),
        F.coalesce(F.sum(psum), F.lit(0.0)).alias("total_revenue"),
    )


def scenario_counts(
    rentals: DataFrame,
    buffers: Sequence[float] = DEFAULT_BUFFERS,
    scopes: Sequence[str] = SCOPES,
) -> DataFrame:
    """Counts and sums per (buffer_hours, scope) cell, one row per cell, empty scopes kept.

    Columns: buffer_hours, scope, n_rentals, n_blocked, n_conflicts, n_resolved,
    blocked_revenue, total_revenue (both null when the input has no price column), has_price.
    """
    require_columns(rentals, [CHECKIN, RAW_DELAY, RAW_GAP], "rentals")
    ordered = _check_grid(buffers, scopes)
    has_price = PRICE in rentals.columns
    spark = rentals.sparkSession
    price = nan_to_null(F.col(PRICE).cast("double")) if has_price else F.lit(None).cast("double")

    reduced = (
        rentals.select(
            is_connect(CHECKIN).alias("c"),
            is_conflict(RAW_DELAY, RAW_GAP).alias("k"),
            first_blocking_buffer(ordered).alias("fb"),
            price.alias("p"),
        )
        .groupBy("c", "k", "fb")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("p").alias("psum"))
    )

    cells = buffer_cells(by_scope(reduced, scopes), ["scope"], ordered).drop("buffer_hours")
    btype = _buffer_type(ordered)
    grid_rows = [
        (j, (int(b) if isinstance(btype, T.LongType) else float(b)), s)
        for s in scopes
        for j, b in enumerate(ordered)
    ]
    grid_schema = T.StructType(
        [
            T.StructField("j", T.IntegerType(), False),
            T.StructField("buffer_hours", btype, False),
            T.StructField("scope", T.StringType(), False),
        ]
    )
    grid = spark.createDataFrame(grid_rows, grid_schema)
    # Both sides hold at most one row per grid cell, so the broadcast is bounded by the grid.
    joined = grid.join(F.broadcast(cells), ["j", "scope"], "left")
    zero = F.lit(0).cast("bigint")
    revenue_zero = F.lit(0.0) if has_price else F.lit(None).cast("double")
    return joined.select(
        "buffer_hours",
        "scope",
        F.coalesce("n_rentals", zero).cast("bigint").alias("n_rentals"),
        F.coalesce("n_blocked", zero).cast("bigint").alias("n_blocked"),
        F.coalesce("n_conflicts", zero).cast("bigint").alias("n_conflicts"),
        F.coalesce("n_resolved", zero).cast("bigint").alias("n_resolved"),
        F.coalesce("blocked_revenue", revenue_zero).alias("blocked_revenue"),
        F.coalesce("total_revenue", revenue_zero).alias("total_revenue"),
        F.lit(has_price).alias("has_price"),
    )


def ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def revenue_ratio_expr() -> F.Column:
    """Blocked over total revenue; 0.0 for a zero total; null when prices are unknown,
    except 0.0 in an empty scope."""
    return (
        F.when(F.col("n_rentals") == 0, F.lit(0.0))
        .when(~F.col("has_price"), F.lit(None).cast("double"))
        .when(F.col("total_revenue") != 0, F.col("blocked_revenue") / F.col("total_revenue"))
        .otherwise(F.lit(0.0))
    )


def buffer_scenarios(
    rentals: DataFrame,
    buffers: Sequence[float] = DEFAULT_BUFFERS,
    scopes: Sequence[str] = SCOPES,
) -> DataFrame:
    """The scenario table: one row per (buffer_hours, scope) with its rental count and ratios."""
    counts = scenario_counts(rentals, buffers, scopes)
    return counts.select(
        "buffer_hours",
        "scope",
        "n_rentals",
        ratio("n_blocked", "n_rentals").alias("blocked_ratio"),
        revenue_ratio_expr().alias("revenue_blocked_ratio"),
        ratio("n_conflicts", "n_rentals").alias("conflict_ratio"),
        ratio("n_resolved", "n_conflicts").alias("conflicts_resolved_ratio"),
    )


def scenario_grid(
    rentals: DataFrame,
    buffers: Sequence[float] = DEFAULT_BUFFERS,
    scopes: Sequence[str] = SCOPES,
) -> DataFrame:
    """Every buffer paired with every scope, with the scope's rental count; empty scopes kept."""
    return scenario_counts(rentals, buffers, scopes).select("buffer_hours", "scope", "n_rentals")


def blocked_ratio(rentals: DataFrame, buffer_hours: float = 2, scope: str = SCOPE_ALL) -> DataFrame:
    """Rentals in scope and the share a minimum gap of ``buffer_hours`` would block."""
    counts = scenario_counts(rentals, [buffer_hours], [scope])
    return counts.select(
        "buffer_hours", "scope", "n_rentals", ratio("n_blocked", "n_rentals").alias("blocked_ratio")
    )


def conflict_ratio(rentals: DataFrame, scopes: Sequence[str] = SCOPES) -> DataFrame:
    """Per scope, the share of rentals whose delay exceeds the planned gap before them."""
    counts = scenario_counts(rentals, [0], scopes)
    return counts.select(
        "scope", "n_rentals", "n_conflicts", ratio("n_conflicts", "n_rentals").alias("conflict_ratio")
    )


def conflicts_resolved_ratio(
    rentals: DataFrame, buffer_hours: float = 2, scope: str = SCOPE_ALL
) -> DataFrame:
    """The share of conflicting rentals that a buffer would block ('resolved')."""
    counts = scenario_counts(rentals, [buffer_hours], [scope])
    return counts.select(
        "buffer_hours",
        "scope",
        "n_conflicts",
        "n_resolved",
        ratio("n_resolved", "n_conflicts").alias("conflicts_resolved_ratio"),
    )


def revenue_blocked_ratio(
    rentals: DataFrame, buffer_hours: float = 2, scope: str = SCOPE_ALL
) -> DataFrame:
    """The share of rental revenue carried by the rentals a buffer would block."""
    counts = scenario_counts(rentals, [buffer_hours], [scope])
    return counts.select(
        "buffer_hours",
        "scope",
        "blocked_revenue",
        "total_revenue",
        revenue_ratio_expr().alias("revenue_blocked_ratio"),
    )


def scenario_schema(buffer_type: T.DataType = T.LongType()) -> T.StructType:
    """Declared types of a stored scenario table."""
    return T.StructType(
        [
            T.StructField("buffer_hours", buffer_type),
            T.StructField("scope", T.StringType()),
            T.StructField("n_rentals", T.LongType()),
            T.StructField("blocked_ratio", T.DoubleType()),
            T.StructField("revenue_blocked_ratio", T.DoubleType()),
            T.StructField("conflict_ratio", T.DoubleType()),
            T.StructField("conflicts_resolved_ratio", T.DoubleType()),
        ]
    )


def scenarios_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A scenario table from literal rows, for tests and what-if inputs."""
    return spark.createDataFrame(rows, scenario_schema())


def segment_scenarios(
    rentals: DataFrame,
    segment: str,
    buffers: Sequence[float] = DEFAULT_BUFFERS,
) -> DataFrame:
    """The what-if per value of a segment column (null is its own segment), one row per
    (segment, buffer_hours) with the scenario ratios.

    Rows are reduced to (segment, conflict, first blocking buffer) and aggregated map-side
    before any shuffle, so a segment holding most rentals costs one row per partition. The
    expansion over buffers then runs on that reduced table.
    """
    require_columns(rentals, [segment, RAW_DELAY, RAW_GAP], "rentals")
    ordered = _check_grid(buffers, [SCOPE_ALL])
    has_price = PRICE in rentals.columns
    price = nan_to_null(F.col(PRICE).cast("double")) if has_price else F.lit(None).cast("double")
    reduced = (
        rentals.select(
            F.col(segment).alias("segment"),
            is_conflict(RAW_DELAY, RAW_GAP).alias("k"),
            first_blocking_buffer(ordered).alias("fb"),
            price.alias("p"),
        )
        .groupBy("segment", "k", "fb")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("p").alias("psum"))
    )
    counts = buffer_cells(reduced, ["segment"], ordered).withColumn("has_price", F.lit(has_price))
    return counts.select(
        "segment",
        "buffer_hours",
        "n_rentals",
        ratio("n_blocked", "n_rentals").alias("blocked_ratio"),
        revenue_ratio_expr().alias("revenue_blocked_ratio"),
        ratio("n_conflicts", "n_rentals").alias("conflict_ratio"),
        ratio("n_resolved", "n_conflicts").alias("conflicts_resolved_ratio"),
    )


__all__ = [
    "QUARTER_HOUR_BUFFERS",
    "SCENARIO_COLUMNS",
    "blocked_ratio",
    "buffer_cells",
    "buffer_scenarios",
    "by_scope",
    "conflict_ratio",
    "conflicts_resolved_ratio",
    "first_blocking_buffer",
    "ratio",
    "revenue_blocked_ratio",
    "scenario_counts",
    "scenario_grid",
    "scenario_schema",
    "segment_scenarios",
]
