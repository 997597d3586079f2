"""Would the buffer recommended from the past have kept its promise afterwards?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import RAW_DELAY, RAW_GAP, SCOPES, is_conflict, is_connect
from gapwise.operators.decision import RecommendationRule, recommend_buffer
from gapwise.operators.rentals import DEFAULT_BUFFERS
from gapwise.operators.scenarios import buffer_cells, by_scope, first_blocking_buffer, ratio

_COUNTS = ("n_rentals", "n_blocked", "n_conflicts", "n_resolved")


def buffer_backtest(
    rentals: DataFrame,
    times: DataFrame,
    rule: RecommendationRule = RecommendationRule(),
    buffers: Sequence[float] = DEFAULT_BUFFERS,
) -> DataFrame:
    """Per month and scope, the buffer that all earlier months recommend and how it did that month.

    Months follow the booked start in UTC. ``holds`` tells whether the month's own ratios meet
    ``rule``. The rentals are reduced to counts per month in one pass; all that follows runs on a few
    rows per month.
    """
    ordered = sorted(buffers)
    # Dates from days since 1970, so that the session's time zone does not matter.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("planned_start_at") / 86400).cast("int"))
    reduced = (
        rentals.join(times.where("planned_start_at IS NOT NULL").select("rental_id", "planned_start_at"), "rental_id")
        .select(
            F.trunc(day, "month").alias("month"),
            is_connect().alias("c"),
            is_conflict(RAW_DELAY, RAW_GAP).alias("k"),
            first_blocking_buffer(ordered).alias("fb"),
        )
        .groupBy("month", "c", "k", "fb")
        .agg(F.count(F.lit(1)).alias("cnt"), F.lit(None).cast("double").alias("psum"))
    )
    # A month without rentals in a scope still has its row there.
    none = reduced.select("month").distinct().select(
        "month", F.lit(True).alias("c"), F.lit(False).alias("k"), F.lit(len(ordered)).alias("fb"),
        F.lit(0).cast("bigint").alias("cnt"), F.lit(None).cast("double").alias("psum"),
    )
    cells = buffer_cells(by_scope(reduced.unionByName(none), SCOPES), ["month", "scope"], ordered)
    earlier = Window.partitionBy("scope", "buffer_hours").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    both = cells.select(
        "month", "scope", "buffer_hours", *_COUNTS, *[F.sum(c).over(earlier).alias(f"past_{c}") for c in _COUNTS]
    ).where("past_n_rentals IS NOT NULL")
    past = both.select(
        F.struct("month", "scope").alias("cell"),
        "buffer_hours",
        ratio("past_n_blocked", "past_n_rentals").alias("blocked_ratio"),
        ratio("past_n_resolved", "past_n_conflicts").alias("conflicts_resolved_ratio"),
    )
    advised = recommend_buffer(past, rule, group="cell").select(
        "cell.*", "buffer_hours", "rule", F.col("blocked_ratio").alias("past_blocked_ratio"),
        F.col("conflicts_resolved_ratio").alias("past_resolved_ratio"),
    )
    now = both.select(
        "month", "scope", "buffer_hours", "n_rentals", ratio("n_blocked", "n_rentals").alias("blocked_ratio"),
        ratio("n_resolved", "n_conflicts").alias("conflicts_resolved_ratio"),
    )
    holds = (F.col("conflicts_resolved_ratio") >= rule.min_resolved) & (F.col("blocked_ratio") <= rule.max_blocked)
    return advised.join(now, ["month", "scope", "buffer_hours"]).select(
        "month", "scope", "buffer_hours", "rule", "past_blocked_ratio", "past_resolved_ratio", "n_rentals",
        "blocked_ratio", "conflicts_resolved_ratio", holds.alias("holds"),
    )
