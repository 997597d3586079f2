"""The best buffer to the minute, without a grid of buffers to choose from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import CHECKIN, RAW_DELAY, RAW_GAP, SCOPE_ALL, SCOPES, is_conflict, is_connect, nan_to_null
from gapwise.operators.decision import RecommendationRule
from gapwise.operators.rentals import require_columns
from gapwise.operators.running_totals import running_totals

# Gaps beyond this many minutes are never blocked; a double no longer tells single minutes apart there.
LONGEST_GAP = 2.0**53


def exact_best_buffer(rentals: DataFrame, rule: RecommendationRule = RecommendationRule()) -> DataFrame:
    """Per scope, the shortest buffer in minutes that meets ``rule``, else the one with the best score.

    Returns (scope, buffer_minutes, blocked_ratio, conflicts_resolved_ratio, rule). The ratios only
    change where a buffer begins to block another rental, so those minutes are all that needs to be
    tried. Rentals are counted per such minute, and running totals over the minutes give the ratios.
    """
    require_columns(rentals, [CHECKIN, RAW_DELAY, RAW_GAP], "rentals")
    gap = nan_to_null(RAW_GAP)
    blocked_from = F.when(gap < LONGEST_GAP, F.greatest(F.floor(F.greatest(gap, F.lit(-1.0))) + 1, F.lit(0)))
    counts = (
        rentals.select(
            is_connect(CHECKIN).alias("connect"),
            blocked_from.cast("bigint").alias("buffer_minutes"),
            is_conflict(RAW_DELAY, RAW_GAP).cast("bigint").alias("conflict"),
        )
        .groupBy("connect", "buffer_minutes")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("conflict").alias("conflicts"))
    )
    every = F.array(*map(F.lit, SCOPES))
    none = rentals.sparkSession.createDataFrame(
        [(scope, 0, 0, 0) for scope in SCOPES], "scope string, buffer_minutes bigint, n bigint, conflicts bigint"
    )
    scoped = (
        counts.withColumn("scope", F.explode(F.when(F.col("connect"), every).otherwise(F.array(F.lit(SCOPE_ALL)))))
        .select(*none.columns)
        .union(none)
        .groupBy("scope", "buffer_minutes")
        .agg(F.sum("n").alias("n"), F.sum("conflicts").alias("conflicts"))
    )
    totals = scoped.groupBy("scope").agg(F.sum("n").alias("all_n"), F.sum("conflicts").alias("all_conflicts"))
    tried = running_totals(scoped.where("buffer_minutes IS NOT NULL"), "scope", "buffer_minutes", ["n", "conflicts"])
    blocked = F.coalesce(F.try_divide("n", "all_n"), F.lit(0.0))
    resolved = F.coalesce(F.try_divide("conflicts", "all_conflicts"), F.lit(0.0))
    ranked = tried.join(F.broadcast(totals), "scope").select(
        "scope",
        F.struct("buffer_minutes", blocked.alias("blocked_ratio"), resolved.alias("conflicts_resolved_ratio")).alias("row"),
        ((resolved >= rule.min_resolved) & (blocked <= rule.max_blocked)).alias("eligible"),
        (resolved - blocked).alias("score"),
    )
    minutes = F.col("row.buffer_minutes")
    best = ranked.groupBy("scope").agg(
        F.min_by("row", F.when(F.col("eligible"), minutes)).alias("threshold"),
        F.min_by("row", F.struct(-F.col("score"), minutes)).alias("score"),
    )
    return best.select("scope", F.coalesce("threshold", "score").alias("row"), F.col("threshold").isNull().alias("scored")).select(
        "scope", "row.*", F.when(F.col("scored"), "score").otherwise("threshold").alias("rule")
    )
