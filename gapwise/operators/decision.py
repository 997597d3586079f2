"""Decisions over a scenario table: scores, status labels, the recommended buffer per scope and
the reshaped tables a dashboard shows.

A scenario table has one row per (buffer_hours, scope) cell - a few dozen rows - so these
operators run on tiny inputs. Joins broadcast the per-scope side, which holds one row per
scope. Recommendations per segment rank within a window partitioned by segment, each holding
one row per buffer, so they stay distributed however many segments there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwise.functions.display import percent_label, round_half_even
from gapwise.functions.rental_exprs import SCOPE_ALL, SCOPES

# Status labels of a scenario, best first.
OPTIMAL = "optimal"
ACCEPTABLE = "acceptable"
RISKY = "risqué"


@dataclass(frozen=True)
class StatusThresholds:
    """Inclusive bounds of the 'optimal' and 'acceptable' labels."""

    optimal_max_blocked: float = 0.05
    optimal_min_resolved: float = 0.8
    acceptable_max_blocked: float = 0.10
    acceptable_min_resolved: float = 0.6


@dataclass(frozen=True)
class RecommendationRule:
    """A buffer is eligible when it resolves enough conflicts without blocking too many rentals."""

    min_resolved: float = 0.8
    max_blocked: float = 0.07


def score_expr() -> F.Column:
    """Resolved-conflict share minus blocked-rental share, unrounded."""
    return F.col("conflicts_resolved_ratio") - F.col("blocked_ratio")


def status_expr(t: StatusThresholds = StatusThresholds()) -> F.Column:
    """'optimal', 'acceptable' or 'risqué'; a null ratio gives 'risqué'."""
    b, r = F.col("blocked_ratio"), F.col("conflicts_resolved_ratio")
    return (
        F.when((b <= t.optimal_max_blocked) & (r >= t.optimal_min_resolved), F.lit(OPTIMAL))
        .when((b <= t.acceptable_max_blocked) & (r >= t.acceptable_min_resolved), F.lit(ACCEPTABLE))
        .otherwise(F.lit(RISKY))
    )


def classify_scenario(scenarios: DataFrame, thresholds: StatusThresholds = StatusThresholds()) -> DataFrame:
    return scenarios.select(
        "buffer_hours", "scope", "blocked_ratio", "conflicts_resolved_ratio", status_expr(thresholds).alias("status")
    )


def scenario_score(scenarios: DataFrame) -> DataFrame:
    return scenarios.select("buffer_hours", "scope", score_expr().alias("score"))


def recommend_buffer(
    scenarios: DataFrame, rule: RecommendationRule = RecommendationRule(), group: str = "scope"
) -> DataFrame:
    """One row per scope (or per value of ``group``, such as a segment): the smallest eligible
    buffer, else the best-scoring one.

    Ranking within a group: eligible rows first; among ineligible rows, higher score first
    (unrounded doubles); then the smaller buffer. ``rule`` names the branch that chose the row.
    The window is partitioned by the group, and each group holds one row per buffer.
    """
    eligible = (F.col("conflicts_resolved_ratio") >= rule.min_resolved) & (
        F.col("blocked_ratio") <= rule.max_blocked
    )
    eligible = F.coalesce(eligible, F.lit(False))
    ranked = scenarios.withColumns({"_eligible": eligible, "_score": score_expr()})
    order = Window.partitionBy(group).orderBy(
        F.col("_eligible").desc(),
        F.when(~F.col("_eligible"), F.col("_score")).desc_nulls_last(),
        F.col("buffer_hours").asc(),
    )
    return (
        ranked.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(
            group,
            "buffer_hours",
            "blocked_ratio",
            "conflicts_resolved_ratio",
            F.when(F.col("_eligible"), F.lit("threshold")).otherwise(F.lit("score")).alias("rule"),
        )
    )


def compare_to_recommendation(scenarios: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Each scenario with its scope's recommended buffer and ratios, and whether it is that one."""
    recs = recommendations.select(
        "scope",
        F.col("buffer_hours").alias("rec_buffer_hours"),
        F.col("blocked_ratio").alias("rec_blocked_ratio"),
        F.col("conflicts_resolved_ratio").alias("rec_resolved_ratio"),
    )
    # One row per scope on the broadcast side.
    joined = scenarios.join(F.broadcast(recs), "scope", "left")
    return joined.withColumn("rec_match", F.col("buffer_hours") == F.col("rec_buffer_hours"))


def scenario_report(
    scenarios: DataFrame,
    thresholds: StatusThresholds = StatusThresholds(),
    rule: RecommendationRule = RecommendationRule(),
) -> DataFrame:
    """Every scenario with its score, status and how it compares with the recommendation."""
    compared = compare_to_recommendation(scenarios, recommend_buffer(scenarios, rule))
    return compared.select(
        "buffer_hours",
        "scope",
        "blocked_ratio",
        "conflicts_resolved_ratio",
        score_expr().alias("score"),
        status_expr(thresholds).alias("status"),
        "rec_buffer_hours",
        "rec_blocked_ratio",
        "rec_resolved_ratio",
        "rec_match",
    )


def scenario_lookup(scenarios: DataFrame, buffer_hours: float = 2, scope: str = SCOPE_ALL) -> DataFrame:
    """The one scenario row with this key; an absent pair raises ``LookupError``."""
    row = scenarios.where((F.col("buffer_hours") == F.lit(buffer_hours)) & (F.col("scope") == F.lit(scope)))
    if row.isEmpty():
        raise LookupError(f"No scenario for buffer_hours={buffer_hours!r}, scope={scope!r}")
    return row


def scenario_summary(scenarios: DataFrame) -> DataFrame:
    """Display table: percentages, labels and the score in percent to one decimal (half even)."""
    blocked_pct = F.col("blocked_ratio") * 100
    resolved_pct = F.col("conflicts_resolved_ratio") * 100
    return scenarios.select(
        "scope",
        "buffer_hours",
        blocked_pct.alias("blocked_pct"),
        resolved_pct.alias("resolved_pct"),
        round_half_even(score_expr() * 100, 1).alias("score_pct"),
        percent_label(blocked_pct, 1).alias("blocked_label"),
        percent_label(resolved_pct, 1).alias("resolved_label"),
    )


def scenario_unpivot(scenarios: DataFrame, scope: str = SCOPE_ALL) -> DataFrame:
    """Long (buffer_hours, metric, value) rows of one scope's two percentages; nulls kept."""
    _check_scope(scope)
    wide = scenarios.where(F.col("scope") == scope).select(
        "buffer_hours",
        (F.col("blocked_ratio") * 100).alias("blocked_pct"),
        (F.col("conflicts_resolved_ratio") * 100).alias("resolved_pct"),
    )
    return wide.unpivot("buffer_hours", ["blocked_pct", "resolved_pct"], "metric", "value")


def scenario_domain(scenarios: DataFrame) -> DataFrame:
    """The scopes and buffers a scenario table holds, for selectors."""
    return scenarios.agg(
        F.sort_array(F.collect_set("scope")).alias("scopes"),
        F.sort_array(F.collect_set("buffer_hours")).alias("buffers"),
        F.min("buffer_hours").alias("min_buffer"),
        F.max("buffer_hours").alias("max_buffer"),
    )


def tradeoff_curve(scenarios: DataFrame, scope: str = SCOPE_ALL) -> DataFrame:
    """One scope's scenarios in buffer order with the three shares as percentages."""
    _check_scope(scope)
    return (
        scenarios.where(F.col("scope") == scope)
        .select(
            "buffer_hours",
            (F.col("blocked_ratio") * 100).alias("blocked_pct"),
            (F.col("conflicts_resolved_ratio") * 100).alias("resolved_pct"),
            (F.col("revenue_blocked_ratio") * 100).alias("revenue_blocked_pct"),
        )
        .orderBy("buffer_hours")
    )


def _check_scope(scope: str) -> None:
    if scope not in SCOPES:
        raise ValueError(f"Unknown scope {scope!r}; expected one of {', '.join(SCOPES)}")
