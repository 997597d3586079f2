"""Preparing rentals: schema checks, renames, hour columns, flags and scopes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import (
    CHECKIN,
    DELAY,
    GAP,
    PRICE,
    RAW_DELAY,
    RAW_GAP,
    is_blocked,
    is_conflict,
    is_connect,
    is_late,
    nan_to_null,
    scope_filter,
)

DEFAULT_BUFFERS = (0, 1, 2, 3, 4)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail early, naming every missing column, instead of deep inside a plan."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def rename_columns(df: DataFrame) -> DataFrame:
    """Rename the raw delay and gap columns; names that are absent are skipped."""
    renames = {RAW_DELAY: DELAY, RAW_GAP: GAP}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def minutes_to_hours(df: DataFrame) -> DataFrame:
    """Add hour versions of the delay and gap; null stays null."""
    return df.withColumns(
        {
            "delay_at_checkout_hours": F.col(DELAY) / 60,
            "time_between_rentals_hours": F.col(GAP) / 60,
        }
    )


def prepare_rentals(rentals: DataFrame) -> DataFrame:
    """One row per rental with minutes, hours and the connect, conflict and late flags.

    NaN delays and gaps become null. The flags are never null. Every input row is kept,
    repeats included.
    """
    require_columns(rentals, [CHECKIN, RAW_DELAY, RAW_GAP], "rentals")
    price = F.col(PRICE).cast("double") if PRICE in rentals.columns else F.lit(None).cast("double")
    clean = rentals.select(
        "rental_id",
        CHECKIN,
        nan_to_null(RAW_DELAY).alias(RAW_DELAY),
        nan_to_null(RAW_GAP).alias(RAW_GAP),
        price.alias(PRICE),
    )
    out = minutes_to_hours(rename_columns(clean))
    out = out.withColumns(
        {
            "is_connect": is_connect(CHECKIN),
            "is_conflict": is_conflict(DELAY, GAP),
            "is_late": is_late(DELAY),
        }
    )
    return out.select(
        "rental_id",
        CHECKIN,
        DELAY,
        GAP,
        "delay_at_checkout_hours",
        "time_between_rentals_hours",
        "is_connect",
        "is_conflict",
        "is_late",
        PRICE,
    )


def filter_scope(rentals: DataFrame, scope: str) -> DataFrame:
    """Rows of a named scope: 'all' keeps every row, 'connect_only' the Connect check-ins."""
    predicate = scope_filter(scope)
    return rentals if scope == "all" else rentals.where(predicate)


def checkin_type_profile(rentals: DataFrame) -> DataFrame:
    """Each raw check-in type value, exactly as stored, with its row count and Connect flag."""
    return (
        rentals.groupBy(CHECKIN)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(CHECKIN, "n_rows", is_connect(CHECKIN).alias("is_connect"))
    )


def flag_blocked(rentals: DataFrame, buffers: Sequence[int] = DEFAULT_BUFFERS) -> DataFrame:
    """One row per rental and buffer: would a minimum gap of that many hours block it?"""
    grid = F.array(*[F.lit(b).cast("bigint") for b in buffers])
    return (
        rentals.select("rental_id", nan_to_null(RAW_GAP).alias("gap_min"))
        .withColumn("buffer_hours", F.explode(grid))
        .select(
            "rental_id",
            "buffer_hours",
            "gap_min",
            is_blocked("gap_min", F.col("buffer_hours")).alias("blocked_by_buffer"),
        )
    )
