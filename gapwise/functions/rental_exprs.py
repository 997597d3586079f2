"""Row-level rental rules as Spark column expressions.

A delay is the checkout delay in minutes (negative when early) and a gap the planned minutes
between the previous rental and this one. NaN means missing, like null, so every rule first
turns NaN into null: in Spark ``NaN > 0`` is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_DELAY = "delay_at_checkout_in_minutes"
RAW_GAP = "time_delta_with_previous_rental_in_minutes"
CHECKIN = "checkin_type"
PRICE = "rental_price"

# Names given to the delay and gap columns once renamed.
DELAY = "delay_at_checkout_min"
GAP = "gap_min"

# Scope names and the rule each applies.
SCOPE_ALL = "all"
SCOPE_CONNECT = "connect_only"
SCOPES = (SCOPE_ALL, SCOPE_CONNECT)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Null for NaN, the value otherwise."""
    col = as_column(c)
    return F.when(~F.isnan(col), col)


def is_connect(checkin: str | Column = CHECKIN) -> Column:
    """Check-in type in lower case equals 'connect' exactly (no trimming); null is false."""
    return F.lower(as_column(checkin)).eqNullSafe(F.lit("connect"))


def is_conflict(delay: str | Column, gap: str | Column) -> Column:
    """Delay (0 when missing) strictly exceeds the gap; a missing gap is never a conflict."""
    d = F.coalesce(nan_to_null(delay), F.lit(0.0))
    return F.coalesce(d > nan_to_null(gap), F.lit(False))


def is_late(delay: str | Column) -> Column:
    """Delay strictly positive; a missing delay is not late."""
    return F.coalesce(nan_to_null(delay) > 0, F.lit(False))


def is_blocked(gap: str | Column, buffer_hours: float | Column) -> Column:
    """A minimum gap of ``buffer_hours`` blocks the rental when its gap is strictly shorter."""
    minutes = (F.lit(buffer_hours) if not isinstance(buffer_hours, Column) else buffer_hours) * 60
    return F.coalesce(nan_to_null(gap) < minutes, F.lit(False))


def scope_filter(scope: str, checkin: str | Column = CHECKIN) -> Column:
    """Predicate of a named scope; an unknown name is an error rather than 'all'."""
    if scope == SCOPE_ALL:
        return F.lit(True)
    if scope == SCOPE_CONNECT:
        return is_connect(checkin)
    raise ValueError(f"Unknown scope {scope!r}; expected one of {', '.join(SCOPES)}")
