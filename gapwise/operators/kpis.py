"""Headline delay figures over rentals: late share, conflict share, delay range.

Each is one global aggregate: a partial aggregate per partition and a single-row merge, so the
rentals are scanned once and nothing larger than one row per partition is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import (
    CHECKIN,
    RAW_DELAY,
    RAW_GAP,
    SCOPE_ALL,
    SCOPE_CONNECT,
    is_conflict,
    is_connect,
    is_late,
    nan_to_null,
)
from gapwise.operators.rentals import require_columns


def _share(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def late_rate(rentals: DataFrame) -> DataFrame:
    """Late rentals over all rentals, those with no recorded delay included."""
    require_columns(rentals, [RAW_DELAY], "rentals")
    agg = rentals.agg(
        F.count(F.lit(1)).alias("n_rentals"),
        F.count_if(is_late(RAW_DELAY)).alias("n_late"),
    )
    return agg.select("n_rentals", "n_late", _share(F.col("n_late"), F.col("n_rentals")).alias("late_rate"))


def conflict_share(rentals: DataFrame) -> DataFrame:
    """The conflict rate and its complement as two labelled rows."""
    require_columns(rentals, [RAW_DELAY, RAW_GAP], "rentals")
    rate = rentals.agg(
        _share(F.count_if(is_conflict(RAW_DELAY, RAW_GAP)), F.count(F.lit(1))).alias("rate")
    )
    return rate.select(
        F.inline(
            F.array(
                F.struct(F.lit("Conflict").alias("label"), F.col("rate").alias("share")),
                F.struct(F.lit("No conflict").alias("label"), (1 - F.col("rate")).alias("share")),
            )
        )
    )


def delay_kpis(rentals: DataFrame) -> DataFrame:
    """Row count, late share, conflict share and the range of recorded delays."""
    require_columns(rentals, [RAW_DELAY, RAW_GAP], "rentals")
    delay = nan_to_null(RAW_DELAY)
    n = F.count(F.lit(1))
    return rentals.agg(
        n.alias("n_rentals"),
        _share(F.count_if(is_late(RAW_DELAY)), n).alias("late_rate"),
        _share(F.count_if(is_conflict(RAW_DELAY, RAW_GAP)), n).alias("conflict_rate"),
        F.min(delay).alias("min_delay_min"),
        F.max(delay).alias("max_delay_min"),
    )


def delay_kpis_by_scope(rentals: DataFrame) -> DataFrame:
    """Late and conflict shares and mean delay of all rentals beside those of Connect rentals."""
    require_columns(rentals, [CHECKIN, RAW_DELAY, RAW_GAP], "rentals")
    delay = nan_to_null(RAW_DELAY)
    conn = is_connect(CHECKIN)
    late = is_late(RAW_DELAY)
    conflict = is_conflict(RAW_DELAY, RAW_GAP)
    wide = rentals.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(late).alias("late_all"),
        F.count_if(conflict).alias("conf_all"),
        F.avg(delay).alias("mean_all"),
        F.count_if(conn).alias("n_conn"),
        F.count_if(conn & late).alias("late_conn"),
        F.count_if(conn & conflict).alias("conf_conn"),
        F.avg(F.when(conn, delay)).alias("mean_conn"),
    )

    def scope_row(name: str, suffix: str) -> F.Column:
        n = F.col(f"n_{suffix}")
        return F.struct(
            F.lit(name).alias("scope"),
            n.alias("n_rentals"),
            _share(F.col(f"late_{suffix}"), n).alias("late_rate"),
            _share(F.col(f"conf_{suffix}"), n).alias("conflict_rate"),
            F.col(f"mean_{suffix}").alias("mean_delay_min"),
        )

    return wide.select(F.inline(F.array(scope_row(SCOPE_ALL, "all"), scope_row(SCOPE_CONNECT, "conn"))))


def late_returns_by_car(rentals: DataFrame) -> DataFrame:
    """Per car: rentals, late share, conflict share and mean recorded delay.

    Grouping by car meets a hot key (one car can hold a large share of all rentals); the
    partial aggregate on each partition folds every car to one row before the shuffle, so the
    hot car costs one row per partition, not its rentals.
    """
    require_columns(rentals, ["car_id", RAW_DELAY, RAW_GAP], "rentals")
    delay = nan_to_null(RAW_DELAY)
    n = F.count(F.lit(1))
    return rentals.groupBy("car_id").agg(
        n.alias("n_rentals"),
        F.count_if(is_late(RAW_DELAY)).alias("n_late"),
        _share(F.count_if(is_late(RAW_DELAY)), n).alias("late_rate"),
        _share(F.count_if(is_conflict(RAW_DELAY, RAW_GAP)), n).alias("conflict_rate"),
        F.avg(delay).alias("mean_delay_min"),
    )
