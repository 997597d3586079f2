"""One trusted row per rental from an export with repeats, corrections and contradictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.functions.rental_exprs import CHECKIN, PRICE, RAW_DELAY, RAW_GAP, nan_to_null

# White space as typed at either end of a check-in type, the no-break space included.
TYPED_SPACE = " \t\n\v\f\r\u00a0"


def clean_checkin(checkin: str | Column = CHECKIN) -> Column:
    """The check-in type in lower case without white space around it; null if nothing remains."""
    return F.nullif(F.trim(F.lower(checkin), F.lit(TYPED_SPACE)), F.lit(""))


def judge_rentals(rentals: DataFrame) -> DataFrame:
    """One row per ``rental_id`` with its merged values, ``n_rows`` and ``is_consistent``.

    Rows of a rental may differ in the delay, where the largest one counts: that is how corrections
    arrive. Any other difference is a contradiction. The smallest and the largest row are equal
    exactly when all are, so nothing is collected per rental.
    """
    clean = rentals.withColumns(
        {CHECKIN: clean_checkin()} | {c: nan_to_null(c) for c in (RAW_DELAY, RAW_GAP, PRICE)}
    )
    common = F.struct(*[c for c in rentals.columns if c not in ("rental_id", RAW_DELAY)])
    judged = clean.groupBy("rental_id").agg(
        F.min(common).alias("values"),
        F.max(common).alias("others"),
        F.max(RAW_DELAY).alias(RAW_DELAY),
        F.count(F.lit(1)).alias("n_rows"),
    )
    values = [F.col(c) if c in ("rental_id", RAW_DELAY) else F.col(f"values.{c}") for c in rentals.columns]
    return judged.select(*values, "n_rows", F.col("values").eqNullSafe(F.col("others")).alias("is_consistent"))


def contradictory_rows(rentals: DataFrame, judged: DataFrame) -> DataFrame:
    """Every raw row of the rentals that contradict themselves."""
    return rentals.join(judged.where("NOT is_consistent").select("rental_id"), "rental_id", "left_semi")
