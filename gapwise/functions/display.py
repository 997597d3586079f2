"""Formatting of figures for display, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, a half going to the even digit.

    ``F.round`` rounds halves up (0.25 gives 0.3); this scales, rounds to the nearest integer
    with ties to even, and scales back, as NumPy does.
    """
    scale = 10.0**digits
    return F.rint(c * scale) / scale


def percent_label(pct: Column, digits: int = 1) -> Column:
    """A percentage as text with ``digits`` decimals and a '%' sign, such as '2.6%'."""
    return F.concat(F.format_number(pct, digits), F.lit("%"))


def thousands(n: Column) -> Column:
    """A whole number with thousands separated by a space, such as '12 345'."""
    return F.translate(F.format_number(n, 0), ",", " ")


def price_label(price: Column) -> Column:
    """A daily price in whole euros, such as '87 €' (half to even, as the percentages)."""
    return F.concat(F.format_number(price, 0), F.lit(" €"))
