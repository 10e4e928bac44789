"""Ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 4) -> Column:
    """Divide two counts and round half up, returning null if the denominator is 0.

    Uses decimal division: in binary floating point, 57/800 is slightly below 0.07125 and would round down.
    """
    return F.round(
        F.try_divide(numerator.cast("decimal(20,0)"), denominator), scale
    ).cast("double")
