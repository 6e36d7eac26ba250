"""Rounding of money figures and value labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def _col(col):
    return F.col(col) if isinstance(col, str) else col


def half_up_mean(total: Column | str, count: Column | str) -> Column:
    """total / count from the exact quotient, rounded half up to cents.

    ``avg`` would first round to six places; dividing the exact decimal sum by
    the count keeps twenty.
    """
    return F.round(_col(total) / _col(count).cast("decimal(20,0)"), 2).cast(MONEY)


def half_even_2(col: Column | str) -> Column:
    """Round half to even to cents (130.065 gives 130.06), as in summaries."""
    return F.bround(_col(col), 2).cast(MONEY)


# Default lower bounds of the value segments, in currency units.
HIGH_VALUE_MIN = 200
MEDIUM_VALUE_MIN = 100


def value_segment(total: Column | str, high=HIGH_VALUE_MIN, medium=MEDIUM_VALUE_MIN) -> Column:
    t = _col(total)
    return (
        F.when(t >= F.lit(high), F.lit("High Value"))
        .when(t >= F.lit(medium), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )
