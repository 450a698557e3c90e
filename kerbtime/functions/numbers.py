"""Numeric validation and sort key expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN; null for null input."""
    return F.abs(value) < math.inf


def sort_key(primary: Column, seconds: Column) -> Column:
    """Pack an integer and a time difference into one decimal that sorts by both, in that order.

    Using a struct of the two would force a sort-based aggregation instead of a hash aggregation.
    """
    return primary.cast("decimal(19, 0)") * 10**12 + seconds
