"""Numeric gauge values and overflow-safe sums."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from metricloom.functions import ColumnOrName, as_column


def gauge_number(gauge: ColumnOrName = "gauge") -> Column:
    """Return a gauge's numeric value, falling back to its flag as 1 or 0. Text values are never parsed."""
    gauge = as_column(gauge)
    return coalesce(gauge["num"], gauge["flag"].cast("double"))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) <= sys.float_info.max


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum 64-bit integers exactly as decimals, so that overflow never depends on summation order."""
    return F.sum(as_column(amount).cast("decimal(38, 0)"))


def try_cast_long(total: ColumnOrName) -> Column:
    """Cast an `exact_sum` result to a 64-bit integer, returning null on overflow."""
    return as_column(total).try_cast("bigint")
