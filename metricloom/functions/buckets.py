"""Logarithmic bucketing of integers. Bucket counts form a quantile sketch that can be merged by summing.

The scheme follows DDSketch (Masson, Rim and Lee, VLDB 2019). All 64-bit integers fall into fewer
than 6,000 buckets, and every integer is within 0.75% of its bucket's value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, log, rint, signum

from metricloom.functions import ColumnOrName, as_column

GROWTH_FACTOR = 1.015


def log_bucket(amount: ColumnOrName) -> Column:
    """Return an integer's bucket index. The mapping is monotonic, and zero has its own bucket."""
    amount = as_column(amount).cast("double")
    exponent = rint(log(greatest(F.abs(amount), lit(1.0))) / math.log(GROWTH_FACTOR))
    return (signum(amount) * (exponent + 1)).cast("int")


def bucket_value(bucket: ColumnOrName) -> Column:
    """Return the representative value of a bucket."""
    return signum(bucket) * F.pow(GROWTH_FACTOR, F.abs(bucket) - 1)
