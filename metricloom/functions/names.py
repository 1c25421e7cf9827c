"""Metric name sanitisation and normalisation.

These patterns run on every row. Java's predefined character classes, which cover ASCII only, are used
because they match several times faster than the equivalent explicit ranges.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from metricloom.functions import ColumnOrName


def sanitize_name(name: ColumnOrName) -> Column:
    """Replace a leading digit and each invalid code point in a metric name with an underscore."""
    return regexp_replace(regexp_replace(name, r"[^\w:]", "_"), r"\A\d", "_")


def sanitize_bean_name(name: ColumnOrName) -> Column:
    """Sanitise a JMX name: collapse consecutive separators to `_` and prefix a leading digit with `_`."""
    return regexp_replace(regexp_replace(name, r"[^\p{Alnum}:]+", "_"), r"\A\d", "_$0")


def base_name(metric_name: ColumnOrName = "metric_name") -> Column:
    """Strip the `<app id>.<executor id>.` prefix so that raw names can be compared across processes."""
    return regexp_replace(metric_name, r"\Aapp-[^.]*[.][^.]*[.]", "")
