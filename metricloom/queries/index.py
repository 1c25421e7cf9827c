"""Index of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metricloom.queries import (
    audits,
    exports,
    gateway,
    monitoring,
    readings,
    routing,
    samples,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        exports,
        readings,
        samples,
        routing,
        gateway,
        streams,
        audits,
        monitoring,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
