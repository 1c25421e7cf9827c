"""Composable transformations of family and sample metadata. Values and types are never changed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    regexp_replace,
    unix_millis,
    when,
)

from metricloom.functions.labels import label_list, no_labels
from metricloom.functions.patterns import java_replacement, linear_pattern
from metricloom.model import SCOPE_KEY
from metricloom.operators.reports import ReportPartitioner
from metricloom.options import RenameRule


def rewrite_samples(
    samples: DataFrame,
    *,
    family_name: Column | None = None,
    help_text: Column | None = None,
    sample_name: Column | None = None,
    labels: Column | None = None,
    timestamp_ms: Column | None = None,
) -> DataFrame:
    """Set the given fields. Each expression is evaluated against the input row, independently of the others."""
    updates = {
        "family_name": family_name,
        "help": help_text,
        "sample_name": sample_name,
        "sample_labels": labels,
        "timestamp_ms": timestamp_ms,
    }
    return samples.withColumns(
        {name: expr for name, expr in updates.items() if expr is not None}
    )


def rename_metrics(samples: DataFrame, rule: RenameRule | None) -> DataFrame:
    """Apply a rename rule to all family and sample names. The results are not sanitised again."""
    if rule is None:
        return samples
    rule.check(samples.sparkSession)
    return rename_by_row(
        samples,
        linear_pattern(lit(rule.pattern)),
        java_replacement(lit(rule.replacement)),
    )


def rename_by_row(
    samples: DataFrame, pattern: Column, replacement: Column
) -> DataFrame:
    """Apply a per-row rename rule, which must use valid Java regex syntax. A null pattern is a no-op."""

    def apply_rule(column_name: str) -> Column:
        return coalesce(regexp_replace(column_name, pattern, replacement), column_name)

    # Most sample names equal their family name, so reuse that result to avoid running the regex twice.
    new_name = col("_family_name")
    sample_name = when(F.expr("sample_name = family_name"), new_name).otherwise(
        apply_rule("sample_name")
    )
    with_new_name = samples.withColumn("_family_name", apply_rule("family_name"))
    return rewrite_samples(
        with_new_name, family_name=new_name, sample_name=sample_name
    ).drop("_family_name")


def concat_labels(extra: Column | Mapping[str, Column | str]) -> Column:
    """Return a sample's labels followed by `extra`, without deduplicating label names."""
    extra = label_list(extra) if isinstance(extra, Mapping) else extra
    return concat(coalesce("sample_labels", no_labels()), coalesce(extra, no_labels()))


def append_labels(
    samples: DataFrame, extra: Column | Mapping[str, Column | str]
) -> DataFrame:
    return rewrite_samples(samples, labels=concat_labels(extra))


def set_constant_help(samples: DataFrame, text: str) -> DataFrame:
    return rewrite_samples(samples, help_text=lit(text))


def set_timestamp(samples: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Overwrite every timestamp. Defaults to the current time, which is evaluated once per query."""
    return rewrite_samples(
        samples,
        timestamp_ms=unix_millis(
            current_timestamp() if timestamp is None else timestamp
        ),
    )


def get_report_times(*sources: DataFrame) -> DataFrame:
    """Return the earliest and latest `reported_at` per scope across all sources. The latest is the report time."""
    timestamps = reduce(
        DataFrame.unionByName,
        (source.select(*SCOPE_KEY, "reported_at") for source in sources),
    )
    return timestamps.groupBy(*SCOPE_KEY).agg(
        F.expr("min(reported_at) AS first_reported_at"),
        F.expr("max(reported_at) AS reported_at"),
    )


def attach_report_timestamps(
    samples: DataFrame,
    report_times: DataFrame,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    """Set each sample's timestamp to its report's time in `report_times`, or null if there is no match."""
    joined = reports.join(
        samples, report_times.selectExpr(*SCOPE_KEY, "reported_at AS _time"), "left"
    )
    return set_timestamp(joined, col("_time")).drop("_time")
