"""Queries for individual export stages: conversion, rewriting, deduplication and collector reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, unix_millis

from metricloom.functions.numbers import gauge_number
from metricloom.model import ATTRIBUTE_KEY, READING_KEY, SAMPLE_KEY, SCOPE_KEY
from metricloom.operators import collectors, convert, decorate, export, families, jmx
from metricloom.operators.skew import deduplicate_by_key
from metricloom.options import RenameRule
from metricloom.plans.export import get_enabled_sources
from metricloom.queries.common import FULL_EXPORT, SAMPLE_COLUMNS, format_output
from metricloom.sources.inputs import Inputs

WATCHED_BEANS = (
    "java.lang:type=MemoryPool,*",
    "relay.*:*",
    "store.db:type=Cache,tier=hot",
)


def convert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings of all five metric kinds to typed samples."""
    samples = convert.convert_readings(
        deduplicate_by_key(Inputs(spark, data_dir)["readings"], READING_KEY)
    )
    return format_output(samples, *SCOPE_KEY, "origin", "sample_seq", *SAMPLE_COLUMNS)


def jmx_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert JMX bean attributes to named, labelled samples."""
    samples = jmx.bean_samples(
        Inputs(spark, data_dir)["jmx_attributes"], has_copies=True
    )
    return format_output(samples, *ATTRIBUTE_KEY, *SAMPLE_COLUMNS)


def union_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the samples from all three collector types, without deduplicating families."""
    sources = get_enabled_sources(Inputs(spark, data_dir), FULL_EXPORT)
    return format_output(
        convert.unpack_quantiles(export.collect_samples(sources, FULL_EXPORT)),
        *SAMPLE_KEY,
        *SAMPLE_COLUMNS
    )


def filter_jmx_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JMX attributes of memory pools, relays and the hot cache."""
    watched_attributes = jmx.filter_beans(
        Inputs(spark, data_dir)["jmx_attributes"], WATCHED_BEANS
    )
    values = watched_attributes.select(
        *ATTRIBUTE_KEY, "object_name", "attr_name", gauge_number().alias("gauge_value")
    )
    return deduplicate_by_key(values, ATTRIBUTE_KEY)


def rename_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename stored samples by wrapping each number in their names in double underscores."""
    names = struct("family_name", "sample_name")
    samples = deduplicate_by_key(
        Inputs(spark, data_dir)["samples"], SAMPLE_KEY
    ).withColumn("before", names)
    return decorate.rename_metrics(samples, RenameRule("([0-9]+)", "__$1__")).select(
        *SAMPLE_KEY,
        "family_name",
        "sample_name",
        "sample_value",
        (names != col("before")).alias("renamed")
    )


def map_families_and_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix family and sample names with `fleet_`, set timestamps and add the original name as a label."""
    rewritten = decorate.rewrite_samples(
        deduplicate_by_key(Inputs(spark, data_dir)["samples"], SAMPLE_KEY),
        family_name=expr("concat('fleet_', family_name)"),
        help_text=expr("coalesce(nullif(help, ''), family_name)"),
        sample_name=expr("concat('fleet_', sample_name)"),
        labels=decorate.concat_labels({"was": col("sample_name")}),
        timestamp_ms=unix_millis("reported_at"),
    )
    return format_output(
        rewritten, *SAMPLE_KEY, *SAMPLE_COLUMNS, "help", "timestamp_ms"
    )


def nest_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family instance with its samples as an ordered list."""
    return families.nest_families(Inputs(spark, data_dir)["samples"])


def dedup_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate families by name and type within each report, keeping the samples of the last one."""
    deduplicated = families.dedup_families(Inputs(spark, data_dir)["samples"])
    return format_output(
        deduplicated, *SAMPLE_KEY, *SAMPLE_COLUMNS, "help", "timestamp_ms"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate families in each report and what deduplication drops."""
    return families.find_duplicate_families(Inputs(spark, data_dir)["samples"])


def select_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter samples to five requested names, then deduplicate the result."""
    names = {
        "pool_wait_count",
        "pool_idle",
        "cache_fill_ratio",
        "tenant_rows_total",
        "web_requests",
    }
    return format_output(
        families.select_names(Inputs(spark, data_dir)["samples"], names),
        *SAMPLE_KEY,
        *SAMPLE_COLUMNS
    )


def sample_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sample value for each probe."""
    inputs = Inputs(spark, data_dir)
    return families.lookup_sample_values(inputs["probes"], inputs["samples"])


def first_collector_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each collector registration attempt."""
    attempts = collectors.resolve_registration_attempts(
        Inputs(spark, data_dir)["collector_events"]
    )
    return attempts.select(
        "event_id", "process_id", "collector_seq", "outcome", "clash_name", "blocked_by"
    )


def drop_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out samples from unregistered and cleared collectors."""
    inputs = Inputs(spark, data_dir)
    remaining_samples = collectors.drop_collectors(
        inputs["samples"], inputs["collector_events"]
    )
    return deduplicate_by_key(remaining_samples, SAMPLE_KEY).select(
        *SAMPLE_KEY, "family_name", "sample_name", "sample_value"
    )


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated samples in each process's collector registry as of each report."""
    inputs = Inputs(spark, data_dir)
    registered_samples = collectors.filter_registered_samples(
        inputs["samples"], inputs["collector_events"]
    )
    return format_output(
        families.dedup_families(registered_samples), *SAMPLE_KEY, *SAMPLE_COLUMNS
    )
