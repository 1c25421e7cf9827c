"""Filter registry metrics by their raw names, before conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    contains,
    create_map,
    expr,
    lit,
    regexp_extract,
    split,
    try_element_at,
    when,
)

from metricloom.functions.patterns import check_pattern, is_valid_pattern, matches_whole
from metricloom.operators.reports import ReportPartitioner
from metricloom.options import ExportOptions, MetricFilter

FILTER_PROPERTY_PATTERN = r"\Ametrics-filter-([a-zA-Z][a-zA-Z0-9-]*)\z"


def filter_metrics(readings: DataFrame, pattern: str | None = None) -> DataFrame:
    """Return the readings whose name fully matches `pattern`, or all readings if it is None."""
    if pattern is None:
        return readings
    check_pattern(readings.sparkSession, pattern)
    return readings.filter(matches_whole("metric_name", pattern))


def filter_fleet(readings: DataFrame, options: ExportOptions) -> DataFrame:
    """Return the readings that pass both `options.name_filter` and `options.metric_filter`."""
    name_filtered = filter_metrics(readings, options.name_filter)
    if options.metric_filter is None:
        return name_filtered
    options_map = create_map(
        *(
            lit(text)
            for entry in sorted(options.filter_options.items())
            for text in entry
        )
    )
    return name_filtered.filter(
        options.metric_filter(options_map.cast("map<string, string>"))
    )


def filter_options(properties: DataFrame) -> DataFrame:
    """For each process that sets a filter `class`, collect its other `metrics-filter-<option>` values into a map."""
    return (
        properties.filter(
            "startswith(prop_key, 'metrics-filter-') AND prop_value IS NOT NULL"
        )
        .withColumn("name", regexp_extract("prop_key", FILTER_PROPERTY_PATTERN, 1))
        .filter("name != ''")
        .groupBy("process_id", "name")
        .agg(expr("max_by(prop_value, line_no) AS value"))
        .groupBy("process_id")
        .agg(
            expr("bool_or(name = 'class') AS filtered"),
            expr(
                "collect_list(struct(name, value)) FILTER (WHERE name != 'class') AS options"
            ),
        )
        .filter("filtered")
        .selectExpr(
            "process_id", "map_from_entries(sort_array(options)) AS filter_options"
        )
    )


def custom_filter(
    readings: DataFrame,
    properties: DataFrame,
    keep: MetricFilter,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    """Add `filter_options` and apply the `keep` predicate to the readings of processes that configure a filter."""
    options = col("filter_options")
    return reports.lookup(readings, filter_options(properties), "left").filter(
        options.isNull() | keep(options)
    )


def name_and_kind(options: Column) -> Column:
    """Build a predicate from the options `contains` (a name substring) and `kinds` (a comma-separated list)."""
    substring, kinds = (
        try_element_at(options, lit(name)) for name in ("contains", "kinds")
    )
    name_matches = substring.isNull() | contains("metric_name", substring)
    return name_matches & (
        kinds.isNull() | array_contains(split(kinds, ","), col("kind"))
    )


def name_pattern(options: Column) -> Column:
    """Build a predicate that matches the full name against the `regex` option, which must be a valid pattern."""
    pattern = try_element_at(options, lit("regex"))
    return pattern.isNull() | matches_whole("metric_name", pattern)


def standard_filter(options: Column) -> Column:
    """Build a predicate from the options `contains`, `kinds` and `regex`. An invalid pattern is ignored."""
    pattern = try_element_at(options, lit("regex"))
    matches = (
        when(pattern.isNull(), True)
        .when(is_valid_pattern(pattern), name_pattern(options))
        .otherwise(True)
    )
    return name_and_kind(options) & matches
