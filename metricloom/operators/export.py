"""The export pipeline: collect, convert, rename, timestamp, deduplicate, route and label.

    readings   -> convert -> rename -> help -+
                                             +-> timestamp -+
    attributes -> name ----------------------+              +-> keep last family instance -> route -> label
    samples from custom application collectors -------------+

Rows are shuffled once, before conversion (see `reports`). Routes and labels are the widest columns and are constant
per process, so they are added last.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from metricloom.functions.labels import parse_label_spec
from metricloom.functions.patterns import java_replacement, linear_pattern
from metricloom.model import (
    JMX_COLLECTOR,
    READING_KEY,
    REGISTRY_COLLECTOR,
    SAMPLE_KEY,
    SOURCE_KEYS,
)
from metricloom.operators import decorate, identity
from metricloom.operators.accumulate import as_readings
from metricloom.operators.collectors import filter_registered_sources
from metricloom.operators.convert import pack_readings, unpack_quantiles
from metricloom.operators.families import keep_last_family_instances
from metricloom.operators.filters import filter_fleet
from metricloom.operators.jmx import bean_samples
from metricloom.operators.reports import (
    STRETCH_SCOPE_KEY,
    ReportPartitioner,
    add_stretch_to_key,
    with_stretch,
)
from metricloom.operators.skew import deduplicate_by_key, lookup
from metricloom.options import ExportOptions, JmxConfigs, JmxOptions, RenameRule

# Any subset of the tables `readings`, `jmx_attributes` and `samples`, keyed by table name.
Sources = Mapping[str, DataFrame]

REGISTRY_HELP = "Generated from Dropwizard metric import"
SAMPLE_COLUMNS = (
    *SAMPLE_KEY,
    "family_name",
    "family_type",
    "sample_name",
    "sample_labels",
    "sample_value",
    "help",
    "timestamp_ms",
)


def collect_registry_samples(
    readings: DataFrame, rename_rule: RenameRule | None = None
) -> DataFrame:
    """Convert already deduplicated readings to packed samples (see `convert`), rename them and set help text."""
    packed = decorate.rename_metrics(pack_readings(readings), rename_rule)
    return _with_built_in_columns(
        decorate.set_constant_help(packed, REGISTRY_HELP), REGISTRY_COLLECTOR
    )


def collect_jmx_samples(
    attributes: DataFrame, options: JmxOptions = JmxOptions(), has_copies: bool = False
) -> DataFrame:
    """Convert JMX attributes to samples. All beans that contribute to a family form a single family instance."""
    samples = bean_samples(attributes, options, has_copies)
    return _with_built_in_columns(
        samples.selectExpr("*", "family_name AS origin", "attr_seq AS sample_seq"),
        JMX_COLLECTOR,
    )


def union_collectors(*collectors: DataFrame) -> DataFrame:
    """Union the packed or unpacked samples of several collectors into the packed schema."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        collectors,
    )
    defaults = {"quantiles": "CAST(NULL AS ARRAY<DOUBLE>)", "built_in": "false"}
    return combined.selectExpr(
        *SAMPLE_COLUMNS,
        *(
            name if name in combined.columns else f"{expr} AS {name}"
            for name, expr in defaults.items()
        ),
    )


def with_fleet_specs(processes: DataFrame, options: ExportOptions) -> DataFrame:
    """Override each process's specs with `options.labels` and `options.group_key`, where those are set."""
    specs = {"labels_spec": options.labels, "group_key_spec": options.group_key}
    return processes.withColumns(
        {name: lit(spec) for name, spec in specs.items() if spec is not None}
    )


def build_fleet_routes(processes: DataFrame, options: ExportOptions) -> DataFrame:
    return identity.routes(with_fleet_specs(processes, options), options.host_instance)


def route_samples(
    packed: DataFrame,
    routes: DataFrame,
    fleet_labels: str | None = None,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    """Add `job` and `group_key` to the samples and unpack them.

    Samples from built-in collectors also get their process's labels, or `fleet_labels` if it is not in `routes`.
    """
    routed = identity.attach_routes(packed, routes, reports)
    labelled = decorate.append_labels(
        routed, when(col("built_in"), _extra_labels(fleet_labels))
    )
    return unpack_quantiles(labelled.drop("built_in", "extra_labels"))


def collect_samples(
    sources: Sources,
    options: ExportOptions = ExportOptions(),
    has_copies: bool = True,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    """Return the packed samples of the given sources, without resolving conflicting family instances."""

    def prepare_source(table: str) -> DataFrame:
        df = (
            filter_fleet(sources[table], options)
            if table == "readings"
            else sources[table]
        )
        return (
            deduplicate_by_key(df, add_stretch_to_key(SOURCE_KEYS[table]))
            if has_copies
            else df
        )

    collectors = []
    if "readings" in sources:
        collectors.append(
            collect_registry_samples(prepare_source("readings"), options.rename)
        )
    if "jmx_attributes" in sources:
        collectors.append(
            collect_jmx_samples(sources["jmx_attributes"], options.beans, has_copies)
        )
    if options.timestamps and collectors:
        report_times = decorate.get_report_times(
            *(df for table, df in sources.items() if table != "samples")
        )
        collectors = [
            decorate.attach_report_timestamps(
                union_collectors(*collectors), report_times, reports
            )
        ]
    if "samples" in sources:
        collectors.append(prepare_source("samples"))
    return union_collectors(*collectors)


def export_samples(
    sources: Sources,
    processes: DataFrame,
    options: ExportOptions = ExportOptions(),
    events: DataFrame | None = None,
    reports: ReportPartitioner | None = None,
) -> DataFrame:
    """Export the samples of every report in the given sources, using the same options for all processes.

    If collector `events` are provided, only data from registered collectors is included.
    """
    reports = reports or ReportPartitioner.of(*sources.values())
    return export_reports(
        sources, reports, build_fleet_routes(processes, options), options, events
    )


def export_reports(
    sources: Sources,
    reports: ReportPartitioner,
    routes: DataFrame,
    options: ExportOptions,
    events: DataFrame | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Export samples like `export_samples`, using precomputed `reports` and `routes`."""
    if events is None:
        partitioned = {table: reports.gather(df) for table, df in sources.items()}
    else:
        partitioned = filter_registered_sources(sources, events, reports)
    deduplicated = keep_last_family_instances(
        with_stretch(collect_samples(partitioned, options, has_copies, reports)),
        STRETCH_SCOPE_KEY,
    )
    return route_samples(deduplicated, routes, options.labels, reports).drop("_stretch")


def export_by_settings(
    readings: DataFrame,
    attributes: DataFrame,
    settings: DataFrame,
    routes: DataFrame,
    readings_filter: Callable[[DataFrame], DataFrame] | None = None,
    configs: JmxConfigs | None = None,
    has_copies: bool = True,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    """Export samples using per-process `settings` (see `resolve_settings`), skipping processes with invalid ones.

    Readings dropped by `readings_filter` still count towards report times. If `configs` is provided, the settings
    must have a `config_path` (see `with_jmx_config`); otherwise all beans are exported under their default names.
    """
    valid_settings = settings.filter("error IS NULL").withColumns(
        {
            "name_regex": linear_pattern("name_regex"),
            "name_replacement": java_replacement("name_replacement"),
        }
    )

    def filter_enabled(df: DataFrame, flag_column: str, *columns: str) -> DataFrame:
        return reports.lookup(
            df, valid_settings.filter(flag_column).select("process_id", *columns)
        )

    timestamped_processes = valid_settings.filter("timestamp_on").select("process_id")
    report_times = lookup(
        decorate.get_report_times(readings, attributes),
        timestamped_processes,
        ["process_id"],
    )
    readings = reports.gather(readings)
    attributes = reports.gather(attributes)
    enabled_readings = filter_enabled(
        readings_filter(readings) if readings_filter else readings,
        "registry_on",
        "name_regex",
        "name_replacement",
    )
    converted = collect_registry_samples(
        deduplicate_by_key(enabled_readings, add_stretch_to_key(READING_KEY))
        if has_copies
        else enabled_readings
    )
    registry_samples = decorate.rename_by_row(
        converted, col("name_regex"), col("name_replacement")
    )
    if configs is None:
        jmx_samples = collect_jmx_samples(
            filter_enabled(attributes, "jmx_on"), has_copies=has_copies
        )
    else:
        jmx_samples = _collect_configured_jmx_samples(
            attributes, settings, configs, has_copies, reports
        )
    deduplicated = keep_last_family_instances(
        with_stretch(union_collectors(registry_samples, jmx_samples)), STRETCH_SCOPE_KEY
    )
    return route_samples(
        decorate.attach_report_timestamps(deduplicated, report_times, reports),
        routes,
        reports=reports,
    ).drop("_stretch")


def export_by_jmx_config(
    attributes: DataFrame, settings: DataFrame, routes: DataFrame, configs: JmxConfigs
) -> DataFrame:
    """Export each process's JMX samples using the `configs` entry for the `config_path` in its `settings`."""
    timestamped_processes = settings.filter(
        "error IS NULL AND jmx_on AND timestamp_on"
    ).select("process_id")
    report_times = decorate.get_report_times(
        lookup(attributes, timestamped_processes, ["process_id"], "left_semi")
    )
    return route_samples(
        decorate.attach_report_timestamps(
            _collect_configured_jmx_samples(attributes, settings, configs), report_times
        ),
        routes,
    )


def build_labelled_registry_samples(
    readings: DataFrame, processes: DataFrame, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Return the registry collector's decorated samples, without family deduplication or routing."""
    packed = collect_registry_samples(
        deduplicate_by_key(filter_fleet(readings, options), READING_KEY), options.rename
    )
    return unpack_quantiles(_decorate_samples(packed, readings, processes, options))


def build_labelled_jmx_samples(
    attributes: DataFrame,
    processes: DataFrame,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Return the JMX collector's decorated samples, without routing. JMX samples are never renamed."""
    samples = collect_jmx_samples(attributes, options.beans, has_copies=True)
    return _decorate_samples(samples, attributes, processes, options)


def build_candidate_series(
    accumulated: DataFrame, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Convert accumulated metrics to packed candidate samples, without resolving name conflicts."""
    readings = filter_fleet(as_readings(accumulated), options)
    return collect_registry_samples(readings, options.rename).drop("collector_seq")


def resolve_published_series(
    candidates: DataFrame, routes: DataFrame, fleet_labels: str | None = None
) -> DataFrame:
    """Deduplicate and route each process's candidates as one report. A name can have two kinds, so kind breaks ties."""
    return route_samples(
        keep_last_family_instances(candidates, ["process_id"], ["origin", "kind"]),
        routes,
        fleet_labels,
    )


def _collect_configured_jmx_samples(
    attributes: DataFrame,
    settings: DataFrame,
    configs: JmxConfigs,
    has_copies: bool = True,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    def collect_for_config(path: str) -> DataFrame:
        matching_settings = settings.filter(
            F.expr("error IS NULL AND jmx_on") & (col("config_path") == path)
        )
        matching_attributes = reports.lookup(
            attributes, matching_settings.select("process_id").distinct()
        )
        return union_collectors(
            collect_jmx_samples(matching_attributes, configs[path], has_copies)
        ).withColumn("config_path", lit(path))

    return reduce(DataFrame.unionByName, map(collect_for_config, configs))


def _extra_labels(fleet_labels: str | None) -> Column:
    process_labels = col("extra_labels")
    return (
        process_labels
        if fleet_labels is None
        else coalesce(process_labels, parse_label_spec(lit(fleet_labels)))
    )


def _with_built_in_columns(samples: DataFrame, collector_seq: int) -> DataFrame:
    return samples.selectExpr(
        "*",
        f"{collector_seq} AS collector_seq",
        "true AS built_in",
        "bigint(NULL) AS timestamp_ms",
    )


def _decorate_samples(
    samples: DataFrame, source: DataFrame, processes: DataFrame, options: ExportOptions
) -> DataFrame:
    if options.timestamps:
        samples = decorate.attach_report_timestamps(
            samples, decorate.get_report_times(source)
        )
    labelled = identity.attach_labels(samples, with_fleet_specs(processes, options))
    return decorate.append_labels(labelled, _extra_labels(options.labels)).drop(
        "built_in", "extra_labels"
    )
