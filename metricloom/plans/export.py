"""Export jobs. Invalid records are written to tables under `quarantine` instead of failing the job."""

from pyspark.sql import DataFrame

from metricloom.operators import accounting, accumulate, export
from metricloom.operators.collectors import filter_registered_sources
from metricloom.operators.identity import find_rejected_processes
from metricloom.operators.jmx import find_malformed_beans
from metricloom.operators.reports import ReportPartitioner
from metricloom.options import (
    ExportOptions,
    JmxConfigs,
    MetricFilter,
    check_jmx_configs,
)
from metricloom.plans.fleet import ConfiguredFleet, quarantine
from metricloom.sinks.table import replace_tables
from metricloom.sources.inputs import Inputs


def build_export_samples(
    inputs: Inputs, options: ExportOptions, reports: ReportPartitioner | None = None
) -> DataFrame:
    options.check(inputs.spark)
    sources = get_enabled_sources(inputs, options)
    events = get_collector_events_if_enabled(inputs, options)
    return export.export_samples(sources, inputs["processes"], options, events, reports)


def get_enabled_sources(inputs: Inputs, options: ExportOptions) -> dict[str, DataFrame]:
    return {table: inputs[table] for table in options.source_tables}


def get_collector_events_if_enabled(
    inputs: Inputs, options: ExportOptions
) -> DataFrame | None:
    return inputs["collector_events"] if options.registered_only else None


def filter_exportable_sources(
    sources: export.Sources, inputs: Inputs, options: ExportOptions
) -> export.Sources:
    """Filter sources to rows from registered collectors if `registered_only` is set; otherwise return all rows."""
    return (
        filter_registered_sources(sources, inputs["collector_events"])
        if options.registered_only
        else sources
    )


def run_export(
    inputs: Inputs, folder: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Export all reports from all processes to `folder`/samples."""
    samples = build_export_samples(inputs, options)
    quarantine_tables = quarantine(
        inputs["processes"], options, get_enabled_sources(inputs, options)
    )
    return replace_tables(folder, {"samples": samples} | quarantine_tables)


def run_registry_export(
    inputs: Inputs, folder: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Return labelled samples from the registry collector. Only the quarantine table is written."""
    options.check(inputs.spark)
    processes = export.with_fleet_specs(inputs["processes"], options)
    replace_tables(
        folder,
        {"quarantine/processes": find_rejected_processes(processes, ("labels",))},
    )
    return export.build_labelled_registry_samples(
        inputs["readings"], processes, options
    )


def run_jmx_export(
    inputs: Inputs, folder: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Return labelled samples from the JMX collector. Only the quarantine tables are written."""
    options.check(inputs.spark)
    attributes = inputs["jmx_attributes"]
    processes = export.with_fleet_specs(inputs["processes"], options)
    quarantine_tables = {
        "attributes": find_malformed_beans(attributes),
        "processes": find_rejected_processes(processes, ("labels",)),
    }
    replace_tables(f"{folder}/quarantine", quarantine_tables)
    return export.build_labelled_jmx_samples(attributes, processes, options)


def run_configured_export(
    inputs: Inputs,
    folder: str,
    keep: MetricFilter | None = None,
    jmx_configs: JmxConfigs | None = None,
) -> DataFrame:
    """Export a `ConfiguredFleet` to `folder`/samples using per-process settings."""
    fleet = ConfiguredFleet(
        inputs["processes"], inputs["sink_properties"], folder, keep, jmx_configs
    )
    attributes = inputs["jmx_attributes"]
    samples = fleet.export(inputs["readings"], attributes)
    return replace_tables(
        folder,
        {"samples": samples, "quarantine/attributes": find_malformed_beans(attributes)},
    )


def run_configured_jmx_export(
    inputs: Inputs, folder: str, configs: JmxConfigs
) -> DataFrame:
    """Export each process's bean attributes using the entry in `configs` for its configured path.

    Processes whose path is not in `configs` are quarantined as `unknown_jmx_config`.
    """
    check_jmx_configs(inputs.spark, configs)
    fleet = ConfiguredFleet(
        inputs["processes"], inputs["sink_properties"], folder, jmx_configs=configs
    )
    attributes = inputs["jmx_attributes"]
    samples = export.export_by_jmx_config(
        attributes, fleet.settings, fleet.routes, configs
    )
    return replace_tables(
        folder,
        {"samples": samples, "quarantine/attributes": find_malformed_beans(attributes)},
    )


def run_accounting(
    inputs: Inputs, folder: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Count input rows by export outcome, and write the excluded rows to `folder`/not_exported."""
    options.check(inputs.spark)
    sources = get_enabled_sources(inputs, options)
    processes = inputs["processes"]
    outcomes = accounting.classify_row_outcomes(
        sources, filter_exportable_sources(sources, inputs, options), processes, options
    )
    stored_outcomes = replace_tables(folder, {"fates": outcomes})
    tables = {
        "account": accounting.summarize_job_outcomes(stored_outcomes),
        "not_exported": stored_outcomes.filter("fate != 'exported'"),
    }
    return replace_tables(folder, tables)


def run_accumulation(inputs: Inputs, folder: str) -> DataFrame:
    """Aggregate all updates into `folder`/readings."""
    updates = inputs["updates"]
    tables = {
        "readings": accumulate.accumulate_readings(updates),
        "quarantine/updates": accumulate.unknown_updates(updates),
    }
    return replace_tables(folder, tables)


def run_export_from_updates(
    inputs: Inputs, folder: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Apply all updates and write the series each process would publish to `folder`/series."""
    options.check(inputs.spark)
    updates = inputs["updates"]
    processes = inputs["processes"]
    candidates = export.build_candidate_series(
        accumulate.accumulate_readings(updates), options
    )
    tables = {
        "series": export.resolve_published_series(
            candidates, export.build_fleet_routes(processes, options), options.labels
        ),
        "quarantine/updates": accumulate.unknown_updates(updates),
    }
    return replace_tables(folder, tables | quarantine(processes, options))
