"""Process metadata that jobs resolve before exporting: routes, settings and rejected processes.

These tables are written first so that Spark has size statistics to decide whether to broadcast them.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metricloom.operators import export
from metricloom.operators.filters import custom_filter
from metricloom.operators.identity import find_rejected_processes, routes
from metricloom.operators.jmx import find_malformed_beans
from metricloom.operators.reports import ReportPartitioner
from metricloom.operators.settings import resolve_settings, with_jmx_config
from metricloom.operators.skew import lookup
from metricloom.options import (
    ExportOptions,
    JmxConfigs,
    MetricFilter,
    check_jmx_configs,
)
from metricloom.sinks.table import replace_tables


def quarantine(
    processes: DataFrame, options: ExportOptions, sources: export.Sources | None = None
) -> dict[str, DataFrame]:
    """Build the quarantine tables for processes with invalid specs and for malformed JMX object names."""
    tables = {
        "quarantine/processes": find_rejected_processes(
            export.with_fleet_specs(processes, options)
        )
    }
    if "jmx_attributes" in (sources or {}):
        tables["quarantine/attributes"] = find_malformed_beans(
            sources["jmx_attributes"]
        )
    return tables


def store_routes(
    processes: DataFrame, folder: str, options: ExportOptions
) -> DataFrame:
    """Write the routes and quarantined processes using fleet-wide options, and return the routes."""
    return replace_tables(
        folder,
        {"routes": export.build_fleet_routes(processes, options)}
        | quarantine(processes, options),
    )


class ConfiguredFleet:
    """A fleet with per-process settings. Writes `settings`, `routes` and the quarantine table to `folder` on creation.

    `keep`, if given, filters the registry metrics of processes that configure a filter class. `jmx_configs`, if given,
    holds the allowed JMX configurations. Processes that reference any other are quarantined as `unknown_jmx_config`.
    """

    def __init__(
        self,
        processes: DataFrame,
        properties: DataFrame,
        folder: str,
        keep: MetricFilter | None = None,
        jmx_configs: JmxConfigs | None = None,
    ):
        resolved_settings = resolve_settings(processes, properties)
        self.jmx_configs = jmx_configs
        if jmx_configs is not None:
            check_jmx_configs(processes.sparkSession, jmx_configs)
            resolved_settings = with_jmx_config(
                resolved_settings, properties, list(jmx_configs)
            )
        self.settings = replace_tables(folder, {"settings": resolved_settings})
        rejected_processes = self.settings.filter("error IS NOT NULL").selectExpr(
            "process_id", "error AS reason"
        )
        process_routes = routes(
            processes.join(self.settings, "process_id"), col("host_instance_on")
        )
        self.routes = replace_tables(
            folder,
            {"routes": process_routes, "quarantine/processes": rejected_processes},
        )
        self._narrow = (
            None
            if keep is None
            else partial(custom_filter, properties=properties, keep=keep)
        )

    def export(
        self,
        readings: DataFrame,
        attributes: DataFrame,
        has_copies: bool = True,
        reports: ReportPartitioner | None = None,
    ) -> DataFrame:
        reports = reports or ReportPartitioner.of(readings, attributes)
        filter_readings = self._narrow and partial(self._narrow, reports=reports)
        fleet_args = self.settings, self.routes, filter_readings, self.jmx_configs
        return export.export_by_settings(
            readings, attributes, *fleet_args, has_copies, reports
        )

    def with_gateways(self, df: DataFrame) -> DataFrame:
        return lookup(
            df, self.settings.select("process_id", "gateway_url"), ["process_id"]
        )
