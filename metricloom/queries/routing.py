"""Queries for process settings, identities and group keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, isnotnull, when

from metricloom.analytics import deployment, group_keys
from metricloom.functions.labels import labels_text
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators import identity
from metricloom.operators.settings import resolve_settings
from metricloom.queries.common import format_output
from metricloom.sources.inputs import Inputs


def resolve_sink_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process's effective exporter settings, or the error that prevents it from exporting."""
    inputs = Inputs(spark, data_dir)
    return resolve_settings(inputs["processes"], inputs["sink_properties"])


def settings_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-process exporter settings that differ from the most common value in the same application run."""
    inputs = Inputs(spark, data_dir)
    processes = inputs["processes"]
    return deployment.settings_drift(
        processes, resolve_settings(processes, inputs["sink_properties"])
    )


def gateway_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's peak configured load from running processes, in pushes per day, and when it occurred."""
    inputs = Inputs(spark, data_dir)
    processes = inputs["processes"]
    return deployment.peak_load(
        processes, resolve_settings(processes, inputs["sink_properties"])
    )


def parse_label_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each process's label and group key specs into entries, flagging unset and invalid specs."""
    return identity.parse_specs(Inputs(spark, data_dir)["processes"]).select(
        "process_id",
        "spec_kind",
        "status",
        when(isnotnull("entries"), labels_text("entries")).alias("entries"),
        array_size("entries").alias("entry_count"),
    )


def derive_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each process's role, namespace, job and instance."""
    identities = identity.with_identity(Inputs(spark, data_dir)["processes"])
    return identities.select(
        "process_id", "role", "resolved_namespace", "job", "instance", "host_instance"
    )


def derive_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive two group keys per valid process: one with the application id as the instance, one with the host name."""
    keyed_processes = (
        identity.with_labels(Inputs(spark, data_dir)["processes"])
        .filter("exports")
        .withColumns(
            {
                "key_source": expr("IF(key_labels IS NULL, 'default', 'custom')"),
                "group_key": identity.group_key(),
                "host_group_key": identity.group_key("host_instance"),
            }
        )
    )
    return format_output(
        keyed_processes,
        "process_id",
        "role",
        "job",
        "key_source",
        "group_key",
        "host_group_key",
    )


def group_key_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processes that overwrite each other's metrics at the gateway because their group keys collide."""
    overlaps = group_keys.group_key_overlaps(Inputs(spark, data_dir)["processes"])
    return format_output(
        overlaps, "process_id", *GATEWAY_GROUP_KEY, "rival_count", "rivals_at_start"
    )


def group_key_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of gateway groups each application creates under four group key strategies."""
    return group_keys.group_key_savings(Inputs(spark, data_dir)["processes"])
