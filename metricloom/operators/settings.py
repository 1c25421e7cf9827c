"""Defaults and validation for exporter settings across a fleet. A misconfigured process does not fail the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from metricloom.functions.patterns import is_valid_rewrite, matches_whole
from metricloom.model import NANOS_PER_SECOND
from metricloom.operators.identity import has_valid_specs
from metricloom.options import GATEWAY_URL, UNIT_NANOS, Gateway, Period

# Maps each setting to its property key and default value.
SETTINGS = {
    "period": ("period", str(Period.length)),
    "unit": ("unit", Period.unit),
    "address": ("pushgateway-address", Gateway.address),
    "protocol": ("pushgateway-address-protocol", Gateway.protocol),
    "registry_on": ("enable-dropwizard-collector", "true"),
    "jmx_on": ("enable-jmx-collector", "false"),
    "timestamp_on": ("pushgateway-enable-timestamp", "false"),
    "host_instance_on": ("enable-hostname-in-instance", "false"),
    "name_regex": ("metrics-name-capture-regex", None),
    "name_replacement": ("metrics-name-replacement", None),
}
JMX_CONFIG_KEY = "jmx-collector-config"
DEFAULT_JMX_CONFIG = "/opt/spark/conf/jmx_collector.yaml"
BOOLEAN_SETTINGS = ("registry_on", "jmx_on", "timestamp_on", "host_instance_on")
EFFECTIVE_SETTINGS = (
    "period_seconds",
    "gateway_url",
    *BOOLEAN_SETTINGS,
    "name_regex",
    "name_replacement",
)


def resolve_settings(processes: DataFrame, properties: DataFrame) -> DataFrame:
    """Return one row per process with its effective settings, or with null settings and the first validation `error`."""
    latest_values = properties.groupBy("process_id").agg(
        *(
            expr(
                f"max_by(prop_value, IF(prop_key = '{key}' AND prop_value IS NOT NULL, line_no, NULL)) AS {name}"
            )
            for name, (key, _) in SETTINGS.items()
        )
    )
    defaults = {
        name: default for name, (_, default) in SETTINGS.items() if default is not None
    }
    raw_settings = processes.join(latest_values, "process_id", "left").fillna(defaults)

    unit_cases = " ".join(
        f"WHEN '{unit}' THEN {nanos}BD" for unit, nanos in UNIT_NANOS.items()
    )
    seconds_expr = f"try_cast(period AS INT) * CASE lower(unit) {unit_cases} END div {NANOS_PER_SECOND}"
    parsed_settings = raw_settings.withColumns(
        {
            "period_seconds": when(
                matches_whole("period", "[+-]?[0-9]+"), expr(seconds_expr)
            ),
            "gateway_url": expr("concat(protocol, '://', address)"),
            **{
                flag: expr(
                    f"CASE lower({flag}) WHEN 'true' THEN true WHEN 'false' THEN false END"
                )
                for flag in BOOLEAN_SETTINGS
            },
        }
    )
    error = (
        when(expr("coalesce(period_seconds, 0) < 1"), "bad_period")
        .when(
            expr(" OR ".join(f"{flag} IS NULL" for flag in BOOLEAN_SETTINGS)),
            "bad_switch",
        )
        .when(~matches_whole("gateway_url", GATEWAY_URL), "bad_address")
        .when(
            isnotnull("name_regex")
            & ~is_valid_rewrite("name_regex", "name_replacement"),
            "bad_rename",
        )
        .when(~has_valid_specs(), "bad_labels")
    )
    return parsed_settings.withColumn("error", error).selectExpr(
        "process_id",
        "error",
        *(f"IF(error IS NULL, {name}, NULL) AS {name}" for name in EFFECTIVE_SETTINGS),
    )


def with_jmx_config(
    settings: DataFrame, properties: DataFrame, known_paths: list[str]
) -> DataFrame:
    """Add each process's `config_path`, and flag an error if JMX is enabled and the path is not in `known_paths`."""
    jmx_properties = properties.filter(
        f"prop_key = '{JMX_CONFIG_KEY}' AND prop_value IS NOT NULL"
    )
    config_paths = jmx_properties.groupBy("process_id").agg(
        expr("max_by(prop_value, line_no) AS config_path")
    )
    config_error = when(
        col("jmx_on") & ~col("config_path").isin(known_paths), "unknown_jmx_config"
    )
    with_path = settings.join(config_paths, "process_id", "left").fillna(
        {"config_path": DEFAULT_JMX_CONFIG}
    )
    return with_path.withColumn("error", coalesce("error", config_error))
