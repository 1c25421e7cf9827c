"""Resolve each process's identity, and the job and group key used to route its samples to the gateway."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    forall,
    isnull,
    lit,
    replace,
    when,
)

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.labels import (
    is_label_spec,
    label,
    label_list,
    merge_labels,
    no_labels,
    parse_label_spec,
)
from metricloom.operators.reports import ReportPartitioner
from metricloom.operators.skew import lookup

UNKNOWN = "unknown"
# Maps namespace placeholders to the columns that supply their values, in substitution order.
NAMESPACE_VARIABLES = {
    "${spark.app.name}": "app_name",
    "${spark.app.id}": "app_id",
    "${spark.executor.id}": "executor_id",
}


def with_identity(processes: DataFrame) -> DataFrame:
    """Add `role`, `resolved_namespace`, `job`, `instance` and `host_instance`. Empty strings count as present."""
    role = f"""CASE
        WHEN app_id IS NULL OR executor_id IS NULL THEN '{UNKNOWN}'
        WHEN executor_id IN ('driver', '<driver>') THEN 'driver'
        ELSE 'executor'
    END"""
    namespace = col("job_namespace")
    for variable, field in NAMESPACE_VARIABLES.items():
        namespace = replace(namespace, lit(variable), coalesce(field, lit(variable)))
    return processes.withColumns(
        {"role": expr(role), "resolved_namespace": namespace}
    ).selectExpr(
        "*",
        f"coalesce(resolved_namespace, IF(role = '{UNKNOWN}', '{UNKNOWN}', app_id)) AS job",
        "coalesce(app_id, '') AS instance",
        "coalesce(host, '') AS host_instance",
    )


def parse_specs(processes: DataFrame) -> DataFrame:
    """Parse each process's labels and group key specs into one row per spec, with its `status` and `entries`."""
    is_valid = is_label_spec("spec")
    return (
        processes.selectExpr(
            "process_id",
            "stack(2, 'labels', labels_spec, 'group_key', group_key_spec) AS (spec_kind, spec)",
        )
        .withColumn(
            "status",
            when(isnull("spec"), "unset").when(is_valid, "ok").otherwise("invalid"),
        )
        .withColumn("entries", when(expr("status = 'ok'"), parse_label_spec("spec")))
    )


def has_valid_specs() -> Column:
    return forall(
        array("labels_spec", "group_key_spec"),
        lambda spec: spec.isNull() | is_label_spec(spec),
    )


def find_rejected_processes(
    processes: DataFrame, spec_kinds: tuple[str, ...] = ("labels", "group_key")
) -> DataFrame:
    """Return one row per process and unparseable spec in `spec_kinds`, with the spec text and rejection reason."""
    return (
        parse_specs(processes)
        .filter(expr("status = 'invalid'") & col("spec_kind").isin(*spec_kinds))
        .selectExpr(
            "process_id", "concat('invalid ', spec_kind, '_spec') AS reason", "spec"
        )
    )


def with_labels(processes: DataFrame) -> DataFrame:
    """Add the identity columns, parsed `extra_labels` and `key_labels`, and `exports` (both specs are valid)."""
    return with_identity(processes).withColumns(
        {
            "extra_labels": coalesce(parse_label_spec("labels_spec"), no_labels()),
            "key_labels": parse_label_spec("group_key_spec"),
            "exports": has_valid_specs(),
        }
    )


def group_key(
    instance: ColumnOrName = "instance", key_labels: ColumnOrName = "key_labels"
) -> Column:
    """Build the ordered group key for a row returned by `with_labels`.

    If `key_labels` is null, the default key is used: role, application name, instance, executor number and
    extra labels. This key changes with every run. Otherwise the key is role, executor number and `key_labels`.
    User-defined entries override built-in entries of the same name. An unknown role gets no further entries.
    """
    custom_labels = as_column(key_labels)
    role_labels = label_list({"role": col("role")})
    run_labels = label_list(
        {"app_name": expr("coalesce(app_name, '')"), "instance": as_column(instance)}
    )
    executor_labels = label_list({"number": col("executor_id")})
    entries = merge_labels(
        role_labels,
        when(custom_labels.isNull(), run_labels).otherwise(no_labels()),
        when(expr("role = 'executor'"), executor_labels).otherwise(no_labels()),
        coalesce(custom_labels, "extra_labels"),
    )
    return when(expr(f"role = '{UNKNOWN}'"), role_labels).otherwise(entries)


def routes(processes: DataFrame, host_instance: bool | Column = False) -> DataFrame:
    """Return each process's `job`, `group_key`, `extra_labels` and `exports` flag (false if a spec is invalid)."""
    instance = when(lit(host_instance), col("host_instance")).otherwise(col("instance"))
    key = group_key(instance).alias("group_key")
    return with_labels(processes).select(
        "process_id", "job", key, "extra_labels", "exports"
    )


def attach_routes(
    df: DataFrame,
    process_routes: DataFrame,
    reports: ReportPartitioner = ReportPartitioner(),
) -> DataFrame:
    """Join rows to their process's route. Unmatched rows get job `unknown`; rows of invalid processes are dropped."""
    return (
        reports.lookup(df, process_routes, "left")
        .filter("exports IS NOT FALSE")
        .drop("exports")
        .withColumns(
            {
                "job": coalesce("job", lit(UNKNOWN)),
                "group_key": coalesce("group_key", array(label("role", UNKNOWN))),
            }
        )
    )


def attach_labels(df: DataFrame, processes: DataFrame) -> DataFrame:
    """Add `extra_labels` without routing. A process's rows are dropped only if its labels spec is invalid."""
    labels = processes.select(
        "process_id",
        parse_label_spec("labels_spec").alias("extra_labels"),
        is_label_spec("labels_spec").alias("exports"),
    )
    return (
        lookup(df, labels, ["process_id"], "left")
        .filter("exports IS NOT FALSE")
        .drop("exports")
    )


def attach_identity(df: DataFrame, processes: DataFrame) -> DataFrame:
    """Add `job`, `role` and `app_name`, filling in defaults for unmatched or unnamed processes."""
    identities = with_identity(processes).select(
        "process_id", "job", "role", "app_name"
    )
    return lookup(df, identities, ["process_id"], "left").fillna(
        {"job": UNKNOWN, "role": UNKNOWN, "app_name": ""}
    )
