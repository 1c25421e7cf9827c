"""Fleet-wide analysis of exporter settings. Both jobs take the output of `resolve_settings`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from metricloom.functions.times import DAY, SECOND
from metricloom.operators.ordered import running_sum, with_window_measures, time_slices
from metricloom.operators.settings import EFFECTIVE_SETTINGS
from metricloom.operators.skew import first_per_key, lookup
from metricloom.session import materialize


def settings_drift(processes: DataFrame, settings: DataFrame) -> DataFrame:
    """Find settings where an exporting process differs from the strict majority value in its application run.

    A process with a different gateway or rename rule from its peers is silently excluded from their aggregates.
    """
    map_args = ", ".join(f"'{name}', string({name})" for name in EFFECTIVE_SETTINGS)
    setting_values = (
        _exporting_processes(
            processes.filter("app_id IS NOT NULL").select("process_id", "app_id"),
            settings,
        )
        .selectExpr(
            "process_id", "app_id", f"explode(map({map_args})) AS (setting, own_value)"
        )
        .fillna({"own_value": ""})
    )
    setting_key = ["app_id", "setting"]
    value_counts = setting_values.groupBy(
        *setting_key, expr("own_value AS usual_value")
    ).agg(expr("count(*) AS usual_count"))
    majority_values = (
        value_counts.groupBy(*setting_key)
        .agg(
            expr("max(struct(usual_count, usual_value)) AS top"),
            expr("sum(usual_count) AS voters"),
        )
        .filter("2 * top.usual_count > voters")
        .select(*setting_key, "top.*")
    )
    return (
        lookup(setting_values, majority_values, setting_key)
        .filter("own_value != usual_value")
        .select(*setting_values.columns, "usual_value", "usual_count")
    )


def peak_load(processes: DataFrame, settings: DataFrame) -> DataFrame:
    """Find the earliest time at which the combined push rate of each gateway's active senders peaked.

    Rates are pushes per day, stored as decimals so that sums do not depend on partitioning. They are compared at
    nine decimal places, far coarser than their rounding error, so that 1/3 + 1/3 + 1/3 compares equal to 1.
    """
    runs = processes.filter("coalesce(stopped_at > started_at, true)").select(
        "process_id", "started_at", "stopped_at"
    )
    rate_sql = f"CAST(CAST(sign * {DAY // SECOND} AS DECIMAL(10, 5)) / period_seconds AS DECIMAL(28, 22))"
    deltas = (
        _exporting_processes(runs, settings)
        .selectExpr(
            "gateway_url",
            "period_seconds",
            "stack(2, started_at, 1, stopped_at, -1) AS (instant, sign)",
        )
        .filter("instant IS NOT NULL")
        .groupBy("gateway_url", "instant")
        .agg(expr("sum(sign) AS senders"), expr(f"sum({rate_sql}) AS rate"))
    )
    load = with_window_measures(
        deltas,
        ["gateway_url"],
        ["instant"],
        time_slices("instant"),
        sender_count=running_sum("senders"),
        pushes_per_day=running_sum("rate"),
    )
    rounded = load.withColumn(
        "pushes_per_day", expr("double(round(pushes_per_day, 9))")
    )
    peaks = first_per_key(rounded, ["gateway_url"], desc("pushes_per_day"), "instant")
    return peaks.selectExpr(
        "gateway_url", "instant AS peak_at", "sender_count", "pushes_per_day"
    )


def _exporting_processes(processes: DataFrame, settings: DataFrame) -> DataFrame:
    return materialize(processes.join(settings.filter("error IS NULL"), "process_id"))
