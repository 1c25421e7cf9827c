"""Process the push log and derive the resulting gateway state.

A push upserts families into its group: it replaces families with the same name, regardless of type, and leaves
the others unchanged. A group is identified by its job and key entries in any order, so keys are sorted here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from metricloom.functions.labels import sorted_labels
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators.skew import deduplicate_by_key, first_per_key

GROUP_FAMILY_KEY = (*GATEWAY_GROUP_KEY, "family_name")
PUSH_ORDER = ("pushed_at", "push_id")


def was_accepted() -> Column:
    return expr("http_status IS NOT NULL AND http_status >= 200 AND http_status < 300")


def normalize_group_keys(pushes: DataFrame) -> DataFrame:
    """Sort the entries of each `group_key` so that pushes to the same group have equal keys."""
    return pushes.withColumn("group_key", sorted_labels("group_key"))


def filter_accepted_pushes(pushes: DataFrame) -> DataFrame:
    return normalize_group_keys(pushes.filter(was_accepted()))


def explode_pushed_families(pushes: DataFrame) -> DataFrame:
    """Return a row for the last family of each name in each push. Does not shuffle or deduplicate pushes."""
    sorted_names = "sort_array(transform(families, (it, at) -> struct(coalesce(it.name, '') AS name, at AS at)))"
    last_per_name = (
        "filter(_names, (it, at) -> it.name IS DISTINCT FROM get(_names, at + 1).name)"
    )
    return (
        pushes.withColumn("_names", expr(sorted_names))
        .withColumn(
            "_family",
            expr(f"explode(transform({last_per_name}, it -> families[it.at]))"),
        )
        .drop("_names", "families")
        .transform(_flatten_family_struct)
    )


def get_latest_families(families: DataFrame) -> DataFrame:
    """Return the latest family for each group and name, by push time rather than log time."""
    return first_per_key(families, GROUP_FAMILY_KEY, *map(desc, PUSH_ORDER))


def get_current_families(pushes: DataFrame) -> DataFrame:
    """Return the gateway state after all pushes: one row per group and family name, with the family's samples."""
    accepted_pushes = filter_accepted_pushes(pushes).select(
        *GATEWAY_GROUP_KEY, *PUSH_ORDER, "families"
    )
    return get_latest_families(explode_pushed_families(accepted_pushes))


def explode_family_samples(families: DataFrame) -> DataFrame:
    """Explode each family into one row per sample, with the sample's position."""
    return (
        families.selectExpr("*", "posexplode(samples) AS (sample_pos, _sample)")
        .selectExpr(
            "*",
            "coalesce(_sample.name, '') AS sample_name",
            "_sample.labels AS sample_labels",
            "_sample.value AS sample_value",
            "_sample.timestamp_ms",
        )
        .drop("samples", "sample_count", "_sample")
    )


def flatten_pushes(pushes: DataFrame) -> DataFrame:
    """Return one row per pushed sample, accepted or not, with its family's position in the push."""
    families = deduplicate_by_key(pushes, ["push_id"]).selectExpr(
        "*", "posexplode(families) AS (family_pos, _family)"
    )
    return explode_family_samples(_flatten_family_struct(families.drop("families")))


def _flatten_family_struct(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        "coalesce(_family.name, '') AS family_name",
        "_family.type AS family_type",
        "_family.help",
        "_family.samples",
        "bigint(coalesce(array_size(_family.samples), 0)) AS sample_count",
    ).drop("_family")
