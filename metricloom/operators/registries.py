"""Hierarchy traversal for arbitrarily nested registries.

Both jobs use pointer doubling: each registry points to an ancestor, `above`, and every iteration
doubles the distance. A tree of depth d takes log2(d) joins over the registries alone, without
materializing all ancestor-descendant pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from metricloom.functions.names import sanitize_name
from metricloom.model import KINDS, QUANTILES, SUMMARY_KINDS
from metricloom.operators.skew import lookup
from metricloom.session import materialize

ENTRY_KEY = ("process_id", "entry_id")
TOTAL_COLUMNS = ("registry_total", "metric_total", "sample_total")


def mount_registries(entries: DataFrame) -> DataFrame:
    """Return each metric with its `depth` and dotted `full_name`. Both are null if it has no path to the root."""

    def extend_paths(paths: DataFrame) -> DataFrame:
        return _with_ancestor(paths, "above", "depth", "prefix").selectExpr(
            *ENTRY_KEY,
            "ancestor.above",
            "depth + coalesce(ancestor.depth, 0) AS depth",
            "nullif(concat_ws('.', ancestor.prefix, prefix), '') AS prefix",
        )

    registries = entries.filter("kind = 'registry'").selectExpr(
        *ENTRY_KEY,
        "parent_id AS above",
        "1 AS depth",
        "nullif(entry_name, '') AS prefix",
    )
    parents = _traverse_to_root(registries, extend_paths).selectExpr(
        "process_id", "entry_id AS parent_id", "depth", "prefix"
    )
    return (
        lookup(
            entries.filter("kind != 'registry'"),
            parents,
            ["process_id", "parent_id"],
            "left",
        )
        .withColumn("depth", expr("IF(parent_id IS NULL, 0, depth)"))
        .withColumn(
            "full_name",
            expr(
                "IF(depth IS NULL, NULL, concat_ws('.', prefix, nullif(entry_name, '')))"
            ),
        )
        .withColumn("family_name", sanitize_name("full_name"))
        .select(
            "entry_id",
            "process_id",
            "kind",
            "metric_count",
            "depth",
            "full_name",
            "family_name",
        )
    )


def compute_subtree_sizes(entries: DataFrame) -> DataFrame:
    """Count the registries, metrics, samples and levels below each registry that has a path to the root."""

    def aggregate_totals(current: DataFrame, descendant_totals: DataFrame) -> DataFrame:
        return (
            current.unionByName(descendant_totals, allowMissingColumns=True)
            .groupBy(*ENTRY_KEY)
            .agg(
                *(expr(f"max({name}) AS {name}") for name in ("above", "distance")),
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in TOTAL_COLUMNS
                ),
                expr("coalesce(max(height), 0) AS height"),
            )
            .filter("distance IS NOT NULL")
        )

    def propagate_totals(sizes: DataFrame) -> DataFrame:
        """Add each registry's totals to its ancestor `distance` levels up, doubling the number of levels covered."""
        current = _with_ancestor(sizes, "above").selectExpr(
            *ENTRY_KEY,
            "ancestor.above",
            "distance * 2 AS distance",
            *TOTAL_COLUMNS,
            "height",
        )
        descendant_totals = sizes.filter("above IS NOT NULL").selectExpr(
            "process_id",
            "above AS entry_id",
            *TOTAL_COLUMNS,
            "height + distance AS height",
        )
        return aggregate_totals(current, descendant_totals)

    registries = entries.filter("kind = 'registry'").selectExpr(
        *ENTRY_KEY, "parent_id AS above", "1 AS distance"
    )
    children = entries.filter("parent_id IS NOT NULL").selectExpr(
        "process_id",
        "parent_id AS entry_id",
        "int(kind = 'registry') AS registry_total",
        "int(kind != 'registry') AS metric_total",
        f"IF(kind IN {SUMMARY_KINDS}, {len(QUANTILES) + 1}, int(kind IN {KINDS})) AS sample_total",
        "1 AS height",
    )
    return _traverse_to_root(
        aggregate_totals(registries, children), propagate_totals
    ).select("entry_id", "process_id", *TOTAL_COLUMNS, "height")


def _with_ancestor(registries: DataFrame, *fields: str) -> DataFrame:
    """Add an `ancestor` struct with `fields` from the registry referenced by `above`. Orphaned rows are dropped."""
    ancestors = registries.select(
        "process_id", col("entry_id").alias("above"), struct(*fields).alias("ancestor")
    )
    return lookup(registries, ancestors, ["process_id", "above"], "left").filter(
        "above IS NULL OR ancestor IS NOT NULL"
    )


def _traverse_to_root(
    registries: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `step` until convergence and return the registries that reach the root.

    Depths are contiguous, so if an iteration resolves no new registry, the rest are in or below a cycle.
    """
    previous_resolved_count = 0
    while True:
        registries = materialize(registries)
        resolved_count, pending_count = registries.selectExpr(
            "count_if(above IS NULL)", "count(above)"
        ).first()
        if pending_count == 0 or resolved_count == previous_resolved_count:
            return registries.filter("above IS NULL")
        registries = step(registries)
        previous_resolved_count = resolved_count
