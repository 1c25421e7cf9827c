"""Detect ID segments in metric names and learn rename rules that remove them.

Names are split on dots. A segment's *shape* is its sanitised text with numbers replaced by `#` and long
hexadecimal strings by `%`. Its *anchor* is the previous segment's shape, and a *slot* is an (anchor, shape) pair.

Digits alone do not imply an ID: `5xx-replies` has a single value, and `http.404` and `http.500` occur in
every process. A slot holds IDs if it has many distinct values and none occurs in most of its processes.
A literal, such as `driver` among executor numbers, also counts as an ID if processes use it in place of one.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    row_number,
    split,
    when,
)

from metricloom.functions.names import sanitize_name
from metricloom.model import SERIES_KEY
from metricloom.operators.skew import distinct_rows, lookup
from metricloom.options import RenameRule
from metricloom.session import materialize

START_ANCHOR = "^"
SLOT_KEY = ("anchor", "shape")
RULE_KEY = ("id_kinds", "pattern")
# Minimum fraction of occurrences in which a value must be the only one in its process to count as a per-process ID.
EXCLUSIVE_SHARE = 0.9


def learn_rename_rules(metrics: DataFrame, min_values: int = 3) -> DataFrame:
    """Propose one rename rule per span of consecutive ID segments in `metric_name`, with impact statistics.

    `id_kinds` lists the ID types in the span. Leading IDs that are constant within a process are classified
    as `run` (the first) and `executor` (the rest); any other ID is a `query`. `colliding_metrics` counts the metrics
    whose new name would collide with another in the same process, causing them to be dropped from exports.
    """
    segments = materialize(_explode_segments(metrics))
    segment_window = Window.partitionBy(*SERIES_KEY).orderBy("position")
    id_spans = (
        lookup(segments, _id_slots(segments, min_values), SLOT_KEY)
        .withColumn("stretch", col("position") - row_number().over(segment_window))
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, anchor, shape, exclusive))) AS ids"
            )
        )
    )
    kind_sql = "CASE WHEN ids[0].position > 0 OR NOT id.exclusive THEN 'query' WHEN at = 0 THEN 'run' ELSE 'executor' END"
    renamed = (
        id_spans.select(
            *SERIES_KEY,
            sanitize_name("metric_name").alias("name"),
            expr(
                f"array_join(transform(ids, (id, at) -> {kind_sql}), ',') AS id_kinds"
            ),
            _build_pattern(
                expr("ids[0].anchor"), expr("array_join(ids.shape, '_')")
            ).alias("pattern"),
        )
        .withColumn(
            "patterns", collect_list("pattern").over(Window.partitionBy(*SERIES_KEY))
        )
        .selectExpr(
            *RULE_KEY,
            "process_id",
            "name",
            "regexp_replace(name, pattern, '$1') AS new_name",
            "aggregate(patterns, name, (so_far, it) -> regexp_replace(so_far, it, '$1')) AS final_name",
        )
        .filter("new_name != name")
        .transform(distinct_rows)
    )
    return renamed.groupBy(*RULE_KEY).agg(
        expr("'$1' AS replacement"),
        expr("count(DISTINCT process_id) AS process_count"),
        expr("count(DISTINCT name) AS names_before"),
        expr("count(DISTINCT new_name) AS names_after"),
        expr("count(DISTINCT final_name) AS names_after_all_rules"),
        expr("count(*) - count(DISTINCT process_id, new_name) AS colliding_metrics"),
        expr("min(name) AS example_before"),
        expr("min_by(new_name, name) AS example_after"),
    )


def combine_rules(patterns: Iterable[str]) -> RenameRule:
    """Combine the selected patterns into the single rename rule that an export accepts."""
    patterns = sorted(set(patterns), key=lambda pattern: (-len(pattern), pattern))
    return RenameRule(
        "|".join(patterns),
        "".join(f"${{{group + 1}}}" for group in range(len(patterns))),
    )


def _explode_segments(metrics: DataFrame) -> DataFrame:
    sanitized = regexp_replace("metric_name", r"[^\w:.]", "_")
    shapes = regexp_replace(
        regexp_replace(sanitized, "[0-9a-f]{8,}", "%"), "[0-9]+", "#"
    )
    return (
        distinct_rows(metrics.select(*SERIES_KEY))
        .withColumn("shapes", split(shapes, "[.]"))
        .selectExpr("*", "posexplode(split(metric_name, '[.]')) AS (position, segment)")
        .selectExpr(
            *SERIES_KEY,
            "position",
            "segment",
            "shapes[position] AS shape",
            f"coalesce(get(shapes, position - 1), '{START_ANCHOR}') AS anchor",
        )
    )


def _id_slots(segments: DataFrame, min_values: int) -> DataFrame:
    """Return the slots that hold IDs, flagged `exclusive` if a process has no other value after the anchor."""
    occurrences = segments.select(*SLOT_KEY, "segment", "process_id").distinct()
    single_value_flags = occurrences.groupBy("anchor", "process_id").agg(
        expr("int(count(*) = 1) AS alone")
    )
    counts = (
        lookup(occurrences, single_value_flags, ["anchor", "process_id"])
        .groupingSets(
            [[*SLOT_KEY, "segment"], [*SLOT_KEY, "process_id"]],
            *SLOT_KEY,
            "segment",
            "process_id",
        )
        .agg(expr("count(*) AS uses"), expr("sum(alone) AS alone"))
    )
    varying_sql = f"count(segment) >= {min_values} AND 2 * max(IF(segment IS NULL, 0, uses)) <= count(process_id)"
    slots = counts.groupBy(*SLOT_KEY).agg(
        expr(f"{varying_sql} AS varying"),
        expr(f"sum(alone) >= {EXCLUSIVE_SHARE} * sum(uses) AS exclusive"),
    )
    exclusive_anchors = (
        slots.filter("varying AND exclusive")
        .selectExpr("anchor", "true AS beside_own_id")
        .distinct()
    )
    return (
        lookup(slots, exclusive_anchors, ["anchor"], "left")
        .filter(
            f"varying OR exclusive AND beside_own_id AND anchor != '{START_ANCHOR}'"
        )
        .select(*SLOT_KEY, "exclusive")
    )


def _build_pattern(anchor: Column, shapes: Column) -> Column:
    """Build a regex matching the IDs after an anchor in sanitised names. Its only group captures the text to keep."""
    leading = concat(lit("^()"), shapes, lit("_(?=.)"))
    inner = concat(lit("(?<![^_])("), anchor, lit(")_"), shapes, lit("(?![^_])"))
    pattern = when(anchor == START_ANCHOR, leading).otherwise(inner)
    # Sanitising replaces a name's leading digit with an underscore.
    expansions = {
        "^()#": "^()_[0-9]*",
        "^()%": "^()[_a-f][0-9a-f]{7,}",
        "#": "[0-9]+",
        "%": "[0-9a-f]{8,}",
    }
    for placeholder, expansion in expansions.items():
        pattern = replace(pattern, lit(placeholder), lit(expansion))
    return pattern
