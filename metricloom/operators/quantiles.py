"""Exact per-key quantiles, computed without collecting a key's values in memory."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from metricloom.operators.ordered import overall_sum, running_sum, with_window_measures
from metricloom.operators.skew import lookup
from metricloom.session import materialize

MEDIAN = (Fraction(1, 2),)
# Target number of distinct values per slice of a hot key. Slices grow beyond this once MAX_SLICES is reached.
VALUES_PER_SLICE = 8_192
MAX_SLICES = 1_024


def exact_quantiles(
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    probabilities: Sequence[Fraction],
    hot: Column | None,
    weight: Column | None = None,
) -> DataFrame:
    """Return `observation_count` and an array of `quantiles` for each key. Nulls are not counted as observations.

    The q-quantile is the smallest value whose cumulative weight is at least q times the key's total weight.
    Without `weight`, this is the k-th smallest of n values, where k = ceil(q * n).

    Regular keys are sorted in a single window. Keys matching `hot` (see `skew.build_hot_key_predicate`) are
    pre-aggregated by value, then range-partitioned into slices using an approximate quantile sketch.
    The sketch only balances the load across tasks and does not affect the result.
    """
    non_null_flag = isnotnull(value).cast("bigint")
    rows = rows.select(
        *key,
        value,
        non_null_flag.alias("_n"),
        (non_null_flag if weight is None else weight).alias("_weight"),
    )
    measures = {"_upto": running_sum("_weight"), "_total": overall_sum("_weight")}
    ranked = with_window_measures(
        rows if hot is None else rows.filter(~hot), key, [value], None, **measures
    )
    if hot is not None:
        distinct_values = (
            rows.filter(hot)
            .groupBy(*key, value)
            .agg(*(F.sum(name).alias(name) for name in ("_n", "_weight")))
        )
        sliced = _with_value_slice(materialize(distinct_values), key, value)
        ranked = ranked.unionByName(
            with_window_measures(sliced, key, [value], col("_slice"), **measures)
        )

    quantile_exprs = (
        f"min(IF(_upto * {q.denominator} >= _total * {q.numerator}, {value}, NULL))"
        for q in probabilities
    )
    return ranked.groupBy(*key).agg(
        expr("sum(_n) AS observation_count"),
        expr(f"array({', '.join(quantile_exprs)}) AS quantiles"),
    )


def _with_value_slice(
    distinct_values: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Add `_slice`, the number of the key's cut points below each value, using binary search."""
    strides = ", ".join(str(MAX_SLICES >> n) for n in range(1, MAX_SLICES.bit_length()))
    slice_expr = f"aggregate(array({strides}), 0, (at, by) -> IF(get(_cuts, at + by - 1) < {value}, at + by, at))"
    # Materialize so that all tasks use the same cut points: the sketch is non-deterministic across task retries.
    cut_points = materialize(_compute_cut_points(distinct_values, key, value))
    return (
        lookup(distinct_values, cut_points, key, "left")
        .withColumn("_slice", expr(slice_expr))
        .drop("_cuts")
    )


def _compute_cut_points(
    distinct_values: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Compute ascending `_cuts` per key, in proportion to its cardinality. Keys that fit in one slice are omitted."""
    percentiles = ", ".join(f"{n / MAX_SLICES}D" for n in range(1, MAX_SLICES))
    return (
        distinct_values.groupBy(*key)
        .agg(
            expr(f"percentile_approx({value}, array({percentiles})) AS points"),
            expr(f"ceil({MAX_SLICES * VALUES_PER_SLICE} / count(*)) AS spacing"),
        )
        .filter(f"spacing < {MAX_SLICES}")
        .selectExpr(
            *key, "filter(points, (point, at) -> (at + 1) % spacing = 0) AS _cuts"
        )
    )
