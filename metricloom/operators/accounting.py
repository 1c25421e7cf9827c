"""Reconcile an export with its inputs by recording whether each row was exported or why it was dropped."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from metricloom.functions.beans import is_object_name
from metricloom.model import (
    FAMILY_KEY,
    INSTANCE_KEY,
    JMX_COLLECTOR,
    KINDS,
    SCOPE_KEY,
    SOURCE_KEYS,
)
from metricloom.operators import export
from metricloom.operators.identity import UNKNOWN
from metricloom.operators.skew import lookup
from metricloom.options import ExportOptions

# Within a scope and source, a row is identified by the sample key fields it determines. The others are NULL.
ROW_KEYS = {
    "readings": ("NULL", "metric_name", "NULL"),
    "jmx_attributes": ("NULL", "NULL", "attr_seq"),
    "samples": ("collector_seq", "origin", "sample_seq"),
}


def classify_row_outcomes(
    sources: export.Sources,
    exportable_sources: export.Sources,
    processes: DataFrame,
    options: ExportOptions,
) -> DataFrame:
    """Return each input row's scope, `row` key, `source`, `job`, outcome (`fate`), `row_count` and `sample_count`.

    The first matching outcome applies: `repeat` for extra duplicates, which are aggregated into one row;
    `invalid_spec`; `unknown_kind`; `malformed_name`; `no_value` if the row produces no sample, e.g. it is filtered
    out or missing from `exportable_sources`; `displaced` if another family takes precedence; otherwise `exported`.
    """
    deduplicated = reduce(
        DataFrame.unionByName,
        (_distinct_rows(table, df) for table, df in sources.items()),
    )
    routes = export.build_fleet_routes(processes, options).select(
        "process_id", "job", "exports"
    )
    with_outcomes = deduplicated.join(
        _dedup_outcomes(exportable_sources, options),
        [*SCOPE_KEY, "source", "row"],
        "left",
    )
    with_routes = lookup(with_outcomes, routes, ["process_id"], "left")
    outcome_sql = "CASE WHEN NOT exports THEN 'invalid_spec' ELSE coalesce(flaw, outcome, 'no_value') END"
    sample_count_sql = "IF(exports IS FALSE, 0, coalesce(samples, 0))"
    stack_sql = f"stack(2, {outcome_sql}, 1L, bigint({sample_count_sql}), 'repeat', count - 1, 0L) AS (fate, row_count, sample_count)"
    return with_routes.selectExpr(
        *SCOPE_KEY, "row", "source", f"coalesce(job, '{UNKNOWN}') AS job", stack_sql
    ).filter("row_count > 0")


def summarize_job_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count rows, distinct processes and samples per job, source and outcome."""
    return outcomes.groupBy("job", "source", "fate").agg(
        expr("sum(row_count) AS row_count"),
        expr("count(DISTINCT process_id) AS process_count"),
        expr("sum(sample_count) AS sample_count"),
    )


def _row_key(collector_seq: str, name: str, seq: str) -> Column:
    return expr(
        f"named_struct('collector_seq', int({collector_seq}), 'name', string({name}), 'seq', int({seq}))"
    )


def _distinct_rows(table: str, df: DataFrame) -> DataFrame:
    validation_error = {
        "readings": when(~col("kind").isin(*KINDS), "unknown_kind"),
        "jmx_attributes": when(~is_object_name("object_name"), "malformed_name"),
    }.get(table, lit(None).cast("string"))
    key_counts = df.groupBy(*SOURCE_KEYS[table], validation_error.alias("flaw")).count()
    row_key = _row_key(*ROW_KEYS[table]).alias("row")
    return key_counts.select(
        *SCOPE_KEY, lit(table).alias("source"), row_key, "flaw", "count"
    )


def _dedup_outcomes(sources: export.Sources, options: ExportOptions) -> DataFrame:
    """Return the sample count and deduplication outcome of each input row that produces samples."""
    is_jmx = col("built_in") & (col("collector_seq") == JMX_COLLECTOR)
    rank = F.rank().over(
        Window.partitionBy(*SCOPE_KEY, *FAMILY_KEY).orderBy(*map(desc, INSTANCE_KEY))
    )
    return export.collect_samples(sources, options).select(
        *SCOPE_KEY,
        when(is_jmx, "jmx_attributes")
        .when(col("built_in"), "readings")
        .otherwise("samples")
        .alias("source"),
        when(is_jmx, _row_key("NULL", "NULL", "sample_seq"))
        .when(col("built_in"), _row_key("NULL", "origin", "NULL"))
        .otherwise(_row_key(*ROW_KEYS["samples"]))
        .alias("row"),
        when(rank == 1, "exported").otherwise("displaced").alias("outcome"),
        expr(
            "size(array_compact(array_append(coalesce(quantiles, array()), sample_value))) AS samples"
        ),
    )
