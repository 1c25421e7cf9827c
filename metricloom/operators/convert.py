"""Convert registry readings to typed metric families and their samples.

A summary has seven samples that are named, ranked and routed as a unit, so they are stored in one
*packed* row: the summary's count sample plus a `quantiles` array. Renaming, deduplication and joins
treat packed rows like any other samples, and `unpack_quantiles` is applied last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from metricloom.functions.labels import no_labels
from metricloom.functions.names import sanitize_name
from metricloom.functions.numbers import gauge_number
from metricloom.model import KINDS, NANOS_PER_SECOND, QUANTILES, SUMMARY_KINDS

COUNT_POSITION = len(QUANTILES)


def convert_readings(readings: DataFrame) -> DataFrame:
    """Convert readings to one row per sample. Non-value columns, such as the scope, pass through."""
    return unpack_quantiles(pack_readings(readings))


def pack_readings(readings: DataFrame) -> DataFrame:
    """Return one packed row for each reading that produces at least one sample.

    Counters can decrease, so they are exported as gauges. Meters become counters with a `_total` suffix.
    Histograms and timers become summaries, with timer quantiles converted from nanoseconds to seconds.
    """
    is_summary = f"kind IN {SUMMARY_KINDS}"
    divisor = f"IF(kind = 'timer', {NANOS_PER_SECOND}D, 1D)"
    scaled_quantiles = ", ".join(
        f"get(quantiles, {position}) / {divisor}" for position in range(COUNT_POSITION)
    )
    suffix = f"CASE WHEN {is_summary} THEN '_count' WHEN kind = 'meter' THEN '_total' ELSE '' END"
    return (
        readings.filter(f"kind IN {KINDS}")
        .withColumnRenamed("metric_name", "origin")
        .withColumns(
            {
                "family_name": sanitize_name("origin"),
                "family_type": expr(
                    f"CASE WHEN {is_summary} THEN 'SUMMARY' WHEN kind = 'meter' THEN 'COUNTER' ELSE 'GAUGE' END"
                ),
                "sample_seq": expr(f"IF({is_summary}, {COUNT_POSITION}, 0)"),
                "sample_labels": no_labels(),
                "sample_value": when(expr("kind = 'gauge'"), gauge_number()).otherwise(
                    expr("double(metric_count)")
                ),
                "quantiles": expr(f"IF({is_summary}, array({scaled_quantiles}), NULL)"),
            }
        )
        .withColumn("sample_name", expr(f"concat(family_name, {suffix})"))
        .filter("sample_value IS NOT NULL OR array_max(quantiles) IS NOT NULL")
        .drop("metric_count", "gauge")
    )


def unpack_quantiles(packed: DataFrame) -> DataFrame:
    """Explode quantiles into separate samples, with `quantile` as the first label. Null values are dropped."""
    levels = ", ".join(f"'{level}'" for level in QUANTILES.values())
    indices = ", ".join(map(str, range(COUNT_POSITION)))
    quantile_label = (
        f"named_struct('name', 'quantile', 'value', array({levels})[_slot])"
    )
    return (
        packed.withColumn(
            "_slot",
            expr(
                f"explode(IF(quantiles IS NULL, array(NULL), array({indices}, NULL)))"
            ),
        )
        .withColumns(
            {
                "sample_seq": expr("coalesce(_slot, sample_seq)"),
                "sample_name": expr("IF(_slot IS NULL, sample_name, family_name)"),
                "sample_labels": expr(
                    f"IF(_slot IS NULL, sample_labels, concat(array({quantile_label}), sample_labels))"
                ),
                "sample_value": expr(
                    "IF(_slot IS NULL, sample_value, quantiles[_slot])"
                ),
            }
        )
        .filter("sample_value IS NOT NULL")
        .drop("_slot", "quantiles")
    )
