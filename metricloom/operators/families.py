"""Operations on the metric families of a report: deduplication, conflict reporting, nesting and value lookup."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    min_by,
    sort_array,
    struct,
)

from metricloom.functions.labels import normalize_labels
from metricloom.model import FAMILY_KEY, INSTANCE_KEY, SAMPLE_KEY, SCOPE_KEY
from metricloom.operators.skew import (
    first_per_key_with_ties,
    deduplicate_by_key,
    lookup,
)


def keep_last_family_instances(
    samples: DataFrame,
    scope_key: Sequence[str] = SCOPE_KEY,
    instance_key: Sequence[str] = INSTANCE_KEY,
) -> DataFrame:
    """Keep all rows of only the last instance, ordered by `instance_key`, for each scope, family name and type."""
    return first_per_key_with_ties(
        samples, [*scope_key, *FAMILY_KEY], *map(desc, instance_key)
    )


def dedup_families(samples: DataFrame) -> DataFrame:
    """Deduplicate stored samples, then apply `keep_last_family_instances`. A gateway rejects duplicate families."""
    return keep_last_family_instances(deduplicate_by_key(samples, SAMPLE_KEY))


def select_names(samples: DataFrame, names: Collection[str]) -> DataFrame:
    """Filter samples by name, then deduplicate. If `names` is empty, all samples are selected."""
    return dedup_families(
        samples.filter(col("sample_name").isin(sorted(names))) if names else samples
    )


def find_duplicate_families(samples: DataFrame) -> DataFrame:
    """Return each report's duplicate families, with the retained instance and the number of dropped samples."""
    instances = (
        samples.select(*SAMPLE_KEY, *FAMILY_KEY)
        .distinct()
        .groupBy(*SCOPE_KEY, *FAMILY_KEY, *INSTANCE_KEY)
        .count()
    )
    return (
        instances.groupBy(*SCOPE_KEY, *FAMILY_KEY)
        .agg(
            expr("count(*) AS instance_count"),
            expr("max(struct(collector_seq, origin, count)) AS kept"),
            expr("sum(count) AS samples"),
        )
        .filter("instance_count > 1")
        .selectExpr(
            *SCOPE_KEY,
            *FAMILY_KEY,
            "instance_count",
            "kept.collector_seq AS kept_collector_seq",
            "kept.origin AS kept_origin",
            "samples - kept.count AS dropped_samples",
        )
    )


def nest_families(samples: DataFrame) -> DataFrame:
    """Aggregate to one row per report and family instance, with its first help text and its ordered samples."""
    sample_struct = expr(
        "struct(sample_seq, sample_name AS name, sample_labels AS labels, sample_value AS value, timestamp_ms)"
    )
    return (
        deduplicate_by_key(samples, SAMPLE_KEY)
        .withColumn("sample_labels", normalize_labels("sample_labels"))
        .groupBy(*SCOPE_KEY, *INSTANCE_KEY, *FAMILY_KEY)
        .agg(
            expr("min_by(help, sample_seq) AS help"),
            expr("int(count(*)) AS sample_count"),
            sort_array(collect_list(sample_struct)).alias("family_samples"),
        )
    )


def lookup_sample_values(probes: DataFrame, samples: DataFrame) -> DataFrame:
    """For each probe, look up the first sample with the same report, name and labels. Label order matters.

    Lookups use collector output without deduplication, so the match comes from the *first* instance.
    A semi join limits ranking to samples whose report and name match a probe.
    """
    name_key = [*SCOPE_KEY, "sample_name"]
    join_key = [*name_key, "sample_labels"]
    labels = normalize_labels("sample_labels")
    candidates = lookup(
        samples, probes.select(*name_key).distinct(), name_key, "left_semi"
    ).withColumn("sample_labels", labels)
    first_match = min_by(
        struct("collector_seq", "sample_value"), struct(*INSTANCE_KEY, "sample_seq")
    )
    matches = candidates.groupBy(*join_key).agg(first_match.alias("answer"))
    joined = lookup(
        probes.withColumn("sample_labels", labels), matches, join_key, "left"
    )
    return joined.selectExpr(
        "probe_id",
        "answer IS NOT NULL AS found",
        "answer.collector_seq",
        "answer.sample_value",
    )
