"""Cluster executors into workload profiles by task throughput, shuffle volume and garbage collection time."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    expr,
    lit,
    posexplode,
)

from metricloom.functions.times import seconds_between
from metricloom.operators.identity import with_identity
from metricloom.session import materialize, run_concurrently
from metricloom.sinks.table import Table

# Maps each feature column to the name suffix of the cumulative metric it is derived from.
LEVEL_METRICS = {
    "task_level": "tasks.finished",
    "shuffle_level": "shuffle.read-bytes",
    "gc_level": "gc.pause-ms",
}
# k-means only finds a local optimum, so run it with this many seeds and keep the best fit.
NUM_RESTARTS = 3


def workload_levels(readings: DataFrame, processes: DataFrame) -> DataFrame:
    """Compute log1p of each metric's per-second rate for every executor that reports all three metrics."""
    metric_filters = {
        feature: f"endswith(metric_name, '{suffix}')"
        for feature, suffix in LEVEL_METRICS.items()
    }
    max_counts = (
        readings.filter(
            f"metric_count >= 0 AND ({' OR '.join(metric_filters.values())})"
        )
        .groupBy("process_id")
        .agg(
            expr("max(reported_at) AS last_at"),
            *(
                expr(f"max(IF({condition}, metric_count, NULL)) AS {feature}")
                for feature, condition in metric_filters.items()
            ),
        )
        .dropna()
    )
    return (
        max_counts.join(
            with_identity(processes).filter("role = 'executor'"), "process_id"
        )
        .withColumn("age", seconds_between("started_at", "last_at"))
        .filter("age > 0")
        .selectExpr(
            "process_id",
            *(f"log1p({feature} / age) AS {feature}" for feature in LEVEL_METRICS),
        )
    )


def fit_centres(features: DataFrame, num_clusters: int = 4) -> list[list[float]]:
    """Fit k-means and return up to `num_clusters` centres, sorted so that numbering is independent of the seed."""
    vectors_df = features.select(
        array_to_vector(array(*LEVEL_METRICS)).alias("features")
    )
    if vectors_df.isEmpty():
        return []
    estimators = (
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100)
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, vectors_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def assign_profiles(features: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add `cluster_no`, the index of the nearest cluster centre."""
    squared_distances = array(
        *(
            expr(
                " + ".join(
                    f"pow({feature} - {coordinate!r}D, 2)"
                    for feature, coordinate in zip(LEVEL_METRICS, centre, strict=True)
                )
            )
            for centre in centres
        )
    ).cast("array<double>")
    return features.withColumn(
        "cluster_no",
        (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
            "int"
        ),
    )


def train_profile_model(
    readings: DataFrame, processes: DataFrame, output_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster the executors, save the centres to `output_dir`/centres, and return each executor's profile."""
    spark = readings.sparkSession
    features = materialize(workload_levels(readings, processes))
    centres = fit_centres(features, num_clusters)
    centres_df = spark.range(1, numPartitions=1).select(
        posexplode(lit(centres).cast("array<array<double>>"))
    )
    Table(spark, f"{output_dir}/centres").replace(
        centres_df.selectExpr(
            "pos AS cluster_no",
            *(
                f"col[{index}] AS {feature}"
                for index, feature in enumerate(LEVEL_METRICS)
            ),
        )
    )
    return assign_profiles(features, centres)
