"""Predict the probability of process failure from heap usage and garbage collection metrics."""

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from metricloom.analytics.series import HEAP_USAGE
from metricloom.functions.numbers import is_finite
from metricloom.functions.times import seconds_between
from metricloom.model import READING_KEY
from metricloom.operators.skew import distinct_rows
from metricloom.session import materialize, run_concurrently
from metricloom.sinks.commits import CommitLog
from metricloom.sinks.table import Table

GC_PAUSE = "gc.pause-ms"
FEATURES = (
    "heap_mean",
    "heap_peak",
    "heap_last",
    "heap_rise",
    "heap_swing",
    "gc_level",
)
NUM_FOLDS = 5
# Risk assigned to every process when there is no labelled training data.
DEFAULT_RISK = 0.5


def process_features(readings: DataFrame, processes: DataFrame) -> DataFrame:
    """Build `features` and the `failed` label (null if unknown) for each row of `processes` that has readings."""
    # Heap usage is a ratio. Clip it so that a single outlier cannot dominate the fit.
    clipped_usage = expr("least(greatest(gauge.num, 0), 2)")
    heap_usage = when(
        col("metric_name").endswith(HEAP_USAGE) & is_finite("gauge.num"), clipped_usage
    )
    gc_pause = when(
        col("metric_name").endswith(GC_PAUSE), expr("greatest(metric_count, 0)")
    )
    process_stats = (
        readings.select(
            *READING_KEY,
            "reported_at",
            heap_usage.alias("heap"),
            gc_pause.alias("pause"),
        )
        .filter("heap IS NOT NULL OR pause IS NOT NULL")
        .transform(distinct_rows)
        .withColumn(
            "heap_at", expr("IF(heap IS NULL, NULL, struct(snapshot_id, metric_name))")
        )
        .groupBy("process_id")
        .agg(
            expr("avg(heap) AS heap_mean"),
            expr("max(heap) AS heap_peak"),
            expr("max_by(heap, heap_at) AS heap_last"),
            expr("max_by(heap, heap_at) - min_by(heap, heap_at) AS heap_rise"),
            expr("stddev_pop(heap) AS heap_swing"),
            expr("max(pause) AS pause"),
            expr("max(reported_at) AS last_at"),
        )
    )
    feature_exprs = [
        *(f"coalesce({name}, 0D)" for name in FEATURES),
        "double(heap_mean IS NULL)",
        "double(pause IS NULL)",
    ]
    return (
        processes.join(
            readings.select("process_id").distinct(), "process_id", "left_semi"
        )
        .join(process_stats, "process_id", "left")
        .withColumn("age", seconds_between("started_at", "last_at"))
        .withColumn("gc_level", expr("log1p(pause / greatest(age, 1))"))
        .select(
            "process_id",
            expr("exit_code != 0 AS failed"),
            array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias(
                "features"
            ),
        )
    )


def fit_model(features: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the labelled processes, or return None if there are none."""
    labelled_df = features.filter("failed IS NOT NULL").selectExpr(
        "features", "double(failed) AS label"
    )
    return (
        None
        if labelled_df.isEmpty()
        else LogisticRegression(family="binomial", regParam=0.02, tol=1e-4).fit(
            labelled_df
        )
    )


def score(features: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    if model is None:
        return features.select("process_id", "failed", lit(DEFAULT_RISK).alias("risk"))
    return model.transform(features).select(
        "process_id", "failed", vector_to_array("probability")[1].alias("risk")
    )


def train_failure_model(
    readings: DataFrame, processes: DataFrame, output_dir: str
) -> DataFrame:
    """Train the model, save it with its cross-validation metrics in `output_dir`, and return each process's risk.

    Processes are assigned to folds by a hash of their id, and each is scored by a model trained on the other
    folds. This prevents label leakage and allows evaluation on all labelled processes.
    """
    spark = readings.sparkSession
    features = materialize(process_features(readings, processes))
    fold_filters = [
        expr(f"pmod(xxhash64(process_id), {NUM_FOLDS}) = {fold}")
        for fold in range(NUM_FOLDS)
    ]

    def fit_and_save_model() -> None:
        commit_log = CommitLog(spark, f"{output_dir}/model")
        if (model := fit_model(features)) is not None:
            version = commit_log.new_folder()
            model.save(f"{commit_log.path}/{version}")
            commit_log.commit({"folder": version})

    def score_fold(in_fold: Column) -> DataFrame:
        return score(features.filter(in_fold), fit_model(features.filter(~in_fold)))

    _, *fold_predictions = run_concurrently(
        spark,
        fit_and_save_model,
        *(partial(score_fold, in_fold) for in_fold in fold_filters),
    )
    predictions = Table(spark, f"{output_dir}/risks").replace(
        reduce(DataFrame.unionByName, fold_predictions)
    )
    Table(spark, f"{output_dir}/quality").replace(_evaluate_predictions(predictions))
    return predictions


def load_model(spark: SparkSession, output_dir: str) -> LogisticRegressionModel | None:
    """Load the latest model saved to `output_dir` by `train_failure_model`, or return None if there is none."""
    commit_log = CommitLog(spark, f"{output_dir}/model")
    return commit_log.current and LogisticRegressionModel.load(
        f"{commit_log.path}/{commit_log.current['folder']}"
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    labelled_df = predictions.filter("failed IS NOT NULL").selectExpr(
        "risk", "double(failed) AS label"
    )
    has_both_classes = labelled_df.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
        if has_both_classes
        else None
    )
    return labelled_df.selectExpr(
        "count(*) AS outcome_count",
        "avg(label) AS failed_share",
        "avg(risk) AS mean_risk",
        "avg(pow(risk - label, 2)) AS brier_score",
    ).withColumn("area_under_roc", lit(auc).cast("double"))
