"""Validation checks for exported samples that a gateway would reject or misinterpret."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exists, expr

from metricloom.functions.labels import sorted_labels
from metricloom.functions.patterns import matches_whole
from metricloom.model import SAMPLE_KEY
from metricloom.operators.reports import add_stretch_to_key

METRIC_NAME = r"(?!\d)[\w:]+"
# Names that start with two underscores are reserved for the metrics store.
LABEL_NAME = r"(?!__|\d)\w+"


def lint_samples(exported_samples: DataFrame) -> DataFrame:
    """Return one row per routed sample and failed check, with the check name in `problem`.

    Row-level checks run before the window checks to avoid shuffling the group key.
    """
    row_checks = {
        "bad_name": ~matches_whole("sample_name", METRIC_NAME),
        "bad_label": exists(
            "labels.name", lambda name: ~matches_whole(name, LABEL_NAME)
        ),
        "repeated_label": expr("size(array_distinct(labels.name)) < size(labels)"),
        "key_clash": expr(
            "exists(labels, own -> exists(group_key, key -> own.name = key.name AND own.value != key.value))"
        ),
    }
    series_window = Window.partitionBy(*add_stretch_to_key(), "sample_name", "labels")
    family_window = Window.partitionBy(*add_stretch_to_key(), "family_name")
    window_checks = {
        "duplicate_series": count("*").over(series_window) > 1,
        "type_clash": F.min("family_type").over(family_window)
        != F.max("family_type").over(family_window),
    }
    problems_sql = ", ".join(
        f"IF({problem}, '{problem}', NULL)" for problem in (*row_checks, *window_checks)
    )
    return (
        exported_samples.withColumn("labels", sorted_labels("sample_labels"))
        .withColumns(row_checks)
        .withColumns(window_checks)
        .selectExpr(
            *SAMPLE_KEY, "sample_name", f"explode(array({problems_sql})) AS problem"
        )
        .filter("problem IS NOT NULL")
    )
