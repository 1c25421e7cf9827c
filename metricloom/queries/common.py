"""Options and output formatting shared across queries."""

from pyspark.sql import DataFrame

from metricloom.functions.labels import labels_text
from metricloom.model import QUANTILES
from metricloom.options import ExportOptions, RenameRule

# Strip the `<app id>_driver_` prefix so that driver metric names are stable across runs.
STRIP_DRIVER_PREFIX = RenameRule("(.*driver_)(.+)", "$2")
FULL_EXPORT = ExportOptions(jmx=True, rename=STRIP_DRIVER_PREFIX)

SAMPLE_COLUMNS = (
    "family_name",
    "family_type",
    "sample_name",
    "sample_labels",
    "sample_value",
)
LABEL_LIST_COLUMNS = ("sample_labels", "group_key", "host_group_key")


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, formatting label arrays as `name=value` text."""
    return df.select(
        *(
            labels_text(name).alias(name) if name in LABEL_LIST_COLUMNS else name
            for name in columns
        )
    )


def with_quantile_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and expand the `quantiles` array into columns p50 to p999."""
    return df.selectExpr(
        *columns,
        *(f"get(quantiles, {index}) AS {name}" for index, name in enumerate(QUANTILES)),
    )
