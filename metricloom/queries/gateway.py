"""Queries over the push log and the gateway state and history derived from it."""

from pyspark.sql import DataFrame, SparkSession

from metricloom.analytics import gateway
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators.pushes import flatten_pushes
from metricloom.plans.gateway import GatewayState
from metricloom.plans.history import run_family_history
from metricloom.queries.common import SAMPLE_COLUMNS, format_output
from metricloom.session import make_unique_path
from metricloom.sources.inputs import Inputs


def flatten_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the push log to one row per sample."""
    samples = flatten_pushes(Inputs(spark, data_dir)["pushes"])
    return format_output(
        samples,
        "push_id",
        "family_pos",
        "sample_pos",
        "job",
        "pushed_at",
        *SAMPLE_COLUMNS,
        "help",
        "timestamp_ms"
    )


def latest_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples the gateway serves after all pushes are applied."""
    state = GatewayState(spark, make_unique_path(spark, "gateway"))
    state.rebuild(Inputs(spark, data_dir)["pushes"])
    return format_output(
        state.samples(),
        *GATEWAY_GROUP_KEY,
        "push_id",
        "sample_pos",
        *SAMPLE_COLUMNS,
        "help",
        "timestamp_ms"
    )


def merge_gateway_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the push log into the gateway state and return merge statistics per day and job."""
    return GatewayState(spark, make_unique_path(spark, "gateway")).merge(
        Inputs(spark, data_dir)["pushes"]
    )


def expire_stale_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive groups idle for more than a day, and return all groups with an `expired` flag."""
    state = GatewayState(spark, make_unique_path(spark, "gateway"))
    pushes = Inputs(spark, data_dir)["pushes"]
    state.rebuild(pushes)
    return format_output(
        state.expire(pushes),
        "first_push_id",
        *GATEWAY_GROUP_KEY,
        "last_pushed_at",
        "family_count",
        "expired"
    )


def gateway_group_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly growth of the gateway's in-memory state per job."""
    return gateway.group_growth(Inputs(spark, data_dir)["pushes"])


def leftover_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale families that the gateway still serves but their sender no longer pushes."""
    stale_families = gateway.stale_families(Inputs(spark, data_dir)["pushes"])
    return format_output(stale_families, *stale_families.columns)


def family_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's version history, showing which push the gateway served at any point in time."""
    versions = run_family_history(
        Inputs(spark, data_dir), make_unique_path(spark, "family-history")
    )
    return format_output(versions, *versions.columns)


def family_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups whose type for a family name differs from the most common type."""
    conflicts = gateway.type_conflicts(Inputs(spark, data_dir)["pushes"])
    return format_output(conflicts, *conflicts.columns)


def push_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's intervals of failed pushes, with their recovery times."""
    outages = gateway.push_outages(Inputs(spark, data_dir)["pushes"])
    return format_output(outages, *outages.columns)
