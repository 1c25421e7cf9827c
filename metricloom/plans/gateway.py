"""Persisted gateway state, with full rebuilds from the push log, incremental daily merges and idle group expiry."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, unix_micros

from metricloom.functions.times import on_utc_date, utc_date
from metricloom.model import GATEWAY_GROUP_KEY
from metricloom.operators.pushes import (
    GROUP_FAMILY_KEY,
    filter_accepted_pushes,
    get_current_families,
    explode_family_samples,
)
from metricloom.operators.skew import lookup
from metricloom.plans.daily import get_pending_days
from metricloom.session import materialize
from metricloom.sinks.table import Table


class GatewayState:
    """Gateway state stored as three tables in `folder`.

    `families` has one row per group and family name, with its samples nested. `merges` holds statistics for
    every merged day, and `archive` holds the samples of expired groups.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.families = Table(spark, f"{folder}/families", GROUP_FAMILY_KEY)
        self.merges = Table(spark, f"{folder}/merges", ["logged_date", "job"])
        self.archive = Table(spark, f"{folder}/archive", ["push_id", "family_name"])

    def samples(self) -> DataFrame:
        return explode_family_samples(self.families.read())

    def rebuild(self, pushes: DataFrame) -> None:
        """Rebuild `families` by compacting the full push log in one pass."""
        self.families.replace(get_current_families(pushes))

    def merge(self, pushes: DataFrame, before: date | None = None) -> DataFrame:
        """Merge pending `logged_at` days up to `before`, in order, and return the merge statistics for all days."""
        for day in get_pending_days(
            pushes, utc_date("logged_at"), self.families, before
        ):
            self.merge_day(pushes, day)
        if self.merges.exists:
            return self.merges.read()
        return self._account(self._compare(pushes.limit(0)), date.today())

    def merge_day(self, pushes: DataFrame, day: date) -> None:
        """Upsert the families logged on `day`, unless the stored version was pushed later.

        Merge statistics are written first. If the job fails before upserting the families, a retry yields the same counts.
        """
        if day.isoformat() in self.families.batches:
            return
        candidates = materialize(
            self._compare(pushes.filter(on_utc_date("logged_at", day)))
        )
        self.merges.upsert(self._account(candidates, day))
        self.families.upsert(
            candidates.filter("outcome != 'ignored'").drop("outcome"),
            batch=day.isoformat(),
        )

    def expire(
        self, pushes: DataFrame, idle_timeout: timedelta = timedelta(hours=24)
    ) -> DataFrame:
        """Move groups idle for longer than `idle_timeout` to the archive, and return all groups.

        Samples are archived before they are deleted, so a failure between the two steps loses no data.
        """
        groups = _summarize_group_activity(pushes, idle_timeout)
        expired_families = lookup(
            self.families.read(),
            groups.filter("expired").select(*GATEWAY_GROUP_KEY),
            GATEWAY_GROUP_KEY,
            "left_semi",
        )
        if not (self.archive.exists and expired_families.isEmpty()):
            self.archive.upsert(explode_family_samples(expired_families))
            self.families.delete(expired_families)
        return groups

    def _compare(self, pushes: DataFrame) -> DataFrame:
        """Return the latest families in `pushes`, each with its merge `outcome`."""
        candidates = get_current_families(pushes)
        stored_versions = self.families.read(like=candidates).selectExpr(
            *GROUP_FAMILY_KEY, "struct(pushed_at, push_id) AS stored"
        )
        outcome_expr = """CASE
            WHEN stored IS NULL THEN 'inserted' WHEN struct(pushed_at, push_id) > stored THEN 'replaced' ELSE 'ignored'
        END AS outcome"""
        return candidates.join(
            stored_versions, list(GROUP_FAMILY_KEY), "left"
        ).selectExpr(*candidates.columns, outcome_expr)

    def _account(self, candidates: DataFrame, day: date) -> DataFrame:
        outcomes = ("inserted", "replaced", "ignored")
        existing_families = self.families.read(like=candidates).selectExpr(
            "job", "'held' AS outcome"
        )
        return (
            candidates.select("job", "outcome")
            .unionByName(existing_families)
            .groupBy(lit(day).alias("logged_date"), "job")
            .agg(
                *(
                    expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                    for outcome in outcomes
                ),
                expr("count_if(outcome IN ('held', 'inserted')) AS stored_families"),
            )
            .filter(f"{' + '.join(outcomes)} > 0")
        )


def _summarize_group_activity(pushes: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Return each group's first and last push and family count. Expiry is relative to the latest accepted push."""
    family_name_expr = "explode_outer(transform(families.name, name -> coalesce(name, ''))) AS family_name"
    groups = materialize(
        filter_accepted_pushes(pushes)
        .selectExpr(*GATEWAY_GROUP_KEY, "push_id", "pushed_at", family_name_expr)
        .groupBy(*GATEWAY_GROUP_KEY)
        .agg(
            expr("min(push_id) AS first_push_id"),
            expr("max(pushed_at) AS last_pushed_at"),
            expr("count(DISTINCT family_name) AS family_count"),
        )
    )
    latest_push_micros = groups.selectExpr(
        "coalesce(unix_micros(max(last_pushed_at)), 0)"
    ).first()[0]
    return groups.withColumn(
        "expired",
        unix_micros("last_pushed_at")
        < latest_push_micros - idle_timeout // timedelta(microseconds=1),
    )
