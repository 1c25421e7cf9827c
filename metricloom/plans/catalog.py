"""A persistent catalog of every metric that a fleet has reported."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, create_map, expr, lit, unix_date

from metricloom.functions.bitmaps import bit_mask, word_index
from metricloom.functions.names import base_name
from metricloom.functions.times import utc_date
from metricloom.model import METRIC_KEY
from metricloom.sinks.table import Table

ENTRY_KEY = ("base_name", "kind")
REPORTER_KEY = (*ENTRY_KEY, "process_id")
OBSERVATION_KEY = ("day", *METRIC_KEY, "word")


class MetricCatalog:
    """Maintains `folder`/entries: one row per base name and kind, with first-seen and last-seen times and counts.

    Merges are set unions, so they are idempotent and tolerate out-of-order, partial and late-arriving days.
    `folder`/sightings stores a bitmap of the readings already counted, and `folder`/reporters has one row
    per entry and process.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = Table(spark, f"{folder}/entries", ENTRY_KEY)
        self.reporters = Table(spark, f"{folder}/reporters", REPORTER_KEY)
        self.sightings = Table(
            spark, f"{folder}/sightings", OBSERVATION_KEY, bucket=unix_date("day")
        )
        self._merging = Table(spark, f"{folder}/merging", partition_by=["day"])

    def merge(self, readings: DataFrame, before: date | None = None) -> DataFrame:
        """Merge each UTC day earlier than `before` that has new `readings`, and return the catalog."""
        dated_readings = readings.withColumn("day", utc_date("reported_at"))
        dated_readings = (
            dated_readings
            if before is None
            else dated_readings.filter(col("day") < before)
        )
        staged = self._merging.replace(self._whole_days(dated_readings))
        new_observations = staged.filter("is_new").drop("is_new")
        for day in sorted(
            row.day for row in new_observations.select("day").distinct().collect()
        ):
            self._merge_day(staged.filter(col("day") == day), day)
        # Upsert observations last. Until then, a retry treats the readings as new and rewrites the same counts.
        self.sightings.upsert(new_observations)
        if not self.entries.exists:
            self._merge_day(staged.limit(0), date.today())
        total_expr = "aggregate(map_values(daily_counts), 0L, (sum, count) -> sum + count) AS reading_count"
        return self.entries.read().selectExpr(
            *ENTRY_KEY, "first_seen", "last_seen", total_expr, "process_count"
        )

    def _whole_days(self, dated_readings: DataFrame) -> DataFrame:
        """Combine incoming and stored observations for the incoming days, flagging rows with new readings as `is_new`."""
        incoming = dated_readings.select(
            "day",
            *METRIC_KEY,
            word_index("snapshot_id").alias("word"),
            bit_mask("snapshot_id").alias("reports"),
            *(col("reported_at").alias(name) for name in ("first_seen", "last_seen")),
        )
        existing = self.sightings.matching(incoming, ["day"]).withColumn(
            "counted", col("reports")
        )
        return (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy(*OBSERVATION_KEY)
            .agg(
                expr("bit_or(reports) AS reports"),
                expr("min(first_seen) AS first_seen"),
                expr("max(last_seen) AS last_seen"),
                expr("bit_or(reports) IS DISTINCT FROM bit_or(counted) AS is_new"),
            )
        )

    def _merge_day(self, observations: DataFrame, day: date) -> None:
        observations = observations.withColumn("base_name", base_name())
        day_reporters = observations.select(*REPORTER_KEY).distinct()
        self.reporters.append(
            day_reporters.join(
                self.reporters.read(like=day_reporters), list(REPORTER_KEY), "left_anti"
            )
        )
        process_counts = (
            self.reporters.read()
            .groupBy(*ENTRY_KEY)
            .agg(expr("count(*) AS process_count"))
        )
        day_stats = observations.groupBy(*ENTRY_KEY).agg(
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            create_map(lit(day), F.sum(bit_count("reports"))).alias("daily_counts"),
        )
        existing = self.entries.read(like=day_stats).selectExpr(
            *ENTRY_KEY, "struct(first_seen, last_seen, daily_counts) AS old"
        )
        merged_counts_expr = "map_zip_with(daily_counts, old.daily_counts, (day, new, earlier) -> coalesce(new, earlier))"
        self.entries.upsert(
            day_stats.join(existing, list(ENTRY_KEY), "left")
            .join(process_counts, list(ENTRY_KEY))
            .selectExpr(
                *ENTRY_KEY,
                "least(first_seen, old.first_seen) AS first_seen",
                "greatest(last_seen, old.last_seen) AS last_seen",
                f"coalesce({merged_counts_expr}, daily_counts) AS daily_counts",
                "process_count",
            )
        )
