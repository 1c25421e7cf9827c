"""Jobs that ingest spooled JSON readings into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricloom.functions.times import utc_date
from metricloom.model import READING_KEY
from metricloom.operators.skew import deduplicate_by_key
from metricloom.session import materialize, run_concurrently
from metricloom.sinks.table import Table, report_bucket
from metricloom.sources.spool import get_invalid_lines, get_latest_readings, parse_lines


class ReadingStore:
    """The table `folder`/readings, split by UTC `report_date`, with bad lines in `folder`/quarantine/lines.

    Beside a reading's own columns it keeps the `line_id` and `file_name` that it came from, if any, and
    its `outcome`: `kept` from the start, `inserted` by a line, or `replaced` by one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.readings = Table(
            spark, f"{folder}/readings", READING_KEY, ["report_date"], report_bucket()
        )
        self.quarantine = Table(spark, f"{folder}/quarantine/lines", ["line_id"])

    def start_from(self, readings: DataFrame) -> None:
        """Seed the store with `readings`. This is a no-op if the table exists, so reruns preserve earlier merges."""
        if not self.readings.exists:
            lineage_exprs = (
                "bigint(NULL) AS line_id",
                "string(NULL) AS file_name",
                "'kept' AS outcome",
            )
            self.readings.replace(
                _with_report_date(
                    deduplicate_by_key(readings, READING_KEY).selectExpr(
                        "*", *lineage_exprs
                    )
                )
            )

    def merge(self, parsed_lines: DataFrame) -> None:
        """Upsert the output of `parse_lines`. Only a higher `line_id` replaces a line, so merges can run in any order."""
        latest_readings = get_latest_readings(parsed_lines)
        stored_readings = self.readings.matching(
            parsed_lines.filter("fault IS NULL"), READING_KEY
        )
        stored_versions = stored_readings.selectExpr(
            *READING_KEY, "struct(line_id) AS stored"
        )
        upserts = (
            latest_readings.join(stored_versions, list(READING_KEY), "left")
            .filter("coalesce(line_id > stored.line_id, true)")
            .selectExpr(
                *latest_readings.columns,
                "IF(stored IS NULL, 'inserted', 'replaced') AS outcome",
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.upsert(_with_report_date(upserts)),
            lambda: self.quarantine.upsert(get_invalid_lines(parsed_lines)),
        )


def run_line_load(lines: DataFrame, folder: str) -> DataFrame:
    """Load lines into the `ReadingStore` in `folder`, and return every parsed line with its `status`."""
    store = ReadingStore(lines.sparkSession, folder)
    parsed_lines = materialize(parse_lines(lines))
    store.merge(parsed_lines)
    loaded_lines = store.readings.read().selectExpr("line_id", "'loaded' AS status")
    return parsed_lines.join(loaded_lines, "line_id", "left").withColumn(
        "status", expr("coalesce(fault, status, 'superseded')")
    )


def run_line_merge(readings: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert late-arriving and corrected lines into a `ReadingStore` seeded with `readings`."""
    store = ReadingStore(lines.sparkSession, folder)
    _, parsed_lines = run_concurrently(
        store.spark,
        lambda: store.start_from(readings),
        lambda: materialize(parse_lines(lines)),
    )
    store.merge(parsed_lines)
    return store.readings.read()


def _with_report_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("report_date", utc_date("reported_at"))
