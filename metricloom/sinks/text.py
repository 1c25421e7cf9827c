"""Text file sink for reports in the exposition format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    pmod,
    split,
    when,
)

from metricloom.model import SCOPE_KEY
from metricloom.sinks.commits import CommitLog

# Each report starts with a header line identifying its scope. Exposition parsers ignore it as a comment.
SCOPE_HEADER_PREFIX = "# SCOPE "


class ExpositionFolder:
    """A folder of UTF-8 files in which each report starts with the header `# SCOPE <process_id> <snapshot_id>`.

    One file per report would create billions of files. Instead, reports are hash-partitioned into
    `shard=<n>` folders, so looking up a report reads a single shard.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)

    @property
    def location(self) -> str:
        """The folder that holds the current shards."""
        if self._log.current is None:
            raise FileNotFoundError(
                f"no exposition has been written to {self._log.path}"
            )
        return f"{self._log.path}/{self._log.current['folder']}"

    def replace(self, lines: DataFrame, num_shards: int | None = None) -> None:
        """Write `exposition_lines` to `num_shards` shards, defaulting to the session's shuffle partition count."""
        num_shards = num_shards or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        header = when(
            expr("line_no = 1"),
            format_string(f"\n{SCOPE_HEADER_PREFIX}%d %d", *SCOPE_KEY),
        )
        folder = self._log.new_folder()
        (
            lines.select(*SCOPE_KEY, "line_no", "line")
            .repartition(num_shards, *SCOPE_KEY)
            .withColumn("shard", _shard_id(*map(col, SCOPE_KEY), num_shards))
            .sortWithinPartitions("shard", *SCOPE_KEY, "line_no")
            .select("shard", concat_ws("\n", header, "line"))
            .write.partitionBy("shard")
            .text(f"{self._log.path}/{folder}")
        )
        self._log.commit({"folder": folder, "shards": num_shards})

    def read(self) -> DataFrame:
        """Return one row per report, with its `shard` and its text as `body`."""
        raw_reports = self.spark.read.schema("value STRING, shard INT").text(
            self.location, lineSep=f"\n{SCOPE_HEADER_PREFIX}"
        )
        return (
            raw_reports.filter("value != ''")
            .select("shard", split("value", "[ \n]", 3).alias("part"))
            .selectExpr(
                "bigint(part[0]) AS process_id",
                "bigint(part[1]) AS snapshot_id",
                "part[2] AS body",
                "shard",
            )
        )

    def find(self, process_id: int, snapshot_id: int) -> str | None:
        """Return the text of one report, or None if it is not found."""
        process_id_lit, snapshot_id_lit = (
            lit(value).cast("bigint") for value in (process_id, snapshot_id)
        )
        reports = self.read().filter(
            col("shard")
            == _shard_id(process_id_lit, snapshot_id_lit, self._log.current["shards"])
        )
        report = reports.filter(
            (col("process_id") == process_id_lit)
            & (col("snapshot_id") == snapshot_id_lit)
        ).first()
        return report and report.body


def _shard_id(process_id: Column, snapshot_id: Column, num_shards: int) -> Column:
    """Compute the shard ID with the same hash as `repartition`, so each task writes one file."""
    return pmod(F.hash(process_id, snapshot_id), num_shards)
