"""Batch and streaming readers for a fleet's input tables. Schemas are declared, never inferred."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from metricloom.model import GAUGE_TYPE, LABELS_TYPE

SCHEMAS = {
    "processes": """
        process_id BIGINT, job_namespace STRING, app_id STRING, app_name STRING, executor_id STRING,
        host STRING, labels_spec STRING, group_key_spec STRING, started_at TIMESTAMP, stopped_at TIMESTAMP,
        exit_code INT""",
    "sink_properties": "process_id BIGINT, line_no INT, prop_key STRING, prop_value STRING",
    "updates": f"""
        process_id BIGINT, metric_name STRING, kind STRING, ts TIMESTAMP, seq BIGINT, amount BIGINT,
        gauge {GAUGE_TYPE}""",
    "readings": f"""
        process_id BIGINT, snapshot_id BIGINT, reported_at TIMESTAMP, metric_name STRING, kind STRING,
        metric_count BIGINT, gauge {GAUGE_TYPE}, quantiles ARRAY<DOUBLE>""",
    "reading_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "jmx_attributes": f"""
        process_id BIGINT, snapshot_id BIGINT, reported_at TIMESTAMP, attr_seq INT, object_name STRING,
        attr_path ARRAY<STRING>, attr_name STRING, description STRING, gauge {GAUGE_TYPE}""",
    "samples": f"""
        process_id BIGINT, snapshot_id BIGINT, reported_at TIMESTAMP, collector_seq INT, origin STRING,
        family_name STRING, family_type STRING, help STRING, sample_seq INT, sample_name STRING,
        sample_labels {LABELS_TYPE}, sample_value DOUBLE, timestamp_ms BIGINT""",
    "collector_events": """
        event_id BIGINT, process_id BIGINT, snapshot_id BIGINT, event_kind STRING, collector_seq INT,
        provided_names ARRAY<STRING>""",
    "probes": f"""
        probe_id BIGINT, process_id BIGINT, snapshot_id BIGINT, sample_name STRING,
        sample_labels {LABELS_TYPE}""",
    "registry_entries": """
        entry_id BIGINT, process_id BIGINT, parent_id BIGINT, entry_name STRING, kind STRING,
        metric_count BIGINT""",
    "pushes": f"""
        push_id BIGINT, pushed_at TIMESTAMP, logged_at TIMESTAMP, job STRING, group_key {LABELS_TYPE},
        http_status INT,
        families ARRAY<STRUCT<
            name: STRING, type: STRING, help: STRING,
            samples: ARRAY<STRUCT<name: STRING, labels: {LABELS_TYPE}, value: DOUBLE, timestamp_ms: BIGINT>>
        >>""",
}


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from `folder`. Each table is a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def files(self, *tables: str) -> DataFrame:
        """List the `table`, `path`, `length` and modification time of the tables' files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        columns = "path", "length", unix_micros("modificationTime").alias("changed_at")
        listings = (
            reader.load(f"{self.folder}/{table}.parquet").select(
                lit(table).alias("table"), *columns
            )
            for table in tables
        )
        return reduce(DataFrame.union, listings)

    def read_files(self, table: str, paths: list[str]) -> DataFrame:
        """Read a subset of a table's files, given paths returned by `files`."""
        if paths[0].endswith(f"/{table}.parquet"):
            return self[table]
        reader = self.spark.read.schema(SCHEMAS[table]).option(
            "basePath", f"{self.folder}/{table}.parquet"
        )
        return reader.parquet(
            *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        )

    def stream(self, table: str, bytes_per_batch: int = 64 * 1024**3) -> DataFrame:
        """Stream a table's existing and new files. `bytes_per_batch` rate-limits a backlog; no file is skipped."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d")
        # The file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")
