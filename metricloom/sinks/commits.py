"""A commit log of sequentially numbered JSON files that tracks an output's valid data folders."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Parquet readers skip names with a leading underscore, which prevents accidental reads of superseded data.
DATA_FOLDER = "_data"


class CommitLog:
    """Atomic, single-writer commits to an output on any file system that Spark supports.

    Data is written to a new folder and becomes visible only once a commit references it. A job that
    fails midway therefore leaves the output unchanged, and nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._number = self._last_number()
        self.current: dict[str, Any] | None = (
            self._read(self._number) if self._number else None
        )

    def new_folder(self) -> str:
        """Return a unique data folder path relative to the output. Spark reads it as the increasing partition column `_part`."""
        return f"{DATA_FOLDER}/_part={self._number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def folders(self) -> list[str]:
        """List all data folders, including uncommitted and superseded ones."""
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{DATA_FOLDER}/*"))
            or []
        )
        return sorted(
            f"{DATA_FOLDER}/{status.getPath().getName()}" for status in statuses
        )

    def commit(self, metadata: dict[str, Any]) -> None:
        temp_path = self._hadoop_path(f"{self.path}/_commits/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        commit_path = self._file(self._number + 1)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(
                f"another job has written to {self.path} in the meantime"
            )
        self._number += 1
        self.current = metadata

    def _file(self, version: int):
        return self._hadoop_path(f"{self.path}/_commits/{version:08d}.json")

    def _last_number(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions being contiguous."""
        latest_version, stride = 0, 1
        while stride:
            if self._files.exists(self._file(latest_version + stride)):
                latest_version = latest_version + stride
                stride = stride * 2
            else:
                stride //= 2
        return latest_version

    def _read(self, version: int) -> dict[str, Any]:
        stream = self._files.open(self._file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
