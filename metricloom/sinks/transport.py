"""Transports for sending requests to a gateway. A transport is opened once per sender thread."""

import gzip
import http.client
import json
import posixpath
import re
import time
import uuid
from base64 import b64encode
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, expr

from metricloom.functions.wire import CONTENT_TYPE
from metricloom.model import SCOPE_KEY
from metricloom.operators.skew import first_per_key
from metricloom.session import materialize

# Exceptions raised when a gateway is unavailable or its URL is invalid.
TRANSPORT_ERRORS = (OSError, ValueError, OverflowError, http.client.HTTPException)


class Request(NamedTuple):
    process_id: int
    snapshot_id: int
    job: str
    send_order: int
    http_method: str
    url: str
    body: str


# Sends one request and returns whether it was accepted. Raising an exception aborts the delivery.
SendFn = Callable[[Request], bool]


class Transport(Protocol):
    def open(self) -> AbstractContextManager[SendFn]: ...


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over HTTP or HTTPS without retries. An invalid URL counts as a failed request.

    Each gateway has a circuit breaker: after `max_timeouts` consecutive timeouts, its requests fail fast for
    `pause_seconds`, so that an unresponsive gateway does not block a task from sending to healthy ones.
    """

    timeout_seconds: float = 10.0
    headers: Mapping[str, str] = field(default_factory=dict)
    max_timeouts: int = 3
    pause_seconds: float = 60.0

    @contextmanager
    def open(self) -> Iterator[SendFn]:
        connections: dict[tuple[str, str], http.client.HTTPConnection] = {}
        timeouts_by_host: dict[tuple[str, str], list[float]] = defaultdict(list)

        def execute_request(request: Request) -> bool:
            url = urlsplit(request.url)
            credentials, _, host = url.netloc.rpartition("@")
            timeouts = timeouts_by_host[url.scheme, host]
            if (
                len(timeouts) >= self.max_timeouts
                and time.monotonic() < timeouts[-1] + self.pause_seconds
            ):
                return False
            if (url.scheme, host) not in connections:
                connection_cls = (
                    http.client.HTTPSConnection
                    if url.scheme == "https"
                    else http.client.HTTPConnection
                )
                connections[url.scheme, host] = connection_cls(
                    host, timeout=self.timeout_seconds
                )
            connection = connections[url.scheme, host]
            headers = {"Content-Type": CONTENT_TYPE, **self.headers}
            if credentials:
                headers["Authorization"] = (
                    f"Basic {b64encode(unquote(credentials).encode()).decode()}"
                )
            try:
                connection.request(
                    request.http_method, url.path, request.body.encode(), headers
                )
                response = connection.getresponse()
                response.read()
            except TRANSPORT_ERRORS as error:
                connection.close()
                if isinstance(error, TimeoutError):
                    timeouts.append(time.monotonic())
                raise
            timeouts.clear()
            return 200 <= response.status < 300

        def send(request: Request) -> bool:
            try:
                return execute_request(request)
            except TRANSPORT_ERRORS:
                return False

        try:
            yield send
        finally:
            for connection in connections.values():
                connection.close()


@dataclass(frozen=True)
class RecordingTransport:
    """Dry-run transport that logs each request and its outcome to a shared folder instead of sending it.

    Tasks write the logs through PyArrow, so the folder must be accessible to both Spark and PyArrow.
    """

    folder: str
    refused_jobs: frozenset[str] = frozenset()

    @contextmanager
    def open(self) -> Iterator[SendFn]:
        filesystem, folder = self._prepare_folder()
        path = posixpath.join(folder, f"{uuid.uuid4().hex}.json.gz")
        with filesystem.open_output_stream(path, compression=None) as stream, gzip.open(
            stream, "wb", 1
        ) as log_file:

            def send(request: Request) -> bool:
                accepted = request.job not in self.refused_jobs
                entry = request._asdict() | {
                    "outcome": "delivered" if accepted else "failed"
                }
                log_file.write(f"{json.dumps(entry)}\n".encode())
                return accepted

            yield send

    def requests(self, spark: SparkSession) -> DataFrame:
        """Read all recorded requests, including duplicates. Tolerates files truncated by a lost executor."""
        self._prepare_folder()
        schema = """process_id BIGINT, snapshot_id BIGINT, job STRING, http_method STRING, url STRING,
            send_order BIGINT, outcome STRING, body STRING"""
        entries = (
            spark.read.schema(schema)
            .option("ignoreCorruptFiles", True)
            .json(self.folder)
        )
        return entries.filter("outcome IS NOT NULL")

    def receipts(self, sent: DataFrame) -> DataFrame:
        """Return one deduplicated row per recorded report. Raise `OSError` if a report in `sent` is missing."""
        entries = materialize(self.requests(sent.sparkSession).drop("body"))
        all_keys = entries.selectExpr(*SCOPE_KEY, "true AS recorded").union(
            sent.selectExpr(*SCOPE_KEY, "false")
        )
        counts = all_keys.groupBy(*SCOPE_KEY).agg(
            expr("count_if(recorded) AS entries"), expr("count(*) AS rows")
        )
        missing, has_duplicates = counts.selectExpr(
            "sum(rows) FILTER (WHERE entries = 0)", "any(entries > 1)"
        ).first()
        if missing:
            raise OSError(
                f"the record in {self.folder} is damaged: {missing} requests that were sent are not in it"
            )
        # URLs dominate the row size, so only shuffle them when deduplication is needed.
        return (
            first_per_key(entries, SCOPE_KEY, asc("outcome"), asc("send_order"))
            if has_duplicates
            else entries
        )

    def _prepare_folder(self) -> tuple[fs.FileSystem, str]:
        if urlsplit(self.folder).scheme in ("", "file"):
            filesystem = fs.LocalFileSystem()
            folder = re.sub("^file:(//)?", "", self.folder)
        else:
            filesystem, folder = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", self.folder)
            )
        filesystem.create_dir(folder)
        return filesystem, folder
