"""Tests for the Prometheus text exposition format, request paths and delivery."""

import gzip
import http.client
import json
import re
import time
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PythonException
from metricloom.operators.families import dedup_families
from metricloom.queries import exports
from metricloom.session import materialize
from metricloom.sinks.delivery import deliver
from metricloom.sinks.table import Table
from metricloom.sinks.transport import HttpTransport, RecordingTransport, Request
from tests.comparing import assert_same_rows, select

LABEL_PATTERN = r'([^=]*)="((?:[^"\\]|\\.)*)",'


def parse_body(body: str) -> list[tuple]:
    """Parse exposition text into (header name, type, sample name, labels, value, timestamp) tuples."""
    assert body.endswith("\n")
    samples, lines = [], iter(body[:-1].split("\n"))
    for line in lines:
        if line.startswith("# HELP "):
            header_name, _, metric_type = (
                next(lines).removeprefix("# TYPE ").rpartition(" ")
            )
            assert line.startswith(f"# HELP {header_name} ")
            continue
        match = re.fullmatch(
            r"([^{]*?)(?:\{(.*)\})? (NaN|[+-]Inf|-?\d+\.[-\dE]+)(?: (\d+))?", line
        )
        name, raw_labels, value, timestamp_ms = match.groups()
        labels = [
            (key, json.loads(f'"{text}"', strict=False))
            for key, text in re.findall(LABEL_PATTERN, raw_labels or "")
        ]
        samples.append(
            (
                header_name,
                metric_type,
                name,
                labels,
                repr(float(value)),
                timestamp_ms and int(timestamp_ms),
            )
        )
    return samples


def get_expected_samples_by_scope(fleet: str, step: str) -> dict[tuple, list[tuple]]:
    """Return the expected `parse_body` output for a SQL step, keyed by (process_id, snapshot_id)."""
    samples_by_scope = defaultdict(list)
    for row in select(
        fleet, f"SELECT * FROM {step} ORDER BY family_name, family_type, sample_seq"
    ):
        metric_type = (
            row["family_type"].lower()
            if row["family_type"] in ("COUNTER", "GAUGE", "SUMMARY")
            else "untyped"
        )
        header_name = row["family_name"] + (
            "_total" if metric_type == "counter" else ""
        )
        labels = [(label["name"], label["value"]) for label in row["labels"]]
        sample = (
            header_name,
            metric_type,
            row["sample_name"],
            labels,
            repr(row["sample_value"]),
            row["timestamp_ms"],
        )
        samples_by_scope[row["process_id"], row["snapshot_id"]].append(sample)
    return samples_by_scope


def test_restart_resumes_in_order_without_resending_completed_batches(spark, tmp_path):
    requests = spark.range(60, numPartitions=5).selectExpr(
        "string(id % 3) AS destination",
        "id % 3 AS process_id",
        "id AS snapshot_id",
        "string(id % 3) AS job",
        "20 - id div 3 AS send_order",
        "'POST' AS http_method",
        "'url' AS url",
        "concat('body ', id) AS body",
    )
    recorder = RecordingTransport(
        str(tmp_path / "recorded"), refused_jobs=frozenset({"0"})
    )

    class FailingTransport:
        @contextmanager
        def open(self):
            with recorder.open() as send:
                yield lambda request: (
                    send(request) if request.send_order < 12 else 1 / 0
                )

    with pytest.raises(PythonException):
        deliver(requests, FailingTransport(), str(tmp_path), wave_size=8)
    receipts = deliver(requests, recorder, str(tmp_path), wave_size=8)
    assert dict(receipts.groupBy("outcome").count().collect()) == {
        "failed": 20,
        "delivered": 40,
    }
    assert_same_rows(recorder.receipts(receipts), receipts)
    assert recorder.requests(spark).filter("send_order <= 8").count() == 24

    for file in Path(recorder.folder).iterdir():
        entries = [
            json.loads(line) for line in gzip.decompress(file.read_bytes()).splitlines()
        ]
        assert all(entry["body"] == f"body {entry['snapshot_id']}" for entry in entries)
        assert [entry["send_order"] for entry in entries] == sorted(
            entry["send_order"] for entry in entries
        )

    sent_count = recorder.requests(spark).count()
    assert deliver(requests, recorder, str(tmp_path)).count() == 60
    assert recorder.requests(spark).count() == sent_count
    deliver(requests.replace("url", "another url"), recorder, str(tmp_path))
    assert recorder.requests(spark).count() == sent_count + 60

    (Path(recorder.folder) / "cut-off.json.gz").write_bytes(file.read_bytes()[:-20])
    assert recorder.receipts(receipts).count() == 60


def test_all_destinations_get_send_order_and_only_high_volume_ones_use_outbox(
    spark, tmp_path
):
    requests = spark.range(14, numPartitions=3).selectExpr(
        "IF(id < 10, 'busy', 'quiet') AS destination",
        "timestamp_seconds(100 - 4 * id) AS reported_at",
        "1L AS process_id",
        "id AS snapshot_id",
        "'j' AS job",
        "'POST' AS http_method",
        "'url' AS url",
        "'' AS body",
    )
    receipts = deliver(
        requests,
        RecordingTransport(str(tmp_path / "recorded")),
        str(tmp_path),
        wave_size=4,
    )
    assert [row.send_order for row in receipts.orderBy("snapshot_id").collect()] == [
        *range(10, 0, -1),
        4,
        3,
        2,
        1,
    ]
    assert Table(spark, tmp_path / "outbox").read().groupBy(
        "destination"
    ).count().collect() == [("busy", 10)]


def test_http_transport_posts_without_retries_and_continues_after_failures(monkeypatch):
    mock_connection_cls = MagicMock()
    mock_connection_cls.return_value.getresponse.side_effect = [
        MagicMock(status=202),
        TimeoutError(),
        MagicMock(status=400),
    ]
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_connection_cls)
    # The username and password are dummy test credentials.
    request = Request(
        1,
        1,
        "j",
        1,
        "POST",
        "https://user:pass@gate.invalid:1/metrics/job/a+b",
        "é 1.0\n",
    )
    with HttpTransport().open() as send:
        assert [send(request) for _ in range(3)] == [True, False, False]

    mock_connection_cls.assert_called_once_with("gate.invalid:1", timeout=10.0)
    assert mock_connection_cls.return_value.request.call_count == 3
    headers = {
        "Content-Type": "text/plain; version=0.0.4; charset=utf-8",
        "Authorization": "Basic dXNlcjpwYXNz",
    }
    mock_connection_cls.return_value.request.assert_called_with(
        "POST", "/metrics/job/a+b", "é 1.0\n".encode(), headers
    )


def create_requests_with_destinations(spark, *gateways: str):
    rows = [
        (f"{url} {n % 2}", n, n, "j", n, "POST", f"{url}/metrics", "")
        for n, url in enumerate(gateways)
    ]
    return spark.createDataFrame(rows, ["destination", *Request._fields])


def test_truncated_recording_raises_error(spark, tmp_path):
    recorder = RecordingTransport(str(tmp_path / "recorded"))
    receipts = deliver(
        create_requests_with_destinations(spark, *["http://gate.invalid"] * 200),
        recorder,
        str(tmp_path),
    )
    file = next(Path(recorder.folder).iterdir())
    file.write_bytes(file.read_bytes()[: file.stat().st_size // 2])
    with pytest.raises(OSError, match="damaged"):
        recorder.receipts(receipts)


@pytest.mark.parametrize("address", ["[1.2]:9091", "[:]", "gate.invalid:port"])
def test_send_returns_false_for_invalid_address(address):
    with HttpTransport().open() as send:
        assert (
            send(Request(1, 1, "j", 1, "POST", f"http://{address}/metrics", ""))
            is False
        )


def test_unreachable_gateway_is_skipped_after_repeated_timeouts(monkeypatch):
    unreachable_conn = MagicMock()
    healthy_conn = MagicMock()
    unreachable_conn.request.side_effect = TimeoutError()
    healthy_conn.getresponse.return_value.status = 200
    monkeypatch.setattr(
        http.client,
        "HTTPConnection",
        lambda host, timeout: unreachable_conn if host == "dead" else healthy_conn,
    )
    with HttpTransport().open() as send:
        results = [
            send(Request(1, 1, "j", 1, "POST", f"http://{host}/", ""))
            for host in ["dead", "up"] * 9
        ]
    assert (results, unreachable_conn.request.call_count) == ([False, True] * 9, 3)


def test_slow_gateway_does_not_block_other_gateways_in_same_task(spark, tmp_path):
    marker_file = tmp_path / "other gateway served"

    class BlockingTransport:
        @contextmanager
        def open(self):
            def send(request: Request) -> bool:
                if "fast" in request.url:
                    marker_file.touch()
                deadline = time.monotonic() + 20
                while not marker_file.exists() and time.monotonic() < deadline:
                    time.sleep(0.01)
                return marker_file.exists()

            yield send

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    receipts = deliver(
        create_requests_with_destinations(session, "http://slow", "http://fast"),
        BlockingTransport(),
        str(tmp_path),
    )
    assert [row.outcome for row in receipts.collect()] == ["delivered"] * 2


def test_import_push_requests_round_trips_samples_with_valid_names(spark, fleet):
    columns = """process_id, snapshot_id, job, group_key,
        family_name, sample_name, sample_labels, sample_value, timestamp_ms"""
    family_type_expr = "if(family_type IN ('COUNTER', 'GAUGE', 'SUMMARY'), family_type, 'UNKNOWN') AS family_type"
    valid_samples_sql = f"""SELECT {columns}, {family_type_expr} FROM exported
        WHERE regexp_full_match(sample_name, '[A-Za-z_:][A-Za-z0-9_:]*')
            AND NOT list_contains([regexp_full_match(l.name, '[A-Za-z_][A-Za-z0-9_]*') FOR l IN labels], false)"""
    loaded_samples = exports.import_push_requests(spark, fleet).filter(
        "status = 'loaded'"
    )
    assert_same_rows(
        loaded_samples.drop("line_no", "status"), select(fleet, valid_samples_sql)
    )
