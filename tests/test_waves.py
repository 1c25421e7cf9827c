"""Multi-wave delivery preserves request order per destination and shuffles each request body only once."""

import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from metricloom.sinks import delivery, transport
from metricloom.sinks.delivery import StreamDelivery, address_requests, deliver
from metricloom.sinks.table import Table
from metricloom.sinks.transport import RecordingTransport, Request, Transport
from tests.test_shuffles import get_shuffle_columns

JOB_IDS = range(3)
# One shuffle for requests to low-volume destinations and one for high-volume destinations.
BODY_SHUFFLE_COUNT = 2


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and very small files, input partitions and row groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("parquet.block.size", "1024")
    return session


@pytest.fixture
def shuffles(monkeypatch) -> list[set[str]]:
    """Capture the columns of every shuffle upstream of a table write or checkpoint."""
    shuffle_columns = []
    original_write = Table._write
    original_materialize = delivery.materialize

    def record_shuffles(df: DataFrame) -> DataFrame:
        shuffle_columns.extend(get_shuffle_columns(df))
        return df

    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df, *args, **kwargs: original_write(
            table, record_shuffles(df), *args, **kwargs
        ),
    )
    for module in (delivery, transport):
        monkeypatch.setattr(
            module, "materialize", lambda df: original_materialize(record_shuffles(df))
        )
    return shuffle_columns


def create_request_backlog(session: SparkSession, reports: int) -> DataFrame:
    """Create `reports` synthetic requests for each job's process, with decreasing timestamps."""
    return session.range(len(JOB_IDS) * reports, numPartitions=2).selectExpr(
        "id % 3 AS process_id",
        "id div 3 AS snapshot_id",
        "timestamp_seconds(99999 - 20 * id) AS reported_at",
        "string(id % 3) AS job",
        "array(named_struct('name', 'a', 'value', 'b')) AS group_key",
        "'http://gate.invalid' AS gateway_url",
        "'POST' AS http_method",
        "'/metrics' AS request_path",
        "sha2(string(id), 256) AS body",
    )


def make_logging_transport(log_dir: Path) -> Transport:
    """Return a transport that logs snapshot IDs in arrival order to one file per job, shared across tasks."""

    def send(request: Request) -> bool:
        time.sleep(0.001)
        with (log_dir / f"{request.job}.log").open("a") as log_file:
            log_file.write(f"{request.snapshot_id}\n")
        return True

    class LoggingTransport:
        @contextmanager
        def open(self):
            yield send

    return LoggingTransport()


def assert_sent_in_order(receipts_df: DataFrame, log_dir: Path, reports: int) -> None:
    send_orders = sorted(
        receipts_df.select("process_id", "snapshot_id", "send_order").collect()
    )
    assert send_orders == [
        (job_id, snapshot_id, reports - snapshot_id)
        for job_id in JOB_IDS
        for snapshot_id in range(reports)
    ]
    for job_id in JOB_IDS:
        assert list(map(int, (log_dir / f"{job_id}.log").read_text().split())) == list(
            reversed(range(reports))
        )


def test_multi_wave_delivery_shuffles_bodies_once_without_shuffling_receipts(
    session, shuffles, tmp_path
):
    receipts_df = deliver(
        address_requests(create_request_backlog(session, 700)),
        make_logging_transport(tmp_path),
        str(tmp_path),
        wave_size=300,
    )
    assert_sent_in_order(receipts_df, tmp_path, 700)
    assert sum("body" in columns for columns in shuffles) == BODY_SHUFFLE_COUNT
    assert get_shuffle_columns(receipts_df) == []


def test_multi_wave_stream_delivery_shuffles_bodies_once(session, shuffles, tmp_path):
    stream_delivery = StreamDelivery(
        session, str(tmp_path), make_logging_transport(tmp_path), wave_size=4
    )
    stream_delivery.send(create_request_backlog(session, 7))
    assert_sent_in_order(stream_delivery.receipts.read(), tmp_path, 7)
    # Exclude the shuffle by bucket, which writes the table holding the latest request per destination.
    assert (
        sum("body" in columns for columns in shuffles if "_bucket" not in columns)
        == BODY_SHUFFLE_COUNT
    )


def test_wave_spanning_multiple_row_groups_is_sent_in_order(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery, "ROW_GROUP_BYTES", 1024)
    receipts_df = deliver(
        address_requests(create_request_backlog(session, 501)),
        make_logging_transport(tmp_path),
        str(tmp_path),
        wave_size=500,
    )
    assert_sent_in_order(receipts_df, tmp_path, 501)


def test_send_order_is_contiguous_with_ties_and_null_timestamps_at_wave_boundary(
    session, tmp_path
):
    requests_df = create_request_backlog(session, 4).withColumn(
        "reported_at", expr("IF(snapshot_id < 2, NULL, reported_at)")
    )
    receipts_df = deliver(
        address_requests(requests_df.union(requests_df)),
        make_logging_transport(tmp_path),
        str(tmp_path),
        wave_size=3,
    )
    send_orders = sorted(
        receipts_df.select("process_id", "send_order", "snapshot_id").collect()
    )
    assert send_orders == [
        (job_id, *entry)
        for job_id in JOB_IDS
        for entry in enumerate([0, 0, 1, 1, 3, 3, 2, 2], 1)
    ]


def test_recorded_requests_are_deduplicated_only_when_duplicates_exist(
    session, shuffles, tmp_path
):
    recorder = RecordingTransport(str(tmp_path))
    sent_df = session.range(3).selectExpr("1L AS process_id", "id AS snapshot_id")
    for snapshot_ids, expected_url_shuffles in (([0, 1, 2], 0), ([1], 1)):
        with recorder.open() as send:
            assert all(
                send(Request(1, snapshot_id, "j", snapshot_id + 1, "POST", "url", ""))
                for snapshot_id in snapshot_ids
            )
        receipts_df = recorder.receipts(sent_df)
        assert sorted(receipts_df.select("snapshot_id", "send_order").collect()) == [
            (0, 1),
            (1, 2),
            (2, 3),
        ]
        assert (
            sum(
                "url" in columns
                for columns in [*shuffles, *get_shuffle_columns(receipts_df)]
            )
            == expected_url_shuffles
        )
