"""Request delivery from the executors, with per-destination ordering.

Gateways are last-write-wins, so requests to one destination must be sent sequentially. Different
destinations can run in parallel. Delivery is at-least-once: a retried task resends its requests in the
same order. Speculative execution would break that ordering and should stay disabled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, StringType, StructType

from metricloom.model import SCOPE_KEY
from metricloom.operators.ordered import (
    previous_non_null,
    running_sum,
    with_window_measures,
    time_slices,
)
from metricloom.operators.skew import build_hot_key_predicate, estimate_partition_count
from metricloom.session import materialize, run_concurrently
from metricloom.sinks.table import Table
from metricloom.sinks.transport import Request, Transport

# Maximum requests per wave: how many a task sends to one destination before receipts are persisted.
WAVE_SIZE = 10_000
# Per-task limits on connections (lanes): per gateway and in total.
LANES_PER_GATEWAY, OPEN_LANES = 4, 32
BODY_BYTES_PER_TASK = 96 * 1024 * 1024
# Partition columns and row group size of the outbox, which has one file per partition (lot).
LOT = ("wave", "lot")
ROW_GROUP_BYTES = 512 * 1024 * 1024
REPORT_ORDER = ("reported_at", *SCOPE_KEY)
ADDRESSED_REQUEST_COLUMNS = (
    "destination",
    *REPORT_ORDER,
    "job",
    "http_method",
    "url",
    "body",
)

# Prepares a lookup table with one row per destination so that joining to it does not shuffle the requests.
FetchFn = Callable[[DataFrame], DataFrame]
# Transforms or filters requests after `send_order` is assigned.
FinalizeFn = Callable[[DataFrame, FetchFn], DataFrame]


def address_requests(requests: DataFrame) -> DataFrame:
    """Add `url` and `destination` to `push_requests` that have a `gateway_url` and a `reported_at`."""
    destination = to_json(
        struct("gateway_url", "job", sort_array("group_key").alias("key"))
    )
    url = concat("gateway_url", "request_path")
    return requests.withColumns({"url": url, "destination": destination}).select(
        *ADDRESSED_REQUEST_COLUMNS
    )


def send(
    addressed_requests: DataFrame, transport: Transport, num_partitions: int
) -> DataFrame:
    """Return receipts with an `outcome`. Every evaluation sends the requests, so write the result exactly once.

    An optional `note` column is passed through to the receipts.
    """
    return _send_prepartitioned(
        addressed_requests.repartition(num_partitions, "destination"), transport
    )


def deliver(
    addressed_requests: DataFrame,
    transport: Transport,
    folder: str,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Send every request that has no receipt for its URL in `folder` yet, and return all receipts.

    Requests are numbered in report order unless they already have a `send_order`.
    Requests to a hot destination are sent in waves of `wave_size`. This bounds both the work per task and
    the replay after a restart, since each wave's receipts are persisted before the next wave starts.
    """
    receipts = Table(
        addressed_requests.sparkSession, f"{folder}/receipts", [*SCOPE_KEY, "url"]
    )
    existing_receipts = receipts.read() if receipts.exists else None

    def filter_unsent(queue: DataFrame, _prepare_lookup: FetchFn) -> DataFrame:
        return (
            queue
            if existing_receipts is None
            else queue.join(existing_receipts, [*SCOPE_KEY, "url"], "left_anti")
        )

    # Append on the first run so reads skip ranking. Upsert on later runs so their parts get compacted.
    write_receipts = receipts.append if existing_receipts is None else receipts.upsert
    for wave_receipts in _send_in_waves(
        addressed_requests, filter_unsent, transport, folder, wave_size
    ):
        write_receipts(wave_receipts)
    return receipts.read()


class StreamDelivery:
    """Sends a stream's micro-batches, continuing each destination's `send_order` across batches.

    Late data makes a job resend an old report, which would leave stale values at the gateway. To prevent this, the
    `destinations` table stores each destination's latest request, which is resent after any older one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transport: Transport,
        wave_size: int = WAVE_SIZE,
    ):
        self.folder = folder
        self.transport = transport
        self.wave_size = wave_size
        self.requests = Table(spark, f"{folder}/requests")
        self.receipts = Table(spark, f"{folder}/receipts", SCOPE_KEY)
        self.destinations = Table(
            spark,
            f"{folder}/destinations",
            ["destination"],
            bucket=crc32("destination") % 16,
        )

    def send(self, requests: DataFrame) -> None:
        """Send `push_requests` that have a `gateway_url` and a `reported_at`, in waves, and store their receipts."""
        addressed_requests = self.requests.replace(address_requests(requests))
        latest_sent = self.destinations.matching(
            addressed_requests,
            ["destination"],
            addressed_requests.withColumn("send_order", lit(0)),
        )
        sort_key = struct(*REPORT_ORDER)
        batch_max_keys = addressed_requests.groupBy("destination").agg(
            F.max(sort_key).alias("reached")
        )
        requests_to_resend = latest_sent.join(batch_max_keys, "destination").filter(
            sort_key > col("reached")
        )
        destination_state = batch_max_keys.join(
            latest_sent, "destination", "left"
        ).select(
            "destination",
            expr("coalesce(send_order, 0) AS sent"),
            greatest("reached", when(isnotnull("send_order"), sort_key)).alias("last"),
        )

        def apply_destination_state(
            queue: DataFrame, prepare_lookup: FetchFn
        ) -> DataFrame:
            """Offset `send_order` and attach each destination's last request to its receipt to avoid rescanning all bodies."""
            note = when(sort_key == col("last"), struct(*ADDRESSED_REQUEST_COLUMNS))
            column_updates = {"send_order": expr("send_order + sent"), "note": note}
            return (
                queue.join(prepare_lookup(destination_state), "destination", "left")
                .withColumns(column_updates)
                .drop("sent", "last")
            )

        pending_requests = addressed_requests.unionByName(
            requests_to_resend.select(*ADDRESSED_REQUEST_COLUMNS)
        )
        last_requests = []
        for wave_receipts in map(
            materialize,
            _send_in_waves(
                pending_requests,
                apply_destination_state,
                self.transport,
                self.folder,
                self.wave_size,
            ),
        ):
            self.receipts.upsert(wave_receipts.drop("note"))
            last_requests.append(
                wave_receipts.filter("note IS NOT NULL").select("note.*", "send_order")
            )
        self.destinations.upsert(reduce(DataFrame.union, last_requests))


def _with_send_order(requests: DataFrame, *partition_cols: str) -> DataFrame:
    if "send_order" in requests.columns:
        return requests
    return with_window_measures(
        requests,
        [*partition_cols, "destination"],
        REPORT_ORDER,
        None,
        send_order=running_sum(lit(1)),
    )


def _send_in_waves(
    requests: DataFrame,
    finalize: FinalizeFn,
    transport: Transport,
    folder: str,
    wave_size: int,
) -> Iterator[DataFrame]:
    """Yield the receipts of each wave. `finalize` may transform or filter requests after they are numbered.

    Destinations that fit in one wave go first and are numbered in the sending task. Requests to hot destinations are
    staged in an outbox and sent directly from its partitions. Either way, each request body is shuffled once.
    """
    spark = requests.sparkSession
    is_hot, num_partitions = run_concurrently(
        spark,
        lambda: build_hot_key_predicate(requests, ["destination"], more_than=wave_size),
        lambda: _estimate_delivery_partitions(
            spark, requests.agg(F.sum(octet_length("body"))).first()[0] or 0
        ),
    )

    def repartition_by_destination(df: DataFrame) -> DataFrame:
        # Both sides of a join need the same partition count, or Spark would reshuffle the bodies for the join and back.
        return df.repartition(num_partitions, "destination")

    non_hot_requests = requests if is_hot is None else requests.filter(~is_hot)
    yield send(
        finalize(
            _with_send_order(repartition_by_destination(non_hot_requests)),
            repartition_by_destination,
        ),
        transport,
        num_partitions,
    )
    if is_hot is not None:
        hot_requests = finalize(
            _partition_into_lots(requests.filter(is_hot), wave_size, num_partitions),
            lambda lookup_df: broadcast(lookup_df.filter(is_hot)),
        )
        for wave_requests in _stage_and_read_waves(
            hot_requests, f"{folder}/outbox", num_partitions
        ):
            yield _send_prepartitioned(wave_requests, transport)


def _partition_into_lots(
    requests: DataFrame, wave_size: int, num_partitions: int
) -> DataFrame:
    """Assign each request a `send_order`, `wave` and `lot`. A lot holds one wave for one or a few destinations."""
    bucketed = requests.withColumn("lot", pmod(xxhash64("destination"), num_partitions))
    if "send_order" in bucketed.columns:
        return bucketed.withColumn("wave", _wave_index(wave_size))
    sort_key = struct(*REPORT_ORDER)
    wave_bounds = broadcast(_compute_later_wave_bounds(requests, wave_size))
    in_bounds = (sort_key >= col("_from")) & (
        isnull("_until") | (sort_key < col("_until"))
    )
    with_waves = bucketed.join(
        wave_bounds, expr("destination <=> _destination") & in_bounds, "left"
    ).fillna(0, ["wave", "_ahead"])
    numbered = _with_send_order(
        with_waves.select(*bucketed.columns, "wave", "_ahead").repartition(
            num_partitions, *LOT
        ),
        *LOT,
    )
    return numbered.withColumn("send_order", expr("send_order + _ahead")).drop("_ahead")


def _compute_later_wave_bounds(requests: DataFrame, wave_size: int) -> DataFrame:
    """Return the report range and number of preceding requests for each wave after a destination's first.

    Request bodies are not read. Requests with equal sort keys stay in the same wave.
    """
    keys = requests.select("destination", *REPORT_ORDER)
    sort_key = struct(*REPORT_ORDER)
    measures = {
        "send_order": running_sum(lit(1)),
        "previous": previous_non_null(sort_key),
    }
    return (
        with_window_measures(
            keys, ["destination"], REPORT_ORDER, time_slices("reported_at"), **measures
        )
        .filter(~sort_key.eqNullSafe(col("previous")) & (col("send_order") > wave_size))
        .groupBy(
            col("destination").alias("_destination"),
            _wave_index(wave_size).alias("wave"),
        )
        .agg(F.min(sort_key).alias("_from"), expr("min(send_order) - 1 AS _ahead"))
        .withColumn(
            "_until",
            lead("_from").over(Window.partitionBy("_destination").orderBy("wave")),
        )
    )


def _stage_and_read_waves(
    requests: DataFrame, path: str, num_partitions: int
) -> Iterator[DataFrame]:
    """Write one file per lot, then yield each wave with all of a destination's requests in one partition.

    Spark splits files only at row group boundaries, so only lots that might exceed one row group are reshuffled.
    """
    spark = requests.sparkSession
    write_options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": 2**31 - 1,
        "maxRecordsPerFile": 0,
    }
    partitioned = requests.repartition(num_partitions, *LOT).select(
        "destination", *_get_request_columns(requests), *LOT
    )
    staged = Table(spark, path, partition_by=LOT, options=write_options).replace(
        partitioned
    )
    lot_sizes = staged.groupBy(*LOT).agg(
        F.sum(_uncompressed_bytes(staged.schema, staged)).alias("bytes")
    )
    # Reserve half a row group for Parquet headers and dictionaries.
    oversized_lots_agg = collect_list(
        when(col("bytes") > ROW_GROUP_BYTES // 2, struct("lot", "bytes"))
    )
    for wave, oversized_lots in sorted(
        lot_sizes.groupBy("wave").agg(oversized_lots_agg).collect()
    ):
        wave_requests = staged.filter(f"wave = {wave}")
        if oversized_lots:
            is_oversized = col("lot").isin([row.lot for row in oversized_lots])
            oversized_bytes = sum(row.bytes for row in oversized_lots)
            wave_requests = (
                wave_requests.filter(is_oversized)
                .repartition(
                    _estimate_delivery_partitions(spark, oversized_bytes), "destination"
                )
                .union(wave_requests.filter(~is_oversized))
            )
        yield wave_requests


def _uncompressed_bytes(kind: DataType, value: Column | DataFrame) -> Column:
    """Estimate the uncompressed size of a row of strings and numbers, or of one of its fields."""
    if isinstance(kind, StructType):
        return sum(
            _uncompressed_bytes(field.dataType, value[field.name]) for field in kind
        )
    return (
        zeroifnull(octet_length(value)) + 4 if isinstance(kind, StringType) else lit(12)
    )


def _wave_index(wave_size: int) -> Column:
    return expr(f"(send_order - 1) div {wave_size}")


def _estimate_delivery_partitions(spark: SparkSession, body_bytes: int) -> int:
    return estimate_partition_count(spark, body_bytes / BODY_BYTES_PER_TASK)


def _send_prepartitioned(gathered: DataFrame, transport: Transport) -> DataFrame:
    """Like `send`, but assumes each destination's requests are already in a single partition."""
    lane = concat_ws(
        " ",
        substring_index("url", "/", 3),
        pmod(crc32("destination"), LANES_PER_GATEWAY),
    )
    sorted_requests = gathered.sortWithinPartitions("send_order").select(
        *_get_request_columns(gathered), lane.alias("lane")
    )
    receipt_schema = (
        sorted_requests.drop("body", "lane")
        .selectExpr("*", "string(NULL) AS outcome")
        .schema
    )
    return sorted_requests.mapInArrow(
        partial(_send_partition, transport), receipt_schema
    )


def _get_request_columns(requests: DataFrame) -> list[str]:
    return [*Request._fields, *({"note"} & set(requests.columns))]


def _send_partition(
    transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each lane's requests in order on a separate thread, so a slow gateway does not block the others."""

    def send_lane(requests: list[tuple[int, Request]]) -> list[tuple[int, bool]]:
        with transport.open() as send_request:
            return [
                (row_index, send_request(request)) for row_index, request in requests
            ]

    with ThreadPoolExecutor(OPEN_LANES) as pool:
        for batch in batches:
            requests_by_lane = defaultdict(list)
            for row_index, row in enumerate(
                batch.select([*Request._fields, "lane"]).to_pylist()
            ):
                requests_by_lane[row.pop("lane")].append((row_index, Request(**row)))
            results = sorted(
                chain.from_iterable(pool.map(send_lane, requests_by_lane.values()))
            )
            outcomes = pa.array(
                ["delivered" if accepted else "failed" for _, accepted in results],
                pa.string(),
            )
            yield batch.drop_columns(["body", "lane"]).append_column(
                "outcome", outcomes
            )
