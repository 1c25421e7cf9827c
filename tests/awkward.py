"""Generate a small fleet dataset that covers edge cases in every input table.

Values are sampled from short lists, so ties, collisions and duplicates are common. The data is skewed: process 1
has about a third of the rows. All names, specs and malformed lines are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from metricloom.sources.inputs import SCHEMAS

START = datetime(2025, 3, 3, 23, 0, tzinfo=UTC)
INF = float("inf")
NAN = float("nan")
HUGE = 2**63 - 1
# Snapshot IDs on both sides of several slice boundaries.
SNAPSHOTS = [-1, 1, 2, 3, 1022, 1023, 1024, 1025, 2047, 2048, 9000, 9001]
# Minute offsets from START that fall on bucket, session and day boundaries.
MINUTES = [0, 1, 4, 5, 30, 59, 60, 90, 120, 1500, 1560]
KINDS = ["counter", "gauge", "histogram", "meter", "timer", "Counter", "set"]
NAMES = [
    "",
    "a.b",
    "a-b",
    "a_b",
    "9a",
    "größe.🚀",
    " pad ",
    "x\ny",
    "tasks.active",
    "to.driver",
    "jdbc.driver.a.b",
]
PREFIXES = ["", "app-1-2.driver.", "app-1-2.3."]
LEVELS = [0.1, 0.5, 0.9, 0.91, 0.93, 0.95, 0.97, 0.99, 40.0]
COUNTS = [0, 1, 5, 5, 70, 900, -3, None, HUGE, -HUGE]
SPECS = [
    None,
    None,
    None,
    "a=1,b=2",
    "b=2,a=1",
    "a=1,a=2",
    "x = 1",
    "e=x=y",
    "role=etl,number=0",
    "instance=i",
    ",,",
    "a=,",
    "9é=a/b?>>>",
    "p=a b~*+%",
    "quantile=1",
    "",
    "=1",
    "a=1,,b=2",
    "a\n=\nb",
    "a=b\n",
    'q="\\',
]
BEANS = [
    "java.lang:type=MemoryPool,name=Eden",
    "java.lang:name=Eden,type=MemoryPool",
    'java.lang:type=MemoryPool,name="a,b"',
    "java.lang:type=MemoryPool",
    "javaxlang:type=MemoryPool,name=x",
    'java.lang:name="x,type=MemoryPool"',
    "java.lang:type=MemoryPool,name=",
    "relay.:a=1",
    "relayx:a=1",
    "store.db:tier=hot,type=Cache",
    "store.db:type=Cache,tier=hot,z=1",
    ":a=b",
    '3d:t=Größe,9 k="say \\"hi\\", ok"',
    "d:a=1,a=2",
    "d:",
    "d",
    'd:a="open',
    'd:a="x"y',
    "d:a=1,",
    "d:=1",
    "d:a=b:c",
    "d\n:a=b\n",
]
PROPERTIES = {
    "period": ["1", "+5", "30", "1500", "0", "-4", "4000000000", "1.0", None],
    "unit": ["SECONDS", "minutes", "Days", "milliseconds"],
    "pushgateway-address": [
        "gate.invalid:1",
        "gate.invalid",
        "192.0.2.1:9091/base",
        "gate.invalid:x",
    ],
    "enable-jmx-collector": ["true", "TRUE", "True", "false"],
    "enable-dropwizard-collector": ["true", "true", "False", "no"],
    "pushgateway-enable-timestamp": ["true"],
    "enable-hostname-in-instance": ["true"],
    "metrics-name-capture-regex": ["^app_([0-9])", "(b|a)", "([a-z]+)_", "(open"],
    "metrics-name-replacement": ["$1", "n${1}", "X", "$2", None],
    "metrics-filter-class": ["any", None],
    "metrics-filter-contains": ["a", "", "."],
    "metrics-filter-kinds": ["gauge,timer", "meter, gauge"],
    "metrics-filter-a-1": ["v"],
    "metrics-filter-1": ["v"],
}
BAD_LINES = [
    None,
    "",
    "  ",
    "\t",
    "null",
    "42",
    "[]",
    "{}",
    '{"process_id":1',
    "noise",
    '{"process_id":1} x',
    "{},{}",
    '{"process_id":1}]',
    "{'process_id':1}",
]
BAD_FIELDS = [
    {"process_id": "1"},
    {"process_id": None},
    {"snapshot_id": 1.5},
    {"metric_count": 2**63},
    {"metric_name": 5},
    {"kind": ["gauge"]},
    {"kind": None},
    {"gauge": 1},
    {"gauge": {"num": "1"}},
    {"gauge": {"flag": 0}},
    {"gauge": {"text": True}},
    {"quantiles": {}},
    {"quantiles": [1, "NaN"]},
    {"quantiles": [[1]]},
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write the input tables to Parquet from tuples in schema order. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(DataType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return folder


class EdgeCaseFleet:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "processes": [self.process(process_id) for process_id in range(1, 90)],
            "sink_properties": self.properties(),
            "updates": self.with_copies([self.update(seq) for seq in range(2_500)]),
            "readings": self.with_copies(
                [self.reading() for _ in range(5_000)], key=(0, 1, 3)
            ),
            "reading_lines": [
                (line_id, self.pick(["a", "A", ""]), self.line())
                for line_id in self.shuffled(range(400))
            ],
            "jmx_attributes": self.with_copies(
                [self.attribute() for _ in range(2_500)], key=(0, 1, 3)
            ),
            "samples": self.with_copies(
                [self.sample() for _ in range(3_000)], key=(0, 1, 3, 4, 8)
            ),
            "collector_events": self.with_copies(
                [self.event(event_id) for event_id in range(300)]
            ),
            "probes": [
                (n, *self.scope(), self.pick(["pool_idle", "a1", None]), self.labels())
                for n in range(400)
            ],
            "registry_entries": self.registry_entries(),
            "pushes": self.with_copies([self.push(push_id) for push_id in range(500)]),
        }

    def with_copies(self, rows: list[tuple], key: tuple[int, ...] = ()) -> list[tuple]:
        if key:
            rows = list(
                {tuple(row[index] for index in key): row for row in rows}.values()
            )
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 8))

    def shuffled(self, items) -> list:
        return self.random.sample(items, len(items))

    def some(self, make_element, max_length: int) -> list | None:
        """Return None or a list of up to `max_length` elements, some of which may be null."""
        if self.random.random() < 0.1:
            return None
        return [
            None if self.random.random() < 0.05 else make_element()
            for _ in range(self.random.randint(0, max_length))
        ]

    def process_id(self) -> int:
        return self.pick([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 100])

    def scope(self) -> tuple[int, int]:
        return self.process_id(), self.pick(SNAPSHOTS)

    def report(self) -> tuple[int, int, datetime]:
        """Return a process ID, snapshot ID and timestamp. Snapshots may span days and end on different days."""
        process_id, snapshot_id = self.scope()
        return (
            process_id,
            snapshot_id,
            self.instant(choices=(process_id + snapshot_id) % len(MINUTES) + 1),
        )

    def instant(self, choices: int | None = None) -> datetime:
        minutes = self.pick(MINUTES[:choices])
        return START + timedelta(
            minutes=minutes,
            seconds=self.pick([0, 0, 10, 15]),
            microseconds=self.pick([0, 0, 1]),
        )

    def gauge(self) -> dict | None:
        edge_cases = [
            None,
            {},
            {"flag": True},
            {"text": "12.5"},
            {"num": NAN},
            {"num": -INF},
            {"num": 2.0, "flag": False},
        ]
        return (
            self.pick(edge_cases)
            if self.random.random() < 0.2
            else {"num": self.pick(LEVELS)}
        )

    def labels(self) -> list | None:
        names = ["a", "a", "b", "role", "__x", None]
        values = ["1", "1", "2", "1,b=2", 'q"\\\n', "", None]
        return self.some(
            lambda: {"name": self.pick(names), "value": self.pick(values)}, 2
        )

    def metric(self) -> tuple[str, str]:
        common_metrics = [
            ("heap.usage", "gauge"),
            ("heap.usage", "gauge"),
            ("tasks.run-time", "timer"),
            ("tasks.finished", "meter"),
            ("shuffle.read-bytes", "counter"),
            ("gc.pause-ms", "counter"),
        ]
        name, kind = (
            self.pick(common_metrics)
            if self.random.random() < 0.6
            else (self.pick(NAMES), self.pick(KINDS))
        )
        return self.pick(PREFIXES) + name, kind

    def process(self, process_id: int) -> tuple:
        if process_id <= 5:
            labels = self.pick(SPECS[:15])
            grouping_key = self.pick([None, "a=1,b=2", "b=2,a=1"])
            return (
                process_id,
                "shared",
                "app-1",
                "etl",
                str(process_id % 2),
                "h",
                labels,
                grouping_key,
                START - timedelta(1),
                None,
                0,
            )
        return (
            process_id,
            self.pick(
                [
                    None,
                    "",
                    "a/b",
                    "shared",
                    "${spark.app.name}-${spark.executor.id}",
                    "${other}",
                ]
            ),
            self.pick([None, "", "app-1", "app-1", "app-2"]),
            self.pick([None, "", "etl", "${spark.app.id}", "ü $1 \\"]),
            self.pick([None, "", "driver", "<driver>", "Driver", "1"]),
            self.pick([None, "h1", "h2"]),
            self.pick(SPECS),
            self.pick(SPECS),
            self.instant(),
            self.pick([None, self.instant(), self.instant()]),
            self.pick([None, 0, 0, 1, -9]),
        )

    def properties(self) -> list[tuple]:
        return [
            (
                process_id,
                line_number,
                key,
                self.pick(PROPERTIES[key][: 2 if process_id <= 6 else None]),
            )
            for process_id in range(1, 101)
            for line_number, key in enumerate(
                self.random.choices(list(PROPERTIES), k=self.random.randint(0, 24))
            )
        ]

    def update(self, seq: int) -> tuple:
        amount = (
            self.pick(COUNTS)
            if self.random.random() < 0.2
            else self.random.randint(-50, 5_000)
        )
        return (
            self.process_id(),
            *self.metric(),
            self.instant(),
            seq,
            amount,
            self.gauge(),
        )

    def reading(self) -> tuple:
        quantiles = self.some(
            lambda: self.pick([1e9, 2e9, 3e9, 9e9, 0.0, -1.0, NAN, INF]), 8
        )
        return (
            *self.report(),
            *self.metric(),
            self.pick(COUNTS),
            self.gauge(),
            quantiles,
        )

    def line(self) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(BAD_LINES)
        name, kind = self.metric()
        fields = {
            "process_id": self.pick([1, 2]),
            "snapshot_id": self.pick([1, 77]),
            "reported_ms": int(self.instant().timestamp() * 1000) + 1,
            "metric_name": name,
            "kind": kind,
            "metric_count": self.pick(COUNTS),
            "gauge": self.pick(
                [
                    None,
                    {},
                    {"num": 3},
                    {"num": 1e-7, "other": []},
                    {"flag": False},
                    {"text": "é\n"},
                ]
            ),
            "quantiles": self.pick([None, [], [1, None, 2.5e30]]),
            "Kind": {"process_id": "ignored"},
        } | (self.pick(BAD_FIELDS) if self.random.random() < 0.2 else {})
        return json.dumps(
            dict(self.shuffled(list(fields.items()))),
            ensure_ascii=self.pick([True, False]),
        )

    def attribute(self) -> tuple:
        bean = self.pick(BEANS[: self.pick([3, None])])
        path = self.pick(
            [["Usage"], ["Usage"], ["Usage"], None, [], ["Usage", None], ["a b", "_c"]]
        )
        name = self.pick(["used", "max", "used", "max", "Idle__Now"])
        description = self.pick([None, "", "a\\b\nc"])
        return (
            *self.report(),
            self.random.randrange(60),
            bean,
            path,
            name,
            description,
            self.gauge(),
        )

    def sample(self) -> tuple:
        family = self.pick(
            ["a_b", "pool_idle", "java_lang_MemoryPool_Usage_used", "9 bad"]
        )
        return (
            *self.report(),
            self.pick([2, 3, 4]),
            self.pick(["", "￿", "🚀"]) + family,
            family,
            self.pick(["GAUGE", "GAUGE", "COUNTER", "SUMMARY", "UNKNOWN", "gauge"]),
            self.pick([None, "", "Help", 'a\\b\n"c"']),
            self.random.randrange(4),
            self.pick([family, "pool_idle", "a1"]),
            self.labels(),
            self.pick([0.1, -0.0, 1e7, 1e-300, NAN, INF, -INF]),
            self.pick([None, None, 5]),
        )

    def event(self, event_id: int) -> tuple:
        kind = self.pick(["register"] * 8 + ["unregister"] * 3 + ["clear", "Clear"])
        names = self.some(lambda: self.pick(["x", "y", "z", "", "￿", "🚀"]), 3)
        return (
            event_id,
            *self.scope(),
            kind,
            self.pick([2, 2, 3, 3, 4, 4, 5, None]),
            names,
        )

    def registry_entries(self) -> list[tuple]:
        def make_entry(
            entry_id: int, process_id: int, parent_id: int | None, kind: str
        ) -> tuple:
            return (
                entry_id,
                process_id,
                parent_id,
                self.pick([None, "", "a", "b.", "9é"]),
                kind,
                self.pick(COUNTS),
            )

        chain = [
            make_entry(entry_id, 1, entry_id - 1 if entry_id else None, "registry")
            for entry_id in range(37)
        ]
        cycles = [
            make_entry(entry_id, 1, parent_id, "registry")
            for entry_id, parent_id in {37: 37, 38: 39, 39: 40, 40: 38}.items()
        ]
        choices = [1] * 9 + [2], [None, 999, *range(90)], KINDS + ["registry"] * 6
        random_entries = [
            make_entry(entry_id, *map(self.pick, choices))
            for entry_id in range(41, 400)
        ]
        return self.shuffled(chain + cycles + random_entries)

    def push(self, push_id: int) -> tuple:
        def make_sample() -> dict:
            return {
                "name": self.pick(["s", None]),
                "labels": self.labels(),
                "value": self.pick([1.5, NAN, None]),
            }

        def make_family() -> dict:
            name = self.pick(["f", "F", "g", "h", "", None])
            kind = self.pick(["GAUGE", "COUNTER", "UNKNOWN", None])
            return {
                "name": name,
                "type": kind,
                "help": self.pick([None, "Help"]),
                "samples": self.some(make_sample, 3),
            }

        a = {"name": "a", "value": "1"}
        b = {"name": "b", "value": "2"}
        grouping_key = self.pick(
            [[a, b], [b, a], [{"name": "a", "value": "1,b=2"}], self.labels()]
        )
        status = self.pick([200, 200, 202, 299, 300, 199, None])
        sent_at = self.instant()
        logged_at = sent_at + timedelta(self.pick([0, 0, 1]))
        return (
            push_id,
            sent_at,
            logged_at,
            self.pick(["j", ""]),
            grouping_key,
            status,
            self.some(make_family, 4),
        )
