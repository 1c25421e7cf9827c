import pytest

from metricloom.jvm_rules import JVM_BEANS
from metricloom.model import ATTRIBUTE_KEY
from metricloom.operators.jmx import bean_samples, filter_beans, find_malformed_beans
from metricloom.operators.settings import DEFAULT_JMX_CONFIG, JMX_CONFIG_KEY
from metricloom.options import JmxOptions, JmxRule
from metricloom.plans.export import run_configured_export, run_configured_jmx_export
from metricloom.queries.common import format_output
from metricloom.queries.exports import export_jmx, export_jmx_with_rules
from metricloom.sinks.table import Table
from metricloom.sources.inputs import Inputs
from tests.awkward import START, write_tables

MEMORY_POOL_ATTRIBUTE = {
    "object_name": "java.lang:type=MemoryPool,Pool-Name=Eden",
    "attr_path": ["Usage"],
    "attr_name": "usedBytes",
    "description": "In use",
    "gauge": {"num": 5.0},
}
LINK_STATE_ATTRIBUTE = {
    "object_name": "app:type=Link",
    "attr_name": "State",
    "gauge": {"text": "open 7"},
}


def collect_bean_samples(table, options: JmxOptions, *attributes: dict) -> list:
    return (
        bean_samples(table("jmx_attributes", *attributes), options)
        .drop(*ATTRIBUTE_KEY)
        .collect()
    )


def test_default_names_and_independent_lowercase_options(table):
    name = "java_lang_MemoryPool_Usage_usedBytes"
    [default] = collect_bean_samples(
        table, JmxOptions(), MEMORY_POOL_ATTRIBUTE, LINK_STATE_ATTRIBUTE
    )
    assert default == (name, "UNKNOWN", "In use", name, [("Pool_Name", "Eden")], 5.0)
    [lower_names] = collect_bean_samples(
        table, JmxOptions(lowercase_names=True), MEMORY_POOL_ATTRIBUTE
    )
    [lower_labels] = collect_bean_samples(
        table, JmxOptions(lowercase_label_names=True), MEMORY_POOL_ATTRIBUTE
    )
    assert (lower_names.sample_name, lower_names.sample_labels) == (
        name.lower(),
        [("Pool_Name", "Eden")],
    )
    assert (lower_labels.sample_name, lower_labels.sample_labels) == (
        name,
        [("pool_name", "Eden")],
    )


def test_first_matching_rule_takes_precedence(table):
    rules = (
        JmxRule("never", name="never"),
        JmxRule(
            r"(\w+)<type=MemoryPool, Pool-Name=(\w+)><Usage>(\w+): 5$",
            name="$1.$3_total",
            labels={"pool": "$2", "empty": ""},
            type="COUNTER",
            help="Of $2",
            value_factor=0.5,
            snake_case=True,
        ),
        JmxRule("MemoryPool", name="too_late"),
    )
    assert collect_bean_samples(
        table, JmxOptions(rules=rules), MEMORY_POOL_ATTRIBUTE, LINK_STATE_ATTRIBUTE
    ) == [
        (
            "lang_used_bytes",
            "COUNTER",
            "Of Eden",
            "lang_used_bytes_total",
            [("pool", "Eden")],
            2.5,
        )
    ]


def test_rule_extracts_numeric_value_from_text(table):
    rule = JmxRule(
        r"State: (\w+) (\w+)",
        name="link",
        labels={"state": "$1"},
        value="$2",
        type="GAUGE",
    )
    non_numeric = LINK_STATE_ATTRIBUTE | {"gauge": {"text": "open wide"}}
    assert collect_bean_samples(
        table, JmxOptions(rules=(rule,)), LINK_STATE_ATTRIBUTE, non_numeric
    ) == [("link", "GAUGE", "State", "link", [("state", "open")], 7.0)]


@pytest.mark.parametrize(
    ("allow", "deny", "expected"),
    [
        (["*:*"], [], {0, 1, 2, 3}),
        (["a.b:x=1"], [], {0}),
        (["a.b:x=1,*"], [], {0, 1}),
        (["a?b:x=*"], [], {0, 2}),
        (["a_b:*"], [], {2}),
        (["*:*"], ["*:y=2,*"], {0, 2, 3}),
        ([], [], set()),
    ],
)
def test_allow_and_deny_lists(table, allow, deny, expected):
    names = ["a.b:x=1", "a.b:y=2,x=1", "a_b:x=1", 'a.b:z="q,x=1"', "a.b"]
    attributes = table(
        "jmx_attributes",
        *({"attr_seq": n, "object_name": name} for n, name in enumerate(names)),
    )
    assert {
        row.attr_seq for row in filter_beans(attributes, allow, deny).collect()
    } == expected


def test_very_long_object_names_are_fully_validated(table):
    long_name = (
        'd:text="' + 'a\\"' * 200_000 + '"' + "".join(f",k{n}=v" for n in range(5_000))
    )
    names = enumerate([long_name, long_name + '"'])
    attributes = table(
        "jmx_attributes",
        *(
            MEMORY_POOL_ATTRIBUTE | {"attr_seq": n, "object_name": name}
            for n, name in names
        ),
    )
    assert [len(row.sample_labels) for row in bean_samples(attributes).collect()] == [
        5_000
    ]
    assert [row.attr_seq for row in find_malformed_beans(attributes).collect()] == [1]


def test_jvm_rules_rename_and_rescale_without_dropping_samples(spark, ordinary_fleet):
    baseline = {row[:3]: row for row in export_jmx(spark, ordinary_fleet).collect()}
    actual = {
        row[:3]: row for row in export_jmx_with_rules(spark, ordinary_fleet).collect()
    }
    assert actual.keys() == baseline.keys()
    gc_keys = [
        key
        for key, row in baseline.items()
        if row.family_name == "java_lang_GarbageCollector_CollectionTime"
    ]
    assert {actual[key].sample_name for key in gc_keys} == {"jvm_gc_seconds_total"}
    assert all(
        actual[key].sample_value
        == pytest.approx(baseline[key].sample_value / 1000, nan_ok=True)
        for key in gc_keys
    )
    pool_families = {
        actual[key].family_name
        for key, row in baseline.items()
        if "_Usage_" in row.family_name
    }
    assert pool_families == {"jvm_memory_pool_used_bytes", "jvm_memory_pool_max_bytes"}


def test_jvm_rules_accept_any_property_order_and_preserve_quoted_values(table):
    gc_time = {
        "object_name": "java.lang:name=G1,type=GarbageCollector",
        "attr_name": "CollectionTime",
    }
    pools = [
        {
            "object_name": f"java.lang:type=MemoryPool,name={name}",
            "attr_path": ["Usage"],
            "attr_name": "used",
        }
        for name in ('"a,b"', '"a,c"', "a,region=1")
    ]
    samples = collect_bean_samples(
        table,
        JVM_BEANS,
        *(bean | {"gauge": {"num": 1500.0}} for bean in [gc_time, *pools]),
    )
    assert [sample[3:] for sample in samples] == [
        ("jvm_gc_seconds_total", [("gc", "G1")], 1.5),
        ("jvm_memory_pool_used_bytes", [("pool", '"a,b"')], 1500.0),
        ("jvm_memory_pool_used_bytes", [("pool", '"a,c"')], 1500.0),
        ("java_lang_memorypool_usage_used", [("name", "a"), ("region", "1")], 1500.0),
    ]


def test_rule_pattern_allows_unterminated_regex_quote(table):
    assert (
        len(
            collect_bean_samples(
                table,
                JmxOptions(rules=(JmxRule(r"\Qjava.lang<"),)),
                MEMORY_POOL_ATTRIBUTE,
            )
        )
        == 1
    )


@pytest.mark.parametrize("all_collectors", [False, True])
def test_export_uses_per_process_jmx_config(spark, tmp_path, all_collectors):
    enable_jmx = ("enable-jmx-collector", "true")
    enable_timestamp = ("pushgateway-enable-timestamp", "true")
    props = {
        1: [enable_jmx],
        2: [enable_jmx, enable_timestamp, (JMX_CONFIG_KEY, "small")],
        3: [enable_jmx, (JMX_CONFIG_KEY, "lost")],
        4: [],
    }
    beans = ["app:type=Link,Side=In", "other:type=Link"]
    tables = {
        "processes": [
            (
                pid,
                None,
                "app",
                "name",
                "driver",
                "host",
                "Env=Prod",
                None,
                START,
                None,
                None,
            )
            for pid in props
        ],
        "sink_properties": [
            (pid, line_no, *prop)
            for pid in props
            for line_no, prop in enumerate(props[pid])
        ],
        "jmx_attributes": 2
        * [
            (pid, 1, START, seq, beans[seq], None, "Size", None, {"num": 1.0})
            for pid in range(6)
            for seq in (0, 1)
        ],
    }
    small_config = JmxOptions(
        ("app:*",), lowercase_names=True, lowercase_label_names=True
    )
    inputs = Inputs(spark, str(write_tables(tmp_path / "in", tables)))
    output_dir = str(tmp_path / "out")
    configs = {DEFAULT_JMX_CONFIG: JmxOptions(), "small": small_config}
    if all_collectors:
        samples = run_configured_export(inputs, output_dir, jmx_configs=configs)
    else:
        samples = run_configured_jmx_export(inputs, output_dir, configs)
    assert sorted(
        format_output(
            samples, "process_id", "sample_name", "sample_labels", "timestamp_ms"
        ).collect()
    ) == [
        (1, "app_Link_Size", "Side=In,Env=Prod", None),
        (1, "other_Link_Size", "Env=Prod", None),
        (2, "app_link_size", "side=In,Env=Prod", START.timestamp() * 1000),
    ]
    assert Table(spark, f"{output_dir}/quarantine/processes").read().collect() == [
        (3, "unknown_jmx_config")
    ]
