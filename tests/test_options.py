import ipaddress
from itertools import product

import pytest

from metricloom.operators.filters import name_pattern
from metricloom.options import (
    ExportOptions,
    Gateway,
    JmxOptions,
    JmxRule,
    Period,
    RenameRule,
)
from metricloom.plans.export import run_export
from metricloom.sources.inputs import Inputs


def test_defaults():
    assert Period().micros == 10_000_000
    assert Gateway().url == "http://127.0.0.1:9091"
    options = ExportOptions()
    assert (options.registry, options.jmx, options.timestamps, options.rename) == (
        True,
        False,
        False,
        None,
    )


def test_period_unit_is_case_insensitive():
    assert Period(2, "MINUTES").micros == Period(120_000, "Milliseconds").micros


@pytest.mark.parametrize(
    "make",
    [
        lambda: Period(999, "milliseconds"),
        lambda: Period(-5),
        lambda: Period(1, "secs"),
        lambda: Gateway("gate 1.invalid"),
        lambda: Gateway("gate.invalid:port"),
        lambda: Gateway(""),
        lambda: Gateway("[1.2]:9091"),
        lambda: Gateway("[:]"),
        lambda: Gateway("gate..invalid:9091"),
        lambda: ExportOptions(filter_options={"regex": "a"}),
        lambda: Gateway(protocol="htp"),
        lambda: RenameRule("a", ""),
        lambda: JmxOptions(allow=("no colon",)),
        lambda: JmxOptions(deny=("d:a=1,a=2",)),
        lambda: JmxOptions.from_yaml("rules: ["),
        lambda: JmxOptions.from_yaml("- a list"),
        lambda: JmxRule(labels={"a": "b"}),
        lambda: JmxRule(name="n", type="SUMMARY"),
        lambda: ExportOptions(registry=False, own_collectors=False),
    ],
)
def test_invalid_options_are_rejected(make):
    with pytest.raises(ValueError):
        make()


@pytest.mark.parametrize(
    "options",
    [
        ExportOptions(rename=RenameRule("(open", "x")),
        ExportOptions(rename=RenameRule("(a)", "$2")),
        ExportOptions(name_filter="*"),
        ExportOptions(labels="a=1,,b=2"),
        ExportOptions(group_key=""),
        ExportOptions(metric_filter=name_pattern, filter_options={"regex": "(open"}),
        ExportOptions(
            beans=JmxOptions(rules=(JmxRule("(a)", name="n", labels={"k": "$2"}),))
        ),
    ],
)
def test_invalid_patterns_are_rejected_before_reading_input(spark, tmp_path, options):
    with pytest.raises(ValueError):
        run_export(
            Inputs(spark, str(tmp_path / "absent")), str(tmp_path / "out"), options
        )
    assert not (tmp_path / "out").exists()


def test_parses_jmx_options_from_yaml():
    yaml_text = """
        lowercaseOutputName: true
        whitelistObjectNames: ["java.lang:*"]
        rules:
          - pattern: 'type=(\\w+)'
            name: jvm_$1
            type: UNTYPED
            valueFactor: 0.5
            labels: {shard: 1}
    """
    rule = JmxRule(
        r"type=(\w+)", name="jvm_$1", labels={"shard": "1"}, value_factor=0.5
    )
    assert JmxOptions.from_yaml(yaml_text) == JmxOptions(
        allow=("java.lang:*",), lowercase_names=True, rules=(rule,)
    )
    assert (
        JmxOptions.from_yaml("")
        == JmxOptions.from_yaml("rules:\nwhitelistObjectNames:")
        == JmxOptions()
    )


def test_ipv6_validation_matches_standard_library():
    def is_valid(validator, text: str) -> bool:
        try:
            return bool(validator(text))
        except ValueError:
            return False

    for n_leading, separator, n_trailing, ipv4_suffix in product(
        range(9), ("::", ":"), range(9), ([], ["1.2.3.4"], ["1.2.3.256"])
    ):
        address = (
            ":".join(["a1"] * n_leading)
            + separator
            + ":".join(["F"] * n_trailing + ipv4_suffix)
        )
        assert is_valid(Gateway, f"[{address}]:9091") == is_valid(
            ipaddress.IPv6Address, address
        ), address
