"""Export job options. Invalid values are rejected before any data is read."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, SparkSession

from metricloom.functions.beans import BeanPattern
from metricloom.functions.labels import check_label_spec
from metricloom.functions.patterns import check_pattern
from metricloom.model import NANOS_PER_SECOND

# Nanoseconds per supported period unit.
UNIT_NANOS = {
    "nanoseconds": 1,
    "microseconds": 1_000,
    "milliseconds": 1_000_000,
    "seconds": NANOS_PER_SECOND,
    "minutes": 60 * NANOS_PER_SECOND,
    "hours": 3_600 * NANOS_PER_SECOND,
    "days": 86_400 * NANOS_PER_SECOND,
}

# IPv6 address per RFC 3986: eight groups. The last two may use IPv4 notation, and one run may be compressed to `::`.
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV6_LAST_TWO_GROUPS = rf"(?:{_IPV6_GROUP}:{_IPV6_GROUP}|{_OCTET}(?:\.{_OCTET}){{3}})"
_IPV6_COMPRESSED_SUFFIXES = [
    "",
    _IPV6_GROUP,
    *(f"(?:{_IPV6_GROUP}:){{{count}}}{_IPV6_LAST_TWO_GROUPS}" for count in range(5)),
]
IPV6_ADDRESS = "|".join(
    [
        f"(?:{_IPV6_GROUP}:|::)(?:{_IPV6_GROUP}:){{5}}{_IPV6_LAST_TWO_GROUPS}",
        *(
            f"(?:(?:{_IPV6_GROUP}:){{0,{6 - group_count}}}{_IPV6_GROUP})?::{suffix}"
            for group_count, suffix in enumerate(_IPV6_COMPRESSED_SUFFIXES)
        ),
    ]
)
HOST_LABEL = r"""[^\s/?#@:.\[\]<>"{}|\\^`]{1,63}"""
# An http or https URL: optional user, host name or IPv6 literal, optional port and path.
# The regex works in both Python and Java, so options and settings tables are validated consistently.
GATEWAY_URL = (
    r"(?i:https?)://"
    r"(?:[^\s/?#@]*@)?"
    rf"(?:\[(?:{IPV6_ADDRESS})\]|{HOST_LABEL}(?:\.{HOST_LABEL})*+\.?)"
    r"(?::[0-9]+)?"
    r"(?:[/?#]\S*)?"
)

# Takes the filter options as a map column and returns a predicate on readings.
MetricFilter = Callable[[Column], Column]


@dataclass(frozen=True)
class Period:
    """The reporting interval, which must be at least one second. The unit is case-insensitive."""

    length: int = 10
    unit: str = "seconds"

    def __post_init__(self) -> None:
        if self.unit.lower() not in UNIT_NANOS:
            raise ValueError(
                f"unknown time unit {self.unit!r}; use one of {', '.join(UNIT_NANOS)}"
            )
        if self.micros < 1_000_000:
            raise ValueError(
                f"a period of {self.length} {self.unit} is under one second"
            )

    @property
    def micros(self) -> int:
        return self.length * UNIT_NANOS[self.unit.lower()] // 1_000


@dataclass(frozen=True)
class Gateway:
    """The Pushgateway endpoint that requests are sent to."""

    address: str = "127.0.0.1:9091"
    protocol: str = "http"

    def __post_init__(self) -> None:
        if not re.fullmatch(GATEWAY_URL, self.url):
            raise ValueError(f"{self.url!r} is not a valid http or https URL")

    @property
    def url(self) -> str:
        return f"{self.protocol}://{self.address}"


@dataclass(frozen=True)
class RenameRule:
    """Replaces every match of a Java regex. Capture groups are referenced as `$1`, `${1}` or `${name}`."""

    pattern: str
    replacement: str

    def __post_init__(self) -> None:
        if not self.replacement:
            raise ValueError(f"the rename pattern {self.pattern!r} needs a replacement")

    def check(self, spark: SparkSession) -> None:
        """Validate the pattern on the JVM, since it runs as a Java regex."""
        check_pattern(spark, self.pattern, self.replacement)


@dataclass(frozen=True)
class JmxRule:
    """Maps JMX attributes to metrics by searching for `pattern` in `domain<key=value, ...><path, ...>attribute: value`.

    `name`, `help`, `value` and the keys and values of `labels` may reference the pattern's capture groups.
    Without a `name`, the attribute keeps its default name and labels.
    """

    pattern: str = ".*"
    name: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)
    type: str = "UNKNOWN"
    help: str | None = None
    value: str | None = None
    value_factor: float = 1.0
    snake_case: bool = False

    def __post_init__(self) -> None:
        if self.type not in ("GAUGE", "COUNTER", "UNKNOWN"):
            raise ValueError(
                f"a rule's type must be GAUGE, COUNTER or UNKNOWN, not {self.type!r}"
            )
        if self.name is None and (self.labels or self.help is not None):
            raise ValueError(
                f"the rule for {self.pattern!r} sets labels or help but no name"
            )

    def check(self, spark: SparkSession) -> None:
        templates = [
            self.name,
            self.help,
            self.value,
            *self.labels,
            *self.labels.values(),
        ]
        check_pattern(spark, self.pattern, *filter(None, templates))

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> "JmxRule":
        family_type = config.get("type", "UNKNOWN")
        return cls(
            pattern=config.get("pattern", ".*"),
            name=config.get("name"),
            labels={
                name: str(value) for name, value in (config.get("labels") or {}).items()
            },
            type="UNKNOWN" if family_type == "UNTYPED" else family_type,
            help=config.get("help"),
            value=None if config.get("value") is None else str(config["value"]),
            value_factor=float(config.get("valueFactor", 1.0)),
            snake_case=config.get("attrNameSnakeCase", False),
        )


@dataclass(frozen=True)
class JmxOptions:
    """Controls which beans are exported and how. If `rules` are set, attributes that match none are excluded."""

    allow: tuple[str, ...] = ("*:*",)
    deny: tuple[str, ...] = ()
    lowercase_names: bool = False
    lowercase_label_names: bool = False
    rules: tuple[JmxRule, ...] = ()

    def __post_init__(self) -> None:
        for pattern in (*self.allow, *self.deny):
            BeanPattern.parse(pattern)

    def check(self, spark: SparkSession) -> None:
        for rule in self.rules:
            rule.check(spark)

    @classmethod
    def from_yaml(cls, text: str) -> "JmxOptions":
        """Parse options from a JMX collector's YAML configuration. Requires the optional PyYAML dependency."""
        import yaml

        try:
            config = yaml.safe_load(text) or {}
        except yaml.YAMLError as error:
            raise ValueError(
                f"the JMX configuration is not valid YAML: {error}"
            ) from error
        if not isinstance(config, dict):
            raise ValueError("the JMX configuration must be a mapping")
        return cls(
            allow=tuple(config.get("whitelistObjectNames") or ["*:*"]),
            deny=tuple(config.get("blacklistObjectNames") or []),
            lowercase_names=config.get("lowercaseOutputName", False),
            lowercase_label_names=config.get("lowercaseOutputLabelNames", False),
            rules=tuple(
                JmxRule.from_config(rule) for rule in config.get("rules") or []
            ),
        )


# JMX options keyed by the path that processes set in their `jmx-collector-config` property.
JmxConfigs = Mapping[str, JmxOptions]


def check_jmx_configs(spark: SparkSession, configs: JmxConfigs) -> None:
    if not configs:
        raise ValueError("at least one JMX configuration is needed")
    for config in configs.values():
        config.check(spark)


@dataclass(frozen=True)
class ExportOptions:
    """Controls which metrics an export collects and how it enriches the samples.

    `registry`, `jmx` and `own_collectors` enable the three sources. `name_filter` must match the entire raw
    metric name; it and `rename` apply to registry metrics only. `timestamps` adds the report timestamp to
    registry and JMX samples. `host_instance` uses the host name instead of the application id in
    default group keys.

    `labels` and `group_key`, formatted as `name=value,name=value`, override the per-process specs.
    `metric_filter` receives `filter_options` and selects the readings to export. With `registered_only`,
    a report includes only samples from collectors that were registered in `collector_events` at report time.
    """

    registry: bool = True
    jmx: bool = False
    own_collectors: bool = True
    name_filter: str | None = None
    rename: RenameRule | None = None
    timestamps: bool = False
    host_instance: bool = False
    beans: JmxOptions = JmxOptions()
    labels: str | None = None
    group_key: str | None = None
    metric_filter: MetricFilter | None = None
    filter_options: Mapping[str, str] = field(default_factory=dict)
    registered_only: bool = False

    def __post_init__(self) -> None:
        if not (self.registry or self.jmx or self.own_collectors):
            raise ValueError("at least one collector must be switched on")
        if self.filter_options and self.metric_filter is None:
            raise ValueError("filter options need a metric filter to read them")

    @property
    def source_tables(self) -> list[str]:
        """The input tables of the enabled collectors. Tables of disabled collectors do not need to exist."""
        enabled_by_table = {
            "readings": self.registry,
            "jmx_attributes": self.jmx,
            "samples": self.own_collectors,
        }
        return [table for table, enabled in enabled_by_table.items() if enabled]

    def check(self, spark: SparkSession) -> None:
        for pattern in {self.name_filter, self.filter_options.get("regex")} - {None}:
            check_pattern(spark, pattern)
        for spec in {self.labels, self.group_key} - {None}:
            check_label_spec(spark, spec)
        if self.rename is not None:
            self.rename.check(spark)
        self.beans.check(spark)
