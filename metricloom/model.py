"""Data model constants shared by all jobs: key columns, metric kinds and quantiles."""

from fractions import Fraction

# Identifies one report from one process. All data a process sends together has the same scope.
SCOPE_KEY = ("process_id", "snapshot_id")
# Within a scope, at most one metric family per name and type may be exported.
FAMILY_KEY = ("family_name", "family_type")
# Identifies one collector's instance of a family. On conflict, the highest instance key takes precedence.
INSTANCE_KEY = ("collector_seq", "origin")
# Identifies the gateway group that a push is added to.
GATEWAY_GROUP_KEY = ("job", "group_key")
# Identifies the time series of one metric in one process, in both readings and updates.
SERIES_KEY = ("process_id", "metric_name")
METRIC_KEY = (*SERIES_KEY, "kind")

# Deduplication keys: rows that match on these columns are duplicates.
READING_KEY = (*SCOPE_KEY, "metric_name")
ATTRIBUTE_KEY = (*SCOPE_KEY, "attr_seq")
SAMPLE_KEY = (*SCOPE_KEY, *INSTANCE_KEY, "sample_seq")
UPDATE_KEY = ("process_id", "seq")
EVENT_KEY = ("process_id", "event_id")
# The export's source tables and their deduplication keys.
SOURCE_KEYS = {
    "readings": READING_KEY,
    "jmx_attributes": ATTRIBUTE_KEY,
    "samples": SAMPLE_KEY,
}

# Sequence numbers of the two built-in collectors. Application-defined collectors are numbered after them.
REGISTRY_COLLECTOR = 0
JMX_COLLECTOR = 1

TOTAL_KINDS = ("counter", "meter")
SUMMARY_KINDS = ("histogram", "timer")
KINDS = (*TOTAL_KINDS, "gauge", *SUMMARY_KINDS)

# Quantiles reported by histograms and timers, mapping each column name to its `quantile` label value.
QUANTILES = {
    "p50": "0.5",
    "p75": "0.75",
    "p95": "0.95",
    "p98": "0.98",
    "p99": "0.99",
    "p999": "0.999",
}
QUANTILE_LEVELS = tuple(Fraction(level) for level in QUANTILES.values())

NANOS_PER_SECOND = 1_000_000_000

# Labels are stored as an array rather than a map because they are ordered and may have duplicate names.
LABELS_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"
GAUGE_TYPE = "STRUCT<num: DOUBLE, flag: BOOLEAN, text: STRING>"
