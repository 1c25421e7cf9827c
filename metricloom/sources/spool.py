"""Parsing and validation of readings spooled as JSON lines.

Spark's JSON parser is permissive, but quarantining requires strict validation. The parser coerces any value
to a string, so text fields are declared as variants and type-checked. It also ignores content after the first
value, so each line is wrapped in an array between two sentinels (`_seal`). These end up at the expected
indexes only if the line contains exactly one value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, concat_ws, desc, from_json, inline, lit

from metricloom.model import READING_KEY
from metricloom.operators.skew import first_per_key

WRAPPED_LINE_SCHEMA = """
    items ARRAY<STRUCT<
        process_id: BIGINT, snapshot_id: BIGINT, reported_ms: BIGINT, metric_name: VARIANT, kind: VARIANT,
        metric_count: BIGINT, gauge: STRUCT<num: DOUBLE, flag: BOOLEAN, text: VARIANT>, quantiles: ARRAY<DOUBLE>,
        _seal: STRING
    >>,
    _corrupt STRING"""
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
TEXT_FIELDS = ("metric_name", "kind", "gauge.text")
REQUIRED_FIELDS = ("process_id", "snapshot_id", "reported_ms", "metric_name", "kind")
# Timestamps are stored as 64-bit microseconds, so epoch milliseconds beyond this magnitude overflow.
MAX_TIMESTAMP_MS = 2**63 // 1_000

# Maps each column of a stored reading to the SQL expression that derives it from a valid line.
READING_COLUMNS = {
    "process_id": "_good.process_id",
    "snapshot_id": "_good.snapshot_id",
    "reported_at": "timestamp_millis(_good.reported_ms)",
    "metric_name": "string(_good.metric_name)",
    "kind": "string(_good.kind)",
    "metric_count": "_good.metric_count",
    "gauge": "nvl2(_good.gauge, struct(_good.gauge.num, _good.gauge.flag, string(_good.gauge.text) AS text), NULL)",
    "quantiles": "_good.quantiles",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `fault` column (blank, malformed, incomplete or null) and the reading columns, null for invalid lines."""
    sentinel = concat(lit('{"_seal":"'), "_seal", lit('"}'))
    wrapped_json = concat(
        lit('{"items":['), concat_ws(",", sentinel, "raw_line", sentinel), lit("]}")
    )
    fault_sql = f"""CASE
        WHEN coalesce(trim(raw_line), '') = '' THEN 'blank'
        WHEN _line IS NULL
            OR {" OR ".join(f"schema_of_variant(_line.{name}) NOT IN ('STRING', 'VOID')" for name in TEXT_FIELDS)}
            OR _line.reported_ms NOT BETWEEN -{MAX_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS} THEN 'malformed'
        WHEN {" OR ".join(f"string(_line.{name}) IS NULL" for name in REQUIRED_FIELDS)} THEN 'incomplete'
    END"""
    is_well_formed = "_corrupt IS NULL AND get(items, 0)._seal = _seal AND get(items, 2)._seal = _seal"
    return (
        lines.withColumn("_seal", F.expr("hex(xxhash64(raw_line))"))
        # The generator blocks predicate pushdown, which would re-parse the line for each downstream filter.
        .select(
            "*",
            inline(
                array(from_json(wrapped_json, WRAPPED_LINE_SCHEMA, STRICT_JSON_OPTIONS))
            ),
        )
        .withColumn("_line", F.expr(f"IF({is_well_formed}, get(items, 1), NULL)"))
        .withColumn("fault", F.expr(fault_sql))
        .withColumn("_good", F.expr("IF(fault IS NULL, _line, NULL)"))
        .selectExpr(
            *lines.columns,
            "fault",
            *(f"{expr} AS {name}" for name, expr in READING_COLUMNS.items()),
        )
    )


def get_latest_readings(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record for each reading key, with its `line_id` and `file_name`."""
    readings = parsed.filter("fault IS NULL").select(
        *READING_COLUMNS, "line_id", "file_name"
    )
    return first_per_key(readings, READING_KEY, desc("line_id"))


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("fault IS NOT NULL").selectExpr(
        "line_id", "file_name", "raw_line", "fault AS reason"
    )
