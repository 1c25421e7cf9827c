"""Column expressions to build, parse, merge, compare and format label arrays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    expr,
    forall,
    get,
    lit,
    named_struct,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.names import sanitize_name
from metricloom.model import LABELS_TYPE

# One entry of a label spec. The name group is greedy, so an entry splits at its last equals sign.
SPEC_ENTRY_PATTERN = r"\A(.+)\s*=\s*(.*)\z"
# Spark interprets higher-order functions, so formatting is unrolled for this many entries to use codegen.
COMPILED_ENTRIES = 6


def label(name: Column | str, value: Column | str) -> Column:
    """Build a label struct. String arguments are treated as literals."""
    return named_struct(lit("name"), lit(name), lit("value"), lit(value))


def no_labels() -> Column:
    return expr(f"CAST(array() AS {LABELS_TYPE})")


def label_list(entries: Mapping[str, Column | str]) -> Column:
    """Build a label array from a mapping, preserving its order."""
    return (
        array(*(label(name, value) for name, value in entries.items()))
        if entries
        else no_labels()
    )


def normalize_labels(labels: ColumnOrName) -> Column:
    """Replace a null array with an empty array, and null names or values with empty strings."""
    empty = lit("")
    filled = transform(
        labels,
        lambda entry: label(
            coalesce(entry["name"], empty), coalesce(entry["value"], empty)
        ),
    )
    return coalesce(filled, no_labels())


def sorted_labels(labels: ColumnOrName) -> Column:
    """Normalise and sort labels for order-independent comparison."""
    return sort_array(normalize_labels(labels))


def join_labels(
    labels: ColumnOrName, formatter: Callable[[Column], Column], separator: str = ""
) -> Column:
    """Apply `formatter` to each label and join the results. A null array yields an empty string."""
    size = array_size(labels)
    head = (
        when(size > index, formatter(get(labels, index)))
        for index in range(COMPILED_ENTRIES)
    )
    tail = concat_ws(
        separator, transform(F.slice(labels, COMPILED_ENTRIES + 1, size), formatter)
    )
    return concat_ws(separator, *head, when(size > COMPILED_ENTRIES, tail))


def labels_text(labels: ColumnOrName) -> Column:
    """Format labels as `name=value,...`. Nothing is escaped, so use this for display, not comparison."""
    return join_labels(
        labels,
        lambda entry: concat_ws("", entry["name"], lit("="), entry["value"]),
        ",",
    )


def merge_labels(*label_arrays: ColumnOrName) -> Column:
    """Concatenate label arrays and deduplicate by name, keeping the last occurrence in its position."""
    return aggregate(
        concat(*label_arrays),
        no_labels(),
        lambda acc, entry: concat(
            F.filter(acc, lambda existing: existing["name"] != entry["name"]),
            array(entry),
        ),
    )


def is_label_spec(spec: ColumnOrName) -> Column:
    """Check whether a spec parses as `name=value,name=value`. Null input yields null."""
    return (as_column(spec) != "") & forall(
        _split_spec(spec), lambda entry: entry.rlike(SPEC_ENTRY_PATTERN)
    )


def check_label_spec(spark: SparkSession, spec: str) -> None:
    """Raise `ValueError` if the spec cannot be parsed. Does not trigger a Spark job."""
    if not spark.sql("VALUES (1)").select(is_label_spec(lit(spec))).first()[0]:
        raise ValueError(f"{spec!r} is not a list of name=value entries")


def parse_label_spec(spec: ColumnOrName) -> Column:
    """Parse a spec that passes `is_label_spec` into labels with sanitised, unique names. Null input yields null."""

    def parse_entry(entry: Column) -> Column:
        name, value = (
            regexp_extract(entry, SPEC_ENTRY_PATTERN, group) for group in (1, 2)
        )
        return label(sanitize_name(name), value)

    return merge_labels(transform(_split_spec(spec), parse_entry))


def _split_spec(spec: ColumnOrName) -> Column:
    """Split a spec on commas, dropping trailing empty entries."""
    return regexp_extract_all(spec, lit(r"\G(?!,*\z)([^,]*),?"), 1)
