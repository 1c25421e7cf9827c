"""Safely validate and apply Java regular expressions supplied as data.

Validation always uses the JVM's regex compiler, because no other dialect is fully compatible with it.
"""

import re
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    transform,
    try_reflect,
    when,
)

from metricloom.functions import ColumnOrName, as_column

# Suffix that closes any open \Q quote or comment, so that the pattern can be extended.
CLOSE_PATTERN = "\\Q\\E\n"
# UNCLOSED_QUOTE detects a \Q with no closing \E. CLOSE_COMMENT ends an open comment and is otherwise a no-op.
UNCLOSED_QUOTE = r"(?s)\A(?:[^\\]|\\Q.*?\\E|\\[^Q])*+\\Q"
CLOSE_COMMENT = "(?x)\n"
# With its escapes removed, a valid replacement contains only literal text and $1, ${1} or ${name} references.
REPLACEMENT = r"\A(?:[^\\$]|\$[0-9]|\$\{(?:[0-9]+|[A-Za-z][A-Za-z0-9]*)\})++\z"
NUMBERED_GROUP_REF = r"(?<=\$\{)[0-9]+|(?<=\$)[0-9]"
NAMED_GROUP_REF = r"(?<=\$\{)[A-Za-z][A-Za-z0-9]*"
BRACED_GROUP_REF = r"(?<!\\)((?:\\\\)*\$)\{([0-9]+)\}"
# Detects a required leading .*, .+ or .+? in a pattern with no alternation, backreference, quote or special group.
LEADING_WILDCARD = r"(?s)\A(?!.*(?:\||\\[1-9kQG]|\(\?|\)[?*{]))(?=\(*\.(?:\+|\*(?!\?)))"


def matches_whole(text: ColumnOrName, pattern: str | Column) -> Column:
    """Check whether a valid pattern, given as a string or a column, matches the entire text."""
    if isinstance(pattern, str):
        return as_column(text).rlike(rf"\A{as_group(pattern)}\z")
    close_quote = when(pattern.rlike(UNCLOSED_QUOTE), "\\E").otherwise("")
    return rlike(
        text, concat(lit("\\A(?:"), pattern, close_quote, lit(f"{CLOSE_COMMENT})\\z"))
    )


def as_group(pattern: str) -> str:
    """Wrap a valid pattern in a non-capturing group, closing any open quote or comment first."""
    close_quote = "\\E" if re.match(UNCLOSED_QUOTE, pattern) else ""
    return f"(?:{pattern}{close_quote}{CLOSE_COMMENT if '#' in pattern else ''})"


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def is_valid_rewrite(pattern: ColumnOrName, replacement: ColumnOrName) -> Column:
    """Check that the pattern compiles and the replacement is well-formed, non-empty and uses only existing groups."""
    masked_replacement = regexp_replace(replacement, r"(?s)\\.", "_")
    max_group_ref = array_max(
        regexp_extract_all(masked_replacement, lit(NUMBERED_GROUP_REF), 0).cast(
            "array<double>"
        )
    )
    group_names = regexp_extract_all(masked_replacement, lit(NAMED_GROUP_REF), 0)
    pattern_with_backrefs = concat_ws(
        "",
        pattern,
        lit(CLOSE_PATTERN),
        transform(group_names, lambda name: format_string(r"\k<%s>", name)),
    )
    return when(
        masked_replacement.rlike(REPLACEMENT)
        & is_valid_pattern(pattern)
        & is_valid_pattern(pattern_with_backrefs),
        max_group_ref.isNull() | (max_group_ref <= _group_count(pattern)),
    ).otherwise(False)


def replace_matches(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    return regexp_replace(
        text, linear_pattern(lit(pattern)), java_replacement(lit(replacement))
    )


def linear_pattern(pattern: ColumnOrName) -> Column:
    """Anchor a pattern with a leading wildcard so that it is tried once per line, not at every character.

    After failing, such a pattern cannot match later in the same line, and retrying makes the search quadratic.
    """
    return regexp_replace(pattern, LEADING_WILDCARD, r"(?:\\G|(?<!.))")


def java_replacement(replacement: ColumnOrName) -> Column:
    """Convert `${1}` to `$1`, because Java reserves braces for named groups."""
    disambiguated = regexp_replace(
        replacement, BRACED_GROUP_REF + "(?=[0-9])", r"$1$2\\"
    )
    return regexp_replace(disambiguated, BRACED_GROUP_REF, "$1$2")


@lru_cache(maxsize=256)
def check_pattern(spark: SparkSession, pattern: str, *replacements: str) -> None:
    """Raise `ValueError` if the pattern or any of its replacements is invalid. Does not trigger a Spark job."""
    checks = [
        is_valid_pattern(lit(pattern)),
        *(is_valid_rewrite(lit(pattern), lit(repl)) for repl in replacements),
    ]
    compiles, *replacements_valid = (
        spark.sql("VALUES (1)").select(array(*checks)).first()[0]
    )
    if not compiles:
        raise ValueError(f"{pattern!r} is not a valid Java regular expression")
    for replacement, is_valid in zip(replacements, replacements_valid, strict=True):
        if not is_valid:
            raise ValueError(
                f"{replacement!r} is malformed or cites a group that {pattern!r} lacks"
            )


def _group_count(pattern: ColumnOrName) -> Column:
    """Count a valid pattern's capture groups by appending one and finding the backreference that matches it."""
    probe = concat(lit("(?!)(?:"), pattern, lit(CLOSE_PATTERN + ")|(a)\\"))
    group_numbers = sequence(lit(1), regexp_count(pattern, lit(r"\(")) + 1)
    backref_matches = transform(
        group_numbers,
        lambda number: rlike(lit("aa"), concat(probe, number.cast("string"))),
    )
    return array_position(backref_matches, True) - 1
