"""Sentence-level licence notice detection, using only built-in Spark functions and no shuffle.

A text is split into sentences, each is normalised and mapped to the identifier of a known licence sentence, and the
sequence of identifiers is matched against ordered rules (German et al., "A Sentence-Matching Method for Automatic
License Identification of Source Code Files", 2010). A licence that is mentioned without a grant is not reported.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from metricloom.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
)
from metricloom.llm.tables import select_id_and_text

# Notices are line-wrapped, so a single line break only ends a sentence if a new notice starts after it.
SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)\s|:(?<=met:|conditions:)\s|\n[^\w\n]*\n"
    r"|\n(?=[^\w\n]*(?:SPDX|Copyright|Licen[sc]e(?:d|:)|Released|All [Rr]ights))"
)
TAG_LINE = r"(?m)^([^\w\n]*(?:SPDX-License-Identifier|Licen[sc]e):.*)$"
# Applied in order to a lower-cased sentence: strip punctuation and comment markers, unify spellings, drop "version".
NORMALISATION = (
    (r"\.(?!\d)|(?<!\d)\.", " "),
    (r"[^a-z0-9.]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b(?:version|v) ?|(?<=gpl)v)(?=\d)", " "),
    (r" {2,}", " "),
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `licenses` in rule order, most restrictive `category`, and `sentence_ids`.

    A text that is null, empty or has no notice gets no licences and the category `none`. Duplicate notices count
    once. Rows with null or duplicate ids are scanned like any other.
    """
    identified = select_id_and_text(docs).select(
        "doc_id", sentence_ids(col("text")).alias("sentence_ids")
    )
    matched = identified.withColumn("rules", match_rules(col("sentence_ids")))
    strictest_category = get(
        array_intersect(lit(list(CATEGORIES)), "rules.category"), 0
    )
    return matched.select(
        "doc_id",
        array_distinct("rules.license").alias("licenses"),
        coalesce(strictest_category, lit("none")).alias("category"),
        "sentence_ids",
    )


def normalise(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, rewrite: regexp_replace(text, *rewrite),
            NORMALISATION,
            lower(sentence),
        )
    )


def sentence_ids(text: Column) -> Column:
    """Return the ids of the recognised licence sentences in `text`, in order."""

    def match_sentence(sentence: Column) -> Column:
        return coalesce(
            *(
                when(sentence.rlike(pattern), name)
                for name, pattern in SENTENCE_PATTERNS.items()
            )
        )

    sentences = F.filter(
        split(regexp_replace(text, TAG_LINE, "$1\n"), SENTENCE_END), _has_keyword
    )
    matched_ids = array_compact(
        transform(transform(sentences, normalise), match_sentence)
    )
    return when(_has_keyword(text), matched_ids).otherwise(
        array().cast("array<string>")
    )


def match_rules(identifiers: Column) -> Column:
    """Return the `license` and `category` of each matching rule. Earlier rules consume the sentences they match."""
    preamble = f"(?:<(?:{'|'.join(PREAMBLE)})>){{0,16}}"
    rules = array(
        *(
            struct(
                lit(
                    preamble + "".join(f"<{name}>" for name in rule.sentences.split())
                ).alias("pattern"),
                struct(
                    lit(rule.license).alias("license"),
                    lit(rule.category).alias("category"),
                ).alias("finding"),
            )
            for rule in RULES
        )
    )
    empty_findings = array().cast("array<struct<license: string, category: string>>")

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state.rest, rule.pattern, "<>").alias("rest")
        matches = array_append(state.found, rule.finding).alias("found")
        return when(
            regexp_like(state.rest, rule.pattern), struct(remaining, matches)
        ).otherwise(state)

    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    findings = aggregate(
        rules, struct(sequence.alias("rest"), empty_findings.alias("found")), apply_rule
    ).found
    return when(size(identifiers) > 0, findings).otherwise(empty_findings)


def _has_keyword(text: Column) -> Column:
    # The one-element array makes Spark lower-case the text once instead of once per keyword.
    return exists(
        array(lower(text)),
        lambda lower_text: reduce(or_, map(lower_text.contains, KEYWORDS)),
    )
