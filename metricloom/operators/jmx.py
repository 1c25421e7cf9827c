"""Convert JMX MBean attribute dumps to named, labelled samples."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
    zip_with,
)

from metricloom.functions.beans import (
    BeanPattern,
    bean_domain,
    is_object_name,
    property_keys,
    property_values,
)
from metricloom.functions.labels import label, no_labels
from metricloom.functions.names import sanitize_bean_name
from metricloom.functions.numbers import gauge_number
from metricloom.functions.patterns import as_group, replace_matches
from metricloom.model import ATTRIBUTE_KEY, FAMILY_KEY
from metricloom.operators.reports import add_stretch_to_key
from metricloom.operators.skew import deduplicate_by_key
from metricloom.options import JmxOptions, JmxRule


def filter_beans(
    attributes: DataFrame, allow: Sequence[str] = ("*:*",), deny: Sequence[str] = ()
) -> DataFrame:
    """Return attributes whose object name is well formed and matches an `allow` pattern but no `deny` pattern."""

    def matches_any(patterns: Sequence[str]) -> Column:
        return reduce(
            or_,
            (BeanPattern.parse(pattern).matches("object_name") for pattern in patterns),
            lit(False),
        )

    return attributes.filter(
        matches_any(allow) & ~matches_any(deny) & is_object_name("object_name")
    )


def find_malformed_beans(attributes: DataFrame) -> DataFrame:
    """Return the distinct attributes that cannot be exported because their object name is malformed."""
    return (
        attributes.filter(~is_object_name("object_name"))
        .selectExpr(
            *ATTRIBUTE_KEY,
            "object_name",
            "attr_name",
            "'malformed object name' AS reason",
        )
        .distinct()
    )


def bean_samples(
    attributes: DataFrame, options: JmxOptions = JmxOptions(), has_copies: bool = False
) -> DataFrame:
    """Return one sample per allowed attribute that has a numeric value or is assigned one by a rule.

    The default name concatenates the domain, the first property's value, the attribute path and the attribute
    name. The remaining properties become labels. Deduplication runs after the attributes are filtered.
    """
    options.check(attributes.sparkSession)
    if not any(rule.value for rule in options.rules):
        attributes = attributes.filter(gauge_number().isNotNull())
    allowed = filter_beans(attributes, options.allow, options.deny)
    beans = (
        deduplicate_by_key(allowed, add_stretch_to_key(ATTRIBUTE_KEY))
        if has_copies
        else allowed
    ).withColumns(
        {
            "_domain": bean_domain("object_name"),
            "_keys": property_keys("object_name"),
            "_values": property_values("object_name"),
        }
    )
    if options.rules:
        samples = _apply_rules(beans, options)
    else:
        samples = beans.withColumns(_build_sample_columns(JmxRule(), options))
    sample_name = "IF(family_type = 'COUNTER', concat(family_name, '_total'), family_name) AS sample_name"
    return samples.selectExpr(
        *ATTRIBUTE_KEY,
        *FAMILY_KEY,
        "help",
        sample_name,
        "sample_labels",
        "sample_value",
    )


def _apply_rules(beans: DataFrame, options: JmxOptions) -> DataFrame:
    """Apply the first matching rule to each attribute. All rules are evaluated in a single pass."""
    bean_prefix = """concat(
        _domain,
        '<', array_join(zip_with(_keys, _values, (key, value) -> concat(key, '=', value)), ', '), '>',
        '<', coalesce(array_join(attr_path, ', ', ''), ''), '>'
    )"""
    rule_results = [
        when(
            _build_match_text(rule).rlike(_build_full_match_pattern(rule)),
            struct(
                *(
                    column.alias(name)
                    for name, column in _build_sample_columns(rule, options).items()
                )
            ),
        )
        for rule in options.rules
    ]
    return (
        beans.withColumn("_bean", expr(bean_prefix))
        .select(*ATTRIBUTE_KEY, inline(array(coalesce(*rule_results))))
        .filter("sample_value IS NOT NULL AND family_name != ''")
    )


def _build_sample_columns(rule: JmxRule, options: JmxOptions) -> dict[str, Column]:
    """Build the sample's column expressions for an attribute that matches `rule`."""

    def expand_template(template: str) -> Column:
        if "$" not in template and "\\" not in template:
            return lit(template)
        return replace_matches(
            _build_match_text(rule), _build_full_match_pattern(rule), template
        )

    def sanitize_label_name(raw: Column) -> Column:
        return (
            lower(sanitize_bean_name(raw))
            if options.lowercase_label_names
            else sanitize_bean_name(raw)
        )

    if rule.name is None:
        raw_name = concat_ws(
            "_", "_domain", get("_values", 0), "attr_path", _attribute_name(rule)
        )
        keys, values = (
            expr(f"slice({name}, 2, size({name}))") for name in ("_keys", "_values")
        )
        labels = zip_with(
            keys, values, lambda key, value: label(sanitize_label_name(key), value)
        )
    else:
        raw_name = expand_template(rule.name)
        entries = [
            label(sanitize_label_name(expand_template(name)), expand_template(value))
            for name, value in rule.labels.items()
        ]
        rule_labels = array(*entries) if entries else no_labels()
        labels = F.filter(
            rule_labels, lambda entry: (entry["name"] != "") & (entry["value"] != "")
        )

    name = (
        lower(sanitize_bean_name(raw_name))
        if options.lowercase_names
        else sanitize_bean_name(raw_name)
    )
    value = (
        expand_template(rule.value).try_cast("double") if rule.value else gauge_number()
    )
    return {
        "family_name": (
            regexp_replace(name, r"_total\z", "") if rule.type == "COUNTER" else name
        ),
        "family_type": lit(rule.type),
        "help": (
            expr("coalesce(nullif(description, ''), attr_name)")
            if rule.help is None
            else expand_template(rule.help)
        ),
        "sample_labels": labels,
        "sample_value": value * rule.value_factor,
    }


def _attribute_name(rule: JmxRule) -> Column:
    if rule.snake_case:
        return lower(regexp_replace("attr_name", r"(?<=[^\p{Lu}_])(?=\p{Lu})", "_"))
    return col("attr_name")


def _build_match_text(rule: JmxRule) -> Column:
    """Build the text that a rule is matched against. Whole numbers are formatted without a decimal part."""
    value = """coalesce(
        IF(try_cast(gauge.num AS BIGINT) = gauge.num, string(try_cast(gauge.num AS BIGINT)), string(gauge.num)),
        string(gauge.flag),
        gauge.text
    )"""
    return concat("_bean", _attribute_name(rule), lit(": "), expr(value))


def _build_full_match_pattern(rule: JmxRule) -> str:
    return rf"(?s)\A.*?{as_group(rule.pattern)}.*\z"
