"""Parsing and pattern matching for JMX MBean object names (`domain:key=value,key=value`)."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    size,
    substring_index,
)

from metricloom.functions import ColumnOrName
from metricloom.functions.patterns import matches_whole

# A key and a quoted or delimiter-free value. Possessive quantifiers avoid stack overflows on long values.
PROPERTY = r'([^,=:"]++)=("(?:[^"\\]++|\\[\s\S])*+"|[^,=:"]*+)'
OBJECT_NAME = rf"[^:]*+:{PROPERTY}(?:,{PROPERTY})*+"
NEXT_PROPERTY = rf"\G(?:\A[^:]*+:|,){PROPERTY}"


def bean_domain(object_name: ColumnOrName) -> Column:
    return substring_index(object_name, ":", 1)


def property_keys(object_name: ColumnOrName) -> Column:
    """Extract the property keys of a valid object name, in their original order."""
    return regexp_extract_all(object_name, lit(NEXT_PROPERTY), 1)


def property_values(object_name: ColumnOrName) -> Column:
    """Extract the property values of a valid object name, preserving quotes and escapes."""
    return regexp_extract_all(object_name, lit(NEXT_PROPERTY), 2)


def property_value(object_name: ColumnOrName, key: str) -> Column:
    """Return the value of the property `key`, or null if it is missing."""
    position = array_position(property_keys(object_name), key).cast("int")
    return get(property_values(object_name), position - 1)


def is_object_name(object_name: ColumnOrName) -> Column:
    keys = property_keys(object_name)
    return matches_whole(object_name, OBJECT_NAME) & (array_distinct(keys) == keys)


@dataclass(frozen=True)
class BeanPattern:
    """An object name pattern with `*` and `?` wildcards. A trailing `*` entry allows additional properties."""

    domain: str
    properties: dict[str, str]
    open_ended: bool

    @classmethod
    def parse(cls, text: str) -> "BeanPattern":
        domain, colon, properties_text = text.partition(":")
        match = re.fullmatch(
            rf"(?:{PROPERTY},)*(?:{PROPERTY}|(?P<open>\*))", properties_text
        )
        properties = re.findall(PROPERTY, properties_text)
        if not colon or match is None or len(dict(properties)) < len(properties):
            raise ValueError(f"{text!r} is not an object name pattern")
        return cls(domain, dict(properties), match["open"] is not None)

    def matches(self, object_name: ColumnOrName) -> Column:
        """Check whether a valid object name matches this pattern, ignoring property order."""
        is_match = _matches_glob(bean_domain(object_name), self.domain)
        for key, value in self.properties.items():
            is_match &= _matches_glob(property_value(object_name, key), value)
        if not self.open_ended:
            is_match &= size(property_keys(object_name)) == len(self.properties)
        return coalesce(is_match, lit(False))


def _matches_glob(text: Column, glob: str) -> Column:
    return text.like(
        re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%").replace("?", "_")
    )
