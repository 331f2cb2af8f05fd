"""Strict JSON parsing on top of Spark's lenient parser.

By default, Spark accepts single quotes and ``NaN``, ignores trailing content after the first value,
and casts ``"12"`` or ``true`` to a number. A price feed must reject all of these.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    transform_keys,
    when,
    xxhash64,
)

from tickloom.functions import ColumnOrName, bind

# The schema must include the string column `unparsed`, which is populated on any parse error.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"


def _sentinel_key(text: ColumnOrName) -> Column:
    return F.hex(xxhash64(text))


def _parse_with_sentinel(text: ColumnOrName, value_type: str) -> Column:
    """Parse ``{"pair": [<text>, {"<hash of text>": null}]}``.

    The sentinel is parsed as the second element only if ``text`` is exactly one JSON value. Its
    key is a hash of the input, so the input cannot spoof it.
    """
    wrapped = concat(
        lit('{"pair":['), text, lit(',{"'), _sentinel_key(text), lit('":null}]}')
    )
    return from_json(
        wrapped, f"pair array<{value_type}>, unparsed string", STRICT_OPTIONS
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one strict JSON value. Never returns null."""

    def is_valid(parsed: Column) -> Column:
        return parsed["unparsed"].isNull() & contains(
            get(parsed["pair"], 1), _sentinel_key(text)
        )

    return coalesce(bind(_parse_with_sentinel(text, "string"), is_valid), lit(False))


def parse_object(text: ColumnOrName, value_type: str) -> Column:
    """Parse a strict JSON object into a map, keeping the last value for duplicate keys.

    Returns null for any other input, or if a value doesn't match ``value_type``.
    """

    def extract_object(parsed: Column) -> Column:
        has_sentinel = array_contains(
            map_keys(get(parsed["pair"], 1)), _sentinel_key(text)
        )
        return when(
            parsed["unparsed"].isNull() & has_sentinel,
            _deduplicate_keys(get(parsed["pair"], 0)),
        )

    return bind(
        _parse_with_sentinel(text, f"map<string, {value_type}>"), extract_object
    )


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    deduplicated = map_from_entries(F.filter(map_entries(members), is_last_occurrence))
    has_duplicates = array_size(array_distinct(keys)) < array_size(keys)
    return when(has_duplicates, deduplicated).otherwise(members)


def member_count(text: ColumnOrName) -> Column:
    """Count the distinct top-level keys of a strict JSON object; null for any other input."""
    return array_size(map_keys(parse_object(text, "string")))


def parse_members(text: ColumnOrName) -> Column:
    """Parse a strict JSON object into a map of *tagged values*; null for any other input.

    A tagged value is Spark's text for a value of any type, with a marker prefixed to every string,
    so its first character identifies its type. Read it with the ``json_*`` functions. Unlike
    variants, tagged values are parsed one level at a time, so a nested duplicate key does not
    invalidate the enclosing object.
    """
    tagged = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    return _strip_key_markers(
        bind(tagged, lambda json_text: parse_object(json_text, "string"))
    )


def _strip_key_markers(members: Column) -> Column:
    return transform_keys(members, lambda key, _: substr(key, lit(2)))


def json_type(value: Column) -> Column:
    """Return a tagged value's JSON type: string, number, boolean, object, array or null."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return a value's text if it is a JSON string, else null."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def json_number(value: Column) -> Column:
    """Return a value as a double if it is a JSON number, else null."""
    # Spark serialises a number that overflows a double as a quoted infinity.
    return replace(value, lit('"')).try_cast("double")


def json_integer(value: Column) -> Column:
    """Return a value as a bigint if it has no fraction or exponent, else null."""
    return value.try_cast("bigint")


def json_boolean(value: Column) -> Column:
    """Return a value as a boolean if it is ``true`` or ``false``, else null."""
    return when(value.isin("true", "false"), value == "true")


def json_members(value: Column) -> Column:
    """Return a value's members as a map of tagged values if it is a JSON object, else null."""
    members = bind(from_json(value, "map<string, string>"), _deduplicate_keys)
    return when(value.startswith("{"), _strip_key_markers(members))


def json_length(value: Column) -> Column:
    """Return a value's length if it is a JSON array, else null."""
    return when(value.startswith("["), json_array_length(value))
