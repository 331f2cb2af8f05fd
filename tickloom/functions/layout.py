"""Regex fast path for events in the producers' canonical JSON layout.

Most messages are plain ASCII with the six fields in canonical order, optionally followed by a few
simple extra fields. One regex match validates such a message and extracts its values at under half
the cost of JSON parsing and validation. Any other message falls back to the JSON parser.
"""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, regexp_replace, split, when

from tickloom.functions import ColumnOrName, as_column

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# Field name -> (JSON type, value regex). Each regex has exactly one capture group, which is empty
# for null.
_FIELDS = {
    "event_id": ("string", r'"(\w*)"'),
    "symbol": ("string", r'"([\]-~#-\[ !]*)"'),
    "price_usd": ("number", f"(?:({_NUMBER_PATTERN})|null)"),
    "change_24h_pct": ("number", f"(?:({_NUMBER_PATTERN})|null)"),
    "source_updated_at": ("number", r"(?:([1-9]\d{0,17}|0)|null)"),
    "ingested_at": (
        "string",
        r'"([1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:\+00:00|Z)?"',
    ),
}
_MEMBERS_PATTERN = ", ?".join(
    f'"{name}": ?{pattern}' for name, (_, pattern) in _FIELDS.items()
)
_EXTRA_FIELD_PATTERN = (
    rf', ?"(?!(?:{"|".join(_FIELDS)})")\w+": ?(?:{_NUMBER_PATTERN}|null|true|false)'
)


def has_only_canonical_fields(text: ColumnOrName) -> Column:
    """Check whether ``text`` matches the canonical layout with no extra fields."""
    return as_column(text).rlike(rf"\A\{{{_MEMBERS_PATTERN}\}}\z")


def extract_canonical_values(text: ColumnOrName, max_extras: int = 8) -> Column:
    """Extract the six values as a string array, with '' for null. All are '' for other layouts."""
    pattern = rf"(?s)\A(?:\{{{_MEMBERS_PATTERN}(?:{_EXTRA_FIELD_PATTERN}){{0,{max_extras}}}\}}\z|.*)"
    replacement = '"'.join(f"${index + 1}" for index in range(len(_FIELDS)))
    return split(regexp_replace(text, pattern, replacement), '"')


def get_canonical_value(values: ColumnOrName, field: str) -> Column:
    """Return one field from the output of :func:`extract_canonical_values`."""
    return as_column(values)[list(_FIELDS).index(field)]


def get_canonical_types(values: ColumnOrName) -> Column:
    """Map each :func:`extract_canonical_values` field to its JSON type; null for other layouts."""
    entries = []
    for name, (json_type, _) in _FIELDS.items():
        is_null = (
            get_canonical_value(values, name) == ""
            if json_type == "number"
            else lit(False)
        )
        entries += [lit(name), when(is_null, "null").otherwise(json_type)]
    return when(get_canonical_value(values, "ingested_at") != "", create_map(*entries))
