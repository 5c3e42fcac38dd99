"""Strict JSON Lines parsing using only built-in Spark expressions."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from footfall.schemas import BOOLEAN, STRING, schema_of

_CORRUPT_RECORD_COLUMN = "_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The field name is randomized so that producers cannot spoof it.
_END_SENTINEL = f"_end_{uuid.uuid4().hex[:12]}"

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Spark would normalize 1.50 to 1.5, so numbers are parsed as strings prefixed with this sentinel.
_NUMBER_SENTINEL = f"_number_{uuid.uuid4().hex[:12]}"
_NUMBER_PREFILTER_PATTERN = r'"\s*+:\s*+[-\d\[{]'
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def is_one_line(text: Column) -> Column:
    """Return whether ``text`` is non-empty and contains no line breaks."""
    return (text != "") & ~text.contains("\n") & ~text.contains("\r")


def parse_line(payload: Column, fields: list[str]) -> Column:
    """Parse a JSON line's top-level ``fields`` for :func:`is_object` and :func:`get_field_text`.

    ``from_json`` stops after the first value and would accept ``{...} junk``. To detect trailing
    content, a sentinel field is inserted just before the line's final brace. It is parsed as a
    top-level field only if that brace closes the object that starts the line.
    """
    quoted_payload = F.regexp_replace(
        payload, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    lossless_payload = F.when(
        payload.rlike(_NUMBER_PREFILTER_PATTERN), quoted_payload
    ).otherwise(payload)
    line = F.concat(F.rtrim(lossless_payload, F.lit(" \t")), F.lit("\n"))
    sentinel_suffix = f'"{_END_SENTINEL}":true}}'
    last_field = F.when(payload.contains(":"), f",{sentinel_suffix}").otherwise(
        sentinel_suffix
    )
    line_with_sentinel = F.when(
        is_one_line(payload), F.replace(line, F.lit("}\n"), last_field)
    )
    schema = schema_of(
        **dict.fromkeys([*fields, _CORRUPT_RECORD_COLUMN], STRING),
        **{_END_SENTINEL: BOOLEAN},
    )
    return F.from_json(line_with_sentinel, schema, _STRICT_JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Return whether the line passed to :func:`parse_line` was exactly one valid JSON object."""
    return parsed[_END_SENTINEL].isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def get_field_text(parsed: Column, field: str) -> Column:
    """Return a parsed field as text: strings decoded, other values as JSON, numbers verbatim."""
    value = parsed[field]
    without_sentinels = F.regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1")
    text = F.when(value.contains(_NUMBER_SENTINEL), without_sentinels).otherwise(value)
    return F.when(is_object(parsed), text)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_tagged_entries(json_object: Column) -> Column:
    """Parse the top-level entries of a well-formed JSON object for :func:`infer_field_types`.

    ``"17"`` and ``17`` are indistinguishable once parsed as text. Every string, including keys, is
    therefore prefixed with ``s`` before parsing, so a value's first character identifies its type.
    """
    tagged_json = F.regexp_replace(json_object, _STRING_TOKEN, '"s$1"')
    return F.map_entries(F.from_json(tagged_json, MapType(STRING, STRING)))


def infer_field_types(entries: Column) -> Column:
    """Return ``(field, json_type)`` for each entry from :func:`parse_tagged_entries`.

    For duplicate keys, only the last occurrence is kept.
    """

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        remaining_keys = F.slice(entries["key"], index + 2, F.size(entries))
        return ~F.array_contains(remaining_keys, entry["key"])

    def infer_entry_type(entry: Column) -> Column:
        first_char = F.left(entry["value"], F.lit(1))
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        field_name = F.substr(entry["key"], F.lit(2))
        return F.struct(field_name.alias("field"), json_type.alias("json_type"))

    has_duplicate_keys = F.size(F.array_distinct(entries["key"])) < F.size(entries)
    return F.transform(
        F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        ),
        infer_entry_type,
    )
