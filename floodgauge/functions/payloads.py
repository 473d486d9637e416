"""Strict JSON parsing and serialization for message payloads.

Nearly all payloads are "plain": exactly the seven event fields in schema order, correctly typed
and without escape sequences. These take a fast path, where one regex pass validates them and
extracts their fields. Other payloads fall back to two JSON parser passes, one to validate and one
to parse. Both paths produce the same result.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    to_json,
    try_validate_utf8,
    when,
)

from floodgauge.functions.patterns import extract_regex_groups
from floodgauge.schemas import EVENT_FIELDS, EVENT_TYPES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Printable ASCII that needs no escaping. Java matches an enumerated class faster than ranges.
_PLAIN_CHARACTERS = "".join(
    char for char in map(chr, range(32, 127)) if char not in '"\\'
)
_PLAIN_VALUE_PATTERNS = {
    "string": f"[{re.escape(_PLAIN_CHARACTERS)}]*",
    "int": r"[1-9]\d{0,8}",
    "double": r"(?:0|[1-9]\d{0,8})(?:\.\d{1,6})?",
}

# Randomized so that a producer cannot forge the sentinel in a payload.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"

# Consumes whole strings, integers and punctuation up to the next number with a fraction or exponent.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]++)'
)
_TAGGED_DECIMAL_PATTERN = rf'"?{_SENTINEL}([^"]++)"?'


def serialize_event() -> Column:
    """Serialize the row's seven event fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}).cast("binary")


def is_plain_payload(payload: Column) -> Column:
    """Return whether the payload is plain (eligible for the regex fast path). Never null."""
    return payload.isNotNull() & payload.cast("string").rlike(
        f"^{_build_plain_pattern()}"
    )


def extract_plain_groups(payload: Column, fields: Sequence[str]) -> Column:
    """Extract the given fields as capture groups for ``is_plain_match`` and ``get_plain_field``."""
    pattern_with_fallback = f"(?:{_build_plain_pattern(fields)}|.*)"
    return extract_regex_groups(
        payload.cast("string"), pattern_with_fallback, len(fields) + 1
    )


def is_plain_match(groups: Column) -> Column:
    """Return whether the capture groups came from a plain payload. Never null."""
    return get(groups, 1).eqNullSafe("{")


def get_plain_field(groups: Column, fields: Sequence[str], name: str) -> Column:
    """Return a field from a plain payload's capture groups, cast to its declared type."""
    field_index = sorted(fields, key=EVENT_FIELDS.index).index(name)
    return get(groups, field_index + 2).try_cast(EVENT_TYPES[name])


def is_json_object(payload: Column) -> Column:
    """Return whether the payload is valid UTF-8 and a single well-formed JSON object. Never null.

    ``from_json`` alone is not enough: it ignores content after the first value and tolerates errors
    inside the fields it reads. The payload is therefore wrapped in an array, followed by a
    sentinel, and only the sentinel field is read. The sentinel appears at the expected index only
    if the payload was one complete value.
    """
    text = try_validate_utf8(payload.cast("string"))
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{_SENTINEL} boolean>>", _STRICT_JSON_OPTIONS
    )
    expected = [
        struct(lit(flag).cast("boolean").alias(_SENTINEL)) for flag in (None, True)
    ]
    return parsed.eqNullSafe(array(*expected))


def parse_event(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the given fields of any payload for ``get_event_field``. Returns null if malformed.

    Numeric fields are read as variants so their JSON type can be validated. The parser would
    reformat decimal literals, so each one is preserved as a sentinel-prefixed string.
    """
    quoted = regexp_replace(
        payload.cast("string"), _NEXT_DECIMAL_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    schema = ", ".join(
        f"{name} {'string' if _is_string_field(name) else 'variant'}" for name in fields
    )
    return when(
        is_json_object(payload), from_json(quoted, schema, _STRICT_JSON_OPTIONS)
    )


def get_event_field(event: Column, name: str) -> Column:
    """Return a parsed event's field as its declared type, or null on a numeric type mismatch."""
    value = event[name]
    if _is_string_field(name):
        return regexp_replace(value, _TAGGED_DECIMAL_PATTERN, "$1")
    json_type = schema_of_variant(value)
    if EVENT_TYPES[name] == "int":
        return when(json_type == "BIGINT", value.try_cast("int"))
    decimal_text = regexp_extract(
        value.try_cast("string"), f"^{_TAGGED_DECIMAL_PATTERN}", 1
    )
    return when(json_type == "STRING", decimal_text.try_cast("double")).when(
        json_type != "BOOLEAN", value.try_cast("double")
    )


def parse_json_members(payload: Column) -> Column:
    """Parse all top-level members into a map, keeping duplicate keys. Returns null if malformed.

    A map of strings cannot distinguish ``17`` from ``"17"``, so every string literal is first
    prefixed with a one-letter tag. Decode the entries with ``member_name`` and ``member_type``.
    """
    tagged = regexp_replace(
        payload.cast("string"), _STRING_LITERAL, f'"{_STRING_TAG}$1"'
    )
    return when(
        is_json_object(payload),
        from_json(tagged, "map<string, string>", _STRICT_JSON_OPTIONS),
    )


def member_name(key: Column) -> Column:
    """Return the untagged field name for a key from ``parse_json_members``."""
    return substr(key, lit(len(_STRING_TAG) + 1))


def member_type(value: Column) -> Column:
    """Return the JSON type of a value from ``parse_json_members``."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _build_plain_pattern(fields: Sequence[str] = ()) -> str:
    """Build the regex for a plain payload, capturing its opening brace and the given fields."""
    member_patterns = []
    for name, dtype in EVENT_TYPES.items():
        value_pattern = (
            f"({_PLAIN_VALUE_PATTERNS[dtype]})"
            if name in fields
            else _PLAIN_VALUE_PATTERNS[dtype]
        )
        quote = '"' if _is_string_field(name) else ""
        member_patterns.append(f'"{name}": ?{quote}{value_pattern}{quote}')
    return r"(\{)" + ", ?".join(member_patterns) + r"\}\z"


def _is_string_field(name: str) -> bool:
    return EVENT_TYPES[name] == "string"
