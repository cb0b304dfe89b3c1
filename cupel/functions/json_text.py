"""Strict and lossless parsing of JSON text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_replace,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "end of the parsed text"

# Captures the text before the next number outside a string literal (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
# Unicode noncharacters that delimit a number while it passes through the parser as a string.
_NUMBER_OPENS = "\ufdd0\ufdd1"
_NUMBER_CLOSES = "\ufdd1\ufdd0"


def shield_numbers(text: Column) -> Column:
    """Escape JSON numbers as delimited strings so that Spark does not round them or rewrite ``12.50`` as 12.5."""
    return regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_OPENS}$2{_NUMBER_CLOSES}"'
    )


def unshield_numbers(text: Column) -> Column:
    """Undo :func:`shield_numbers` in a parsed value or JSON fragment."""
    return regexp_replace(
        text, f'"?{_NUMBER_OPENS}([-+.eE\\d]++){_NUMBER_CLOSES}"?', "$1"
    )


def parse_json_array(text: Column, element_type: str) -> Column:
    """Parse exactly one well-formed JSON array, or return null."""
    parsed = _parse_with_end_marker(
        text, f'["{_END_MARKER}"]', f"array<{element_type}>"
    )
    return _value_if_fully_parsed(
        parsed, lambda last: get(last, 0).try_cast("string") == _END_MARKER
    )


def parse_json_object(text: Column) -> Column:
    """Parse exactly one well-formed JSON object into a map, or return null. Nested values remain JSON strings."""
    parsed = _parse_with_end_marker(
        text, f'{{"{_END_MARKER}":null}}', "map<string,string>"
    )
    return _value_if_fully_parsed(
        parsed, lambda last: map_contains_key(last, _END_MARKER)
    )


def parse_leading_json_object(text: Column) -> Column:
    """Parse a leading JSON object like :func:`parse_json_object`, but ignore any trailing content."""
    return from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)


def _parse_with_end_marker(text: Column, marker: str, data_type: str) -> Column:
    """Parse ``text`` with an end marker appended to detect trailing content, which ``from_json`` otherwise ignores."""
    return from_json(
        concat(lit("["), text, lit(f",{marker}]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )


def _value_if_fully_parsed(
    parsed: Column, is_marker: Callable[[Column], Column]
) -> Column:
    def extract_value(pair: Column) -> Column:
        return when((array_size(pair) == 2) & is_marker(get(pair, 1)), get(pair, 0))

    # Bind the result to a lambda argument so that the JSON is parsed once instead of once per reference.
    return get(transform(array(parsed), extract_value), 0)
