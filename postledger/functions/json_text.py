"""Strict JSON parsing with Spark's built-in parser.

``from_json`` is fast but has two limitations that matter for untrusted payloads:

* Parsed as strings, the string ``"[1]"`` and the array ``[1]`` are indistinguishable. Ambiguous
  strings are therefore *marked* before parsing, with a prefix that no JSON value can start with.
  ``scalar_text``, ``json_type`` and ``to_json_text`` take these marked values.
* It stops after the first value and ignores trailing content. The text is therefore wrapped in an
  array that ends with a sentinel, which is reached only if the text is exactly one value.

Input that this fast path rejects, or that contains the number ``-0``, falls back to
``json_splitting``, which has no size or depth limits. Both paths run entirely in the JVM.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_entries,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from postledger.functions.json_splitting import (
    SENTINEL,
    STRICT_JSON_OPTIONS,
    members_to_struct,
    is_single_json_value,
    top_level_values,
)
from postledger.functions.sharing import evaluate_once

_STRING_MARKER = "[}"

# Prefixes of strings that could be mistaken for an array or object, or for any non-string type.
_LIKE_STRUCTURE = r"[\[{]|\\u00[57][bB]"
_LIKE_ANY_TYPE = r'[-0-9\[{\\]|[tf][a-z]{0,4}+["\\]'
_REST_OF_KEY = r'(?:[^"\\]++|\\.)*+"\s*+:'
_NEGATIVE_ZERO = r"-0(?<=[\[:,\s]-0)\s*+[,\]}]"
# Input of up to this many bytes cannot exceed any of the parser's limits.
_MAX_SAFE_LENGTH = 1000


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def _mark(text: Column, prefix_pattern: str) -> Column:
    # These prefixes never follow a closing quote, so an unescaped quote before one opens a string.
    return regexp_replace(
        text, rf'"(?={prefix_pattern})(?<!\\")(?!{_REST_OF_KEY})', f'"{_STRING_MARKER}'
    )


def mark_structures(text: Column) -> Column:
    """Mark strings that look like arrays or objects, which is sufficient for ``scalar_text``."""
    # Such strings are rare, and substring checks rule them out much faster than the regex does.
    may_match = greatest(*map(text.contains, ('"[', '"{', r"\u005", r"\u007")))
    return when(may_match, _mark(text, _LIKE_STRUCTURE)).otherwise(text)


def mark_all_types(text: Column) -> Column:
    """Mark strings that look like any other JSON type, as required by ``json_type``."""
    return _mark(text, _LIKE_ANY_TYPE)


def _parse_strict(text: Column, data_type: str, sentinel_json: str) -> Column:
    """Parse ``text`` as ``data_type``; null unless it is one such value and parses losslessly."""
    wrapped = concat(lit(f'{{"{SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        wrapped, f"{SENTINEL} array<{data_type}>, damaged string", STRICT_JSON_OPTIONS
    )

    def unwrap(wrapper: Column) -> Column:
        elements = wrapper[SENTINEL]
        reached_sentinel = (size(elements) == 2) & get(elements, 1).cast(
            "string"
        ).contains(SENTINEL)
        return when(wrapper["damaged"].isNull() & reached_sentinel, get(elements, 0))

    return when(~text.rlike(_NEGATIVE_ZERO), evaluate_once(parsed, unwrap))


def array_elements(marked: Column) -> Column:
    """Return the elements of a JSON array as marked values; null for any other input."""

    def parse_elements(text: Column) -> Column:
        fallback = when(
            text.rlike(r"\A\s*+\[") & is_single_json_value(text), top_level_values(text)
        )
        return coalesce(
            _parse_strict(text, "array<string>", f'["{SENTINEL}"]'), fallback
        )

    return evaluate_once(marked, parse_elements)


def _object_members(marked: Column) -> Column:
    """Return each member's ``key`` and marked ``value``; null if the input is not an object."""

    def to_entries(values: Column) -> Column:
        pairs = transform(
            values,
            lambda key, i: struct(key.alias("key"), get(values, i + 1).alias("value")),
        )
        return F.filter(pairs, lambda _, i: i % 2 == 0)

    parsed = _parse_strict(marked, "map<string,string>", f'{{"":"{SENTINEL}"}}')
    fallback = evaluate_once(top_level_values(marked), to_entries)
    return when(marked.startswith("{"), coalesce(map_entries(parsed), fallback))


def _record_type(keys: Sequence[str]) -> str:
    return (
        "struct<" + ",".join(f"`{key.replace('`', '``')}`:string" for key in keys) + ">"
    )


def object_record(marked: Column, keys: Sequence[str]) -> Column:
    """Extract top-level ``keys`` as a struct of marked values; null if not an object."""
    selected_members = F.filter(
        _object_members(marked), lambda member: member["key"].isin(*keys)
    )
    use_fast_path = (octet_length(marked) <= _MAX_SAFE_LENGTH) & ~marked.rlike(
        _NEGATIVE_ZERO
    )
    return (
        when(~marked.startswith("{"), None)
        .when(use_fast_path, from_json(marked, _record_type(keys)))
        .otherwise(members_to_struct(selected_members, _record_type(keys)))
    )


def array_records(marked: Column, keys: Sequence[str]) -> Column:
    """Apply ``object_record`` to each element of a JSON array; null if the input is not an array.

    An array of objects is parsed in a single pass. Other input is split into elements first.
    """
    sentinel_json = json.dumps([{keys[0]: SENTINEL}])
    parsed = _parse_strict(marked, f"array<{_record_type(keys)}>", sentinel_json)
    fallback = transform(
        array_elements(marked), lambda element: object_record(element, keys)
    )
    return coalesce(parsed, fallback)


def scalar_text(value: Column) -> Column:
    """Return the text of a marked string, number or boolean; null for arrays and objects."""
    return when(~substring(value, 1, 1).isin("[", "{"), value).when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer; null for any other input."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def is_array(value: Column) -> Column:
    """Check whether a marked value is an array."""
    return value.startswith("[") & ~value.startswith(_STRING_MARKER)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a value marked with ``mark_all_types``."""
    return (
        when(value.isNull(), "null")
        .when(is_array(value), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(substring(value, 1, 1).isin(*"-0123456789"), "number")
        .otherwise("string")
    )


def member_types(marked: Column) -> Column:
    """Return each top-level ``key`` of a marked object, with its ``json_type`` as ``value``."""
    return transform(
        _object_members(marked),
        lambda member: member.withField("value", json_type(member["value"])),
    )


def _strip_markers(marked: Column) -> Column:
    """Remove the markers from the strings inside a JSON array or object."""
    return regexp_replace(
        marked, rf'"(?<!\\"){re.escape(_STRING_MARKER)}(?!{_REST_OF_KEY})', '"'
    )


def to_json_text(value: Column) -> Column:
    """Serialize a value marked with ``mark_all_types`` back to JSON."""
    array_json = to_json(array(scalar_text(value)))
    quoted = substring(array_json, 2, length(array_json) - 2)
    return when(json_type(value) == "string", quoted).otherwise(
        coalesce(_strip_markers(value), lit("null"))
    )


def string_elements(marked: Column) -> Column:
    """Return the string elements of an array marked with ``mark_all_types``."""
    strings = F.filter(
        array_elements(marked), lambda element: json_type(element) == "string"
    )
    return transform(strings, scalar_text)
