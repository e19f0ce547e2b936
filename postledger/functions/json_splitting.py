"""Fallback parsing for the rare JSON inputs that Spark's parser cannot read losslessly.

Spark's parser rejects very long numbers, keys and strings and very deep nesting, and reads ``-0``
as ``0``. Here it only validates a shortened copy of the input with the same structure, and the
original text is split on its top-level commas.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    btrim,
    concat,
    create_map,
    expr,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    to_json,
    transform,
    when,
)

from postledger.functions.sharing import evaluate_once

# Randomly generated at startup so that no payload can contain it. It never appears in results.
SENTINEL = f"s{uuid4().hex}"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_UNLIMITED_JSON_OPTIONS = {
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UP_TO_PUNCTUATION = rf'(?:{_STRING}|[^"\[\]{{}},:]++)*+[\[\]{{}},:]'


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type and size; never null.

    Only a single value is valid both as an object member's value and as the contents of an array.
    """

    def reaches_sentinel(shortened: Column, prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"":{prefix}'), shortened, lit(f'{suffix},"{SENTINEL}":true}}')
        )
        parsed = from_json(
            wrapped,
            f"{SENTINEL} boolean, damaged string",
            STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
        )
        return parsed.eqNullSafe(struct(lit(True), lit(None).cast("string")))

    without_strings = regexp_replace(text, rf'\G([^"]*+){_STRING}', '$1""')
    return evaluate_once(
        regexp_replace(without_strings, "([0-9]{2})[0-9]++", "$1"),
        lambda shortened: reaches_sentinel(shortened, "", "")
        & reaches_sentinel(shortened, "[", "]"),
    )


def _accumulate_split_points(seen: Column, piece: Column) -> Column:
    delimiter = right(piece, lit(1))
    depth = (
        seen["depth"]
        + delimiter.isin("[", "{").cast("int")
        - delimiter.isin("]", "}").cast("int")
    )
    is_split_point = (
        (seen["depth"] == 0) | (depth == 0) | (depth == 1) & delimiter.isin(",", ":")
    )
    token_count = seen["pieces"] + 1
    split_points = when(
        is_split_point, array_append(seen["cuts"], token_count)
    ).otherwise(seen["cuts"])
    return struct(
        depth.alias("depth"), token_count.alias("pieces"), split_points.alias("cuts")
    )


def _decode_value(source: Column) -> Column:
    parsed = from_json(
        concat(lit("["), source, lit("]")), "array<string>", _UNLIMITED_JSON_OPTIONS
    )
    return when(source.startswith('"'), get(parsed, 0)).when(source != "null", source)


def top_level_values(text: Column) -> Column:
    """Return the elements of a valid array, or the alternating keys and values of a valid object.

    Strings are unescaped, JSON null becomes SQL null, and other values keep their original text.
    """

    def extract_values(tokens: Column, split_points: Column) -> Column:
        def extract_raw_value(end: Column, index: Column) -> Column:
            start = get(split_points, index)
            joined = array_join(F.slice(tokens, start + 1, end - start), "")
            return btrim(left(joined, length(joined) - 1), lit(" \t\r\n"))

        raw_values = transform(
            F.slice(split_points, 2, size(split_points)), extract_raw_value
        )
        return transform(array_remove(raw_values, ""), _decode_value)

    def split_tokens(tokens: Column) -> Column:
        initial_state = expr(
            "struct(0 AS depth, 0 AS pieces, cast(array() AS array<int>) AS cuts)"
        )
        split_points = aggregate(tokens, initial_state, _accumulate_split_points)[
            "cuts"
        ]
        return evaluate_once(
            split_points, lambda points: extract_values(tokens, points)
        )

    return evaluate_once(
        regexp_extract_all(text, lit(rf"\G{_UP_TO_PUNCTUATION}"), 0), split_tokens
    )


def members_to_struct(members: Column, schema: str) -> Column:
    """Convert string ``key``/``value`` pairs to a struct, keeping the last of duplicate keys."""

    def serialize_member(member: Column) -> Column:
        return btrim(to_json(create_map(member["key"], member["value"])), lit("{}"))

    text = concat(
        lit("{"), array_join(transform(members, serialize_member), ","), lit("}")
    )
    return from_json(text, schema, _UNLIMITED_JSON_OPTIONS)
