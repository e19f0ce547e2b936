"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash, to be shuffled instead of the full text."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal of numbers, strings or dicts in one call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bucket_index(value: Column, bounds: Sequence[object], element_type: str) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` by binary search; 0 for null."""
    bounds_array = constant_array(bounds, element_type)
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(constant_array(steps, "int"), lit(0), advance)
