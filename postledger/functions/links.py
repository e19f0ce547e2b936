"""Extract URL components from clicked links, using string operations as many are not valid URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    try_url_decode,
    when,
)

_INVALID_ESCAPE = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "�"
_REPLACEMENT_CHARACTER_PATTERN = f"{_REPLACEMENT_CHARACTER}|(?i:%EF%BF%BD)"


def url_path(url: Column | str = "url") -> Column:
    """Return the URL up to its first ``?``."""
    return substring_index(url, "?", 1)


def url_query(url: Column | str = "url") -> Column:
    """Return the text after the first ``?``, up to the next one if any; null without ``?``."""
    return get(split(url, r"\?", 3), 1)


def query_string(url: Column | str = "url") -> Column:
    """Return everything after the first ``?`` up to the fragment; empty if there is no query."""
    return regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)


def query_parameter(query: Column | str, name: str) -> Column:
    """Return the undecoded value of the first parameter called ``name``; empty if absent."""
    return regexp_extract(query, rf"(?:\A|&)\Q{name}\E(?:=([^&]*+)|&|\z)", 1)


def safe_url_decode(value: Column) -> Column:
    """Decode a form-encoded value; return it unchanged if an escape is malformed or not UTF-8."""
    # The decoder turns invalid bytes into U+FFFD. Replace existing ones first to detect this.
    trial_decoded = try_url_decode(
        regexp_replace(value, _REPLACEMENT_CHARACTER_PATTERN, "_")
    )
    is_malformed = value.rlike(_INVALID_ESCAPE) | trial_decoded.contains(
        _REPLACEMENT_CHARACTER
    )
    return when(is_malformed, value).otherwise(try_url_decode(value))
