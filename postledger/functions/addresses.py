"""E-mail address normalization, domain extraction and masking."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower, nullif, regexp_replace, split, trim

# Recipients used for connection tests; excluded from listings and exports.
TEST_ADDRESSES = ("example@test.com", "probe@test.example")

ADDRESS_MASK = "<address>"

# Anchored at the start of a word and possessive, so that a very long word is scanned only once.
_WORD_WITH_AT = r"(?<![^ \t\r\n])[^ \t\r\n@]*+@[^ \t\r\n]*+"


def address(email: Column | str = "email") -> Column:
    """Normalize an address for matching by trimming and lowercasing it; null if empty."""
    return nullif(lower(trim(email)), lit(""))


def raw_domain(email: Column | str = "email") -> Column:
    """Return the raw text after the first ``@``, up to the next one if any; null without ``@``."""
    return get(split(email, "@", 3), 1)


def domain(email: Column | str = "email") -> Column:
    """Return the recipient's domain, trimmed and lowercased; null without ``@``."""
    return lower(trim(raw_domain(email)))


def mask_addresses(text: Column | str) -> Column:
    """Replace every word containing ``@`` in free text with a placeholder."""
    return regexp_replace(text, _WORD_WITH_AT, ADDRESS_MASK)
