"""Pre-tokenization regex that splits text into the pieces byte-level BPE encodes separately."""

from collections.abc import Callable

import regex

# The pre-tokenization pattern used with byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters and digits assigned after Unicode 16.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def get_splitter() -> Callable[[str], list[str]]:
    """Return a function that pre-tokenizes text using tiktoken's Unicode 16 letters and digits.

    The ``regex`` module recognises newer ones, and would otherwise split such text differently.
    """
    excluded_ranges = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    # List the ASCII ranges first so that most characters skip the exclusion check.
    letter = rf"[a-zA-Z[\p{{L}}--[{excluded_ranges}]]]"
    digit = rf"[0-9[\p{{N}}--[{excluded_ranges}]]]"
    pattern = SPLIT_PATTERN.replace(r"\p{L}", letter).replace(r"\p{N}", digit)
    return regex.compile(pattern, regex.VERSION1).findall
