"""Remove elements from JSON arrays without reserializing the remaining ones.

Spark's JSON functions reserialize values, which loses precision in long decimals and replaces
invalid bytes. Erasure must leave other recipients' events unchanged, so it edits the raw bytes.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from postledger.functions.shipping import register_modules_by_value

register_modules_by_value(__name__)

_STRING_OR_PUNCTUATION = re.compile(rb'"(?:[^"\\]++|\\.)*+"|([\[{])|([\]}])|(,)')


def remove_elements(payload: bytes, positions: Collection[int]) -> bytes:
    """Remove the elements at ``positions`` from a valid JSON array of any nesting depth."""
    depth, split_points = 0, []
    for token in _STRING_OR_PUNCTUATION.finditer(payload):
        is_open, is_close, is_comma = map(bool, token.groups())
        depth += is_open
        if depth == 1 and (is_open or is_close or is_comma):
            split_points.append(token.start())
        depth -= is_close
    elements = (
        payload[start + 1 : end].strip() for start, end in pairwise(split_points)
    )
    remaining = (
        element
        for position, element in enumerate(elements)
        if position not in positions
    )
    return b"[" + b",".join(remaining) + b"]"


def _remove_elements_batch(payloads: pa.Array, positions: pa.Array) -> pa.Array:
    pairs = zip(payloads.to_pylist(), positions.to_pylist(), strict=True)
    return pa.array(
        [remove_elements(payload, set(indices)) for payload, indices in pairs],
        pa.binary(),
    )


def without_elements(payload: Column | str, positions: Column | str) -> Column:
    """Apply ``remove_elements`` to a column using an Arrow UDF."""
    return arrow_udf(_remove_elements_batch, "binary")(payload, positions)
