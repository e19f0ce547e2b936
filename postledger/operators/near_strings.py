"""An exact similarity join for small edit distances, using blocking keys instead of a cross join.

Two strings at edit distance d become equal after deleting at most d characters from each, so these
deletion variants serve as join keys. They are selective even when most strings share a suffix, but
their number grows as length to the power d. Long strings are therefore split into d + 1 segments
instead, one of which must appear unchanged, at nearly the same offset, in any match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from postledger.operators.joins import many_to_many_join
from postledger.sources.workspace import materialize

MAX_DELETION_KEY_LENGTH = 48


def _deletion_keys(text: Column, distance: int) -> Column:
    def generate_deletions(variant: Column) -> Column:
        # Deleting past the last character is a no-op, which keeps the variant itself in the output.
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, 1)
        )

    variants = array(text)
    for _ in range(distance):
        variants = flatten(transform(variants, generate_deletions))
    return array_distinct(transform(variants, lambda variant: xxhash64(variant)))


def _segment_key(
    text: Column, length: Column, segment: int, distance: int, shift: Column
) -> Column:
    """Hash a segment of ``text``, using the bounds for a string of ``length`` plus ``shift``."""
    size = floor(length / (distance + 1)).cast("int")
    return xxhash64(
        length, lit(segment), substring(text, segment * size + shift + 1, size)
    )


def _index_segment_keys(text: Column, distance: int) -> Column:
    segments = range(distance + 1)
    return array(
        *(_segment_key(text, F.length(text), i, distance, lit(0)) for i in segments)
    )


def _probe_segment_keys(text: Column, distance: int) -> Column:
    offsets = sequence(lit(-distance), lit(distance))

    def keys_for_length(length_delta: Column) -> Column:
        def keys_for_shift(shift: Column) -> Column:
            length = F.length(text) + length_delta
            segments = range(distance + 1)
            return array(
                *(_segment_key(text, length, i, distance, shift) for i in segments)
            )

        return flatten(transform(offsets, keys_for_shift))

    return array_distinct(flatten(transform(offsets, keys_for_length)))


def candidate_pairs(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return pairs of rows that share a blocking key.

    Hot keys, such as a common suffix, are spread across tasks.
    """
    left_text = col(left_column)
    right_text = col(right_column)
    left_keys = when(
        F.length(left_text) <= MAX_DELETION_KEY_LENGTH,
        _deletion_keys(left_text, max_distance),
    ).otherwise(_index_segment_keys(left_text, max_distance))
    may_match_short = F.length(right_text) <= MAX_DELETION_KEY_LENGTH + max_distance
    may_match_long = F.length(right_text) > MAX_DELETION_KEY_LENGTH - max_distance
    right_keys = array(
        when(may_match_short, _deletion_keys(right_text, max_distance)),
        when(may_match_long, _probe_segment_keys(right_text, max_distance)),
    )
    keyed_left = left.withColumn("_key", explode(left_keys))
    keyed_right = right.withColumn("_key", explode(flatten(array_compact(right_keys))))
    return many_to_many_join(
        materialize(keyed_left), materialize(keyed_right), ["_key"]
    ).drop("_key")


def near_matches(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs within ``max_distance`` edits and their Levenshtein ``distance``."""
    return (
        candidate_pairs(left, left_column, right, right_column, max_distance)
        .withColumn("distance", levenshtein(left_column, right_column, max_distance))
        .filter(col("distance") >= 0)
        .distinct()
    )
