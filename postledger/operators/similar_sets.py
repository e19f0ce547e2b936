"""Set similarity self-join over owners' items, using prefix filtering (Xiao et al., 2008).

Identical sets are deduplicated, and each set is sorted by ascending item frequency. If two sets
share m items, their first k shared items lie within the first ``size - m + k`` positions of each,
so only combinations from these short prefixes are joined. Frequent items sort last and are mostly
excluded. Small sets, which are the most numerous, must match on three items, larger ones on fewer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from postledger.operators.joins import (
    lookup_join,
    many_to_many_join,
    materialize_with_size,
)
from postledger.sources.workspace import materialize

# A signature has one item, plus one for each size threshold that the smaller set does not exceed.
SIGNATURE_STEPS = (8, 24)


def _stable_ceil(value: Column) -> Column:
    return ceil(F.round(value, 9)).cast("int")


def _min_overlap(size: Column, other_size: Column, min_jaccard: float) -> Column:
    return _stable_ceil((size + other_size) * min_jaccard / (1 + min_jaccard))


def _generate_signatures(
    sets: DataFrame, min_other_size: Column, min_jaccard: float
) -> DataFrame:
    """Generate each set's signatures for matching sets from ``min_other_size`` up to its own size.

    ``reach`` is an upper bound on a pair's overlap if the signature holds its first shared items.
    """
    size = col("size")
    position = col("place")
    width = col("width")

    def get_signature_width(smaller_size: Column) -> Column:
        max_width = sum(
            ((smaller_size <= threshold).cast("int") for threshold in SIGNATURE_STEPS),
            lit(1),
        )
        return least(max_width, _min_overlap(smaller_size, smaller_size, min_jaccard))

    widths = array_distinct(
        transform(sequence(min_other_size, size), get_signature_width)
    )
    max_unmatched = size - _min_overlap(size, min_other_size, min_jaccard)
    signatures = sets.withColumn("width", explode(widths))
    signatures = signatures.withColumns(
        {"place": lit(0), "signature": width.cast("long")}
    )
    for item_number in range(1, len(SIGNATURE_STEPS) + 2):
        next_positions = sequence(position + 1, max_unmatched + item_number)
        positions = when(item_number <= width, next_positions).otherwise(
            array(position)
        )
        signatures = signatures.withColumn("place", explode(positions))
        signatures = signatures.withColumn(
            "signature", xxhash64("signature", element_at("items", position))
        )
    return signatures.select(
        "signature", "set", "size", (width + size - position).alias("reach")
    )


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def build_item_sets(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Return ``items`` (rarest first) and a ``set`` hash per owner of at least ``min_size`` items."""
    owner_items = materialize(owner_items.distinct())
    item_counts = materialize_with_size(owner_items.groupBy("item").count())
    return (
        lookup_join(owner_items, item_counts.for_join, ["item"])
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("count", "item")))["item"].alias("items"))
        .filter(F.size("items") >= min_size)
        .withColumn("set", substring(unhex(sha2(to_json("items"), 256)), 1, 16))
    )


def generate_candidate_pairs(
    sets: DataFrame, min_size: int, min_jaccard: float
) -> DataFrame:
    """Return the distinct candidate pairs as ``set_a`` and ``set_b``, including self-pairs."""
    sized_df = sets.withColumn("size", F.size("items"))
    min_other_size = greatest(_stable_ceil(col("size") * min_jaccard), lit(min_size))
    signatures_a, signatures_b = (
        _add_column_suffix(
            materialize(_generate_signatures(sized_df, size_bound, min_jaccard)),
            side,
            "set",
            "size",
            "reach",
        )
        for side, size_bound in (("a", col("size")), ("b", min_other_size))
    )
    required_overlap = _min_overlap(col("size_a"), col("size_b"), min_jaccard)
    return (
        many_to_many_join(signatures_a, signatures_b, ["signature"])
        .filter("(size_a, set_a) <= (size_b, set_b)")
        .filter(least("reach_a", "reach_b") >= required_overlap)
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_owners(
    owner_items: DataFrame, min_size: int, min_jaccard: float
) -> DataFrame:
    """Find all owner pairs that meet ``min_jaccard``, given rows of ``owner`` and ``item``.

    The output has ``owner_a`` < ``owner_b``, ``shared`` and ``jaccard``. Owners with fewer than
    ``min_size`` items are excluded. The result is exact, and each pair of sets is scored once.
    Items must come from a catalogue, such as campaigns, that is small enough to fit in one row.
    """
    owner_sets = materialize(build_item_sets(owner_items, min_size))
    sets = materialize(owner_sets.select("set", "items").distinct())
    candidates = generate_candidate_pairs(sets, min_size, min_jaccard)
    for side in "ab":
        candidates = lookup_join(
            candidates, _add_column_suffix(sets, side, "set", "items"), [f"set_{side}"]
        )
    intersection_size = F.size(array_intersect("items_a", "items_b")).cast("bigint")
    union_size = F.size("items_a") + F.size("items_b") - col("shared")
    pairs = (
        candidates.withColumn("shared", explode(array(intersection_size)))
        .select(
            "set_a", "set_b", "shared", (col("shared") / union_size).alias("jaccard")
        )
        .filter(col("jaccard") >= min_jaccard)
    )
    for side in "ab":
        owners = _add_column_suffix(owner_sets.drop("items"), side, "owner", "set")
        pairs = many_to_many_join(materialize(pairs), owners, [f"set_{side}"])
    is_unique_pair = (col("set_a") != col("set_b")) | (col("owner_a") < col("owner_b"))
    return pairs.filter(is_unique_pair).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "jaccard",
    )
