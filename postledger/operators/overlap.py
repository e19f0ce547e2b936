"""Exact top-k Jaccard similarity between sets.

Given a binary incidence matrix A with one row per member, the product A'A holds all intersection
sizes. Each task multiplies its own block of members and emits only the non-zero entries,
pre-aggregated. The product is symmetric, so only the upper triangle is emitted, and it is mirrored
after the shuffle.

A member of nearly every set, such as a monitoring mailbox, would make the product dense. These hubs
are excluded from it, which yields a lower bound for each set: its k-th highest Jaccard index
without shared hubs. Pairs that cannot reach the bound even with maximal hub overlap are pruned, and
shared hubs are counted for the few remaining candidates. A set is compared with sets that share
only hubs with it only if its hubs alone could reach its bound. For that step, sets with identical
hubs form an equivalence class, of which only the smallest few can rank in the top k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    stack,
    xxhash64,
    zeroifnull,
)

from postledger.functions.shipping import register_modules_by_value
from postledger.operators.joins import (
    lookup_join,
    many_to_many_join,
    materialize_with_size,
)
from postledger.sources.workspace import materialize

register_modules_by_value(__name__)

HUB_THRESHOLD = 256
_BLOCK_COLUMNS = 1024
_PAIR_KEYS = ["set_id", "other_id"]
_CLASS_PAIR_KEYS = ["class", "other_class"]


def _multiply_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    operands = [
        (id_lists, *np.unique(id_lists.flatten().to_numpy(), return_inverse=True))
        for id_lists in block.columns
    ]
    if len(block) > 1 and max(len(ids) for _, ids, _ in operands) > _BLOCK_COLUMNS:
        yield from _multiply_block(block[: len(block) // 2])
        yield from _multiply_block(block[len(block) // 2 :])
        return
    matrices = []
    for id_lists, ids, col_indices in operands:
        matrix = np.zeros((len(block), len(ids)), np.float32)
        matrix[
            np.repeat(np.arange(len(block)), id_lists.value_lengths()), col_indices
        ] = 1
        matrices.append(matrix)
    product = matrices[0].T @ matrices[-1]
    nonzero = np.nonzero(np.triu(product, 1) if len(operands) == 1 else product)
    ids = [
        operand[1][index]
        for operand, index in zip((operands[0], operands[-1]), nonzero, strict=True)
    ]
    yield pa.record_batch(
        [*ids, product[nonzero].astype(np.int64)], [*_PAIR_KEYS, "shared"]
    )


def _multiply_blocks(slabs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in slabs:
        yield from _multiply_block(block)


def _count_intersections(matrix_rows: DataFrame) -> DataFrame:
    """Sum the outer products of two columns, each a bounded-size array of set ids.

    A single column is multiplied by itself and yields only pairs with ``set_id`` < ``other_id``.
    """
    sorted_df = matrix_rows.sortWithinPartitions(*matrix_rows.columns)
    partial_counts = sorted_df.mapInArrow(
        _multiply_blocks, "set_id bigint, other_id bigint, shared bigint"
    )
    return partial_counts.groupBy(*_PAIR_KEYS).agg(F.sum("shared").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        stack(lit(2), *_PAIR_KEYS, *reversed(_PAIR_KEYS)).alias(*_PAIR_KEYS), "shared"
    )


def _with_other_prefix(sets: DataFrame) -> DataFrame:
    return sets.toDF(
        *("other_id" if name == "set_id" else f"other_{name}" for name in sets.columns)
    )


def _join_set_attributes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter("set_id != other_id")
    return lookup_join(
        lookup_join(non_self_pairs, sets, ["set_id"]),
        _with_other_prefix(sets),
        ["other_id"],
    )


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (col("size") + col("other_size") - intersection_size)


def _top_k_pairs(pairs: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("set_id").orderBy(desc("jaccard"), "other_id")
    return (
        _join_set_attributes(pairs, sizes)
        .withColumn("jaccard", _jaccard(col("shared")))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select("set_id", "place", "other_id", "shared", "jaccard")
    )


def _hub_classes(hub_memberships: DataFrame) -> DataFrame:
    """For each set with hubs, return its hub count and the lowest set id with identical hubs."""
    fingerprint = array(*(bit_xor(xxhash64("member", lit(seed))) for seed in range(2)))
    sets = hub_memberships.groupBy("set_id").agg(
        fingerprint.alias("kind"), count("*").alias("hubs")
    )
    classes = sets.groupBy("kind").agg(F.min("set_id").alias("class"))
    return lookup_join(sets, classes, ["kind"]).drop("kind")


def _shared_hubs_with_all_classes(
    hubs: DataFrame, classes: DataFrame, chunk_size: int
) -> DataFrame:
    """Count the hubs that ``classes`` share with every class, chunking each hub's matrix row."""

    def chunk_classes(df: DataFrame, output_col: str) -> DataFrame:
        chunk_counts = df.groupBy("member").agg(
            ceil(count("*") / chunk_size).alias("chunks")
        )
        return (
            lookup_join(df, chunk_counts, ["member"])
            .groupBy("member", pmod(xxhash64("class"), "chunks"))
            .agg(collect_list("class").alias(output_col))
            .select("member", output_col)
        )

    selected_hubs = hubs.join(classes, "class", "left_semi")
    blocks = (
        chunk_classes(selected_hubs, "sets")
        .join(chunk_classes(hubs, "others"), "member")
        .drop("member")
    )
    repartitioned_df = blocks.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        _count_intersections(repartitioned_df).toDF(*_CLASS_PAIR_KEYS, "shared_hubs")
    )


def _shared_hubs_for_pairs(hubs: DataFrame, class_pairs: DataFrame) -> DataFrame:
    """Count the shared hubs for the given class pairs."""
    candidate_hubs = many_to_many_join(materialize(class_pairs), hubs, ["class"])
    shared_hubs = candidate_hubs.join(
        hubs.toDF("other_class", "member"), ["other_class", "member"], "left_semi"
    )
    return shared_hubs.groupBy(*_CLASS_PAIR_KEYS).agg(count("*").alias("shared_hubs"))


def _add_hub_overlaps(
    pairs: DataFrame,
    hub_memberships: DataFrame,
    sizes: DataFrame,
    k: int,
    chunk_size: int,
) -> DataFrame:
    """Return the candidate pairs for the top k, with intersection sizes that include hubs."""
    lower_bounds = _top_k_pairs(pairs, sizes, k).filter(col("place") == k)
    sets = materialize(
        sizes.join(_hub_classes(hub_memberships), "set_id", "left")
        .join(
            lower_bounds.select("set_id", col("jaccard").alias("bar")), "set_id", "left"
        )
        .fillna(0, ["hubs", "bar"])
        .withColumn(
            "is_open", (col("hubs") > 0) & (col("hubs") / col("size") >= col("bar"))
        )
    )
    hubs = hub_memberships.join(sets.filter("set_id = class"), "set_id").select(
        "class", "member"
    )
    upper_bound = _jaccard(col("shared") + least("hubs", "other_hubs"))
    candidates = materialize(
        _join_set_attributes(pairs, sets).filter(upper_bound >= col("bar"))
    )

    hub_heavy_sets = sets.filter("is_open")
    class_overlaps = _shared_hubs_with_all_classes(hubs, hub_heavy_sets, chunk_size)
    rank = row_number().over(Window.partitionBy("class").orderBy("size", "set_id"))
    smallest_sets = (
        sets.filter("hubs > 0").withColumn("rank", rank).filter(col("rank") <= k + 1)
    )
    hub_candidates = (
        hub_heavy_sets.join(class_overlaps, "class")
        .join(_with_other_prefix(smallest_sets), "other_class")
        .filter(_jaccard(col("shared_hubs")) >= col("bar"))
    )
    remaining_class_pairs = (
        candidates.filter("NOT is_open").select(*_CLASS_PAIR_KEYS).dropna().distinct()
    )
    return (
        candidates.select(*_PAIR_KEYS, *_CLASS_PAIR_KEYS, "shared")
        .union(hub_candidates.select(*_PAIR_KEYS, *_CLASS_PAIR_KEYS, lit(0)))
        .groupBy(*_PAIR_KEYS, *_CLASS_PAIR_KEYS)
        .agg(F.sum("shared").alias("shared"))
        .join(
            class_overlaps.union(
                _shared_hubs_for_pairs(hubs, remaining_class_pairs)
            ).distinct(),
            _CLASS_PAIR_KEYS,
            "left",
        )
        .select(
            *_PAIR_KEYS, (col("shared") + zeroifnull("shared_hubs")).alias("shared")
        )
    )


def _group_sets_by_member(
    memberships: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``sets`` of each member with at most ``max_rows`` rows, and all remaining rows.

    Keeping ``max_rows + 1`` rows per member is enough to detect a hot key. Spark applies this limit
    on both sides of the shuffle, so no member causes a skewed task or an unbounded array.
    """
    member_window = Window.partitionBy("member")
    members = materialize(
        memberships.withColumn(
            "rank", row_number().over(member_window.orderBy("set_id"))
        )
        .filter(col("rank") <= max_rows + 1)
        .withColumn("sets", collect_set("set_id").over(member_window))
        .withColumn("is_busy", count("*").over(member_window) > max_rows)
        .filter("rank = 1")
        .select("member", sort_array("sets").alias("sets"), "is_busy")
    )
    hot_keys = materialize_with_size(members.filter("is_busy").select("member"))
    hot_key_rows = (
        lookup_join(memberships, hot_keys.for_join, ["member"], "left_semi")
        if hot_keys.size_bytes
        else None
    )
    return members.filter("NOT is_busy").select("sets"), hot_key_rows


def _set_sizes(matrix_rows: DataFrame, hub_memberships: DataFrame | None) -> DataFrame:
    ids = matrix_rows.select(explode("sets").alias("set_id"))
    if hub_memberships is not None:
        ids = ids.union(hub_memberships.select("set_id"))
    return ids.groupBy("set_id").agg(count("*").alias("size"))


def most_similar_sets(
    memberships: DataFrame, k: int, hub_threshold: int = HUB_THRESHOLD
) -> DataFrame:
    """Return each set's ``k`` most similar sets, given rows of ``set_id`` and ``member``.

    The output has ``set_id``, ``place`` (rank), ``other_id``, ``shared`` and ``jaccard``. Set ids
    are 64-bit integers, and ties go to the lower id. A member of more than ``hub_threshold`` sets
    is a hub; the threshold affects only performance. The input is read a second time if any
    member's row count exceeds it.
    """
    matrix_rows, hub_memberships = _group_sets_by_member(memberships, hub_threshold)
    if hub_memberships is not None:
        # Deduplicate and recheck, so that duplicate rows alone do not make a member a hub.
        non_hub_rows, hub_memberships = _group_sets_by_member(
            materialize(hub_memberships.distinct()), hub_threshold
        )
        matrix_rows = matrix_rows.union(non_hub_rows)

    sizes = _set_sizes(matrix_rows, hub_memberships)
    pairs = _symmetrize_pairs(_count_intersections(matrix_rows))
    if hub_memberships is not None:
        pairs = _add_hub_overlaps(
            materialize(pairs), hub_memberships, sizes, k, hub_threshold
        )
    return _top_k_pairs(pairs, sizes, k)
