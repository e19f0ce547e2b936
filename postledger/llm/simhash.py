"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so a group of exact duplicates costs the same as one document.
Distinct fingerprints are bucketed into cells of bounded size, such that every near-duplicate pair
shares at least one cell. Each cell is searched with a Gray-order index and emits only a spanning
forest of its matches, never all pairs.
"""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    log2,
    nvl2,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from postledger.functions.sharing import evaluate_once
from postledger.llm.columns import constant_array, sanitize_text
from postledger.llm.gray_index import GrayIndex
from postledger.llm.rows import repeat_rows, row_key
from postledger.operators.components import connected_components, union_pairs
from postledger.operators.joins import materialize_with_size, salted_lookup_join
from postledger.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CELL_LIMIT = 1 << 20
_CELL_TARGET = 1 << 12
_MIN_ROUTING_BITS = 2
_TEXT_BLOCK = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for block in _TEXT_BLOCK.finditer(text):
        words += block[0].lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        words = words[len(hashes) :]
    if not num_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one, and a text that
    is null or has no words gives 0. Long texts are processed in blocks, without truncation.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    return simhash(sanitize_text(text).cast("binary"))


def _routing_masks(max_distance: int) -> Column:
    """Aggregate a cell into ``max_distance + 1`` disjoint masks over the bits that vary within it.

    Near-duplicate fingerprints match under at least one mask. Masks are just wide enough to give
    cells of a few thousand rows, so they only partition the work and the index does the search.
    """
    num_masks = max_distance + 1
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bits_per_mask = greatest(
        ceil(log2(F.count("*") / _CELL_TARGET)), lit(_MIN_ROUTING_BITS)
    )
    all_bits = expr("transform(sequence(0, 63), position -> shiftleft(1L, position))")
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)

    def build_mask(bits: Column, mask_index: Column) -> Column:
        mask_bits = F.filter(bits, lambda _, index: index % num_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return evaluate_once(
        F.slice(varying_bits, 1, (bits_per_mask * num_masks).cast("int")),
        lambda bits: transform(
            lit(list(range(num_masks))), lambda mask_index: build_mask(bits, mask_index)
        ),
    )


def _split_cells(assignments: DataFrame) -> DataFrame:
    """Reassign each row that has ``masks`` to one child ``cell`` per mask."""
    exploded = assignments.withColumn("mask", explode_outer(array_distinct("masks")))
    child_cell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select(
        nvl2("mask", child_cell, "cell").alias("cell"), "fingerprint"
    )


def assign_search_cells(
    distinct_fingerprints: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to cells so that near duplicates always share a ``cell``.

    The whole table is split once, then cells larger than ``cell_limit`` are split until none remain.
    """
    if not 0 <= max_distance < cell_limit.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and cell_limit at least 2**max_distance"
        )
    masks = _routing_masks(max_distance).alias("masks")
    initial_masks = constant_array(
        distinct_fingerprints.agg(masks).first().masks, "long"
    )
    assignments = _split_cells(
        distinct_fingerprints.withColumns({"cell": lit(0), "masks": initial_masks})
    )
    while True:
        cells = assignments.groupBy("cell").agg(F.count("*").alias("size"), masks)
        oversized_cells = materialize_with_size(cells.filter(col("size") > cell_limit))
        if not oversized_cells.size_bytes:
            return assignments
        assignments = materialize(
            _split_cells(
                salted_lookup_join(assignments, oversized_cells, ["cell"], "left")
            )
        )


def cluster_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Label each distinct ``fingerprint`` with ``family``, the smallest in its connected component."""

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        index = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64))
        roots = np.arange(len(index.codes))
        for left, right in index.links(max_distance):
            union_pairs(roots, left, right)
        codes = index.codes.view(np.int64)
        is_non_root = codes != codes[roots]
        return pa.table({"one": codes[is_non_root], "other": codes[roots[is_non_root]]})

    cells = assign_search_cells(distinct_fingerprints, max_distance, cell_limit)
    # Cells are small but CPU-intensive, so AQE must not coalesce the partitions.
    num_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    by_cell = cells.repartition(num_partitions, "cell").groupBy("cell")
    edges = by_cell.applyInArrow(build_spanning_forest, "one long, other long")
    components = connected_components(edges).toDF("fingerprint", "family")
    return distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "family", coalesce("family", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum ID).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts that are
    null or have no words get fingerprint 0 and are matched as usual. Duplicate rows are preserved.
    Rows with null IDs still form edges; ``component_id`` is null only if all IDs in the component
    are null. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    min_doc_id = F.min("doc_id").alias("doc_id")
    count = F.count("*").alias("count")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_doc_id, count)
    )
    components = materialize(cluster_fingerprints(distinct_fingerprints, max_distance))
    component_ids = components.groupBy("family").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = salted_lookup_join(components, component_ids, ["family"]).select(
        "fingerprint", "component_id"
    )
    return salted_lookup_join(
        fingerprints, component_lookup, ["fingerprint"], counts=distinct_fingerprints
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``near_duplicate_groups`` group.

    Null IDs sort last, ties are broken by row digest, and identical rows are kept only once.
    All columns are preserved, regardless of their names.
    """
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", row_key())
    fingerprints = docs.select(
        fingerprint("text", shingle_words).alias("fingerprint"), sort_key.alias("first")
    )
    min_sort_key = F.min("first").alias("first")
    components = cluster_fingerprints(
        materialize(fingerprints.groupBy("fingerprint").agg(min_sort_key)), max_distance
    )
    representatives = components.groupBy("family").agg(min_sort_key)
    return repeat_rows(
        docs, representatives.select("first.row_key", lit(1).alias("copies"))
    )
