"""Contiguous sharding that minimises the maximum shard size without splitting document groups.

Groups are sorted and assigned cumulative byte offsets. A capacity is feasible if greedily filling
the shards fits every group, and binary search finds the smallest feasible capacity. Each greedy
check probes one offset per shard, so only the group boundaries near those offsets are collected to
the driver. Texts are shuffled once, directly into their output files.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exists,
    explode,
    expr,
    get,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    struct,
)

from postledger.llm.columns import bucket_index, constant_array, digest, sanitize_text
from postledger.operators.ordered import with_running_aggregates
from postledger.sources.workspace import materialize, new_scratch_folder, stored

PAGE_BYTES = 1 << 20
_PAGE_GROUPS = 128
_PAGES_PER_FETCH = 1024
_MAX_CACHED_PAGES = 4096
_KEY_TYPE = "struct<group: string, doc_id: long>"


def document_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(sanitize_text(text)).cast("long") + 1


class _GroupOffsetIndex:
    """Paged index of group ``start`` and ``end`` byte offsets, loaded on demand.

    ``largest`` holds the start and size of the ``num_shards`` largest groups, by descending size.
    """

    def __init__(self, groups: DataFrame, num_shards: int, page_bytes: int) -> None:
        self._groups = groups
        self._pages: dict[int, list[Row]] = {}
        size = (col("end") - col("start")).alias("size")
        total_bytes, median_size = groups.agg(
            F.max("end"), percentile_approx(size, 0.5, 100)
        ).first()
        self._page_bytes = min(page_bytes, _PAGE_GROUPS * (median_size or 1))
        self.length = total_bytes or 0
        self.largest = (
            groups.select("start", size).orderBy(desc("size"), "start").take(num_shards)
        )

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the nearest group boundaries at or before, and at or after, ``offset``.

        Later lookups are expected ``stride`` bytes apart, so one Spark job prefetches their pages.
        """
        offset = min(max(offset, 0), self.length)
        if offset in (0, self.length):
            return offset, offset
        if offset // self._page_bytes not in self._pages:
            prefetch_offsets = range(offset, self.length if stride > 0 else 0, stride)
            self._fetch(prefetch_offsets[: _PAGES_PER_FETCH // 3])
        page = self._pages[offset // self._page_bytes]
        start, end = page[bisect_right(page, offset, key=lambda group: group.start) - 1]
        return start, offset if start == offset else end

    def _fetch(self, offsets: Iterable[int]) -> None:
        page_bytes = self._page_bytes
        page_ids = sorted(
            {offset // page_bytes + delta for offset in offsets for delta in (-1, 0, 1)}
        )
        first_page = expr(f"start div {page_bytes}")
        last_page = expr(f"(end - 1) div {page_bytes}")
        overlaps_page = exists(
            constant_array(page_ids, "long"),
            lambda page_id: page_id.between(first_page, last_page),
        )
        groups_in_range = self._groups.filter(
            f"end > {page_ids[0] * page_bytes} AND start < {(page_ids[-1] + 1) * page_bytes}"
        )
        groups = sorted(
            groups_in_range.filter(
                first_page.isin(page_ids) | (last_page > first_page) & overlaps_page
            ).collect()
        )
        if len(self._pages) > _MAX_CACHED_PAGES:
            self._pages.clear()
        for page_id in page_ids:
            low = bisect_right(
                groups, page_id * page_bytes, key=lambda group: group.end
            )
            high = bisect_left(
                groups, (page_id + 1) * page_bytes, key=lambda group: group.start
            )
            self._pages[page_id] = groups[low:high]


def _min_shard_capacity(index: _GroupOffsetIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = index.around(offset + capacity, capacity)
        return offset == index.length

    avg_shard_bytes = -(-index.length // num_shards)
    max_group_bytes = max((size for _, size in index.largest), default=0)
    candidates = range(
        max(avg_shard_bytes, max_group_bytes), avg_shard_bytes + max_group_bytes + 1
    )
    if is_feasible(candidates[0]):
        return candidates[0]
    return candidates[bisect_left(candidates, True, key=is_feasible)]


def _target_shard_bytes(index: _GroupOffsetIndex, offset: int, num_shards: int) -> int:
    """Return the target shard size from ``offset`` on, giving each oversized group its own shard."""
    remaining_bytes = index.length - offset
    for start, size in index.largest:
        if size * num_shards <= remaining_bytes:
            break
        if start >= offset:
            remaining_bytes = remaining_bytes - size
            num_shards = num_shards - 1
    return max(-(-remaining_bytes // num_shards), 1)


def _shard_boundaries(index: _GroupOffsetIndex, num_shards: int) -> list[int]:
    """Return the start offset of every shard except the first.

    One oversized group can force a capacity that the other shards do not need. Within that capacity,
    each shard targets an even share of the remaining bytes and reserves a group for each later shard.
    """
    capacity = _min_shard_capacity(index, num_shards)
    # Indexed by shards remaining: the earliest feasible boundary, and the latest with no empty shard.
    lower_bounds = [index.length]
    upper_bounds = [index.length]
    for _ in range(num_shards - 1):
        lower_bounds.append(index.around(lower_bounds[-1] - capacity, -capacity)[1])
        upper_bounds.append(index.around(upper_bounds[-1] - 1, -1)[0])
    boundaries = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start, target_bytes = boundaries[-1], _target_shard_bytes(
            index, boundaries[-1], remaining_shards + 1
        )
        balanced_end = min(
            index.around(start + target_bytes, target_bytes),
            key=lambda end: abs(end - start - target_bytes),
        )
        _, min_end = index.around(start + 1, target_bytes)
        max_end, _ = index.around(start + capacity, target_bytes)
        boundaries.append(
            max(
                min(balanced_end, upper_bounds[remaining_shards], max_end),
                lower_bounds[remaining_shards],
                min_end,
            )
        )
    return boundaries[1:]


def _plan_files(doc_sizes: DataFrame, num_shards: int, page_bytes: int) -> list[Row]:
    """Return the first ``key``, ``shard`` and first ``position`` of each output file, in order.

    The file count is at most shards plus shuffle partitions. A large group spans multiple files.
    """
    spark = doc_sizes.sparkSession
    running_sums = {"start": "size", "position": lit(1)}
    doc_offsets = with_running_aggregates(
        materialize(doc_sizes), [], ["key"], sums=running_sums, include_current=False
    )
    doc_offsets = stored(doc_offsets, new_scratch_folder(spark, "shard-rows"))
    groups = doc_offsets.groupBy("key.group").agg(
        F.min("start").alias("start"), F.max(col("start") + col("size")).alias("end")
    )
    groups = stored(
        groups.drop("group").sortWithinPartitions("start"),
        new_scratch_folder(spark, "shard-groups"),
    )
    index = _GroupOffsetIndex(groups, num_shards, page_bytes)
    file_bytes = index.length // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1

    key_offsets = doc_offsets.groupBy("key").agg(
        *(F.min(name).alias(name) for name in running_sums)
    )
    shard = bucket_index(
        col("start"), _shard_boundaries(index, num_shards), "long"
    ).alias("shard")
    files = key_offsets.groupBy(shard, expr(f"start div {file_bytes}")).agg(
        F.min("key").alias("key"), F.min("position").alias("position")
    )
    return sorted(files.collect(), key=lambda file: file.position)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's zero-based position within its shard.

    Rows with the same ``group`` share a shard, and groups are sorted by their string value. By
    default, rows are grouped and sorted by text digest, which also randomises the corpus order.
    A null text or group is treated as empty. Within a group, rows are sorted by ``doc_id``, nulls
    first, and ties get consecutive slots. Shards are empty only if there are fewer groups than
    shards, and empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    group_key = (
        F.hex(digest(sanitize_text("text")))
        if group is None
        else sanitize_text(group.cast("string"))
    )
    sort_key = struct(
        group_key.alias("group"), col("doc_id").cast("long").alias("doc_id")
    ).alias("key")
    files = _plan_files(
        docs.select(sort_key, document_size().alias("size")), num_shards, page_bytes
    )

    shard_starts = {file.shard: file.position for file in reversed(files)}
    shard_by_file = constant_array([file.shard for file in files], "int")
    first_slot_by_file = constant_array(
        [file.position - shard_starts[file.shard] for file in files], "long"
    )
    file_index = bucket_index(
        col("key"), [file.key.asDict() for file in files[1:]], _KEY_TYPE
    )
    # Explode to evaluate the key once; a plain column would be inlined into the bucket search.
    keyed_docs = docs.select(
        struct("*").alias("row"), explode(array(sort_key)).alias("key")
    )
    partitioned_docs = keyed_docs.withColumn("file", file_index).repartitionById(
        max(len(files), 1), "file"
    )
    row_index = (
        row_number().over(Window.partitionBy("file").orderBy("key", "row.text")) - 1
    )
    passthrough_cols = [
        col("row")[c].alias(c)
        for c in docs.columns
        if c.lower() not in ("shard", "slot")
    ]
    return partitioned_docs.select(
        *passthrough_cols,
        get(shard_by_file, "file").alias("shard"),
        (get(first_slot_by_file, "file") + row_index).alias("slot"),
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, group: Column | None = None
) -> DataFrame:
    """Write ``assign_shards`` output to a new folder as Parquet under ``shard=N``, and read it back.

    Each file contains consecutive slots, and sorting a shard's files by name gives slot order.
    """
    sharded_docs = assign_shards(docs, num_shards, group)
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)
