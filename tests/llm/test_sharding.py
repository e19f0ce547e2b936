"""Test that shards are contiguous, never split a group and minimize the maximum shard size."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from postledger.llm import sharding
from postledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows_by,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)


def min_max_shard_size(group_sizes, n_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(group_sizes[start:])
        ends = range(start, len(group_sizes) + 1)
        return min(
            max(sum(group_sizes[start:end]), solve(end, remaining_shards - 1))
            for end in ends
        )

    return solve(0, n_shards)


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


class InMemoryBoundaryIndex:
    def __init__(self, group_sizes):
        self.bounds = list(accumulate(group_sizes, initial=0))
        self.length = self.bounds[-1]
        self.largest = sorted(
            zip(self.bounds, group_sizes), key=lambda group: -group[1]
        )

    def around(self, offset, _):
        lower_bound = max(
            (bound for bound in self.bounds if bound <= offset), default=0
        )
        return lower_bound, min(
            (bound for bound in self.bounds if bound >= offset), default=self.length
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=25), st.integers(1, 9)
)
def test_boundaries_are_optimal_and_minimize_empty_shards(group_sizes, n_shards):
    index = InMemoryBoundaryIndex(group_sizes)
    boundaries = sharding._shard_boundaries(index, n_shards)
    sizes = [end - start for start, end in pairwise([0, *boundaries, index.length])]
    assert (
        set(boundaries) <= set(index.bounds)
        and len(sizes) == n_shards
        and min(sizes) >= 0
    )
    assert max(sizes) == min_max_shard_size(group_sizes, n_shards)
    assert sum(map(bool, sizes)) == min(len(group_sizes), n_shards)


def test_balances_other_shards_when_last_group_is_oversized():
    assert sharding._shard_boundaries(InMemoryBoundaryIndex([*70 * [1], 100]), 8) == [
        10,
        20,
        30,
        40,
        50,
        60,
        70,
    ]


@pytest.mark.parametrize(
    ("seed", "shards", "page_bytes"), [(0, 8, 1 << 18), (1, 5, 64), (2, 1, 9)]
)
def test_minimizes_max_shard_size(spark, as_if_large, seed, shards, page_bytes):
    rng = random.Random(seed)
    rows = [
        (n, "é" * int(300 ** rng.random()), f"g{rng.randrange(40):02}")
        for n in range(120)
    ]
    result_rows = assign_shards(
        documents(spark, rows), shards, col("source"), page_bytes
    ).collect()
    group_sizes = Counter()
    for _, text, group in rows:
        group_sizes[group] += len(text.encode()) + 1
    sizes = shard_sizes(result_rows)
    assert sorted(sizes) == list(range(shards))
    assert max(sizes.values()) == min_max_shard_size(
        [group_sizes[g] for g in sorted(group_sizes)], shards
    )
    assert len({(row.source, row.shard) for row in result_rows}) == len(group_sizes)
    ordered_keys = [
        (row.source, row.doc_id)
        for row in sorted(result_rows, key=lambda r: (r.shard, r.slot))
    ]
    assert ordered_keys == sorted(ordered_keys)


def test_writes_oversized_group_to_one_shard_in_multiple_files(
    spark, as_if_large, tmp_path
):
    rows = [(n, "copied" if n % 2 else f"{n:06}", "a") for n in range(1200)]
    result_rows = write_shards(
        documents(spark, rows), str(tmp_path / "shards"), 8
    ).collect()
    sizes = shard_sizes(result_rows)
    assert len(sizes) == 8 and max(sizes.values()) == 600 * 7
    (shard,) = {row.shard for row in result_rows if row.text == "copied"}
    files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
    assert len(files) > 1
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(600))


def test_writes_all_edge_case_documents(spark, tmp_path):
    docs_df = make_edge_case_documents(spark).withColumns(
        {"shard": lit("old"), "SLOT": lit("old")}
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 4)
    assert count_rows_by(written_df, "doc_id", "text", "source") == Counter(
        make_edge_case_rows()
    )
    assert_extra_columns_preserved(written_df)
    result_rows = written_df.collect()
    assert set(shard_sizes(result_rows)) <= set(range(4))
    assert len({(row.text or "", row.shard) for row in result_rows}) == len(
        {r.text or "" for r in result_rows}
    )


def test_fewer_groups_than_shards(spark):
    docs_df = documents(spark, [(1, "a", None), (2, "b", None)])
    assert sorted(count_rows_by(assign_shards(docs_df, 8), "shard", "slot")) == [
        (0, 0),
        (1, 0),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 8).collect() == []
    )
