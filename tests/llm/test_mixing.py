"""Test source targets against iterative budget redistribution, and samples against their targets."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import unix_micros

from postledger.llm.mixing import Budget, cyclic_weights, mix, plan_mix, source_targets
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows_by,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    extract_words,
)
from tests.support.results import collect_as_dict


def make_weights_df(spark, rows):
    return create_local_df(spark, rows, "source string, weight double")


def reference_targets(sizes, weights, share):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in remaining
        )
        capped_targets = {
            s: 2 * sizes[s] for s in remaining if scale * weights[s] > 2 * sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining
        }
    return targets


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(0, "", source) for source in ("b", None, "B", "é", "a", "b")]
    )
    weights = collect_as_dict(cyclic_weights(docs_df, (5, 2, 1)), "source", "weight")
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_targets_match_iterative_redistribution(spark, as_if_large, share):
    rng = random.Random(0)
    sizes = {f"s{n}": int(10_000 ** rng.random()) for n in range(30)} | {
        None: 70,
        "mute": 0,
    }
    weights = {source: rng.choice([5.0, 2.0, 1.0]) for source in sizes}
    sizes_df = create_local_df(spark, sizes.items(), "source string, source_size long")
    targets_df = source_targets(
        sizes_df, make_weights_df(spark, weights.items()), Budget(share)
    )
    assert collect_as_dict(targets_df, "source", "target") == pytest.approx(
        reference_targets(sizes, weights, share)
    )


def test_each_source_is_within_one_document_of_target(spark, as_if_large):
    rng = random.Random(1)
    rows = [(n, rng.randrange(200) * "w ", rng.choice("aaaabcd")) for n in range(1500)]
    weights_df = make_weights_df(spark, zip("abcd", [1.0, 5.0, 1.0, 0.5]))
    plan_df = plan_mix(documents(spark, rows), weights_df, Budget(0.9))
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2}
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            < 200
        )
    assert count_rows_by(
        plan_mix(documents(spark, rows[::-1]), weights_df, Budget(0.9))
    ) == count_rows_by(plan_df)
    assert count_rows_by(
        plan_mix(documents(spark, rows), weights_df, Budget(0.9, seed=1))
    ) != count_rows_by(plan_df)


def test_sources_without_weight_or_words_are_not_sampled(spark):
    docs_df = documents(
        spark, [(0, "x y", "a"), (1, "x", "b"), (2, "x", "c"), (3, None, "d")]
    )
    weights_df = make_weights_df(
        spark, [("a", 1.0), ("a", 3.0), ("b", None), ("b", -1.0), ("d", 9.0)]
    )
    assert collect_as_dict(plan_mix(docs_df, weights_df), "doc_id", "copies") == {
        0: 2,
        1: 0,
        2: 0,
        3: 0,
    }


def test_edge_case_documents_are_replicated_as_planned(spark):
    docs_df = make_edge_case_documents(spark)
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df, weights_df)
    assert count_rows_by(plan_df, "doc_id", "size") == Counter(
        (doc_id, len(extract_words(text))) for doc_id, text, _ in make_edge_case_rows()
    )
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    )
    mixed_df = mix(docs_df, weights_df)
    assert count_rows_by(mixed_df, "doc_id", "source") == planned_counts
    assert planned_counts[8, "b"] == 4
    assert_extra_columns_preserved(mixed_df)


def test_rows_differing_by_one_microsecond_remain_distinct(spark):
    docs_df = spark.range(2).selectExpr(
        "0L AS doc_id",
        "'x' AS text",
        "'a' AS source",
        "timestamp_micros(id) AS fetched_at",
    )
    mixed_df = mix(docs_df, cyclic_weights(docs_df, (1,)), Budget(share=2))
    timestamp_rows = mixed_df.select(unix_micros("fetched_at")).collect()
    assert sorted(micros for (micros,) in timestamp_rows) == [0, 0, 1, 1]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, cyclic_weights(docs_df, (1,))).collect() == []
