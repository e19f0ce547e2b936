"""Tests for importance resampling, including evaluation on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, desc, lit, pmod, xxhash64

from postledger.llm import importance
from postledger.llm.importance import Resampling, importance_scores, resample
from postledger.llm.queries import read_table
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows_by,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support.results import collect_as_dict


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_filters_held_out_documents_by_quality(spark, large_sample_dir):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64("doc_id", lit("split")), 2) == 0
    scores_df = importance_scores(docs_df, labels_df.filter(~is_held_out))
    by_quality = scores_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    keep_rates = collect_as_dict(
        by_quality.agg(avg(col("kept").cast("int")).alias("share")), "quality", "share"
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_batched_features_match_per_text_features():
    texts = ["ab cd!! ab", "", " \n", "cd", prose(1)]
    batch_features, offsets = importance._extract_features(pa.array(texts), 1000)
    assert np.diff(offsets)[:4].tolist() == [4, 0, 0, 1]
    per_text_features = [
        importance._extract_features(pa.array([text]), 1000)[0] for text in texts
    ]
    assert np.array_equal(batch_features, np.concatenate(per_text_features, axis=1))


def test_log_weights_equal_log_likelihood_ratio(spark):
    docs_df = documents(
        spark, [(0, "good", "a"), (1, "bad", "a"), (2, "bad", "a"), (3, "bad", "a")]
    )
    scores_df = importance_scores(
        docs_df, make_labels_df(spark, [(0, 1)]), Resampling(smoothing=1.0)
    )
    # Each text has two features. "good" occurs once in the labeled example; its expected count is 0.25.
    good_ratio, bad_ratio = 2 / 1.25, 1 / 1.75
    mean_ratio = (good_ratio + 3 * bad_ratio) / 4
    log_weights = collect_as_dict(scores_df, "doc_id", "log_weight")
    assert [log_weights[0], log_weights[1]] == pytest.approx(
        2 * np.log([good_ratio / mean_ratio, bad_ratio / mean_ratio]), abs=1e-6
    )


def test_samples_documents_in_proportion_to_weight(spark):
    docs_df = documents(
        spark, [(n, "good" if n % 2 else "bad", "a") for n in range(20_000)]
    )
    label_rows = [(2 * n + 1, 1) for n in range(2000)] + [
        (2 * n, 1) for n in range(1000)
    ]
    sample_counts = count_rows_by(
        resample(docs_df, make_labels_df(spark, label_rows), Resampling(share=0.05)),
        "text",
    )
    assert sample_counts.total() == 1000
    assert sample_counts["good",] / sample_counts["bad",] == pytest.approx(
        2**2, rel=0.25
    )


def test_keeps_top_sampling_keys_regardless_of_partitioning(spark, as_if_large):
    docs_df = documents(spark, [(n, prose(n), "a") for n in range(50)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(9)])
    config = Resampling(0.3, max_examples=5)
    scores_df = importance_scores(docs_df, labels_df, config)
    assert [row.kept for row in scores_df.orderBy(desc("sampling_key")).collect()] == (
        15 * [True] + 35 * [False]
    )
    assert count_rows_by(
        importance_scores(docs_df.repartition(7), labels_df, config)
    ) == count_rows_by(scores_df)


def test_handles_edge_case_documents_and_labels(spark):
    labels_df = make_labels_df(
        spark, [(6, 1), (6, 1), (8, 1), (4, 0), (None, 1), (9, None), (404, 0)]
    )
    scores_df = importance_scores(make_edge_case_documents(spark), labels_df)
    assert scores_df.count() == len(make_edge_case_rows())
    assert set(
        count_rows_by(scores_df.filter("doc_id IN (1, 2, 3)"), "log_weight")
    ) == {(0.0,)}
    assert len(count_rows_by(scores_df.filter("doc_id = 8"))) == 1
    sampled_df = resample(make_edge_case_documents(spark), labels_df)
    assert count_rows_by(sampled_df, "doc_id") == count_rows_by(
        scores_df.filter("kept"), "doc_id"
    )
    assert sampled_df.count() in (9, 10)
    assert_extra_columns_preserved(sampled_df)


def test_keeps_all_documents_when_labels_are_empty(spark):
    assert resample(
        make_edge_case_documents(spark), make_labels_df(spark, [])
    ).count() == len(make_edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    assert (
        importance_scores(
            documents(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
