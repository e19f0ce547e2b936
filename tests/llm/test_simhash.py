"""Test SimHash fingerprints, the Gray-order index and near-duplicate groups against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postledger.llm import gray_index, simhash
from postledger.llm.gray_index import GrayIndex, gray_rank
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_rows_by,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    extract_words,
)
from tests.support.results import collect_as_dict


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in extract_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(codes, max_distance):
    is_near = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    return {(int(i), int(j)) for i, j in zip(*np.nonzero(is_near)) if i > j}


def reference_labels(codes, labels, max_distance=3):
    labels, pairs = list(labels), find_near_pairs(
        np.array(codes, np.uint64), max_distance
    )
    while mismatched_pairs := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in mismatched_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_codes(seed, n_clusters=60):
    """Generate clusters of 64-bit codes using random walks that flip up to five bits per step."""
    rng, codes = random.Random(seed), set()
    for _ in range(n_clusters):
        code = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 15)):
            codes.add(code)
            code ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    return sorted(codes)


def test_adjacent_codes_in_gray_order_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
@pytest.mark.parametrize(
    "codes", [[], [5], [5, 5], list(range(130)), make_clustered_codes(0)], ids=len
)
def test_index_finds_each_near_pair_once(monkeypatch, codes, distance):
    monkeypatch.setattr(gray_index, "FRONTIER", 100)
    index = GrayIndex(np.array(codes, np.uint64))
    actual_pairs = [
        pair
        for endpoints in index.links(distance)
        for pair in zip(*map(np.ndarray.tolist, endpoints))
    ]
    assert sorted(actual_pairs) == sorted(find_near_pairs(index.codes, distance))


def test_index_prunes_most_comparisons(monkeypatch):
    comparison_counts = []
    original_descend = GrayIndex._descend

    def descend_spy(index, height, probes, *args):
        comparison_counts.append(len(probes) * gray_index.FAN_OUT)
        return original_descend(index, height, probes, *args)

    monkeypatch.setattr(GrayIndex, "_descend", descend_spy)
    codes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    list(GrayIndex(codes).links(3))
    assert sum(comparison_counts) < 0.25 * len(codes) ** 2 / 2


def test_splits_oversized_cells_without_losing_edges(spark, as_if_large):
    dense_cluster = [
        sum(1 << bit for bit in bits)
        for bits in itertools.combinations(range(0, 64, 2), 2)
    ]
    shared_suffix_codes = [code & ~0xFFFFF for code in make_clustered_codes(2, 30)]
    codes = sorted({*dense_cluster, *shared_suffix_codes, *make_clustered_codes(1, 30)})
    fingerprints_df = create_local_df(
        spark, [(signed(code),) for code in codes], "fingerprint long"
    )
    cell_sizes_df = (
        simhash.assign_search_cells(fingerprints_df, 3, 500).groupBy("cell").count()
    )
    max_cell_size, n_assignments = cell_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_cell_size <= 500 and n_assignments > 4 * len(codes)
    cluster_labels = collect_as_dict(
        simhash.cluster_fingerprints(fingerprints_df, 3, 500), "fingerprint", "family"
    )
    assert [cluster_labels[signed(code)] for code in codes] == reference_labels(
        codes, map(signed, codes)
    )


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    doc_ids, texts, _ = zip(*make_edge_case_rows())
    codes = [reference_fingerprint(text) for text in texts]
    labels = reference_labels(codes, [(doc_id is None, doc_id) for doc_id in doc_ids])
    expected = Counter(zip(doc_ids, map(signed, codes), [label for _, label in labels]))
    assert (
        count_rows_by(simhash.near_duplicate_groups(make_edge_case_documents(spark)))
        == expected
    )


def test_groups_near_duplicates_and_keeps_unrelated_texts_separate(spark):
    original = prose(1, 3000)
    texts = [
        prose(2, 3000),
        original + " more",
        original.replace("ka", "KA"),
        original,
        prose(3),
    ]
    docs_df = documents(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    component_ids = collect_as_dict(
        simhash.near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert component_ids == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    deduplicated_df = simhash.drop_near_duplicates(make_edge_case_documents(spark))
    assert_extra_columns_preserved(deduplicated_df)
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, 5, 6, None, 8, 9, 9, -(2**63), 2**63 - 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
