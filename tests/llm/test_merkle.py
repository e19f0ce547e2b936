"""Test that Merkle root hashes identify equal texts and tree diffs capture every edit."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from postledger.llm import merkle
from postledger.llm.merkle import diff_snapshots, similarity, locate_edits, merkle_tree
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)

TEXT = st.text("ab .!\n。🙂", max_size=40)


def build_tree(text):
    return dict(zip(("root", "n_chars", *merkle.LEVELS), merkle._build_tree(text)))


def apply_edits(old, new, edits):
    for old_start, old_end, new_start, new_end in reversed(edits):
        old = old[:old_start] + new[new_start:new_end] + old[old_end:]
    return old


@settings(max_examples=500, deadline=None)
@given(TEXT, TEXT, TEXT, TEXT)
def test_applying_edits_reconstructs_new_text(prefix, old_middle, new_middle, suffix):
    old = prefix + old_middle + suffix
    new = prefix + new_middle + suffix
    edits = merkle._diff_trees(build_tree(old), build_tree(new))
    assert apply_edits(old, new, edits) == new
    assert (
        (build_tree(old)["root"] == build_tree(new)["root"])
        == (old == new)
        == (edits == [])
    )


def test_insertion_preserves_most_section_digests():
    paragraphs = [prose(seed, 30) + "\n" for seed in range(200)]
    texts = ["".join(paragraphs), "".join([paragraphs[0], "New.\n", *paragraphs[1:]])]
    old_digests, new_digests = (
        set(merkle._Level.unpack(build_tree(text)["sections"]).digests)
        for text in texts
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 1


def test_edits_and_similarity_match_expected_values(spark):
    cases = [
        ("Aé. Bb. Cc.\nDd.\n\nEe.", "Aé. Xx. Cc.\nDd.\n\nEe.", [(4, 8, 4, 8)], 0.8),
        ("Aa.\nBb.\n", "Aa.\nNew.\nBb.\n", [(4, 4, 4, 9)], 16 / 21),
        ("Aa.\nBb.\nCc.\n", "Bb.\nCc.\nAa.\n", [(0, 4, 0, 0), (12, 12, 8, 12)], 2 / 3),
        ("Aa.", "Bb.", [(0, 3, 0, 3)], 0.0),
        ("Aa.", None, [(0, 3, 0, 0)], 0.0),
        ("", None, [], 1.0),
    ]
    texts_df = create_local_df(
        spark, [case[:2] for case in cases], "old string, new string"
    )
    trees_df = texts_df.select(
        merkle_tree("old").alias("old"), merkle_tree("new").alias("new")
    )
    result_rows = trees_df.select(
        locate_edits("old", "new"), similarity(col("old"), col("new"))
    ).collect()
    assert [[tuple(edit) for edit in edits] for edits, _ in result_rows] == [
        case[2] for case in cases
    ]
    assert [score for _, score in result_rows] == pytest.approx(
        [case[3] for case in cases]
    )

    null_tree = when(col("old.n_chars") < 0, col("old"))
    assert {
        row[0] for row in trees_df.select(locate_edits(null_tree, "new")).collect()
    } == {None}


def test_edge_case_root_hashes_match_iff_texts_match(spark):
    result_rows = (
        make_edge_case_documents(spark)
        .select("text", merkle_tree("text").alias("tree"))
        .collect()
    )
    pairs = {(row.text or "", row.tree.root) for row in result_rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert all(row.tree.n_chars == len(row.text or "") for row in result_rows)


def test_diffs_snapshots_by_doc_id(spark):
    new_rows = [row for row in make_edge_case_rows() if row[0] not in (4, 5)]
    new_rows += [(4, "One\nTwo", "b"), (12, None, None)]
    changes_df = diff_snapshots(
        make_edge_case_documents(spark), documents(spark, new_rows)
    )
    assert (
        changes_df.count()
        == len({doc_id for doc_id, _, _ in make_edge_case_rows()}) + 1
    )
    assert sorted(
        changes_df.filter("change != 'unchanged' OR edits IS NOT NULL").collect()
    ) == [(4, "edited", [(0, 3, 0, 7)]), (5, "removed", None), (12, "added", None)]


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(merkle_tree("text")).collect() == []
    assert diff_snapshots(documents(spark, []), documents(spark, [])).collect() == []
