"""End-to-end tests for the queries and the corpus pipeline on complete data directories."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from postledger.llm import queries
from postledger.sources.workspace import create_local_df
from postledger.statements import load_statement
from tests.llm.corpus import (
    count_rows_by,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.faults import losing_shuffle_output
from tests.support.results import assert_same_rows, sql


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.vocabulary_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [queries.line_frequency_rules, queries.url_verdicts, queries.warc_round_trip],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    tables = {
        name: queries.read_table(spark, sample_dir, name)
        for name in ("documents", "pages")
    }
    assert_same_rows(
        query(spark, sample_dir),
        sql(sample_dir, load_statement(query.__name__), **tables),
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer
):
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in sample_texts.items()
    }
    assert count_rows_by(queries.bpe_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    )


def test_token_files_store_each_document_at_expected_offset(
    spark, sample_dir, sample_texts, tokenizer
):
    expected, offset = Counter(), 0
    for doc_id, text in sample_texts.items():
        token_ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        expected[doc_id, offset, len(token_ids), zlib.crc32(token_ids)] += 1
        offset += len(token_ids)
    assert count_rows_by(queries.token_file_round_trip(spark, sample_dir)) == expected


def test_shards_are_complete_and_balanced(spark, sample_dir, sample_texts):
    shards_df = queries.balanced_shards(spark, sample_dir)
    assert count_rows_by(shards_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    )
    sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.simhash_groups,
        queries.source_mix,
        queries.token_file_round_trip,
        queries.warc_round_trip,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, as_if_large, query
):
    with losing_shuffle_output(spark, every_seconds=0.4):
        counts_with_faults = count_rows_by(query(spark, sample_dir))
    assert counts_with_faults == count_rows_by(query(spark, sample_dir))


def write_data_dir(spark, folder, rows, labels):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, tokenizer):
    clean_texts = {n: prose(n, 400) for n in range(30)}
    rows = [
        (n, f"{text}\nAll rights reserved", "ab"[n % 2])
        for n, text in clean_texts.items()
    ]
    rows += [(40, clean_texts[3].replace("ka", "Ka", 1), "a"), (41, prose(41, 49), "a")]
    # Generate low-quality documents by corrupting clean text.
    rows += [(n, prose(n, 400).upper().replace(" ", "!! "), "b") for n in range(50, 58)]
    data_dir = write_data_dir(
        spark, tmp_path, rows, [(n, int(n < 50)) for n, _, _ in rows[::2]]
    )

    docs_df = queries.read_table(spark, data_dir, "documents")
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1] if stage_dfs else docs_df, data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    selected_df, cleaned_df, deduplicated_df, mixed_df, encoded_df = stage_dfs
    assert all(df.schema == docs_df.schema for df in stage_dfs[:-1])
    assert sorted(count_rows_by(selected_df, "doc_id")) == [
        (n,) for n in [*clean_texts, 40, 41]
    ]
    assert sorted(count_rows_by(cleaned_df, "doc_id")) == [
        (n,) for n in [*clean_texts, 40]
    ]
    assert count_rows_by(deduplicated_df, "doc_id", "text", "n_chars") == Counter(
        (n, text, len(text)) for n, text in clean_texts.items()
    )
    assert count_rows_by(mixed_df, "source") == {("a",): 30, ("b",): 15}
    assert count_rows_by(encoded_df, "doc_id") == count_rows_by(mixed_df, "doc_id")
    assert all(
        row.ids == tokenizer.encode(clean_texts[row.doc_id]).ids
        for row in encoded_df.collect()
    )


@pytest.mark.parametrize(
    ("stage", "fewest", "most"), [(0, 15, 15), (1, 8, 8), (2, 10, 10), (3, 27, 30)]
)
def test_stage_handles_edge_case_documents_and_preserves_columns(
    spark, tmp_path, stage, fewest, most
):
    data_dir = write_data_dir(spark, tmp_path, make_edge_case_rows(), [])
    docs_df = queries.read_table(spark, data_dir, "documents")
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    row_counts = count_rows_by(result_df)
    assert (
        row_counts.keys() <= count_rows_by(docs_df).keys()
        and fewest <= row_counts.total() <= most
    )


def test_final_stage_encodes_all_edge_case_documents(spark, tmp_path):
    docs_df = queries.read_table(
        spark, write_data_dir(spark, tmp_path, make_edge_case_rows(), []), "documents"
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path))
    assert count_rows_by(encoded_df, "doc_id", "decoded_sha256", "source") == Counter(
        (doc_id, sha256(text or ""), source)
        for doc_id, text, source in make_edge_case_rows()
    )


def test_pipeline_handles_edge_case_documents(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, make_edge_case_rows(), [])
    )
    row_counts = count_rows_by(
        encoded_df.filter("source IS DISTINCT FROM 'c'"), "doc_id", "decoded_sha256"
    )
    expected_docs = [(6, 6), (None, 7), (8, 8), (9, 9), (9, 10)]
    assert row_counts == {
        (doc_id, sha256(prose(seed))): 2 for doc_id, seed in expected_docs
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
