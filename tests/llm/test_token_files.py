"""Test that token IDs round-trip losslessly through token files."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from postledger.llm.plane_format import PlaneReader, PlaneWriter
from postledger.llm.queries import TOKENIZER_FILE, vocabulary_path
from postledger.llm.task_files import published
from postledger.llm.token_files import Layout, read_token_files, write_ids, write_texts
from postledger.llm.tokenizing import encoder_factory
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)


def serialize_token_file(chunks, ids_per_block):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, ids_per_block, level=3)
    for chunk in chunks:
        writer.add(np.array(chunk, np.uint32))
    writer.finish()
    return stream.getvalue().to_pybytes()


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=30)),
    st.integers(1, 9),
    st.data(),
)
def test_reads_arbitrary_token_ranges(chunks, ids_per_block, data):
    token_ids = [token_id for chunk in chunks for token_id in chunk]
    reader = PlaneReader(pa.BufferReader(serialize_token_file(chunks, ids_per_block)))
    start = data.draw(st.integers(0, len(token_ids)))
    count = data.draw(st.integers(0, len(token_ids) - start))
    assert reader.read(start, count).tolist() == token_ids[start : start + count]
    assert reader.read(0, reader.count).tolist() == token_ids


def test_byte_planes_compress_better_than_raw_ids():
    token_ids = np.random.default_rng(0).integers(0, 50_000, 200_000, np.uint32)
    assert len(serialize_token_file([token_ids], 1 << 16)) < min(
        2.01 * len(token_ids), len(zstandard.compress(token_ids, 3))
    )


def test_detects_truncated_and_corrupted_files():
    file_bytes = serialize_token_file([range(1000)], 300)
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))
    corrupted_bytes = file_bytes[:40] + bytes([file_bytes[40] ^ 1]) + file_bytes[41:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(corrupted_bytes)).read(0, 1000)


def test_failed_attempt_does_not_publish_partial_file(tmp_path):
    with pytest.raises(RuntimeError), published(f"file:{tmp_path}/part") as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with published(f"file:{tmp_path}/part") as stream:
            stream.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_text(name):
    characters = list("   \t\n\x1c\x85\u00a0\u2003\u3000'stla1.é漢🙂")
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(characters, 25)) for _ in range(500)]
    texts += [text for _, text, _ in make_edge_case_rows()]
    encode, texts = encoder_factory(vocabulary_path(name))(), [
        text or "" for text in texts
    ]
    for batch in (texts[:300], [""], texts):
        assert encode(pa.array(batch)).to_pylist() == reference_token_ids(name, batch)


def test_edge_case_documents_form_contiguous_stream_ordered_by_doc_id(
    spark, as_if_large, tmp_path
):
    output_dir = str(tmp_path / "token files")
    layout = Layout(end_id=2, block_ids=100)
    write_texts(
        make_edge_case_documents(spark),
        vocabulary_path(TOKENIZER_FILE),
        output_dir,
        layout,
    )
    result_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    doc_ids, texts, _ = zip(*make_edge_case_rows())
    expected = [
        (doc_id, [*token_ids, 2])
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(TOKENIZER_FILE, texts)
        )
    ]
    assert sorted(((row.doc_id, row.ids) for row in result_rows), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in result_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in result_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in result_rows[:-1]]),
    ]

    files = sorted((tmp_path / "token files").glob("*.planes"))
    readers = [PlaneReader(pa.BufferReader(file.read_bytes())) for file in files]
    token_stream = [
        token_id
        for reader in readers
        for token_id in reader.read(0, reader.count).tolist()
    ]
    assert len(files) > 1 and token_stream == [
        token_id for row in result_rows for token_id in row.ids
    ]


def test_drops_null_token_ids_on_write_and_filters_on_read(spark, tmp_path):
    rows = [(3, [7, None, 2**31 - 1]), (1, None), (2, [None]), (4, [5])]
    docs_df = create_local_df(spark, rows, "doc_id long, ids array<int>")
    write_ids(docs_df, str(tmp_path), Layout(end_id=0))
    filtered_df = read_token_files(spark, str(tmp_path), where=col("doc_id") > 1)
    assert sorted(map(tuple, filtered_df.collect())) == [
        (2, 1, [0]),
        (3, 2, [7, 2**31 - 1, 0]),
        (4, 5, [5, 0]),
    ]


def test_empty_input_writes_no_rows_and_overwrite_is_rejected(spark, tmp_path):
    write_args = (vocabulary_path(TOKENIZER_FILE), str(tmp_path), Layout(end_id=2))
    write_texts(documents(spark, []), *write_args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_texts(documents(spark, [(1, prose(1), "a")]), *write_args)
