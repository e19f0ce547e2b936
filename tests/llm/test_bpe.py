"""Tests that tree reduction produces exactly the same tokens as standard byte-level BPE."""

import base64
import random
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postledger.llm import batches
from postledger.llm.bpe import ByteBpe, TreeEncoder
from postledger.llm.queries import RANKS_FILE, vocabulary_path
from postledger.llm.split_pattern import SPLIT_PATTERN, get_splitter
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)

VOCABULARIES = [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
EDGE_CASE_TEXT = st.text(
    " \t\n\r\x1c\x85\u00a0\u2003\u3000'stlrevda1.—é漢🙂", max_size=40
)


@cache
def ranks_of(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def library(name=RANKS_FILE):
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of(name), special_tokens={}
    )


def encode_locally(texts, name=RANKS_FILE):
    encode = batches.WordwiseEncoder(TreeEncoder(ranks_of(name)).encode)
    encoded = map(encode, batches.slices([pa.array(texts, pa.string())]))
    return [ids for batch in encoded for ids in batch.to_pylist()]


def reference_bpe(data, ranks):
    tokens = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[tokens[index] + tokens[index + 1]], index)
        for index in range(len(tokens) - 1)
        if tokens[index] + tokens[index + 1] in ranks
    ]:
        _, index = min(merges)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tuple(ranks[token] for token in tokens)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", min_size=1, max_size=30),
    st.text("ab", min_size=1, max_size=30),
)
def test_join_matches_encoding_of_concatenated_bytes_for_any_ranks(merges, left, right):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}
    encoder = TreeEncoder(ranks)
    left = left.encode()
    right = right.encode()
    joined = encoder.join(encoder.reduce(left), encoder.reduce(right))
    assert joined == reference_bpe(left + right, ranks)
    assert encoder.join((), joined) == encoder.join(joined, ()) == joined


def test_join_window_expands_for_cascading_merges():
    encoder = TreeEncoder({b"a": 0, b"aa": 1})
    assert encoder.join((0,), 50 * (1,)) == (*50 * (1,), 0)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=4))
def test_whitespace_and_contraction_splits_match_tiktoken(name, texts):
    assert encode_locally(texts, name) == [
        library(name).encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("lead", ["a", "1", "!"])
def test_pretokenization_matches_tiktoken_for_every_code_point(lead):
    # With these ranks, the leading character stays unmerged exactly when it ends a pre-token.
    tokens = [
        bytes([*prefix, byte]) for prefix in (b"", lead.encode()) for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def encode(pattern, text):
        encoding = tiktoken.Encoding(
            lead, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_to_numpy(text)

    code_points = [*range(1, 0xD800), *range(0xE000, sys.maxunicode + 1)]
    text = "".join(f"{lead}{chr(code_point)}\n" for code_point in code_points)
    pretokenized = "\0".join(get_splitter()(text))
    assert np.array_equal(
        encode(r"[^\x00]+", pretokenized), encode(SPLIT_PATTERN, text)
    )


def test_characters_newer_than_vocabulary_split_as_punctuation():
    text = "ab\U000323b0's 12\U00011de0'll"
    expected_pretokens = ["ab", "\U000323b0'", "s", " 12", "\U00011de0'", "ll"]
    assert get_splitter()(text) == expected_pretokens
    assert encode_locally([text]) == [library().encode_ordinary(text)]


@pytest.mark.parametrize("unit", ["a", "—", " ", "\n", "ab", "0"])
def test_very_long_pretoken_matches_tiktoken(unit):
    text = "x " + 30_001 * unit
    assert encode_locally([text]) == [library().encode_ordinary(text)]


def test_small_batches_and_full_cache_do_not_affect_tokens(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    monkeypatch.setattr(batches, "KNOWN_WORD_BYTES", 1000)
    long_word = "".join(random.Random(0).choices("etaoinshr", k=5000))
    texts = [*map(prose, range(20)), "", long_word, ""]
    assert encode_locally(texts) == [library().encode_ordinary(text) for text in texts]


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, vocabulary_path(RANKS_FILE))


def test_edge_case_documents_round_trip(spark, bpe):
    encoded_df = make_edge_case_documents(spark).select(
        "text", bpe.encode("text").alias("tokens")
    )
    rows = encoded_df.select(
        "*", bpe.decode("tokens"), bpe.round_trip("text")
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for text, tokens, decoded, round_trip in rows:
        assert tuple(round_trip) == (tokens, decoded)
        assert tokens == library().encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_decode_skips_nulls_and_replaces_unknown_ids(spark, bpe):
    ids_df = create_local_df(
        spark, [(None,), ([],), ([64, None, 65],), ([-7, 10**6],)], "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(bpe.decode("ids")).collect()]
    assert decoded == [b"", b"", b"ab", "\ufffd\ufffd".encode()]


def test_encode_empty_dataframe_returns_no_rows(spark, bpe):
    assert documents(spark, []).select(bpe.encode("text")).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        ByteBpe(spark, str(tmp_path / "ranks"))
