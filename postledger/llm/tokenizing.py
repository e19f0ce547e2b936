"""Tokenize text inside Spark tasks using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from postledger.llm.batches import (
    ID_LISTS,
    Encoder,
    WordwiseEncoder,
    byte_view,
    concat_words,
)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that a tokenizer splits only on the byte-level regex and has a token for every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode words concatenated, which is twice as fast, then split the IDs by byte offset."""
    encodings = tokenizer.encode_batch_fast(
        concat_words(words).to_pylist(), add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    offsets = np.searchsorted(np.cumsum(token_bytes[ids]), byte_view(words)[1], "right")
    return pa.ListArray.from_arrays(offsets, ids)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    ]
    return pa.array(ids, ID_LISTS)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # Disable the BPE cache: it outlives its tokenizer, leaking worker memory with every task.
        tokenizer.model._resize_cache(0)
    return tokenizer


def encoder_factory(tokenizer_path: str) -> Callable[[], Encoder]:
    """Return a factory that each task calls to build an encoder from full texts to token IDs.

    No special tokens are added, and any that appear in the input are encoded as ordinary text. A
    byte-level tokenizer is only called for words that the task has not seen yet.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        return lambda: partial(_encode_texts, _load_tokenizer(tokenizer_json))
    vocabulary = config["model"]["vocab"]
    token_bytes = np.bincount([*vocabulary.values()], [*map(len, vocabulary)]).astype(
        int
    )
    return lambda: WordwiseEncoder(
        partial(_encode_words, _load_tokenizer(tokenizer_json), token_bytes)
    )
