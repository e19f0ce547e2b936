"""Byte-level utilities for processing Arrow string columns within a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 4 << 20
KNOWN_WORD_BYTES = 6 << 20
ID_LISTS = pa.list_(pa.int32())
_WORDS_PER_CALL = 2048

Encoder = Callable[[pa.Array], pa.ListArray]

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_BYTE = np.arange(256) > 0x20
_IS_WORD_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    The default suits narrow rows. With documents, every worker would hold hundreds of megabytes.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' contiguous bytes and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` at the given start offsets into a binary array, without copying it."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling under ``limit`` excluding its last item."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in slices of a few megabytes to bound the size of intermediate results."""
    for texts in batches:
        for start, end in chunk_ranges_by_size(
            np.diff(byte_view(texts)[1]), SLICE_BYTES
        ):
            yield texts[start:end]
    # Release freed memory, or the idle worker would retain it while waiting for its next task.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed by non-whitespace within the same text."""
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (data[:-1] == 0x20) & _IS_WORD_BYTE[data[1:]]
    is_boundary[offsets[offsets > 0] - 1] = False
    return is_boundary


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = _word_boundary_mask(data, offsets)
    is_start[offsets[offsets < len(data)]] = True
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return np.flatnonzero(is_start)


def concat_words(words: pa.Array) -> pa.Array:
    """Concatenate words into fewer strings.

    A word is appended to the previous one if it starts a split-pattern match in any context.
    """
    data, offsets = byte_view(words)
    starts = offsets[:-1]
    needs_split = (starts == 0) | ~_word_boundary_mask(data, offsets)[starts]
    return split_at_offsets(data, starts[needs_split]).cast(pa.string())


class WordwiseEncoder:
    """Encodes texts to token ids with a per-word cache, calling ``encode`` only on cache misses.

    Texts are split before each space that is not followed by whitespace, and between a letter a-z
    and a period or comma. The byte-level split pattern always starts a match at these positions, so
    splitting does not change the tokens.
    """

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(byte_view(self._words)[0]) > KNOWN_WORD_BYTES:
            self._forget()
        data, offsets = byte_view(texts)
        starts = _word_starts(data, offsets)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, split_at_offsets(data, starts)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        batch_starts = range(num_cached, len(self._words), _WORDS_PER_CALL)
        encoded = (
            self._encode(self._words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])

        ids_by_word = self._ids.take(dict_array.indices[num_cached:])
        text_offsets = ids_by_word.offsets.take(np.searchsorted(starts, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids_by_word.values)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array([], ID_LISTS)
