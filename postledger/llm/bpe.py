"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. The input is therefore
split in half recursively down to single bytes, and the tokens are joined bottom-up. A join
re-encodes a window of tokens around the boundary, doubling the window on each side until the
outermost token on that side is unchanged.

Tokens outside the window are then final: merges on opposite sides of a token boundary are
independent, so a sequence is the encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes (Berglund and van der Merwe, 2023). With the window's outer tokens
unchanged, every adjacent pair in the result is also adjacent in the left half, the window or the
right half.

No token spans two matches of the split pattern, so their encodings are simply concatenated.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from postledger.llm.batches import WordwiseEncoder, limit_arrow_batch_size, slices
from postledger.llm.columns import sanitize_text
from postledger.llm.split_pattern import get_splitter

_MAX_CACHE_KEY_LENGTH = 16
_MAX_CACHE_ENTRIES = 120_000
# Splitting at multiples of this cuts single-character runs at token boundaries, so windows stay
# small.
_RUN_ALIGNMENT = 192
_DECODE_LEAF_IDS = 512

TokenIds = tuple[int, ...]


def _cache_result(cache: dict, key: Sequence[int], ids: TokenIds) -> TokenIds:
    """Store ``ids`` in a bounded cache if the key is short enough, and return them."""
    if len(key) <= _MAX_CACHE_KEY_LENGTH:
        if len(cache) >= _MAX_CACHE_ENTRIES:
            cache.clear()
        cache[key] = ids
    return ids


def _spellings(ranks: dict[bytes, int]) -> list[bytes]:
    """Build an id-to-bytes lookup table, with an extra last entry for out-of-vocabulary ids."""
    table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class TreeEncoder:
    """Encodes bytes using the merge ranks of a vocabulary, which must contain every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._spellings = _spellings(ranks)
        self._matches = get_splitter()
        self._windows: dict[TokenIds, TokenIds] = {}
        self._subtrees: dict[bytes, TokenIds] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts to token ids. A match found in the vocabulary becomes one token."""
        ids, offsets = [], [0]
        for text in texts.cast(pa.string()).to_numpy(zero_copy_only=False):
            for match in map(str.encode, self._matches(text)):
                ids += (
                    (self._ranks[match],)
                    if match in self._ranks
                    else self.reduce(match)
                )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.int32))

    def reduce(self, data: bytes) -> TokenIds:
        """Encode non-empty ``data`` by recursively encoding each half and joining the results."""
        if len(data) == 1:
            return (self._ranks[data],)
        middle = len(data) // 2
        if middle > _RUN_ALIGNMENT:
            middle -= middle % _RUN_ALIGNMENT
        return self.join(self._subtree(data[:middle]), self._subtree(data[middle:]))

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine two encodings into the encoding of their concatenated bytes."""
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._windows.get(window) or self._encode_again(window)
            if reencoded == window:
                return left + right
            left_is_stable = left_width >= len(left) or reencoded[0] == window[0]
            right_is_stable = right_width >= len(right) or reencoded[-1] == window[-1]
            if left_is_stable and right_is_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            if not left_is_stable:
                left_width *= 2
            if not right_is_stable:
                right_width *= 2

    def _subtree(self, data: bytes) -> TokenIds:
        return self._subtrees.get(data) or _cache_result(
            self._subtrees, data, self.reduce(data)
        )

    def _encode_again(self, window: TokenIds) -> TokenIds:
        """Re-encode a window from single bytes, merging by lowest rank, leftmost first on ties."""
        data = b"".join([self._spellings[token] for token in window])
        get_rank, size = self._ranks.get, len(data)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if token_ends[start] != boundary or token_ends[boundary] != end:
                continue
            token_ends[start], token_ends[boundary], prev_starts[end] = end, 0, start
            prev_start = prev_starts[start]
            next_end = token_ends[end]
            if start > 0 and (rank := get_rank(data[prev_start:end])) is not None:
                heapq.heappush(heap, (rank, prev_start, start, end))
            if end < size and (rank := get_rank(data[start:next_end])) is not None:
                heapq.heappush(heap, (rank, start, end, next_end))
        ids = [
            get_rank(data[start:end])
            for start, end in enumerate(token_ends[:size])
            if end
        ]
        return _cache_result(self._windows, window, tuple(ids))


def _encode(
    batches: Iterator[pa.Array], ranks: dict[bytes, int]
) -> Iterator[pa.ListArray]:
    return map(WordwiseEncoder(TreeEncoder(ranks).encode), slices(batches))


def _concatenate(tokens: np.ndarray) -> bytes:
    if len(tokens) <= _DECODE_LEAF_IDS:
        return b"".join(tokens.tolist())
    middle = len(tokens) // 2
    return _concatenate(tokens[:middle]) + _concatenate(tokens[middle:])


def _decode(id_lists: pa.ListArray, id_to_bytes: np.ndarray) -> pa.Array:
    def decode_ids(ids: pa.Array) -> bytes:
        return _concatenate(
            id_to_bytes[ids.drop_null().to_numpy().clip(-1, len(id_to_bytes) - 1)]
        )

    return pa.array(
        [decode_ids(ids.values) if ids.is_valid else b"" for ids in id_lists],
        pa.binary(),
    )


class ByteBpe:
    """BPE column functions backed by a rank file with one base64 token and its id per line.

    The functions are row-wise and do not shuffle, so duplicate rows, extra columns and empty tables
    need no special handling. Texts are never truncated, and special tokens are not recognized.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        lines = filter(
            None, map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} lacks a rank for some single byte")
        self._ranks = spark.sparkContext.broadcast(ranks)
        limit_arrow_batch_size(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode text to ``array<int>`` token ids. Null or empty text gives an empty array."""
        ranks = self._ranks

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode(batches, ranks.value)

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Nulls produce no bytes, and unknown ids decode to U+FFFD."""
        ranks = self._ranks

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_bytes = np.array(_spellings(ranks.value), object)
            return (_decode(id_lists, id_to_bytes) for id_lists in batches)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        ranks = self._ranks

        @arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            id_to_bytes = np.array(_spellings(ranks.value), object)
            for ids in _encode(batches, ranks.value):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(ids, id_to_bytes)], ["ids", "decoded"]
                )

        return bpe_round_trip(sanitize_text(text))
