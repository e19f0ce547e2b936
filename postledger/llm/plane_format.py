"""A file format that stores token ids as compressed byte planes.

The ids, unsigned 32-bit integers, are split into fixed-size blocks. Each block is transposed into
four byte planes, from least to most significant, and each plane is one Zstandard frame with a
checksum. High bytes vary little, so they compress very well when stored apart from the low bytes.

    chunks    four frames per block
    index     the offset of every frame and the end offset of the last, as 64-bit integers
    trailer   the number of ids (64 bits), the ids per block (32 bits) and the magic bytes

All numbers are little-endian. Reading a range of ids decompresses only the chunks it overlaps.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"IDPLANE1"
_PLANES = 4
_TRAILER = "<QI8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


class PlaneWriter:
    """Writes ids to a stream, buffering less than one block."""

    def __init__(self, stream: pa.NativeFile, block_ids: int, level: int) -> None:
        self.count = 0
        self._stream = stream
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, "<u4")
        self._offsets = [0]

    def add(self, ids: np.ndarray) -> None:
        """Append ids."""
        self.count += len(ids)
        ids = np.concatenate([self._waiting, ids], dtype="<u4", casting="unsafe")
        aligned_end = len(ids) - len(ids) % self._block_ids
        for block in ids[:aligned_end].reshape(-1, self._block_ids):
            self._write_chunk(block)
        self._waiting = ids[aligned_end:].copy()

    def finish(self) -> None:
        """Flush any partial block, then write the index and the trailer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(struct.pack(_TRAILER, self.count, self._block_ids, MAGIC))

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in block.view(np.uint8).reshape(-1, _PLANES).T:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads ranges of ids from a file. Reading in ascending order decompresses each chunk once."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a whole file of id planes")
        self.count, self._block_ids, _ = struct.unpack(_TRAILER, trailer)
        index_bytes = 8 * (_PLANES * -(-self.count // self._block_ids) + 1)
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), "<u8"
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._held_number = -1
        self._held = np.empty(0, "<u4")

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at position ``start``."""
        if start < 0 or start + count > self.count:
            raise IndexError(f"the file holds {self.count} ids")
        ids, num_read = np.empty(count, "<u4"), 0
        while num_read < count:
            chunk_index, offset = divmod(start + num_read, self._block_ids)
            chunk_slice = self._chunk(chunk_index)[offset : offset + count - num_read]
            ids[num_read : num_read + len(chunk_slice)] = chunk_slice
            num_read += len(chunk_slice)
        return ids

    def _chunk(self, index: int) -> np.ndarray:
        if index != self._held_number:
            offsets = self._offsets[
                _PLANES * index : _PLANES * (index + 1) + 1
            ].tolist()
            chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = np.split(
                np.frombuffer(chunk, np.uint8), np.subtract(offsets[1:-1], offsets[0])
            )
            planes = [
                np.frombuffer(self._decompressor.decompress(f), np.uint8)
                for f in frames
            ]
            self._held_number, self._held = (
                index,
                np.stack(planes, axis=1).view("<u4").ravel(),
            )
        return self._held
