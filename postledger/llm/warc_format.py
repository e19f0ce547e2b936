"""Streaming reader and writer for WARC 1.1 records. Only one chunk is held in memory at a time."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 31
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINES = (b"\r\n", b"\n")
_MAX_HEAD_BYTES = 64 << 20
_HTTP_TYPES = ("request", "response", "revisit")


class Chunk(NamedTuple):
    """A slice of a record's payload. Every record has at least one; the first has the headers."""

    record_id: str
    chunk_no: int
    is_last: bool
    headers: list[tuple[str, str]] | None
    http_head: bytes | None
    data: bytes


def _serialize_headers(headers: list[tuple[str, str]]) -> bytes:
    """Serialize the WARC header block, escaping control characters to prevent header injection."""
    lines = (
        _CONTROL.sub(lambda match: quote(match[0]), ": ".join(field))
        for field in headers
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _headers_by_name(headers: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers}


def _to_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _payload_pieces(first_chunk: Chunk, remaining: Iterator[Chunk]) -> Iterator[bytes]:
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining, [None])):
        if chunk is None or (chunk.record_id, chunk.chunk_no) != (
            first_chunk.record_id,
            chunk_no,
        ):
            raise ValueError(f"record {first_chunk.record_id} lacks chunk {chunk_no}")
        yield chunk.data or b""
        if chunk.is_last:
            return


def write_record(
    stream: BinaryIO, first_chunk: Chunk, remaining: Iterator[Chunk], level: int
) -> None:
    """Write one record as a gzip member, consuming its subsequent chunks from ``remaining``.

    The length and SHA-1 are computed while writing and must match those declared in the headers.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    http_head = first_chunk.http_head or b""
    fields = _headers_by_name(first_chunk.headers)
    stream.write(
        compressor.compress(_serialize_headers(first_chunk.headers) + http_head)
    )
    length, digest = len(http_head), hashlib.sha1()
    for data in _payload_pieces(first_chunk, remaining):
        stream.write(compressor.compress(data))
        digest.update(data)
        length += len(data)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    can_verify = algorithm == "sha1" and fields.get("warc-type") != "revisit"
    digest_encodings = (_to_base32(digest.digest()), digest.hexdigest().upper())
    digest_mismatch = can_verify and declared_digest.upper() not in digest_encodings
    if digest_mismatch or int(fields["content-length"]) != length:
        raise ValueError(
            f"record {first_chunk.record_id} does not have its declared length or digest"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or at most ``max_bytes`` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in _BLANK_LINES:
            break
    return bytes(header_block)


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]] | None:
    """Parse the next record's headers, or return ``None`` at the end of the archive."""
    while (header_block := _read_head(stream, _MAX_HEAD_BYTES)) in _BLANK_LINES:
        continue
    if not header_block:
        return None
    if not header_block.startswith(b"WARC/") or not header_block.endswith(
        (b"\n\r\n", b"\n\n")
    ):
        raise ValueError("expected the whole head of a WARC record")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_block.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return [(name, value.strip(" \t\r")) for name, colon, value in fields if colon]


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of an archive with its payload's cumulative length and base32 SHA-1."""
    while (headers := _read_headers(stream)) is not None:
        fields = _headers_by_name(headers)
        record_id = fields.get("warc-record-id")
        length = fields.get("content-length", "")
        if record_id is None or not length.isdecimal():
            raise ValueError("a record lacks its identifier or length")
        is_http = fields.get("warc-type") in _HTTP_TYPES
        is_http &= fields.get("content-type", "").startswith("application/http")
        http_head = (
            _read_head(stream, min(int(length), _MAX_HEAD_BYTES)) if is_http else b""
        )
        payload_size = int(length) - len(http_head)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_no in range(max(-(-payload_size // chunk_bytes), 1)):
            read_size = min(payload_size - bytes_read, chunk_bytes)
            data = stream.read(read_size)
            if len(data) < read_size:
                raise ValueError(f"record {record_id} is cut off")
            digest.update(data)
            bytes_read += read_size
            chunk = Chunk(
                record_id,
                chunk_no,
                bytes_read == payload_size,
                headers,
                http_head,
                data,
            )
            yield chunk, bytes_read, _to_base32(digest.digest())
            headers = http_head = None
