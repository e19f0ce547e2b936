"""WARC archives conform to the standard and round-trip every payload in chunks."""

import base64
import gzip
import hashlib
import io
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest

from postledger.llm import warc
from postledger.llm.warc_format import Chunk, read_chunks, write_record
from postledger.sources.workspace import create_local_df
from tests.llm.corpus import count_rows_by, prose, with_conflicting_columns
from tests.support.builders import at
from tests.support.results import get_executed_plan

LONG_TEXT = prose(1, 30_000)
# The payload of page 7 and the URL of page 8 mimic WARC syntax to test record and header injection.
PAGES = [
    (1, "http://a.example/1", "<p>é</p>"),
    (3, "http://a.example/3", "<p>é</p>"),
    (2, "http://a.example/2", "<p>é</p>"),
    (None, "http://a.example/none", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/long", LONG_TEXT),
    (6, "http://a.example/long", LONG_TEXT),
    (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (8, "http://a.example/ \r\nWARC-Type: forged", "x" * 2000),
]
SMALL_LAYOUT = warc.Layout(archive_bytes=600, chunk_bytes=1000)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(spark, folder, rows=PAGES, **options):
    pages = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    warc.write_pages(
        with_conflicting_columns(pages), str(folder), at("2024-06-08"), **options
    )
    return warc.read_archives(spark, str(folder), chunk_bytes=700)


def test_identical_payloads_are_deduplicated(spark, as_if_large, tmp_path):
    records = warc.list_records(
        write(spark, tmp_path / "some archives", layout=SMALL_LAYOUT)
    )
    expected_refs = [3, None, 3, 3, 5, None, None, 6, None, None]
    assert count_rows_by(
        records, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == Counter(
        (page_id, len((html or "").encode()), sha1((html or "").encode()), refers_to)
        for (page_id, _, html), refers_to in zip(PAGES, expected_refs)
    )
    assert count_rows_by(records, "record_type", "is_intact") == {
        ("response", True): 5,
        ("revisit", True): 5,
    }
    assert set(count_rows_by(records.filter("page_id IN (4, 5, 8)"), "url")) == {
        ("about:blank",),
        ("http://a.example/%20%0D%0AWARC-Type:%20forged",),
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = warc.list_records(
        write(spark, tmp_path, [*PAGES, PAGES[0]], min_revisit_bytes=10)
    )
    assert records.count() == 11
    assert count_rows_by(
        records.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == {(6, 6): 1}


def test_chunks_have_cumulative_length_and_digest(spark, tmp_path):
    payloads = defaultdict(bytes)
    for chunk in (
        write(spark, tmp_path, layout=SMALL_LAYOUT).orderBy("chunk_no").collect()
    ):
        assert len(payloads[chunk.record_id]) == 700 * chunk.chunk_no
        payloads[chunk.record_id] += chunk.data
        prefix = payloads[chunk.record_id]
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(prefix),
            sha1(prefix),
        )
        assert (chunk.headers is None) == (chunk.chunk_no > 0)
    assert set(payloads.values()) == {(html or "").encode() for _, _, html in PAGES}


def test_payloads_are_chunked_before_shuffle(spark, as_if_large, monkeypatch, tmp_path):
    captured_dfs = []
    source_path = str(tmp_path / "pages")
    monkeypatch.setattr(
        warc, "_write_gathered", lambda chunks, *_: captured_dfs.append(chunks)
    )
    create_local_df(
        spark, PAGES, "page_id long, url string, html string"
    ).write.parquet(source_path)
    warc.write_pages(
        spark.read.parquet(source_path),
        str(tmp_path),
        at("2024-06-08"),
        layout=SMALL_LAYOUT,
    )
    (chunks,) = captured_dfs
    sizes = [len(chunk.data) for chunk in chunks.collect()]
    assert max(sizes) == SMALL_LAYOUT.chunk_bytes
    assert sum(sizes) == sum(map(len, {(html or "").encode() for _, _, html in PAGES}))
    nodes = re.findall("Exchange|Generate|FileScan", get_executed_plan(chunks))
    assert {node for node, child in zip(nodes, nodes[1:]) if child == "FileScan"} == {
        "Generate"
    }


def test_serialized_record_conforms_to_warc_standard(spark, tmp_path):
    (record_id,) = write(spark, tmp_path, PAGES[:1]).select("record_id").first()
    (file,) = tmp_path.glob("*.warc.gz")
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 9\r\n\r\n"
        "<p>é</p>"
    )
    assert gzip.decompress(file.read_bytes()).decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id}\r\n"
        "WARC-Date: 2024-06-08T00:00:00Z\r\nWARC-Target-URI: http://a.example/1\r\n"
        f"WARC-Payload-Digest: sha1:{sha1('<p>é</p>'.encode())}\r\nX-Page-ID: 1\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"
    )


def test_write_chunks_round_trips_duplicated_chunks(spark, tmp_path):
    chunks = write(spark, tmp_path / "first")
    warc.write_chunks(
        chunks.union(chunks).repartition(5), str(tmp_path / "second"), SMALL_LAYOUT
    )
    copied_chunks = warc.read_archives(spark, str(tmp_path / "second"))
    assert count_rows_by(warc.list_records(copied_chunks)) == count_rows_by(
        warc.list_records(chunks)
    )


def test_oversized_record_streams_with_bounded_memory(tmp_path):
    num_chunks, data = 800, bytes(1 << 16)
    headers = [
        ("WARC-Record-ID", "<big>"),
        ("Content-Length", str(num_chunks * len(data))),
    ]
    chunks = (
        Chunk("<big>", n, n == num_chunks - 1, headers, None, data)
        for n in range(num_chunks)
    )
    tracemalloc.start()
    with (tmp_path / "big").open("wb") as stream:
        write_record(stream, next(chunks), chunks, level=1)
    with gzip.open(tmp_path / "big") as stream:
        length = max(length for _, length, _ in read_chunks(stream, len(data)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert length == num_chunks * len(data) > 25 * peak_bytes


def test_missing_chunk_or_truncated_record_raises():
    first, third = (Chunk("<r>", n, n == 2, [], None, b"x") for n in (0, 2))
    with pytest.raises(ValueError, match="lacks chunk 1"):
        write_record(io.BytesIO(), first, iter([third]), level=1)
    truncated_record = (
        b"WARC/1.0\r\nWARC-Record-ID: <r>\r\nContent-Length: 9\r\n\r\nabc"
    )
    with pytest.raises(ValueError, match="cut off"):
        list(read_chunks(io.BytesIO(truncated_record), 2))


@pytest.mark.parametrize("data", [b"abd", b"ab"])
def test_write_record_rejects_length_or_digest_mismatch(data):
    headers = [("Content-Length", "3"), ("WARC-Payload-Digest", f"sha1:{sha1(b'abc')}")]
    with pytest.raises(ValueError, match="declared length or digest"):
        write_record(
            io.BytesIO(), Chunk("<r>", 0, True, headers, None, data), iter([]), level=1
        )


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <a>\r\nWARC-Target-URI: x:\r\n y\r\n"
        b"content-length: 3\r\n\r\nabc\r\n\r\n"
        b"WARC/1.0\nWARC-Type: revisit\nWARC-Record-ID: <b>\nWARC-Refers-To: <elsewhere>\n"
        b"Content-Length: 0\n\n\n\n"
    )
    records = warc.list_records(warc.read_archives(spark, str(tmp_path)))
    assert count_rows_by(
        records, "record_type", "url", "payload_digest", "is_intact"
    ) == {
        ("resource", "x: y", sha1(b"abc"), None): 1,
        ("revisit", None, None, None): 1,
    }


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert warc.list_records(write(spark, tmp_path, [])).collect() == []
    assert list(tmp_path.glob("*.warc.gz")) == []
