"""Read and write WARC archives as DataFrames of payload chunks.

A record spans one or more rows keyed by ``(record_id, chunk_no)``, each holding one chunk of its
payload, so archives are read and written without loading a full record into memory. A page's full
HTML is only held during the scan. A record's first row also has the WARC and HTTP headers. On
read, every row includes the cumulative length and digest of the payload.
"""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    desc,
    get,
    greatest,
    lit,
    lower,
    lpad,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from postledger.llm.columns import digest, sanitize_text
from postledger.llm.task_files import open_stream, published
from postledger.llm.warc_format import Chunk, read_chunks, write_record
from postledger.operators.joins import salted_lookup_join
from postledger.operators.ordered import with_running_aggregates
from postledger.sources.files import HadoopFiles
from postledger.sources.workspace import to_struct_type, materialize

CHUNK_BYTES = 1 << 16
PAGE_ID_FIELD = "X-Page-ID"
CHUNKS_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean,"
    " headers array<struct<name: string, value: string>>, http_head binary, data binary,"
    " payload_bytes long, payload_digest string, archive string"
)
# The WARC 1.1 profile for a revisit record whose payload is unchanged.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


class Layout(NamedTuple):
    """Write options. Archives roll over at ``archive_bytes``; ``level`` is the gzip level."""

    archive_bytes: int = 1 << 30
    chunk_bytes: int = CHUNK_BYTES
    level: int = 4


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        names, values = (
            column.to_numpy(zero_copy_only=False)
            for column in batch["headers"].values.flatten()
        )
        offsets = batch["headers"].offsets.to_pylist()
        columns = batch.select(
            ["record_id", "chunk_no", "is_last", "http_head"]
        ).to_pydict()
        for i, (record_id, chunk_no, is_last, http_head) in enumerate(
            zip(*columns.values())
        ):
            header_slice = slice(offsets[i], offsets[i + 1])
            headers = list(zip(names[header_slice], values[header_slice]))
            yield Chunk(
                record_id,
                chunk_no,
                is_last,
                headers,
                http_head,
                batch["data"][i].as_py(),
            )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, layout: Layout
) -> Iterator[pa.RecordBatch]:
    chunks, file_no = _iter_chunks(batches), 0
    first_chunk = next(chunks, None)
    while first_chunk:
        name = f"part-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz"
        record_count = 0
        with published(f"{folder}/{name}") as stream:
            while first_chunk and stream.tell() < layout.archive_bytes:
                write_record(stream, first_chunk, chunks, layout.level)
                first_chunk, record_count = next(chunks, None), record_count + 1
        file_no += 1
        yield pa.record_batch({"archive": [name], "records": [record_count]})


def _write_gathered(chunks: DataFrame, folder: str, layout: Layout) -> None:
    """Write the archives and their manifest. Each record's chunks must be in one partition."""
    if layout.archive_bytes < 1:
        raise ValueError("archive_bytes must be positive")
    folder = HadoopFiles(chunks.sparkSession).create_folder(folder)
    ordered = chunks.select(*Chunk._fields).sortWithinPartitions(
        "record_id", "chunk_no"
    )
    write = partial(_write_partition, folder=folder, layout=layout)
    ordered.mapInArrow(write, "archive string, records long").write.parquet(
        f"{folder}/_archives"
    )


def write_chunks(chunks: DataFrame, folder: str, layout: Layout = Layout()) -> None:
    """Write chunks, given in any order, as ``.warc.gz`` archives in a new shared folder.

    Chunks are deduplicated. The write fails if a record is missing a chunk or does not match its
    declared length or digest.
    """
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    _write_gathered(deduplicated, folder, layout)


def _base32(hex_column: str) -> Column:
    """Convert a 40-digit hex SHA-1 to base32, five bytes at a time."""
    groups = (substring(hex_column, start, 10) for start in range(1, 40, 10))
    digits = concat(*(lpad(conv(group, 16, 32), 8, "0") for group in groups))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(page_column: str, rank: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same records."""
    name = concat_ws(" ", F.hex("payload_key"), rank, lit(date), to_json(page_column))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _build_record_headers(captures: DataFrame, date: str) -> DataFrame:
    """Classify each capture as a response or revisit, and build its record ID and headers."""
    ranked = with_running_aggregates(
        materialize(captures),
        ["payload_key"],
        [desc("page")],
        sums={"rank": lit(1)},
        maxima={"original": "page"},
    )
    records = ranked.withColumns(
        {
            "record_id": _record_id("page", col("rank"), date),
            "is_revisit": col("may_revisit") & (col("rank") > 1),
            "http_head": concat(lit(_HTTP_HEAD), "size", lit("\r\n\r\n")).cast(
                "binary"
            ),
        }
    )
    is_revisit = col("is_revisit")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("page.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", lit(1), date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head")
        + when(is_revisit, 0).otherwise(col("size")),
    }
    entries = [
        struct(lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    ]
    headers = F.filter(array(*entries), lambda entry: entry["value"].isNotNull())
    return records.select(
        "payload_key", "is_revisit", "record_id", headers.alias("headers"), "http_head"
    )


def _payload_chunks(payloads: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each payload into rows of ``payload_key``, ``chunk_no``, ``is_last`` and ``data``."""
    starts = sequence(lit(1), greatest("size", lit(1)), lit(chunk_bytes))
    return payloads.select("*", posexplode(starts).alias("chunk_no", "start")).select(
        "payload_key",
        col("chunk_no").cast("long"),
        (col("start") + chunk_bytes > col("size")).alias("is_last"),
        substring("payload", col("start").cast("int"), chunk_bytes).alias("data"),
    )


def _record_chunks(
    record_headers: DataFrame, payloads: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Build the chunks of all records, colocating each record's chunks in one partition."""
    is_single_chunk = col("size") <= chunk_bytes
    single_chunk = _payload_chunks(
        payloads.where(is_single_chunk), chunk_bytes
    ).dropDuplicates(["payload_key"])
    # Deduplicate before repartitioning so that a common payload does not cause skew.
    multi_chunk = (
        _payload_chunks(payloads.where(~is_single_chunk), chunk_bytes)
        .dropDuplicates(["payload_key", "chunk_no"])
        .repartition("payload_key")
    )
    responses = record_headers.where("NOT is_revisit")
    revisits = record_headers.where("is_revisit").withColumns(
        {"chunk_no": lit(0), "is_last": lit(True), "data": lit(b"")}
    )
    is_first = col("chunk_no") == 0
    return (
        responses.join(single_chunk, "payload_key")
        .unionByName(responses.join(multi_chunk, "payload_key"))
        .unionByName(revisits)
        .withColumns(
            {name: when(is_first, col(name)) for name in ("headers", "http_head")}
        )
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    layout: Layout = Layout(),
) -> None:
    """Write one record per row, with ``html`` as the payload, to archives in a new shared folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest
    ``page_id`` (nulls lowest, ties broken by highest ``url``) becomes the response record, and the
    rest, including duplicates of that row, become revisit records.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. Other
    columns are ignored, and empty input produces no archives. Payloads are chunked before any
    shuffle. Single-chunk payloads are shuffled once, and larger ones twice.
    """
    payload = coalesce("html", lit("")).cast("binary")
    uri = coalesce(nullif(sanitize_text("url"), lit("")), lit("about:blank"))
    page = struct("page_id", replace(uri, lit(" "), lit("%20")).alias("uri"))
    may_revisit = F.length(payload) >= min_revisit_bytes
    # Payloads that are not deduplicated are salted by page, so common ones do not cause skew.
    salt = when(may_revisit, lit(b"")).otherwise(digest(to_json(page)))
    keyed_pages = pages.select(
        concat(digest(payload), salt).alias("payload_key"),
        page.alias("page"),
        may_revisit.alias("may_revisit"),
        F.length(payload).cast("long").alias("size"),
        sha1(payload).alias("sha1"),
        payload.alias("payload"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_headers = _build_record_headers(keyed_pages.drop("payload"), date)
    _write_gathered(
        _record_chunks(record_headers, keyed_pages, layout.chunk_bytes), folder, layout
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive_path in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        with io.BufferedReader(open_stream(archive_path), 1 << 18) as stream:
            try:
                for chunk, length, payload_digest in read_chunks(stream, chunk_bytes):
                    rows.append((*chunk, length, payload_digest, archive_path))
                    buffered_bytes += len(chunk.data)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {archive_path}: {error}") from error
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder into rows of ``CHUNKS_SCHEMA``.

    Each file is read by a single task. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are
    cumulative through the end of the row's ``data``. A corrupt archive raises an error that
    includes its path.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    row_type = pa.struct(to_arrow_schema(to_struct_type(CHUNKS_SCHEMA)))
    read = partial(_read_files, chunk_bytes=chunk_bytes, row_type=row_type)
    return files.select("path").mapInArrow(read, CHUNKS_SCHEMA)


def header(name: str) -> Column:
    """Return a WARC header's value on a record's first chunk; null if absent or on other chunks."""
    matches = F.filter("headers", lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` with ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``is_intact``.

    Length and digest are computed from the bytes actually read. A revisit takes them from the
    response it references, along with that response's page ID as ``refers_to``; all three are null
    if the response is not in ``chunks``. ``is_intact`` compares the digest with the declared SHA-1,
    if there is one.
    """
    fields = {
        "page_id": header(PAGE_ID_FIELD).try_cast("long"),
        "url": header("WARC-Target-URI"),
        "record_type": header("WARC-Type"),
        "original_id": header("WARC-Refers-To"),
        "declared": header("WARC-Payload-Digest"),
        "payload_bytes": when(col("is_last"), col("payload_bytes")),
        "payload_digest": when(col("is_last"), col("payload_digest")),
    }
    boundary_chunks = chunks.where("chunk_no = 0 OR is_last").select(
        "record_id", *(value.alias(name) for name, value in fields.items())
    )
    records = materialize(
        boundary_chunks.groupBy("record_id").agg(*(F.max(n).alias(n) for n in fields))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_lookup_join(revisits, originals, ["original_id"], "left")
    declared_sha1 = when(
        col("declared").startswith("sha1:"), substr("declared", lit(6))
    )
    return (
        non_revisits.unionByName(resolved, allowMissingColumns=True)
        .withColumn("is_intact", declared_sha1 == col("payload_digest"))
        .drop("original_id", "declared")
    )
