"""Read and write a corpus as a single stream of token IDs in binary files, sorted by ``doc_id``.

    part-NNNNNN.planes   a segment of the stream (see ``plane_format``), written by one task
    documents/           Parquet: each document's part, offset within the part and token count
    parts/               Parquet: each part's start offset in the stream; written last

Rows are shuffled once, range-partitioned by ``doc_id``. Global offsets need only per-part totals.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from postledger.llm.batches import (
    SLICE_BYTES,
    Encoder,
    limit_arrow_batch_size,
    chunk_ranges_by_size,
)
from postledger.llm.columns import sanitize_text
from postledger.llm.plane_format import PlaneReader, PlaneWriter
from postledger.llm.task_files import open_file, published
from postledger.llm.tokenizing import encoder_factory
from postledger.sources.files import HadoopFiles

_ID_BYTES = 4
_DOCUMENTS_SCHEMA = "doc_id long, part int, offset long, n_tokens long"
_PARTS_SCHEMA = "part int, part_start long"


class Layout(NamedTuple):
    """Token file settings. ``end_id`` terminates each document; ``level`` is the Zstandard level."""

    end_id: int
    block_ids: int = 1 << 16
    level: int = 3


def _part_location(folder: str, part: int) -> str:
    return f"{folder}/part-{part:06d}.planes"


def _append_end_id(
    id_lists: pa.ListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each list, and return the flattened non-null IDs and new list lengths."""
    values = id_lists.flatten()
    end_offsets = np.cumsum(
        id_lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64
    )
    end_offsets -= np.searchsorted(
        pc.indices_nonzero(values.is_null()).to_numpy(), end_offsets
    )
    return (
        np.insert(values.drop_null().to_numpy(), end_offsets, end_id),
        np.diff(end_offsets, prepend=0) + 1,
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    make_encoder: Callable[[], Encoder],
    folder: str,
    layout: Layout,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encode = make_encoder()
    with published(_part_location(folder, first_batch["part"][0].as_py())) as stream:
        writer = PlaneWriter(stream, layout.block_ids, layout.level)
        for batch in chain([first_batch], batches):
            for start, end in chunk_ranges_by_size(
                batch["bytes"].to_numpy(), 2 * SLICE_BYTES
            ):
                rows = batch[start:end]
                ids, lengths = _append_end_id(encode(rows["content"]), layout.end_id)
                offsets = writer.count + np.cumsum(lengths) - lengths
                writer.add(ids)
                yield pa.record_batch(
                    [rows["doc_id"], rows["part"], offsets, lengths],
                    ["doc_id", "part", "offset", "n_tokens"],
                )
        writer.finish()


def _write_token_files(
    docs: DataFrame,
    size_bytes: Column,
    make_encoder: Callable[[], Encoder],
    folder: str,
    layout: Layout,
) -> None:
    """Encode and write ``doc_id`` and ``content`` rows. ``size_bytes`` is each row's content size."""
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    folder = HadoopFiles(spark).create_folder(folder)
    sort_keys = [col("doc_id"), xxhash64("content")]
    sorted_docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    docs_with_part = sorted_docs.withColumns(
        {
            "doc_id": col("doc_id").cast("long"),
            "part": spark_partition_id(),
            "bytes": size_bytes,
        }
    )
    write_partition = partial(
        _write_part, make_encoder=make_encoder, folder=folder, layout=layout
    )
    doc_index = docs_with_part.mapInArrow(write_partition, _DOCUMENTS_SCHEMA)
    doc_index.write.parquet(f"{folder}/documents")

    saved_index = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    part_totals = saved_index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    part_start = F.sum("total").over(Window.orderBy("part")) - col("total")
    part_totals.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def write_texts(
    docs: DataFrame, tokenizer_path: str, folder: str, layout: Layout
) -> None:
    """Tokenize each row's full ``text`` and write the token IDs to a new shared folder.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file. Null or empty text produces only
    the end ID. Null document IDs sort first, and rows with duplicate IDs are all written, ordered by
    content hash. Other columns are ignored, and empty input produces no part files.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("content"))
    _write_token_files(
        texts, octet_length("content"), encoder_factory(tokenizer_path), folder, layout
    )


def write_ids(docs: DataFrame, folder: str, layout: Layout) -> None:
    """Write token ``ids`` like ``write_texts``. Null arrays count as empty; null items are dropped."""
    id_lists = docs.select("doc_id", col("ids").cast("array<int>").alias("content"))
    size_bytes = zeroifnull(array_size("content")).cast("long") * _ID_BYTES
    _write_token_files(id_lists, size_bytes, lambda: lambda ids: ids, folder, layout)


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch["part"].unique():
            part_rows = batch.filter(pc.equal(batch["part"], part))
            with open_file(_part_location(folder, part.as_py())) as file:
                reader = PlaneReader(file)
                sizes = _ID_BYTES * part_rows["n_tokens"].to_numpy()
                for start, end in chunk_ranges_by_size(sizes, SLICE_BYTES):
                    rows = part_rows[start:end]
                    lengths = rows["n_tokens"].to_pylist()
                    ids = np.concatenate(
                        list(map(reader.read, rows["offset"].to_pylist(), lengths))
                    )
                    offsets = np.cumsum([0, *lengths], dtype=np.int32)
                    id_lists = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                    yield rows.select(["doc_id", "start"]).append_column(
                        "ids", id_lists
                    )


def read_token_files(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start`` and ``ids``, including the end ID.

    ``where`` filters on ``doc_id``, ``start`` or ``n_tokens`` before any token data is read.
    """
    limit_arrow_batch_size(spark)
    folder = HadoopFiles(spark).qualified(folder)
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")
    doc_index = (
        spark.read.schema(_DOCUMENTS_SCHEMA)
        .parquet(f"{folder}/documents")
        .join(broadcast(parts), "part")
        .withColumn("start", col("part_start") + col("offset"))
    )
    filtered_index = doc_index if where is None else doc_index.filter(where)
    read_partition = partial(_read_documents, folder=folder)
    return filtered_index.mapInArrow(
        read_partition, "doc_id long, start long, ids array<int>"
    )
