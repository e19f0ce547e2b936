"""Run the corpus operators on the full tables of a data directory with default settings.

A data directory contains ``documents``, ``labels`` and ``pages`` as ``<name>.parquet``. Vocabulary
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable.
"""

import os
import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from postledger.llm import (
    importance,
    mixing,
    quality_rules,
    sharding,
    simhash,
    token_files,
    url_rules,
    warc,
)
from postledger.llm.bpe import ByteBpe
from postledger.llm.columns import sanitize_text
from postledger.sources.workspace import new_output_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
)
# Pages have no capture timestamp, but every WARC record requires one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path(RANKS_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.round_trip("text").alias("trip"))
    return encoded.select("doc_id", *round_trip_digests(col("trip")))


def round_trip_digests(result: Column) -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of space-separated decimal IDs and decoded bytes."""
    return [
        size(result["ids"]).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", result["ids"].cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(result["decoded"], 256).alias("decoded_sha256"),
    ]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Write shards balanced by byte size, co-locating identical texts, and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, new_output_folder(spark, "shards"), shards
    ).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good, and sample which to keep."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return importance.importance_scores(docs, labels)


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, removed boilerplate and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.evaluate_documents(docs).drop("clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.evaluate_urls(pages, url_rules.rule_table(spark, URL_RULES)).drop(
        "url"
    )


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    checksums = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in lists]
    return pa.array(checksums, pa.int64())


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    output_dir = new_output_folder(spark, "tokens")
    token_files.write_texts(
        docs, tokenizer_path, output_dir, token_files.Layout(END_OF_DOCUMENT)
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_crc32_of_ids, "long")("ids").alias("ids_crc32"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and list the records read back."""
    output_dir = new_output_folder(spark, "archives")
    warc.write_pages(
        read_table(spark, data_dir, "pages"), output_dir, UNKNOWN_CAPTURE_TIME
    )
    return warc.list_records(warc.read_archives(spark, output_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )
