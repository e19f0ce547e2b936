"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
checkpointed as Parquet on shared storage, so losing an executor only recomputes part of one stage.
In every stage, null ids and sources are treated as ordinary values, long texts are not truncated
and empty input gives empty output. All but the last stage preserve extra columns of any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from postledger.llm import importance, mixing, quality_rules, queries, simhash
from postledger.llm.bpe import ByteBpe
from postledger.sources.workspace import new_scratch_folder, stored


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents most similar to those labelled good; keep all if there are no labels.

    Null and empty texts get a neutral weight. Duplicate rows are kept or dropped together.
    """
    return importance.resample(docs, queries.read_table(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, then drop short, repetitive and heavily stripped documents.

    Null and empty texts are dropped. Duplicate rows count once towards the thresholds and are kept
    or dropped together.
    """
    return quality_rules.clean_documents(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null and empty texts form one group, ties are broken by hash, and identical rows are kept once.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their id.

    Null and empty texts have size 0. Duplicate rows are treated as separate documents.
    """
    return mixing.mix(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``source``, ``ids`` and round-trip digests.

    Null and empty texts produce no token ids. Duplicate rows are all encoded.
    """
    bpe = ByteBpe(spark, queries.vocabulary_path(queries.RANKS_FILE))
    encoded_df = docs.select("doc_id", "source", bpe.round_trip("text").alias("trip"))
    digests = queries.round_trip_digests(col("trip"))
    return encoded_df.select("doc_id", *digests, "source", "trip.ids")


STAGES = [
    ("quality_classifier", select_by_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
