"""A Bloom filter stored as a table, so that it can scale to any size.

All bits for a value fall in one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler,
2007). Building the filter takes one aggregation by word, and probing it takes one join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from postledger.operators.joins import lookup_join
from postledger.sources.files import HadoopFiles
from postledger.sources.workspace import materialize

# Together these give a false positive rate of about 0.2%.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 7

_METADATA_FILE = "_shape.json"


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), num_words)


def _bit_mask(column: str, num_hashes: int) -> Column:
    mask = lit(0).cast("bigint")
    for seed in range(num_hashes):
        mask = mask.bitwiseOR(
            expr(f"shiftleft(1L, int(xxhash64(`{column}`, {seed}) & 63))")
        )
    return mask


def write_filter(df: DataFrame, column: str, path: str) -> None:
    """Write a Bloom filter of the values in ``column``, sized by the row count."""
    values = materialize(df.select(column))
    num_words = values.count() // VALUES_PER_WORD + 1
    bloom_filter = values.groupBy(_word_index(column, num_words).alias("word")).agg(
        bit_or(_bit_mask(column, BITS_PER_VALUE)).alias("bits")
    )
    bloom_filter.write.mode("overwrite").parquet(path)
    HadoopFiles(df.sparkSession).write_json(
        f"{path}/{_METADATA_FILE}", {"words": num_words, "bits": BITS_PER_VALUE}
    )


def with_membership(
    df: DataFrame, column: str, path: str, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that tests ``column`` against the stored Bloom filter.

    False positives are rare, and there are no false negatives.
    """
    metadata = HadoopFiles(df.sparkSession).read_json(f"{path}/{_METADATA_FILE}")
    bloom_filter = df.sparkSession.read.schema("word bigint, bits bigint").parquet(path)
    probed = lookup_join(
        df.withColumn("word", _word_index(column, metadata["words"])),
        bloom_filter,
        ["word"],
        "left",
    )
    unset_bits = _bit_mask(column, metadata["bits"]).bitwiseAND(
        bitwise_not(zeroifnull("bits"))
    )
    return probed.select(*df.columns, (unset_bits == 0).alias(output_column))
