"""Synthetic documents, including edge cases that every operator must handle."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postledger.llm.columns import WORD_PATTERN
from postledger.sources.workspace import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
MIXED_SCRIPTS = (
    "İstanbul\u00a0ÄÖ 漢字。かな 🙂🙂 e\u0301\u2003x \x00\x1c\x85 it's <|endoftext|>  "
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "copies",
        "size",
        "key",
        "file",
        "host",
        "fingerprint",
        "first",
        "found",
    ),
    *(
        "kept",
        "noise",
        "weight",
        "target",
        "ids",
        "part",
        "payload",
        "removed",
        "n_words",
    ),
    *("_range", "a.b", "c`d"),
)


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zü"]

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in str(int(3000 ** rng.random()))
        )

    return " ".join(generate_word() + ("." if i % 9 == 8 else "") for i in range(words))


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r ", "b"),
        (4, "One", "b"),
        (5, "two WORDS", None),
        (6, prose(6), None),
        (None, prose(7), "a"),
        (8, prose(8), "b"),
        (8, prose(8), "b"),
        (9, prose(9), "a"),
        (9, prose(10), "b"),
        (11, prose(6), "c"),
        (-(2**63), MIXED_SCRIPTS, "c"),
        (2**63 - 1, "\n".join(prose(seed, 300) for seed in range(100, 300)), "c"),
        (None, None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows by the given columns, or by all columns if none are given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    for row in result.collect():
        assert [row[name] for name in CONFLICTING_COLUMNS] == len(
            CONFLICTING_COLUMNS
        ) * ["extra"]
