"""Boilerplate removal and document quality filters, using only built-in DataFrame functions.

A line is boilerplate if it appears in more than a fixed number of a host's documents, regardless of
host size. Lines are normalised and hashed map-side, so only hashes are shuffled for counting. A
document is rejected if too little text remains after boilerplate removal, or if it fails the base
rules by being too short or too repetitive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postledger.functions.sharing import evaluate_once
from postledger.llm.columns import WORD_PATTERN, digest, sanitize_text, words
from postledger.operators.joins import (
    SizedTable,
    lookup_join,
    materialize_with_size,
    salted_lookup_join,
)
from postledger.sources.workspace import materialize, new_scratch_folder, stored

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
_POSITION_BITS = 31
_TEXT_KEYS = ["host", "text_key"]
_LINE_KEYS = ["host", "line"]


class QualityThresholds(NamedTuple):
    """Thresholds for boilerplate detection and document filtering.

    A line is removed if it appears in more than ``max_line_documents`` of a host's documents. To
    keep more lines on large hosts, set ``max_line_share``, a fraction that must also be exceeded.
    A document is rejected if less than ``min_share_left`` of its normalised characters remain. Two
    texts are near duplicates if each has at least ``near_copy_percent`` of the other's normalised
    length and of its distinct three-word shingles.
    """

    max_line_documents: int = 4
    max_line_share: float = 0.0
    min_share_left: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    near_copy_percent: int = 80


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a shingle that occurs more than once.

    Hashes and positions are packed into longs and sorted to find the few candidate repeats.
    Only those candidates are then sorted and compared by their words.
    """

    def get_shingle(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(WINDOW_WORDS)]

    def find_duplicates(items: Column, key_fn) -> Column:
        def filter_adjacent_matches(sorted_items: Column) -> Column:
            return F.filter(
                sorted_items,
                lambda item, index: (
                    key_fn(item) == key_fn(get(sorted_items, index + 1))
                )
                | (key_fn(item) == key_fn(get(sorted_items, index - 1))),
            )

        return evaluate_once(sort_array(items), filter_adjacent_matches)

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(xxhash64(*get_shingle(start)), _POSITION_BITS).bitwiseOR(
            start.cast("long")
        )

    def resolve_shingle(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_shingle(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(tokens) - WINDOW_WORDS)
    candidates = find_duplicates(
        transform(starts, pack_hash_and_position),
        lambda packed: shiftright(packed, _POSITION_BITS),
    )
    repeats = find_duplicates(
        transform(candidates, resolve_shingle), lambda shingle: shingle["words"]
    )
    covered_positions = transform(
        repeats["start"], lambda start: sequence(start, start + WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(tokens) > WINDOW_WORDS, count).otherwise(0)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts for the full text, all 0 if it is null or empty.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    """

    def compute_counts(full_text: Column, tokens: Column) -> Column:
        word_lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        fields = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": size(regexp_extract_all(full_text, lit(SYMBOL_PATTERN), 0)),
            "n_dup_lines": evaluate_once(
                word_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return evaluate_once(
        sanitize_text(text),
        lambda full_text: evaluate_once(
            words(full_text), lambda tokens: compute_counts(full_text, tokens)
        ),
    )


def _hashed_lines(text: Column) -> Column:
    """Return each line's hash and length after normalising: lowercase, no whitespace, numbers as 0."""
    normalised = regexp_replace(lower(text), r"[\x20\x09\x0B-\x0D]+", "")
    return transform(
        split(regexp_replace(normalised, "[0-9]+", "0"), "\n"),
        lambda line: struct(xxhash64(line).alias("line"), length(line).alias("chars")),
    )


def _hashed_windows(text: Column) -> Column:
    """Hash a text's distinct lowercased shingles. A text shorter than a shingle counts as one."""

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - WINDOW_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(tokens, start, WINDOW_WORDS))
        )

    return array_distinct(evaluate_once(words(lower(text)), hash_shingles))


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Return hashed ``lines``, ``total`` length and row ``count`` per ``host`` and ``text_key``."""
    hashed_texts = texts.select(*_TEXT_KEYS, _hashed_lines(col("text")).alias("lines"))
    distinct_texts = hashed_texts.groupBy(*_TEXT_KEYS).agg(
        first("lines").alias("lines"), F.count("*").alias("count")
    )
    total_chars = aggregate("lines.chars", lit(0), lambda acc, chars: acc + chars)
    folder = new_scratch_folder(texts.sparkSession, "line-hashes")
    return stored(distinct_texts.withColumn("total", total_chars), folder)


def _repeated_lines(
    distinct_texts: DataFrame, text_lines: DataFrame, limits: QualityThresholds
) -> SizedTable:
    """Return each ``host`` and ``line`` whose document frequency (``count``) exceeds its ``limit``."""
    host_sizes = materialize_with_size(
        distinct_texts.groupBy("host").agg(F.count("*").alias("host_texts"))
    )
    line_counts = (
        text_lines.groupBy(*_LINE_KEYS)
        .count()
        .filter(col("count") > limits.max_line_documents)
    )
    relative_limit = limits.max_line_share * col("host_texts")
    limit = greatest(lit(limits.max_line_documents), relative_limit)
    return materialize_with_size(
        salted_lookup_join(materialize(line_counts), host_sizes, ["host"])
        .select(*_LINE_KEYS, "count", limit.alias("limit"))
        .filter(col("count") > col("limit"))
    )


def _near_duplicate_lines(
    texts: DataFrame,
    text_lines: DataFrame,
    repeated_lines: SizedTable,
    limits: QualityThresholds,
) -> SizedTable:
    """Return lines that exceed their limit only because of near duplicates of their first text."""

    def meets_overlap_threshold(overlap: Column, *sizes: Column | str) -> Column:
        max_size = greatest(*sizes).cast("long")
        return 100 * overlap.cast("long") >= limits.near_copy_percent * max_size

    def find_lines_within_limit(duplicates: DataFrame) -> SizedTable:
        duplicate_counts = duplicates.groupBy(*_LINE_KEYS, "count", "limit").agg(
            F.count("*").alias("copies")
        )
        is_within_limit = col("count") - col("copies") <= col("limit")
        return materialize_with_size(
            duplicate_counts.filter(is_within_limit).select(*_LINE_KEYS)
        )

    def join_on_line(df: DataFrame, lookup: SizedTable) -> DataFrame:
        return salted_lookup_join(df, lookup, _LINE_KEYS, counts=repeated_lines.rows)

    occurrences = join_on_line(text_lines, repeated_lines)
    first_texts = occurrences.groupBy(*_LINE_KEYS).agg(
        F.min("text_key").alias("first_key"),
        min_by("total", "text_key").alias("first_total"),
    )
    length_cols = ("total", "first_total")
    length_matches = join_on_line(
        occurrences, materialize_with_size(first_texts)
    ).filter(
        (col("text_key") != col("first_key"))
        & meets_overlap_threshold(least(*length_cols), *length_cols)
    )
    # The length filter rules out most lines, so shingles are compared only for the remaining texts.
    candidate_pairs = materialize(
        join_on_line(length_matches, find_lines_within_limit(length_matches))
    )
    pair_keys = ["text_key", "first_key"]
    candidate_keys = materialize_with_size(
        candidate_pairs.select(explode(array(*pair_keys)).alias("text_key")).distinct()
    )
    shingles = materialize(
        lookup_join(
            texts.select("text_key", "text"),
            candidate_keys.for_join,
            ["text_key"],
            "semi",
        )
        .dropDuplicates(["text_key"])
        .select("text_key", _hashed_windows(col("text")).alias("windows"))
    )
    first_shingles = shingles.toDF("first_key", "first_windows").join(
        candidate_pairs.select("first_key").distinct(), "first_key", "semi"
    )
    paired_shingles = salted_lookup_join(
        candidate_pairs.select(*pair_keys).distinct().join(shingles, "text_key"),
        materialize_with_size(first_shingles),
        ["first_key"],
    )
    shingle_cols = ("windows", "first_windows")
    near_duplicates = paired_shingles.filter(
        meets_overlap_threshold(
            size(array_intersect(*shingle_cols)), *map(size, shingle_cols)
        )
    )
    return find_lines_within_limit(
        candidate_pairs.join(near_duplicates.select(*pair_keys), pair_keys)
    )


def _frequent_lines(
    texts: DataFrame, distinct_texts: DataFrame, limits: QualityThresholds
) -> SizedTable:
    """Return each ``host`` and ``line`` above the limits, with its document frequency (``count``)."""
    non_blank_lines = F.filter("lines", lambda line: line["chars"] > 0)
    line_hash = explode(array_distinct(non_blank_lines["line"])).alias("line")
    text_lines = distinct_texts.select(*_TEXT_KEYS, "total", line_hash)
    repeated_lines = _repeated_lines(distinct_texts, text_lines, limits)
    exempt_lines = _near_duplicate_lines(texts, text_lines, repeated_lines, limits)
    return materialize_with_size(
        lookup_join(
            repeated_lines.rows.drop("limit"), exempt_lines.for_join, _LINE_KEYS, "anti"
        )
    )


def _find_boilerplate(
    texts: DataFrame, distinct_texts: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return boilerplate line positions and the fraction retained for each affected distinct text."""
    frequent_lines = _frequent_lines(texts, distinct_texts, limits)
    occurrences = (
        distinct_texts.select(
            *_TEXT_KEYS, "total", posexplode("lines").alias("position", "found")
        )
        .select("*", "found.*")
        .filter("chars > 0")
    )
    boilerplate = salted_lookup_join(
        occurrences, frequent_lines, _LINE_KEYS, counts=frequent_lines.rows
    )
    return boilerplate.groupBy(*_TEXT_KEYS).agg(
        collect_list("position").alias("removed"),
        (1 - F.sum("chars") / F.max("total")).alias("share_left"),
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )


def _evaluate_quality(
    docs: DataFrame, host: Column | str, limits: QualityThresholds
) -> DataFrame:
    text = sanitize_text("text")
    texts = docs.select(struct("*"), "doc_id", host, text, digest(text))
    texts = texts.toDF("row", "doc_id", "host", "text", "text_key")
    # Unlike a projection, a generator stops downstream filters from recomputing the statistics.
    texts_with_stats = texts.select("*", inline_outer(array(text_statistics("text"))))
    stat_cols = texts_with_stats.columns[len(texts.columns) :]
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * col("n_words")
    )
    retained_fraction = coalesce("share_left", lit(1.0))
    distinct_texts = _distinct_texts(texts)
    boilerplate = _find_boilerplate(texts, distinct_texts, limits)
    return salted_lookup_join(
        texts_with_stats, boilerplate, _TEXT_KEYS, "left", counts=distinct_texts
    ).select(
        "doc_id",
        *stat_cols,
        base_failed.alias("base_failed"),
        (~base_failed & (retained_fraction >= limits.min_share_left)).alias("kept"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed_lines"),
        retained_fraction.alias("share_left"),
        _remove_lines(col("text"), col("removed")).alias("clean_text"),
        "row",
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``kept``,
    ``n_removed_lines``, ``share_left`` and ``clean_text`` for every row.

    Identical texts on a host, including duplicate rows, count as one document, so duplication alone
    does not make a text boilerplate. Among the texts containing a line, the one with the smallest
    digest and its near duplicates also count as one, leaving such groups to deduplication.

    IDs may be null, and a null host forms its own group. Null text is treated as empty and fails
    the base rules. Blank lines are preserved, other columns are ignored, and empty input gives an
    empty result. Texts are shuffled only to compare near-duplicate candidates, or if
    ``clean_text`` is used.
    """
    return _evaluate_quality(docs, host, limits).drop("row")


def clean_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with cleaned ``text`` and all other columns."""
    accepted_docs = _evaluate_quality(docs, host, limits).filter("kept")
    cleaned_docs = accepted_docs.select(
        col("row").withField("text", col("clean_text")).alias("row")
    )
    return cleaned_docs.select("row.*")
