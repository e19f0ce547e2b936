"""Selection of high-quality documents by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted in one pass: one on the target
examples and one on the whole corpus. A document's log weight is its log-likelihood ratio under the
two models. Adding Gumbel noise and taking the top k gives a weighted sample of k documents without
replacement. No text is shuffled, and the model size depends only on the number of hash buckets.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from postledger.llm.batches import (
    SLICE_BYTES,
    byte_view,
    split_at_offsets,
    limit_arrow_batch_size,
    chunk_ranges_by_size,
    slices,
)
from postledger.llm.columns import sanitize_text
from postledger.operators.ordered import with_running_aggregates
from postledger.sources.workspace import materialize

_SPACE, _MARK, _LETTER = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _LETTER if byte >= 0x80 or chr(byte).isalnum() else _MARK
        )
        for byte in range(256)
    ],
    np.uint8,
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Log ratios are summed as integers, so a weight does not depend on how rows are batched.
_UNITS_PER_NAT = 1 << 24


class Resampling(NamedTuple):
    """Settings for model fitting and sampling.

    ``share`` is the fraction of documents to keep. It defaults to the fraction of positive labels,
    or 1 if there are no labels. The target model is fitted on at most ``max_examples`` positive
    ids, sampled by hash. The corpus model always covers every document. A bucket needs more than
    about ``smoothing`` occurrences in the examples before its ratio moves far from 1.
    """

    share: float | None = None
    max_examples: int = 200_000
    buckets: int = 1 << 16
    smoothing: float = 10.0
    seed: int = 0


def _extract_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram it ends, and the texts' token offsets.

    Tokens are runs of alphanumeric characters or runs of punctuation. Case is preserved, and all
    bigrams of a repeated token map to the same feature, so the model can learn all-caps text and
    word repetition.
    """
    data, offsets = byte_view(texts)
    kinds = _BYTE_KINDS[data]
    is_start = np.ones(len(data), bool)
    is_start[1:] = kinds[1:] != kinds[:-1]
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    is_token = kinds[starts] != _SPACE
    tokens = split_at_offsets(data, starts).filter(is_token).dictionary_encode()
    vocab = tokens.dictionary.to_numpy(zero_copy_only=False)
    unigrams = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
        tokens.indices.to_numpy()
    ]

    token_offsets = np.searchsorted(starts[is_token], offsets)
    previous = np.roll(unigrams, 1)
    previous[token_offsets[token_offsets < len(unigrams)]] = 1
    bigrams = np.where(previous == unigrams, 0, previous * _ODD_MULTIPLIER + unigrams)
    return (((np.stack([unigrams, bigrams]) >> 32) * buckets) >> 32).view(
        np.int64
    ), token_offsets


def _count_features(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    corpus_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in batches:
        for start, end in chunk_ranges_by_size(
            np.diff(byte_view(batch["text"])[1]), SLICE_BYTES
        ):
            features, offsets = _extract_features(batch["text"][start:end], buckets)
            is_example = batch["is_example"][start:end].to_numpy(zero_copy_only=False)
            target_features = features.compress(
                np.repeat(is_example, np.diff(offsets)), axis=1
            )
            corpus_counts += np.bincount(features.ravel(), minlength=buckets)
            target_counts += np.bincount(target_features.ravel(), minlength=buckets)
    seen = np.flatnonzero(corpus_counts)
    yield pa.record_batch(
        {"bucket": seen, "corpus": corpus_counts[seen], "target": target_counts[seen]}
    )


def _deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def _sample_ids(ids: DataFrame, settings: Resampling) -> DataFrame:
    """Sample the ids with the smallest hashes, pre-filtering so few rows reach the final task."""
    sample_key = _deterministic_uniform("doc_id", lit(settings.seed))
    oversample_fraction = (2 * settings.max_examples + 100) / max(ids.count(), 1)
    return (
        ids.filter(sample_key < oversample_fraction)
        .orderBy(sample_key)
        .limit(settings.max_examples)
    )


def fit_log_ratios(
    docs: DataFrame, examples: DataFrame, settings: Resampling
) -> np.ndarray:
    """Compute each bucket's log probability ratio of the ``examples`` documents to the corpus.

    The target model is smoothed towards the corpus model, so without examples every ratio is 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = _sample_ids(examples.select("doc_id").dropna().distinct(), settings)
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast(sample.withColumn("found", lit(True))), "doc_id", "left"
    )
    counts = (
        flagged_docs.select(
            sanitize_text("text").alias("text"), isnotnull("found").alias("is_example")
        )
        .mapInArrow(
            partial(_count_features, buckets=settings.buckets),
            "bucket long, corpus long, target long",
        )
        .groupBy("bucket")
        .agg(F.sum("corpus"), F.sum("target"))
        .toArrow()
    )
    seen, corpus_counts, target_counts = (
        column.to_numpy() for column in counts.columns
    )
    expected = corpus_counts * (target_counts.sum() / max(corpus_counts.sum(), 1))
    ratios = (target_counts + settings.smoothing) / (expected + settings.smoothing)
    log_ratios = np.zeros(settings.buckets)
    if len(seen):
        log_ratios[seen] = np.log(ratios / np.average(ratios, weights=corpus_counts))
    return log_ratios


def log_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Sum the log ratios of all n-grams in a text. Return 0 if it is null or has no tokens."""
    scaled_log_ratios = np.rint(log_ratios * _UNITS_PER_NAT).astype(np.int64)

    @arrow_udf("double")
    def importance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            features, offsets = _extract_features(texts, len(scaled_log_ratios))
            prefix_sums = np.append(
                0, np.cumsum(scaled_log_ratios[features].sum(axis=0))
            )
            yield pa.array(np.diff(prefix_sums[offsets]) / _UNITS_PER_NAT)

    return importance(sanitize_text(text))


class _SamplingPlan(NamedTuple):
    scores: DataFrame
    key: Column
    least_kept_key: float


def _plan_sampling(
    docs: DataFrame, labels: DataFrame, settings: Resampling
) -> _SamplingPlan:
    if settings.share is not None and not 0 <= settings.share <= 1:
        raise ValueError("share must lie between 0 and 1")
    labels = labels.select("doc_id", "quality").dropna()
    is_positive = col("quality") == 1
    weight = log_weight(
        "text", fit_log_ratios(docs, labels.filter(is_positive), settings)
    )
    noise = -log(-log(_deterministic_uniform("doc_id", "text", lit(settings.seed))))
    weighted = materialize(
        docs.select("doc_id", weight.alias("log_weight"), noise.alias("noise"))
    )
    scores = weighted.selectExpr(
        "doc_id", "log_weight", "log_weight + noise AS sampling_key"
    )

    fraction = settings.share
    if fraction is None:
        fraction = labels.agg(coalesce(avg(is_positive.cast("int")), lit(1.0))).first()[
            0
        ]
    keys = scores.select("sampling_key")
    ranked = with_running_aggregates(
        keys, [], [desc("sampling_key")], sums={"rank": lit(1)}
    )
    cutoff = ranked.filter(col("rank") == round(fraction * keys.count())).collect()
    return _SamplingPlan(
        scores, weight + noise, cutoff[0].sampling_key if cutoff else float("inf")
    )


def importance_scores(
    docs: DataFrame, labels: DataFrame, settings: Resampling = Resampling()
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sampling_key`` and a ``kept`` flag for every row.

    ``labels`` has columns ``doc_id`` and ``quality``, where 1 marks a target example; labels
    containing a null are ignored. Null and empty texts have weight 1, and a null id is scored like
    any other. The noise is derived from the id, text and seed, so results are deterministic and
    duplicate rows tie. All rows tied with the k-th are kept. Extra columns are ignored, and empty
    input gives an empty result.
    """
    plan = _plan_sampling(docs, labels, settings)
    return plan.scores.withColumn("kept", col("sampling_key") >= plan.least_kept_key)


def resample(
    docs: DataFrame, labels: DataFrame, settings: Resampling = Resampling()
) -> DataFrame:
    """Return the full rows kept by ``importance_scores``, rescoring them to avoid a shuffle."""
    plan = _plan_sampling(docs, labels, settings)
    return docs.filter(plan.key >= plan.least_kept_key)
