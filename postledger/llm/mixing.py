"""Mixing sources to target weights by systematic sampling.

Each document's expected copy count is ``target / source size``. These counts are accumulated in a
running sum per source, starting from one random offset, and a document is emitted once for every
integer its step crosses. Each document therefore gets its expected count, rounded up or down.
Documents are sorted by size, which keeps a source's word count within one document of its target.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    get,
    isnan,
    least,
    lit,
    pmod,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from postledger.llm.columns import sanitize_text, words
from postledger.llm.rows import repeat_rows, row_key
from postledger.operators.joins import (
    lookup_join,
    materialize_with_size,
    salted_lookup_join,
)
from postledger.operators.ordered import with_running_aggregates
from postledger.sources.workspace import materialize

# Expected copy counts are summed in fixed point at this scale, so sums are order-independent.
_UNITS_PER_COPY = 10**12


class Budget(NamedTuple):
    """Sizes the mix at ``share`` times the corpus word count, up to ``max_epochs`` per source."""

    share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    order = [asc_nulls_last("source")]
    ranked = with_running_aggregates(
        sources, [], order, sums={"rank": lit(1)}, include_current=False
    )
    weights = lit([float(weight) for weight in cycle])
    weight_index = (col("rank") % len(cycle)).cast("int")
    return ranked.select("source", get(weights, weight_index).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, budget: Budget) -> DataFrame:
    """Add a ``target`` word count to rows of ``source`` and ``source_size``.

    The budget is allocated by water-filling: it is split by weight, and any excess over a source's
    cap is redistributed until the uncapped sources share one level of words per unit weight.
    Treating the first k sources to reach their caps as saturated gives a lower bound on that level,
    and the bound is exact for the correct k.
    """
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(sizes, source_weights, ["source"], "left").withColumn(
            "limit", col("source_size") * float(budget.max_epochs)
        )
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cumulative = with_running_aggregates(
        sources.dropna(subset="weight"),
        [],
        [col("limit") / col("weight"), "source"],
        sums={"full_words": "limit", "full_weight": "weight"},
        include_current=False,
    )
    remaining_words = budget.share * lit(total_size) - col("full_words")
    remaining_weight = lit(total_weight) - col("full_weight")
    level = (
        cumulative.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = least("limit", level * zeroifnull("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _build_mix_plan(docs: DataFrame, weights: DataFrame, budget: Budget) -> DataFrame:
    word_count = size(words(sanitize_text("text"))).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size"), row_key())
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize_with_size(source_targets(source_sizes, weights, budget))
    expected_units = zeroifnull(try_divide("target", "source_size")) * _UNITS_PER_COPY
    doc_steps = salted_lookup_join(doc_sizes, targets, ["source"]).withColumn(
        "step", expected_units.cast("decimal(24, 0)")
    )
    order = ["size", xxhash64("row_key", lit(budget.seed))]
    cumulative = with_running_aggregates(
        doc_steps, ["source"], order, sums={"reached": "step"}
    )
    offset = pmod(xxhash64("source", lit(budget.seed)), _UNITS_PER_COPY)
    copies_sql = (
        f"reached div {_UNITS_PER_COPY} - (reached - step) div {_UNITS_PER_COPY}"
    )
    return cumulative.withColumn("reached", col("reached") + offset).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        expr(f"{copies_sql} AS copies"),
        "row_key",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source
    ``target`` and number of ``copies`` in the mix.

    ``weights`` has columns ``source`` and ``weight``; if a source has several, the largest is used.
    A null source is treated like any other. Sources with no positive weight or no words get zero
    copies. Null or empty text has size 0. Every row counts as a document, including null ids,
    duplicate ids and duplicate rows. Ties on size are broken by row digest, so results are
    deterministic. Each source's running sum is distributed across tasks, so it can be any size.
    Empty input gives an empty result.
    """
    return _build_mix_plan(docs, weights, budget).drop("row_key")


def mix(docs: DataFrame, weights: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, preserving all columns regardless of name."""
    copy_counts = (
        _build_mix_plan(docs, weights, budget)
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(docs, copy_counts)
