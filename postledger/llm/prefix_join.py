"""Prefix matching of strings against a prefix table using a sort-merge range join.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
nested or disjoint. A sweep that pushes each prefix at the start of its interval and pops it at the
end therefore has exactly a key's prefixes on its stack when it reaches that key. The sweep is
partitioned into equal-sized ranges and only the stack is carried between them, so hot keys or
prefixes cannot cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    inline,
    lit,
    startswith,
    struct,
)

from postledger.operators.joins import lookup_join
from postledger.operators.ordered import as_of_join, with_running_aggregates
from postledger.sources.workspace import materialize

# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Compute the ``stack`` after each push from rows of a unique string ``prefix`` and ``value``.

    The stack height is the running sum of pushes and pops, and a prefix's parent is the most recent
    push one level lower. Parent links are resolved by pointer jumping, which doubles the resolved
    part of each stack per iteration.
    """
    keyed = prefixes.select(col("prefix").cast("binary").alias("prefix"), "value")
    endpoints = array(
        struct(col("prefix").alias("position"), lit(1).alias("step")),
        struct(
            concat("prefix", lit(_UPPER_BOUND_SUFFIX)).alias("position"),
            lit(-1).alias("step"),
        ),
    )
    events = with_running_aggregates(
        keyed.select("*", inline(endpoints)), [], ["position"], sums={"height": "step"}
    )
    pushes = materialize(events.filter("step = 1").select("prefix", "value", "height"))
    parents = pushes.selectExpr("height + 1 AS height", "prefix AS below")
    stacks = as_of_join(pushes, parents, ["height"], "prefix", "below").select(
        "prefix", "below", array(struct("prefix", "value")).alias("stack")
    )
    while True:
        stacks = materialize(stacks)
        if stacks.dropna(subset="below").isEmpty():
            return stacks.drop("below")
        ancestors = stacks.toDF("below", "further_below", "lower_stack")
        stacks = lookup_join(stacks, ancestors, ["below"], "left").select(
            "prefix",
            col("further_below").alias("below"),
            coalesce(concat("lower_stack", "stack"), "stack").alias("stack"),
        )


def with_prefix_matches(probes: DataFrame, key: Column, stacks: DataFrame) -> DataFrame:
    """Add ``matches``: the values of all prefixes of each probe's ``key``, shortest prefix first.

    Each probe is as-of joined to the stack of the latest preceding push, and prefixes that no
    longer match are filtered out. Unmatched probes are dropped.
    """
    joined = as_of_join(
        probes.withColumn("_key", key.cast("binary")), stacks, [], "_key", "prefix"
    )
    matching_entries = F.filter(
        "stack", lambda entry: startswith("_key", entry["prefix"])
    )
    matched = joined.select(*probes.columns, matching_entries["value"].alias("matches"))
    return matched.filter(array_size("matches") > 0)
