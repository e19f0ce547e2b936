"""Tests that ordered operators and joins stay exact while distributing hot keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from postledger.operators import joins
from postledger.operators.joins import (
    lookup_join,
    many_to_many_join,
    semi_join,
    materialize_with_size,
    salted_lookup_join,
)
from postledger.operators.ordered import (
    as_of_join,
    with_running_aggregates,
    with_session_start,
)
from postledger.operators.percentiles import exact_percentiles
from postledger.operators.repeating import replicate_rows
from postledger.sources.workspace import create_local_df, stored
from tests.support.builders import at
from tests.support.results import assert_same_rows, get_executed_plan, rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = 6 * ["hot"] + [None, "a", "b", "z"]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(spark, keys, include_current):
    rng = random.Random(0)
    data = [
        (rng.choice(KEYS), step, rng.choice([None, *range(-99, 99)]))
        for step in range(600)
    ]
    df = create_local_df(spark, data, "key string, step int, value int")
    actual = with_running_aggregates(
        df,
        keys,
        [desc("step")],
        sums={"total": "value"},
        minima={"least": "value"},
        maxima={"most": "value"},
        include_current=include_current,
    )
    window = Window.partitionBy(*keys).orderBy(desc("step"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)).alias("total"),
        F.min("value").over(window).alias("least"),
        F.max("value").over(window).alias("most"),
    )
    assert_same_rows(actual, expected)


def test_running_aggregates_distribute_hot_key_across_tasks(spark):
    actual = with_running_aggregates(
        spark.range(1000).withColumn("key", lit(1)), ["key"], ["id"], sums={"n": "id"}
    )
    assert (
        len(
            {
                row["task"]
                for row in rows(actual.withColumn("task", spark_partition_id()))
            }
        )
        > 1
    )


@pytest.mark.parametrize("strict", [True, False])
def test_as_of_join_matches_latest_right_row(spark, strict):
    rng = random.Random(1)
    left_rows = [(rng.choice(KEYS), rng.randrange(60)) for _ in range(300)]
    right_rows = [
        (rng.choice(KEYS), rng.randrange(60), rng.choice("xy")) for _ in range(50)
    ]
    joined = as_of_join(
        create_local_df(spark, left_rows, "key string, asked int"),
        create_local_df(spark, right_rows, "key string, marked int, label string"),
        ["key"],
        "asked",
        "marked",
        strict=strict,
    )
    actual = values(joined, "key", "asked", "marked", "label")
    assert len(actual) == len(left_rows)
    for key, as_of, *matched in actual:
        candidates = [
            [time, label]
            for k, time, label in right_rows
            if k == key and time + strict <= as_of
        ]
        assert matched == max(candidates, default=[None, None])


def test_session_gap_threshold_is_inclusive(spark):
    times = [
        at(f"2024-06-08 {time}")
        for time in ("09:59", "10:00", "10:30", "11:00:01", "11:20")
    ]
    events = create_local_df(
        spark, [("a", time) for time in times], "key string, time timestamp"
    )
    sessions = with_session_start(events, ["key"], "time", timedelta(minutes=30))
    assert values(sessions, "session_start") == 3 * [times[0]] + 2 * [times[3]]


def test_replicate_rows_handles_arbitrary_counts(spark):
    counts = create_local_df(
        spark, [(count,) for count in (None, -1, 0, 1, 4096, 9000)], "times long"
    )
    actual = values(replicate_rows(counts, col("times"), "copy"), "times", "copy")
    assert actual == [(count, i + 1) for count in (1, 4096, 9000) for i in range(count)]


def test_exact_percentiles_use_nearest_rank(spark):
    data = [("many", value) for value in range(1, 301)] + [
        (None, 5),
        (None, 5),
        (None, 9),
    ]
    df = create_local_df(spark, data, "key string, value int")
    actual = exact_percentiles(df, ["key"], "value", {"p7": 7, "p66": 66, "p67": 67})
    assert values(actual, *actual.columns) == [
        ("many", 300, 21, 198, 201),
        (None, 3, 5, 5, 9),
    ]


def test_lookup_join_on_own_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    facts = spark.range(0, 100_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("x")
    )
    min_by_key = facts.groupBy("key").agg(F.min("x").alias("least"))
    counts_above_min = (
        lookup_join(facts, min_by_key, ["key"])
        .groupBy("key")
        .agg(count_if(col("x") > col("least")))
    )
    assert "skew=true" in get_executed_plan(counts_above_min)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_and_distributes_duplicates(spark, how):
    keys = 3000 * [None] + 2000 * ["unknown"] + [str(i) for i in range(1000)]
    facts = create_local_df(spark, [(key,) for key in keys], "key string").repartition(
        6
    )
    labels = create_local_df(
        spark, [(None, 1), (None, 2), ("7", 3), ("x", 4)], "key string, label int"
    )
    actual = salted_lookup_join(facts, labels, ["key"], how)
    assert_same_rows(actual, lookup_join(facts, labels, ["key"], how))
    rows_with_partition = rows(actual.withColumn("task", spark_partition_id()))
    assert len({row["task"] for row in rows_with_partition if row["key"] is None}) > 1


def test_many_to_many_join_matches_plain_join_and_distributes_hot_key(spark):
    left = create_local_df(
        spark, [(key, n) for key in KEYS for n in range(7)], "key string, l int"
    )
    right = create_local_df(
        spark, [(key, n) for key in KEYS[:-1] for n in range(5)], "key string, r int"
    )
    actual = many_to_many_join(left, right, ["key"], tile_rows=8)
    assert_same_rows(actual, left.join(right, "key"))
    assert (
        len(
            set(
                values(
                    actual.filter("key = 'hot'").select(
                        spark_partition_id().alias("t")
                    ),
                    "t",
                )
            )
        )
        > 1
    )


@pytest.mark.parametrize(
    ("count", "pushed"), [(3, "In(key"), (1500, "GreaterThanOrEqual(key,10)")]
)
def test_semi_join_pushes_down_key_filter(spark, tmp_path, count, pushed):
    keys = spark.range(5000).select(nullif("id", lit(0)).alias("key"))
    filter_keys = [None, *range(10, 10 + 2 * count, 2)]
    table = stored(keys, str(tmp_path))
    actual = semi_join(
        table, create_local_df(spark, [(key,) for key in 2 * filter_keys], "key long")
    )
    assert values(actual, "key") == [*filter_keys[1:], None]
    assert pushed in get_executed_plan(actual)


def test_materialized_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    dimension = materialize_with_size(spark.range(100))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", dimension.size_bytes)
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(500).join(dimension.for_join, "id")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", dimension.size_bytes - 1)
    assert "Broadcast" not in get_executed_plan(
        spark.range(500).join(dimension.for_join, "id")
    )
