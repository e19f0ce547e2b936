"""Tests that sketch estimates are within their stated error bounds of the exact results."""

import bisect
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postledger.operators.bloom import with_membership, write_filter
from postledger.plans.consent.suppression import approx_suppression_filter
from postledger.plans.engagement.links import (
    approx_heavy_links,
    estimate_frequent_links,
)
from postledger.plans.engagement.reach import approx_reach_rollup
from postledger.plans.ingest.arrival import approx_ingest_lag_quantiles
from postledger.statements import load_statement
from tests.support.builders import read_table
from tests.support.results import collect_as_dict, rows, sql, values

EVENT_COPIES_SUBQUERY = f"({load_statement('event_copies')})"


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    exact_sql = """
        SELECT sg_user_id, grain, period_start, count(*) AS events, count(DISTINCT email) AS reach
        FROM (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
                   unnest([event_date, date_trunc('week', event_date),
                           date_trunc('month', event_date), NULL])::DATE AS period_start
            FROM mail_events_daily
        )
        WHERE event IN ('open', 'click') AND email IS NOT NULL AND sg_user_id IS NOT NULL
        GROUP BY ALL
    """
    actual = approx_reach_rollup(spark, data_dir)
    expected = values(sql(data_dir, exact_sql), *actual.columns)
    for row, expected_row in zip(
        values(actual, *actual.columns), expected, strict=True
    ):
        assert row[:-1] == expected_row[:-1]
        assert row[-1] == pytest.approx(expected_row[-1], rel=0.05)


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT publish_time::DATE AS day,
               list_sort(list(floor((epoch_us(publish_time) - epoch_us(timestamp)) / 1e6))) AS lags
        FROM {EVENT_COPIES_SUBQUERY} WHERE timestamp IS NOT NULL GROUP BY day
    """
    lags_by_day = {row["day"]: row["lags"] for row in rows(sql(data_dir, exact_sql))}
    for row in rows(approx_ingest_lag_quantiles(spark, data_dir)):
        lags = lags_by_day.pop(row["publish_date"])
        assert row["copies"] == len(lags)
        for percentile in (50, 95, 99):
            lag = row[f"p{percentile}_seconds"]
            tolerance = 0.002 * len(lags) + 1
            min_rank = lags.index(lag) + 1
            max_rank = bisect.bisect_right(lags, lag)
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(lags)
                <= max_rank + tolerance
            )
    assert not lags_by_day


def check_heavy_hitter_links(actual, click_counts):
    total = click_counts.total()
    estimates = collect_as_dict(actual, "url", "estimated_clicks")
    assert set(values(actual, "total_clicks")) == {total}
    assert {
        url for url, count in click_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for url, estimate in estimates.items():
        assert click_counts[url] >= 0.001 * total
        assert abs(estimate - click_counts[url]) <= 0.001 * total


def test_heavy_hitter_links_are_within_error_bounds(spark, data_dir):
    events = read_table(data_dir, "mail_events_daily")
    click_counts = Counter(
        e["url"] for e in events if e["event"] == "click" and e["url"] is not None
    )
    check_heavy_hitter_links(
        approx_heavy_links(spark, data_dir).toArrow(), click_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    clicks = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "'click' AS event",
        "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1010 = 1 THEN 'light' "
        "WHEN id % 3 = 0 THEN '' ELSE string(id) END AS url",
    )
    check_heavy_hitter_links(
        estimate_frequent_links(clicks).toArrow(),
        Counter(clicks.toArrow()["url"].to_pylist()),
    )


def test_suppression_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    exact_sql = f"""
        SELECT lower(trim(email, ' ')) AS address, count(DISTINCT sg_message_id) AS messages,
               coalesce(bool_or(lower(trim(email, ' ')) IN (
                   SELECT lower(trim(email, ' ')) FROM mail_events_daily
                   WHERE event IN ('spamreport', 'unsubscribe')
                      OR event = 'bounce' AND status ^@ '5'
               )), false) AS flagged
        FROM {EVENT_COPIES_SUBQUERY} WHERE event = 'processed' AND address <> '' GROUP BY address
    """
    actual = approx_suppression_filter(spark, data_dir).toArrow()
    expected = sql(data_dir, exact_sql)
    assert collect_as_dict(actual, "address", "messages") == collect_as_dict(
        expected, "address", "messages"
    )
    flagged, suppressed = (
        {r["address"] for r in rows(t) if r["flagged"]} for t in (actual, expected)
    )
    assert suppressed <= flagged
    assert len(flagged - suppressed) <= 0.01 * (actual.num_rows - len(suppressed)) + 3


def test_persisted_bloom_filter_is_compact_and_contains_only_integers(spark, tmp_path):
    addresses = spark.range(130_000).selectExpr(
        "id < 30000 AS stored", "concat(id, '@x.example') AS text"
    )
    write_filter(addresses.filter("stored"), "text", str(tmp_path))
    hits = with_membership(addresses, "text", str(tmp_path), "hit").filter("hit")
    counts = collect_as_dict(hits.groupBy("stored").count(), "stored", "count")
    assert counts[True] == 30_000 and counts[False] < 300
    bitset_words = pq.read_table(tmp_path)
    assert bitset_words.num_rows <= 10_001 and set(
        map(str, bitset_words.schema.types)
    ) == {"int64"}
