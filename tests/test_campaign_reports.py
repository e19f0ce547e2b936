"""Tests for campaign report business rules, using hand-computed expected values."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from postledger.operators import upserts
from postledger.plans.campaigns import reports
from postledger.plans.campaigns.aligned import build_aligned_summary
from postledger.plans.campaigns.reports import CampaignReports
from postledger.plans.campaigns.rolling_totals import RollingTotals
from postledger.plans.campaigns.settings import DEFAULT_SETTINGS, ReportSettings
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.sliced_table import daily_table
from postledger.statements import load_statement
from tests.support.builders import at, make_daily_df, list_data_files, event
from tests.support.faults import stopped_at
from tests.support.results import assert_same_rows, get_executed_plan, rows, sql, values


def make_may_event(event_type, day, name="spring", campaign=1, time="00:00", **fields):
    campaign_fields = {
        "marketing_campaign_id": campaign,
        "marketing_campaign_name": name,
    }
    return event(event_type, f"2024-05-{day:02} {time}", **campaign_fields, **fields)


def make_reports(spark, *events):
    return CampaignReports(make_daily_df(spark, list(events)), DEFAULT_SETTINGS)


@pytest.mark.parametrize(
    ("as_of", "zone", "last_day"),
    [
        ("2024-05-29 00:00", "Asia/Tokyo", 28),
        ("2024-05-29 15:00", "Asia/Tokyo", 29),
        ("2024-05-29 00:00", "UTC", 29),
        ("2024-05-29 00:00", "America/New_York", 28),
        ("2024-05-29 04:00", "America/New_York", 29),
    ],
)
def test_last_day_is_utc_date_of_local_midnight(as_of, zone, last_day):
    settings = ReportSettings(at(as_of), zone, lookback_days=20)
    assert (settings.first_day.day, settings.last_day.day) == (last_day - 20, last_day)


def test_settings_reject_naive_as_of_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        ReportSettings(datetime(2024, 5, 29))


def test_event_types_first_seen_after_issue_date_appear_only_in_aligned_summary(spark):
    after_local_midnight = [
        make_may_event(event_type, 1, time="15:00")
        for event_type in ("delivered", "bounce")
    ]
    events = [
        make_may_event("processed", 1),
        make_may_event("dropped", 1),
        make_may_event("dropped", 9),
        *after_local_midnight,
    ]
    summary = make_reports(spark, *events).summary()
    assert values(summary, "delivered", "dropped", "bounce", "received") == [
        (0, 2, 0, None)
    ]
    aligned_summary = build_aligned_summary(
        make_daily_df(spark, events), DEFAULT_SETTINGS
    )
    assert values(aligned_summary, "delivered", "dropped", "bounce") == [(1, 2, 1)]


def test_opens_are_counted_through_seven_days_after_issue_with_no_lower_bound(spark):
    opens = [make_may_event("open", day, name=None) for day in (1, 17, 18)]
    campaign_reports = make_reports(spark, make_may_event("processed", 10), *opens)
    assert values(campaign_reports.engagement_events(), "days") == [-9, 7]
    metrics = values(
        campaign_reports.summary(), "open_count", "open_uu", "click_count", "click_uu"
    )
    assert metrics == [(2, 0, None, None)]


def test_recent_campaign_is_reported_through_last_day(spark):
    summary = make_reports(
        spark, make_may_event("processed", 26, campaign=None)
    ).summary()
    actual = values(summary, "target_last_date", "days", "pediod_date")
    assert actual == [(date(2024, 5, 28), 2, date(2024, 6, 2))]


def test_campaign_id_with_two_names_double_counts_clicks(spark):
    clicks = [
        make_may_event("click", 3, email="a", url="x?1"),
        make_may_event("click", 4, email="a", url="x?2?3"),
    ]
    campaign_reports = make_reports(
        spark,
        make_may_event("processed", 1),
        make_may_event("processed", 2, name="renamed"),
        *clicks,
    )
    assert values(campaign_reports.summary(), "click_count", "click_uu") == 2 * [(4, 1)]
    assert values(
        campaign_reports.click_ranking(), "url_path", "url_query", "count"
    ) == 2 * [("x", "2", 4)]
    daily_totals = values(
        campaign_reports.daily_click_totals(),
        "url_query",
        "days",
        "count",
        "total_count",
        "total_uu",
    )
    assert daily_totals == [
        ("1", 1, 1, 2, 1),
        ("1", 2, 1, 2, 1),
        ("2", 2, 1, 4, 1),
        ("2", 3, 1, 4, 1),
    ]


def test_write_reports_output_matches_reference_sql(spark, awkward_dir, tmp_path):
    reports.write_reports(
        inputs.load_daily_events(spark, awkward_dir), DEFAULT_SETTINGS, str(tmp_path)
    )
    for table, name in [
        ("summary", "campaign_summary"),
        ("detail", "event_detail"),
        ("click_ranking", "click_ranking"),
    ]:
        actual_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert_same_rows(actual_df, sql(awkward_dir, load_statement(name)))


def test_reports_are_sorted_in_display_order(spark, awkward_dir):
    events_descending = ["open", "click_detail", "click"]
    sort_keys = {
        reports.campaign_summary: lambda row: (),
        reports.click_ranking: lambda row: (-row["count"], -row["uu"]),
        reports.event_detail: lambda row: (
            events_descending.index(row["event"]),
            (row["url_path"] is not None, row["url_path"]),
            row["date"],
        ),
    }
    for report, sort_key in sort_keys.items():
        actual_rows = rows(report(spark, awkward_dir))
        keys = [
            (row["issue_date"], row["marketing_campaign_name"], sort_key(row))
            for row in actual_rows
        ]
        assert keys == sorted(keys)


def test_reports_prune_partitions_and_columns(spark, tmp_path):
    table = daily_table(spark, str(tmp_path))
    table.overwrite(
        make_daily_df(
            spark,
            [
                make_may_event("processed", 1),
                make_may_event("open", 2),
                make_may_event("open", 30),
            ],
        )
    )
    plan = get_executed_plan(CampaignReports(table.read(), DEFAULT_SETTINGS).summary())
    assert re.search(r"PartitionFilters: \[[^\]]*event_date[^\]]*2023-06-27", plan)
    assert "PushedFilters: [In(event, [click,open])" in plan
    expected_schema = "struct<timestamp:timestamp,event:string,email:string,marketing_campaign_id:bigint>"
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {expected_schema}


@pytest.mark.parametrize(
    "report", [CampaignReports.detail, CampaignReports.click_ranking]
)
def test_recipients_are_filtered_by_period_before_shuffle_without_sort_aggregate(
    spark, sample_dir, report
):
    campaign_reports = CampaignReports(
        inputs.load_daily_events(spark, sample_dir), DEFAULT_SETTINGS
    )
    plan = get_executed_plan(report(campaign_reports)).partition("Initial Plan")[0]
    assert not re.search(r"SortAggregate.*email", plan)
    recipient_shuffle = re.search(
        r"Exchange hashpartitioning\([^\n]*email.*?FileScan", plan, re.DOTALL
    )
    assert re.search(r"LeftSemi.*<= pediod_date", recipient_shuffle[0])
    assert len(re.findall(r"FileScan parquet \[[^\]]*email", plan)) == 1


def test_advance_reads_only_partitions_entering_or_leaving_window(spark, tmp_path):
    history = [(1, "a"), (1, "b"), (2, "c"), (3, "a"), (4, "c"), (4, "d"), (5, "b")]
    daily_df = make_daily_df(
        spark, [make_may_event("open", day, email=email) for day, email in history]
    )
    totals = RollingTotals(spark, str(tmp_path), lookback_days=2)
    totals.advance_to(daily_df, date(2024, 5, 3))
    # Corrupt a partition that stays inside the window so that any attempt to read it fails.
    for file in list_data_files(tmp_path / "tallies/event_date=2024-05-03"):
        file.write_bytes(b"unreadable")
    files_before = list_data_files(tmp_path)
    for day, expected in [(4, (4, 3)), (5, (4, 4))]:
        totals.advance_to(daily_df, date(2024, 5, day))
        assert values(totals.read(), "events", "uu") == [expected]
    assert files_before < list_data_files(tmp_path)


def test_rolling_totals_update_incrementally_and_recover_from_failure(spark, tmp_path):
    history = [
        (1, 1, "a"),
        (1, 1, "b"),
        (1, 2, "a"),
        (2, 1, "a"),
        (1, 4, "c"),
        (3, 4, None),
        (4, 3, "a"),
    ]
    daily_df = make_daily_df(
        spark,
        [
            make_may_event("open", day, campaign=c, email=email)
            for c, day, email in history
        ],
    )
    totals = RollingTotals(spark, str(tmp_path), lookback_days=2)
    totals.advance_to(daily_df, date(2024, 5, 3))

    new_day = date(2024, 5, 4)
    new_day_df = daily_df.filter(col("event_date") == new_day)
    with stopped_at(ProgressStore, "record"):
        totals.advance_to(new_day_df, new_day)
    totals.advance_to(new_day_df, new_day)
    actual_df = totals.read().withColumn("first", F.day("first_date"))
    expected = [(1, 2, 2, 2), (3, 1, 0, 4), (4, 1, 1, 3)]
    assert (
        values(actual_df, "marketing_campaign_id", "events", "uu", "first") == expected
    )

    files_before = list_data_files(tmp_path)
    totals.advance_to(daily_df, new_day)
    assert list_data_files(tmp_path) == files_before
    totals.advance_to(daily_df, date(2024, 5, 6))
    assert values(totals.read(), "marketing_campaign_id", "events") == [(1, 1), (3, 1)]


def test_rolling_totals_match_full_recompute_after_every_advance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", (1, 2))
    rng = random.Random(0)
    history = [
        (rng.randrange(4), rng.randint(1, 7), rng.choice([*"abcd", None]))
        for _ in range(45)
    ]
    daily_df = make_daily_df(
        spark,
        [make_may_event("open", day, campaign=c, email=e) for c, day, e in history],
    )
    totals = RollingTotals(spark, str(tmp_path), lookback_days=1, buckets=2)
    for last_day in range(2, 8):
        totals.advance_to(daily_df, date(2024, 5, last_day))
        window_df = daily_df.filter(F.day("event_date").between(last_day - 1, last_day))
        expected_df = window_df.groupBy("marketing_campaign_id", "event").agg(
            count("*"),
            count_distinct("email"),
            F.min("event_date"),
            F.max("event_date"),
        )
        actual_df = totals.read()
        assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))
