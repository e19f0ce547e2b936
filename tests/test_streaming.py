"""Check that streaming output is independent of batching, ordering, duplicates and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from postledger.operators import upserts
from postledger.plans.consent import erasure
from postledger.sources import inputs, schemas
from postledger.sources.sliced_table import PartitionedTable, daily_table
from postledger.sources.workspace import create_local_df
from postledger.statements import load_statement
from postledger.streaming import (
    click_matching,
    counters,
    daily_refresh,
    landing,
    sessions,
    stuck_messages,
)
from postledger.streaming.runner import StreamRunConfig
from tests.support.builders import (
    at,
    batch,
    list_data_files,
    element,
    make_df,
    read_table,
    write_parquet_file,
)
from tests.support.faults import stopped_at
from tests.support.results import assert_same_rows, rows, sql, values

# SQL statement name -> (job, reader) for each stream whose output rows can be updated.
STREAMS = {
    "stream_daily_refresh": (daily_refresh.refresh_daily, daily_refresh.read_daily),
    "stream_campaign_counters": (
        counters.count_campaign_events,
        counters.read_campaign_counters,
    ),
    "stream_bounce_alerts": (counters.watch_bounces, counters.read_bounce_windows),
    "stream_click_delivery_match": (
        click_matching.match_clicks,
        click_matching.read_click_matches,
    ),
    "stream_stuck_messages": (
        stuck_messages.watch_stuck_messages,
        stuck_messages.read_stuck_messages,
    ),
    "stream_engagement_sessions": (sessions.track_sessions, sessions.read_sessions),
}
COUNTING_STREAMS = {"stream_campaign_counters", "stream_bounce_alerts"}
ENGAGEMENT_COLUMNS = (
    "email string, sg_event_id string, event string, timestamp timestamp"
)


class StreamHarness:
    """Write source files and restart a streaming job from its checkpoint on each `send` call."""

    def __init__(self, spark, folder, job, reader):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.read = reader
        self.table = str(folder / "table")

    def send(self, *files, **options):
        source = self.folder / "source"
        for batches in files:
            write_parquet_file(
                source / f"{len(list_data_files(source))}.parquet",
                batches,
                schemas.BATCHES,
            )
        stream = inputs.read_batch_stream(self.spark, str(source), files_per_batch=1)
        self.job(
            stream,
            self.table,
            StreamRunConfig(str(self.folder / "progress")),
            **options,
        )
        return self.read(self.spark, self.table)


def single(event_type, ts, publish_time=None, event_id=None):
    """Build the rows of a single-event source file with a fixed message, recipient and campaign."""
    fields = {"sg_message_id": "m", "email": "a@x", "marketing_campaign_id": 1}
    return [
        batch(
            publish_time or ts,
            [element(event_id or f"{event_type} {ts}", event_type, ts, **fields)],
        )
    ]


def shuffled_files(data_dir, num_files):
    batches = read_table(data_dir, "mail_batches")
    random.Random(0).shuffle(batches)
    return [batches[i::num_files] for i in range(num_files)]


@pytest.mark.parametrize(
    ("name", "write", "call"),
    [
        ("stream_daily_refresh", "_move_in", 1),
        ("stream_daily_refresh", "append", 1),
        ("stream_campaign_counters", "_overwrite_slices", 1),
        ("stream_bounce_alerts", "replace", 1),
        ("stream_click_delivery_match", "append", 2),
        ("stream_stuck_messages", "append", 3),
        ("stream_engagement_sessions", "append", 3),
    ],
)
def test_handles_reordering_duplicates_and_failures(
    spark, awkward_dir, tmp_path, name, write, call
):
    harness = StreamHarness(spark, tmp_path, *STREAMS[name])
    first, second, third = shuffled_files(awkward_dir, 3)
    harness.send(first)
    with stopped_at(PartitionedTable, write, call):
        harness.send(second)
    assert_same_rows(
        harness.send(third + first[::4]), sql(awkward_dir, load_statement(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_click_delivery_match",
        "stream_stuck_messages",
        "stream_engagement_sessions",
    ],
)
def test_recovers_from_interrupted_compaction(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", (1, 1))
    harness = StreamHarness(spark, tmp_path, *STREAMS[name])
    with stopped_at(PartitionedTable, "_overwrite_slices"):
        harness.send(*shuffled_files(awkward_dir, 4))
    assert_same_rows(harness.send(), sql(awkward_dir, load_statement(name)))


def test_landing_writes_rows_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, landing.land_batches, landing.describe_landed
    )
    first, *remaining = shuffled_files(awkward_dir, 3)
    harness.send(first)
    with stopped_at(PartitionedTable, "_move_in", after=True):
        harness.send(*remaining)
    assert_same_rows(
        harness.send(), sql(awkward_dir, load_statement("raw_landing_stream"))
    )


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    source = tmp_path / "source"
    table_path = f"{tmp_path}/table"
    source.mkdir()
    stream = inputs.read_batch_stream(spark, str(source))
    run_config = StreamRunConfig(f"{tmp_path}/progress", every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(landing.land_batches, stream, table_path, run_config)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for count in (1, 2):
                write_parquet_file(
                    tmp_path / "draft", single("open", "2024-06-08"), schemas.BATCHES
                )
                (tmp_path / "draft").rename(source / f"{count}.parquet")
                # Wait twice: the first call may return on a file listing started before the rename.
                query.processAllAvailable()
                query.processAllAvailable()
                assert landing.describe_landed(spark, table_path).count() == count
        finally:
            query.stop()
    future.result()


def test_landing_table_can_be_used_as_streaming_source(spark, awkward_dir, tmp_path):
    raw_path = f"{tmp_path}/raw"
    daily_path = f"{tmp_path}/daily"
    landing.land_batches(
        inputs.load_batch_stream(spark, awkward_dir),
        raw_path,
        StreamRunConfig(f"{raw_path}-progress"),
    )
    landed = inputs.read_batch_stream(spark, raw_path)
    daily_refresh.refresh_daily(
        landed, daily_path, StreamRunConfig(f"{daily_path}-progress")
    )
    assert_same_rows(
        inputs.read_daily(spark, daily_path),
        sql(awkward_dir, load_statement("stream_daily_refresh")),
    )


def check_one_on_time_record_per_id(result, data_dir):
    on_time = sql(
        data_dir,
        f"FROM ({load_statement('timely_copies')}) WHERE sg_event_id IS NOT NULL",
    )
    assert values(result, "sg_event_id") == sorted(set(values(on_time, "sg_event_id")))
    assert set(values(result, *result.columns)) <= set(values(on_time, *result.columns))


def test_event_feed_deduplicates_events(spark, sample_dir):
    check_one_on_time_record_per_id(
        landing.stream_event_dedupe(spark, sample_dir), sample_dir
    )


def test_event_feed_deduplicates_across_restarts(spark, awkward_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, landing.feed_events, landing.read_feed)
    first, second = shuffled_files(awkward_dir, 2)
    harness.send(first)
    check_one_on_time_record_per_id(harness.send(second, first), awkward_dir)


def test_event_feed_does_not_expire_ids_or_drop_old_events(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, landing.feed_events, landing.read_feed)
    for day, event_id in [
        ("04-01", "a"),
        ("06-20", "b"),
        ("06-21", "a"),
        ("03-01", "c"),
    ]:
        result = harness.send(single("open", f"2024-{day}", event_id=event_id))
    assert values(result, "sg_event_id") == ["a", "b", "c"]


@pytest.mark.parametrize("name", sorted(STREAMS.keys() - COUNTING_STREAMS))
def test_small_micro_batch_does_not_rewrite_partition_files(spark, tmp_path, name):
    def make_batches(ts, message_ids, *event_types):
        elements = [
            element(
                f"{event_type}{n}{ts}",
                event_type,
                ts,
                sg_message_id=str(n),
                email=str(n),
            )
            for n in message_ids
            for event_type in event_types
        ]
        return [batch("2024-06-08 23:00", elements)]

    harness = StreamHarness(spark, tmp_path, *STREAMS[name])
    first = rows(
        harness.send(
            make_batches(
                "2024-06-08 10:00", range(50), "processed", "deferred", "click"
            )
        )
    )
    files_before = list_data_files(harness.table)
    second = rows(
        harness.send(make_batches("2024-06-08 09:59", [1], "delivered", "open"))
    )
    assert files_before < list_data_files(harness.table)
    assert 0 < sum(row not in first or row not in second for row in first + second) <= 2
    assert spark.read.parquet(harness.table).count() <= len(first) + 2


@pytest.mark.parametrize("stopped", [False, True])
def test_earlier_duplicate_rewrites_only_affected_file(spark, tmp_path, stopped):
    def make_open_batches(publish_time, event_ids):
        return [
            batch(
                publish_time,
                [element(event_id, "open", "2024-06-08") for event_id in event_ids],
            )
        ]

    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_daily_refresh"])
    harness.send(
        make_open_batches("2024-06-08 10:00", "ab"),
        make_open_batches("2024-06-08 11:00", "cd"),
    )
    files_before = list_data_files(f"{harness.table}/event_date=2024-06-08")
    with (
        stopped_at(PartitionedTable, "_move_in", after=True)
        if stopped
        else nullcontext()
    ):
        harness.send(make_open_batches("2024-06-08 09:00", "c"))
    hours = harness.send().select(
        "sg_event_id", unix_seconds("publish_time") % 86_400 / 3600
    )
    assert values(hours, *hours.columns) == [("a", 10), ("b", 10), ("c", 9), ("d", 11)]
    assert (
        stopped
        or len(files_before & list_data_files(harness.table))
        == len(files_before) - 1
        == 1
    )


@pytest.fixture
def requests(spark):
    request_rows = [{"request_id": 1, "email": "a@x", "requested_at": at("2024-06-01")}]
    return erasure.get_due_requests(
        make_df(spark, request_rows, schemas.ERASURE_REQUESTS), at("2024-06-02")
    )


def test_later_micro_batches_do_not_restore_erased_event(spark, tmp_path, requests):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_daily_refresh"])
    original = single("open", "2024-06-08 10:00", "2024-06-08 12:00", event_id="x")
    harness.send(original)
    erasure.erase_from_daily(
        daily_table(spark, harness.table), requests, f"{tmp_path}/receipts"
    )
    assert not any(
        b"a@x" in file.read_bytes() for file in list_data_files(harness.table)
    )

    earlier_duplicate = single(
        "open", "2024-06-08 10:00", "2024-06-08 11:00", event_id="x"
    )
    unrelated = [
        batch("2024-06-08 13:00", [element("y", "open", "2024-06-08", email="b@x")])
    ]
    assert values(harness.send(original + unrelated, earlier_duplicate), "email") == [
        "b@x"
    ]


def test_landing_table_supports_in_place_erasure_between_runs(
    spark, tmp_path, requests
):
    harness = StreamHarness(spark, tmp_path, landing.land_batches, inputs.read_batches)
    landed = harness.send(single("open", "2024-06-08"))
    erasure.erase_from_payloads(
        landed, requests, harness.table, f"{tmp_path}/review", in_place=True
    )
    assert values(harness.send([batch("2024-06-08", [1])]), "data") == [b"[1]", b"[]"]


def test_daily_refresh_updates_only_affected_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_daily_refresh"])
    harness.send(single("open", "2024-06-07 23:00", "2024-06-08 05:00", event_id="x"))
    files_before = list_data_files(f"{harness.table}/event_date=2024-06-07")
    harness.send(single("open", "2024-06-08 06:00", event_id="y"))
    assert list_data_files(f"{harness.table}/event_date=2024-06-07") == files_before

    earlier_duplicate = single("open", "2024-06-08 01:00", event_id="x")
    assert [
        day.day for day in values(harness.send(earlier_duplicate), "event_date")
    ] == [8, 8]


@pytest.mark.parametrize("name", sorted(COUNTING_STREAMS))
def test_two_month_old_on_time_batch_is_counted_exactly_once(spark, tmp_path, name):
    harness = StreamHarness(spark, tmp_path, *STREAMS[name])
    old_batches = [
        row for n in "xy" for row in single("bounce", "2024-04-21 12:00", event_id=n)
    ]
    for batches in (single("bounce", "2024-06-20 12:00"), old_batches, old_batches):
        result = harness.send(batches)
    if name == "stream_campaign_counters":
        expected = [(date(2024, 4, 21), 2, 1), (date(2024, 6, 20), 1, 1)]
        assert values(result, "date", "events", "uu") == expected
    else:
        assert values(result, "attempts", "bounces") == 4 * [(1, 1)] + 4 * [(2, 2)]


def test_alert_fires_and_clears_as_bounce_rate_changes(spark, tmp_path):
    def make_batches(event_type, ids):
        return [
            row
            for n in ids
            for row in single(event_type, "2024-06-08 12:00", event_id=f"e{n}")
        ]

    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_bounce_alerts"])
    alerts = harness.send(
        make_batches("delivered", range(12)), make_batches("bounce", range(12, 15))
    )
    assert values(alerts, "attempts", "bounces", "alert") == 4 * [(15, 3, True)]
    assert values(
        harness.send(make_batches("delivered", [0, 15])), "attempts", "alert"
    ) == 4 * [(16, False)]


def test_click_is_matched_to_late_arriving_delivery(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_click_delivery_match"])
    assert values(
        harness.send(single("click", "2024-06-08 00:01")), "seconds_to_click"
    ) == [None]
    late_delivery = single("delivered", "2024-06-07 23:59", "2024-06-08 09:00")
    assert values(harness.send(late_delivery), "seconds_to_click") == [120]


def test_message_is_flagged_stuck_after_timeout_and_cleared_by_late_delivery(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_stuck_messages"])
    pending = single("processed", "2024-06-08 01:00") + single(
        "deferred", "2024-06-08 07:00"
    )
    assert harness.send(pending).isEmpty()
    assert values(harness.send([batch("2024-06-08 07:00:01", None)]), "deferrals") == [
        1
    ]
    assert harness.send(single("delivered", "2024-06-08 07:00", "2024-06-09")).isEmpty()
    assert values(
        harness.send(single("processed", "2024-06-08 00:30")), "deferrals"
    ) == [0]


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_engagement_sessions"])
    start = "2024-06-07 23:30"
    end = "2024-06-08 00:30"
    assert harness.send(single("open", start) + single("open", end)).count() == 2
    merged = harness.send(single("click", "2024-06-08 00:00", "2024-06-08 20:00"))
    assert values(merged, *merged.columns) == [("a@x", at(start), at(end), 2, 1)]


def make_opens_df(spark, *timestamps):
    opens = [("a@x", str(ts), "open", ts) for ts in timestamps]
    return create_local_df(spark, opens, ENGAGEMENT_COLUMNS)


def test_late_event_reads_only_nearby_partitions(spark, tmp_path, monkeypatch):
    timestamps = [at("2024-06-01 12:00") + timedelta(days=n) for n in range(10)]
    sessions.update_sessions(make_opens_df(spark, *timestamps), str(tmp_path))
    partitions_read = set()
    original_read = PartitionedTable.read

    def spy_read(table, days):
        partitions_read.update(days)
        return original_read(table, days)

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "read", spy_read)
        sessions.update_sessions(
            make_opens_df(spark, at("2024-06-02 11:30")), str(tmp_path)
        )
    assert partitions_read == {date(2024, 6, 2), date(2024, 6, 3)}
    assert values(sessions.read_sessions(spark, str(tmp_path)), "open_count") == 9 * [
        1
    ] + [2]


def test_multi_day_session_extends_at_both_ends(spark, tmp_path):
    first, *middle, last = (
        at("2024-06-01") + n * sessions.SESSION_GAP for n in range(200)
    )
    for timestamps in (middle, [first], [last]):
        sessions.update_sessions(make_opens_df(spark, *timestamps), str(tmp_path))
    result = sessions.read_sessions(spark, str(tmp_path))
    assert values(result, *result.columns) == [("a@x", first, last, 200, 0)]


def test_sessions_match_sequential_reference_for_out_of_order_events(spark, tmp_path):
    rng = random.Random(0)
    micro_batches = [[], [], [], []]
    expected = []
    for email in map(str, range(120)):
        ts = at("2024-06-01 20:00")
        gap_probability = rng.choice([0.005, 0.02, 0.3])
        micro_batch = rng.choice(micro_batches)
        session = []
        for i in range(150):
            session.append(ts)
            micro_batch = (
                rng.choice(micro_batches) if rng.random() < 0.1 else micro_batch
            )
            micro_batch.append((email, str(i), "open", ts))
            ends_session = rng.random() < gap_probability
            if ends_session or i == 149:
                expected.append((email, session[0], ts, len(session), 0))
                session = []
            ts += timedelta(
                minutes=rng.choice([31, 600, 4000] if ends_session else [10, 30, 30])
            )
    for micro_batch in micro_batches:
        sessions.update_sessions(
            create_local_df(spark, micro_batch, ENGAGEMENT_COLUMNS), str(tmp_path)
        )
    result = sessions.read_sessions(spark, str(tmp_path))
    assert values(result, *result.columns) == sorted(expected)
