"""Tests for building, repairing and exporting the daily table."""

import gzip
import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import date_format

from postledger.functions.times import utc_date
from postledger.plans.daily import (
    listing,
    repair,
    replay,
    retention,
    shards,
    strict,
    widening,
)
from postledger.plans.daily.build import (
    BadValueError,
    Build,
    BuildReport,
    build_partition,
    extract_build_events,
)
from postledger.sources import inputs, schemas
from postledger.sources.progress import ProgressStore
from postledger.sources.sliced_table import PartitionedTable, daily_table, raw_table
from postledger.sources.workspace import OUTPUT_DIR_CONFIG_KEY
from postledger.statements import load_statement
from tests.support.builders import (
    at,
    batch,
    make_batch_df,
    make_daily_df,
    list_data_files,
    element,
    event,
    make_df,
    write_data_dir,
)
from tests.support.faults import stopped_at
from tests.support.results import (
    assert_same_rows,
    get_executed_plan,
    collect_as_dict,
    rows,
    get_shuffle_keys,
    sql,
    values,
)

TODAY = Build("today", at("2024-06-08 15:00"))


def june_date(day):
    return date(2024, 6, day)


def make_open_batch(publish_time, event_id, event_time=None, **columns):
    return batch(
        publish_time, [element(event_id, "open", event_time or publish_time)], **columns
    )


@pytest.fixture
def table(spark, tmp_path):
    table = daily_table(spark, str(tmp_path / "daily"))
    old_events = [
        event("open", f"2024-06-0{day}", sg_event_id=f"old{day}") for day in (6, 7, 8)
    ]
    table.overwrite(make_daily_df(spark, old_events))
    return table


@pytest.fixture
def progress(spark, tmp_path):
    return ProgressStore(spark, str(tmp_path / "progress"))


def test_build_overwrites_partition_and_reports_unparseable_input(spark, table):
    malformed = element(
        "new", "open", "2024-06-08", sg_user_id="n/a", marketing_campaign_id=[1]
    )
    payloads = [[malformed, {"timestamp": "noon"}], b"<html>", None, []]
    batches = make_batch_df(
        spark, [batch("2024-06-08 10:00", data) for data in payloads]
    )
    untouched_files = list_data_files(f"{table.path}/event_date=2024-06-07")
    for _ in range(2):
        assert build_partition(batches, table, TODAY) == BuildReport(june_date(8), 2, 2)
        assert values(table.read(), "sg_event_id") == ["new", "old6", "old7"]
    assert untouched_files < list_data_files(table.path)


@pytest.mark.parametrize("unreadable", [0, 1])
def test_build_without_events_clears_partition(spark, table, unreadable):
    batches = make_batch_df(spark, unreadable * [batch("2024-06-08", b"[")])
    assert build_partition(batches, table, TODAY) == BuildReport(
        june_date(8), unreadable, 0
    )
    assert values(table.read(), "sg_event_id") == ["old6", "old7"]


def test_morning_build_includes_events_published_by_8am(spark):
    batches = [
        make_open_batch("2024-06-08 08:00:00", "in time", "2024-06-07"),
        make_open_batch("2024-06-08 08:00:01", "too late", "2024-06-07"),
        make_open_batch("2024-06-06 23:00", "too early", "2024-06-07"),
        make_open_batch("2024-06-01", "unassigned", "2024-06-07", pt=None),
        make_open_batch("2024-06-07 01:00", "first dated elsewhere", "2024-06-06"),
        make_open_batch("2024-06-07 02:00", "first dated elsewhere", "2024-06-07"),
    ]
    events = extract_build_events(
        make_batch_df(spark, batches), Build.morning_after(june_date(7))
    )
    assert values(events, "sg_event_id") == ["in time", "unassigned"]


def test_build_prunes_ingest_partitions_and_shuffles_once(spark, tmp_path):
    batches = [
        make_open_batch("2024-06-07", "a"),
        make_open_batch("2024-06-08", "b"),
        make_open_batch("2024-06-08", "c", pt=None),
    ]
    raw = make_batch_df(spark, batches).withColumn("ingest_date", utc_date("pt"))
    raw_table(spark, str(tmp_path)).overwrite(raw)
    events = extract_build_events(inputs.read_batches(spark, str(tmp_path)), TODAY)
    plan = get_executed_plan(events).partition("Initial Plan")[0]
    assert re.search(r"PartitionFilters: \[[^\]]*ingest_date", plan)
    assert plan.count("Exchange ") == 1
    assert values(events, "sg_event_id") == ["b", "c"]


def test_list_events_is_sorted_and_excludes_custom_test_addresses(spark):
    event_specs = [
        ("open", "12:00", "a@x"),
        (None, "13:00", "b@x"),
        ("open", "11:00", "c@x"),
    ]
    elements = [
        element(email, kind, f"2024-06-08 {time}", email=email)
        for kind, time, email in event_specs
    ]
    batches = make_batch_df(spark, [batch("2024-06-08 14:00", elements)])

    def get_event_hours(test_addresses):
        events = listing.list_events(batches, TODAY.run_time, test_addresses)
        return [row["timestamp"].hour for row in rows(events)]

    assert get_event_hours([]) == [13, 11, 12]
    assert get_event_hours(["c@x"]) == [13, 12]


def test_replay_resumes_with_pending_runs(spark, table, progress):
    run_log = [
        (5, "today", "2024-06-07 09:00"),
        (4, "lastday", "2024-06-08 08:00"),
        (3, "today", "2024-06-08"),
    ]
    runs = [
        {"run_id": run_id, "job": job, "run_time": at(time)}
        for run_id, job, time in run_log
    ]
    runs = make_df(spark, runs, schemas.BUILD_RUNS)
    batches = make_batch_df(spark, [make_open_batch("2024-06-07 20:00", "evening")])
    with stopped_at(PartitionedTable, "replace", call=2):
        replay.apply_runs(runs, batches, table, progress, days_per_step=1)
    assert replay.apply_runs(runs, batches, table, progress) == [3]
    assert replay.apply_runs(runs, batches, table, progress) == []
    assert values(table.read(), "sg_event_id") == ["evening", "old6"]
    assert progress.finished() == {"run-3", "run-4", "run-5"}


def test_backfill_clears_partitions_without_events_and_resumes(spark, table, progress):
    late_batches = [
        make_open_batch("2024-07-01", f"late{day}", f"2024-06-0{day}")
        for day in (6, 7, 9)
    ]
    args = (
        make_batch_df(spark, late_batches),
        table,
        progress,
        june_date(7),
        june_date(9),
    )
    with stopped_at(PartitionedTable, "replace", call=2):
        repair.backfill(*args, days_per_step=1)
    assert repair.backfill(*args, days_per_step=1) == [june_date(8), june_date(9)]
    assert repair.backfill(*args) == []
    assert values(table.read(), "sg_event_id") == ["late7", "late9", "old6"]


def test_merge_is_append_only_and_idempotent(spark, table):
    batches = [
        make_open_batch("2024-06-09", event_id, "2024-06-06")
        for event_id in ("old6", "old7", "new", None)
    ]
    files_before = list_data_files(table.path)
    inserted = repair.merge_new_events(make_batch_df(spark, batches), table)
    files_after = list_data_files(table.path)
    assert values(inserted, "sg_event_id") == ["new", "old7"]
    assert files_before < files_after and {
        file.parent.name for file in files_after - files_before
    } == {"event_date=2024-06-06"}
    assert repair.merge_new_events(make_batch_df(spark, batches), table).isEmpty()
    assert list_data_files(table.path) == files_after


def test_merge_shuffles_source_events_and_target_keys_once_each(
    spark, awkward_dir, as_if_large
):
    keys = get_shuffle_keys(repair.daily_merge_new_events, spark, awkward_dir)
    assert keys == 2 * ["event_date, sg_event_id"]


def test_merge_labels_rows_as_stored_or_inserted(job_rows):
    existing_keys = [(6, "twice"), (6, "twice"), (6, None), (7, "moved"), (8, "alone")]
    existing_events = [
        event("open", f"2024-06-0{day}", sg_event_id=event_id)
        for day, event_id in existing_keys
    ]
    late_batches = [
        make_open_batch("2024-06-09", event_id, "2024-06-06")
        for event_id in ("twice", "moved", "", None)
    ]
    other_batches = [
        make_open_batch("2024-06-10", "moved", "2024-06-06"),
        make_open_batch("2024-06-10", "alone", "2024-06-08"),
        make_open_batch("2024-06-10", "ahead", "9999-12-31", pt=None),
        batch("2024-06-10", [{"sg_event_id": "timeless"}]),
        batch("2024-06-10", None),
    ]
    merged = job_rows(
        "daily_merge_new_events",
        existing_events,
        mail_batches=2 * late_batches + other_batches,
    )
    assert [
        (day, event_id, publish_time.day, origin)
        for day, event_id, *_, publish_time, origin in merged
    ] == [
        (june_date(6), "", 9, "inserted"),
        (june_date(6), "moved", 9, "inserted"),
        (june_date(6), "twice", 6, "stored"),
        (june_date(6), "twice", 6, "stored"),
        (date(9999, 12, 31), "ahead", 10, "inserted"),
        (june_date(6), None, 6, "stored"),
    ]
    assert (
        job_rows(
            "daily_merge_new_events", existing_events, mail_batches=late_batches[:1]
        )
        == []
    )


def test_shards_round_trip_through_json(spark, awkward_dir, tmp_path):
    daily = inputs.load_daily_events(spark, awkward_dir)
    shards.export_shards(daily, str(tmp_path))
    actual = shards.read_shards(
        spark, str(tmp_path), date(2000, 1, 1), date(2100, 1, 1)
    )
    assert_same_rows(
        actual, daily.withColumn("suffix", date_format("event_date", "yyyyMMdd"))
    )


def test_reexport_overwrites_only_shards_in_date_range(spark, table, tmp_path):
    shard_dir = tmp_path / "shards"
    shards.export_shards(table.read(), str(shard_dir))
    shards.export_shards(
        make_daily_df(spark, [event("open", "2024-06-07", sg_event_id="new")]),
        str(shard_dir),
        first_day=june_date(7),
        last_day=june_date(7),
    )
    actual = shards.read_shards(spark, str(shard_dir), june_date(7), june_date(8))
    assert values(actual, "sg_event_id") == ["new", "old8"]
    assert len(actual.inputFiles()) == 2
    (file,) = (shard_dir / "mail_events_daily_20240606").glob("part-*")
    assert list(json.loads(file.read_text())) == shards.SHARD_SCHEMA.names


@pytest.mark.parametrize("job", [shards.shard_reports, shards.daily_shard_export])
def test_shard_jobs_write_compressed_files_with_all_columns(
    spark, configure, tmp_path, job
):
    events = [event("processed", "2024-05-01", email=f"{n}@x") for n in range(500)]
    configure({OUTPUT_DIR_CONFIG_KEY: str(tmp_path / "output")})
    job(spark, write_data_dir(tmp_path / "data", mail_events_daily=events))
    (file,) = tmp_path.rglob("mail_events_daily_20240501/part-*")
    lines = values(spark.read.text(str(file)), "value")
    assert [list(json.loads(line)) for line in lines] == 500 * [
        shards.SHARD_SCHEMA.names
    ]
    assert file.stat().st_size < sum(map(len, lines)) / 10


def test_compressed_shards_overwrite_and_are_read_alongside_uncompressed(
    spark, awkward_dir, tmp_path
):
    daily = inputs.load_daily_events(spark, awkward_dir)
    *_, last_day = values(daily, "event_date")
    shards.export_shards(daily, str(tmp_path))
    shards.export_shards(daily, str(tmp_path), first_day=last_day, compressed=True)
    assert {file.suffix for file in tmp_path.glob(f"*{last_day:%Y%m%d}/part-*")} == {
        ".gz"
    }
    assert {file.suffix for file in tmp_path.glob("*/part-*")} == {".gz", ".json"}
    actual = shards.read_shards(spark, str(tmp_path), date.min, date.max)
    assert_same_rows(actual.drop("suffix"), daily)


def test_compressed_exports_limit_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_GZIP_FILE", 2)
    for count in (5, 21):
        daily = make_daily_df(
            spark, [event("open", "2024-06-07") for _ in range(count)]
        )
        shards.export_shards(daily, str(tmp_path), compressed=True)
        contents = [
            gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/part-*")
        ]
        assert max(len(content.splitlines()) for content in contents) == 2
        actual = shards.read_shards(spark, str(tmp_path), june_date(7), june_date(7))
        assert_same_rows(actual.drop("suffix"), daily)


def test_shard_reports_match_table_reports(spark, awkward_dir):
    summary, detail, ranking = (
        load_statement(name)
        .replace("2024-05-28", "2024-05-31")
        .replace("2023-06-27", "2023-06-30")
        for name in ("campaign_summary", "event_detail", "click_ranking")
    )
    join_condition = """r.marketing_campaign_id = s.marketing_campaign_id
              AND r.marketing_campaign_name = s.marketing_campaign_name"""
    expected_sql = f"""
        WITH detail AS MATERIALIZED ({detail}), ranking AS MATERIALIZED ({ranking})
        SELECT *, (SELECT count(*) FROM detail r WHERE {join_condition}) AS detail_rows,
               (SELECT count(*) FROM ranking r WHERE {join_condition}) AS ranking_rows
        FROM ({summary}) s
    """
    assert_same_rows(
        shards.shard_reports(spark, awkward_dir), sql(awkward_dir, expected_sql)
    )


def test_strict_build_raises_on_first_bad_value_and_preserves_partition(spark, table):
    valid_element = element(
        "new", "open", "2024-06-08", sg_user_id=None, marketing_campaign_id=[1]
    )
    batches = [
        batch("2024-06-08 10:00", [valid_element]),
        batch("2024-06-08 10:00", b"<html>"),
    ]
    bad_batch = batch(
        "2024-06-08 11:00",
        [valid_element, {"timestamp": -1, "sg_user_id": True}],
        message_id="q",
    )
    with pytest.raises(BadValueError, match="sg_user_id of element 1 in message q"):
        build_partition(
            make_batch_df(spark, [*batches, bad_batch]), table, TODAY, strict=True
        )
    assert values(table.read([june_date(8)]), "sg_event_id") == ["old8"]
    build_partition(make_batch_df(spark, batches), table, TODAY, strict=True)
    assert values(table.read([june_date(8)]), "sg_event_id") == ["new"]


def test_rejected_runs_preserve_partition_from_last_successful_run(
    spark, table, progress
):
    run_log = [
        (9, "today", "07 09:00"),
        (2, "today", "07 12:00"),
        (3, "today", "08 09:00"),
    ]
    run_log += [(4, "lastday", "07 12:00"), (5, "vacuum", "07 12:00")]
    runs = [
        {"run_id": run_id, "job": job, "run_time": at(f"2024-06-{time}")}
        for run_id, job, time in run_log
    ]
    bad_batch = batch(
        "2024-06-07 10:00", [{"timestamp": "noon", "sg_user_id": 1.5}], message_id="q"
    )
    batches = make_batch_df(
        spark,
        [make_open_batch("2024-06-07 08:00", event_id) for event_id in "ab"]
        + 2 * [bad_batch],
    )
    actual = strict.apply_runs_strictly(
        make_df(spark, runs, schemas.BUILD_RUNS), batches, table, progress
    )
    assert values(actual, *actual.columns) == [
        (2, june_date(7), "refused", 2, "q", 0, "sg_user_id", 2),
        (4, june_date(6), "refused", 2, "q", 0, "sg_user_id", 1),
        (3, june_date(8), "written", 0, None, None, None, 0),
        (9, june_date(7), "written", 0, None, None, None, 2),
    ]
    assert values(table.read(), "sg_event_id") == ["a", "b", "old6"]


def test_new_columns_are_backfilled_from_first_match_and_persist_across_writes(
    spark, table
):
    batches = [
        batch("2024-06-09", [element("old6", "open", "2024-06-06", ip="later")]),
        batch("2024-06-08", [element("old6", "open", "2024-06-06")]),
        batch(
            "2024-06-08",
            [element("old7", "x", "2024-06-07", ip="first", asm_group_id="4")],
        ),
        batch(
            "2024-06-08", [element("old8", "open", "2024-06-08 00:01", ip="other time")]
        ),
    ]
    args = (make_batch_df(spark, batches), table.path, widening.DEFAULT_COLUMNS)
    files_before = list_data_files(table.path)
    with stopped_at(PartitionedTable, "_overwrite_slices"):
        widening.evolve_daily_schema(*args)
    assert widening.evolve_daily_schema(*args) == []
    assert {
        file.parent.name[-2:] for file in files_before - list_data_files(table.path)
    } == {"07"}

    evolved_table = daily_table(spark, table.path)
    build_partition(
        make_batch_df(spark, [make_open_batch("2024-06-08", "new")]),
        evolved_table,
        TODAY,
    )
    actual = inputs.read_daily(spark, table.path)
    assert actual.columns == [
        *schemas.DAILY_EVENTS.names,
        "ip",
        "response",
        "smtp_id",
        "asm_group_id",
    ]
    assert values(actual, "sg_event_id", "event", "ip", "asm_group_id") == [
        ("old7", "open", "first", 4),
        ("new", "open", None, None),
        ("old6", "open", None, None),
    ]
    with pytest.raises(ValueError, match="another column named email"):
        widening.evolve_daily_schema(*args[:2], [widening.NewColumn("email", "to")])


def test_expire_partitions_counts_each_event_exactly_once(spark, table, tmp_path):
    archive = retention.archive_table(spark, f"{tmp_path}/archive")
    retained_files = list_data_files(f"{table.path}/event_date=2024-06-08")
    with stopped_at(PartitionedTable, "replace", call=2):
        retention.expire_partitions(table, archive, june_date(8))
    assert retention.expire_partitions(table, archive, june_date(8)) == [
        june_date(6),
        june_date(7),
    ]
    assert retention.expire_partitions(table, archive, june_date(8)) == []
    assert list_data_files(table.path) == retained_files

    table.append(make_daily_df(spark, [event("open", "2024-06-06", email="late@x")]))
    retention.expire_partitions(table, archive, june_date(8))
    assert values(
        retention.read_count_history(table, archive),
        "event_date",
        "tier",
        "events",
        "uu",
    ) == [
        (june_date(6), "archive", 2, 1),
        (june_date(7), "archive", 1, 0),
        (june_date(8), "live", 1, 0),
    ]


def test_expire_partitions_deletes_nothing_if_archive_is_incomplete(
    spark, table, tmp_path, monkeypatch
):
    archive = retention.archive_table(spark, f"{tmp_path}/archive")
    monkeypatch.setattr(archive, "replace", lambda *_: None)
    with pytest.raises(RuntimeError, match="does not account"):
        retention.expire_partitions(table, archive, june_date(8))
    assert len(collect_as_dict(table.read(), "sg_event_id", "event")) == 3
