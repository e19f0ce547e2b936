"""Tests for webhook ingestion into the raw table and the end-to-end reporting pipeline."""

import hashlib
import json
from collections import Counter
from datetime import date, timedelta
from functools import cache

import pytest
from pyspark.sql.functions import col

from postledger.plans import chain
from postledger.plans.campaigns.settings import ReportSettings
from postledger.plans.ingest import compaction, quality, webhook, webhook_audit
from postledger.sources import inputs, schemas
from postledger.sources.files import HadoopFiles
from postledger.sources.progress import ProgressStore
from postledger.sources.sliced_table import PartitionedTable, daily_table, raw_table
from postledger.statements import load_statement
from tests.support import signing
from tests.support.builders import (
    PUBLIC_KEY_ROWS,
    at,
    batch,
    make_batch_df,
    make_daily_df,
    list_data_files,
    element,
    make_df,
    post,
    read_table,
)
from tests.support.faults import stopped_at
from tests.support.results import assert_same_rows, collect_as_dict, rows, sql, values

NOW = "2024-06-08 12:00"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def keys(spark):
    return make_df(spark, PUBLIC_KEY_ROWS, schemas.WEBHOOK_KEYS)


@cache
def judged_posts(data_dir):
    keys = {
        row["endpoint"]: row["public_key"]
        for row in read_table(data_dir, "webhook_keys")
    }
    posts = read_table(data_dir, "webhook_deliveries")
    return [row | {"verdict": signing.verdict(row, keys)} for row in posts]


def accepted_posts(data_dir):
    return [row for row in judged_posts(data_dir) if row["verdict"] == "accepted"]


def test_every_post_is_ingested_unchanged_or_rejected(spark, data_dir):
    accepted_by_id = {
        row["delivery_id"]: (
            row["received_at"].date(),
            hashlib.sha256(row["body"]).hexdigest(),
        )
        for row in accepted_posts(data_dir)
    }
    actual = webhook.webhook_ingest(spark, data_dir)
    assert Counter(values(actual, *actual.columns)) == Counter(
        (
            row["delivery_id"],
            row["verdict"],
            *accepted_by_id.get(row["delivery_id"], (None, None)),
        )
        for row in judged_posts(data_dir)
    )


def test_hourly_triage_counts_posts_by_verdict(spark, data_dir):
    start_of_hour = {"minute": 0, "second": 0, "microsecond": 0}
    expected = Counter(
        (row["endpoint"], row["received_at"].replace(**start_of_hour), row["verdict"])
        for row in judged_posts(data_dir)
    )
    for row in rows(webhook.delivery_triage_hourly(spark, data_dir)):
        verdicts = ("accepted", "missing_header", "bad_signature")
        counts = [
            expected.pop((row["endpoint"], row["hour_start"], name), 0)
            for name in verdicts
        ]
        assert [row[name] for name in verdicts] == counts
        assert row["rejected_share"] == pytest.approx(1 - counts[0] / sum(counts))
    assert not expected


def test_ingest_fails_fast_without_verification_key(spark, keys, tmp_path):
    posts = make_df(spark, [post(1, NOW, [])], schemas.DELIVERIES)
    with pytest.raises(ValueError, match="no verification key"):
        webhook.ingest_deliveries(
            posts, keys.limit(0), f"{tmp_path}/raw", f"{tmp_path}/rejected"
        )
    assert not list_data_files(tmp_path)


def test_ingest_resumes_without_duplicates(spark, keys, tmp_path):
    paths = (f"{tmp_path}/raw", f"{tmp_path}/rejected")
    posts = [
        post(1, NOW, b"\xff"),
        post(2, NOW, [], body=b"forged"),
        post(3, NOW, b"later"),
    ]
    with stopped_at(PartitionedTable, "append", after=True):
        webhook.ingest_deliveries(
            make_df(spark, posts[:2], schemas.DELIVERIES), keys, *paths
        )
    for _ in range(2):
        webhook.ingest_deliveries(
            make_df(spark, posts, schemas.DELIVERIES), keys, *paths
        )

    ingested = raw_table(spark, paths[0]).read([date(2024, 6, 8)])
    assert values(ingested, "data") == [b"later", b"\xff"]
    (rejected,) = rows(
        webhook.rejected_table(spark, paths[1]).read().drop("ingest_date")
    )
    assert rejected == posts[1] | {"verdict": "bad_signature"}


def test_raw_message_ids_preserve_delivery_id_order(spark):
    ids = [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1]
    posts = make_df(
        spark,
        [post(delivery_id, NOW, [delivery_id]) for delivery_id in ids],
        schemas.DELIVERIES,
    )
    sorted_rows = values(webhook.to_raw_rows(posts), "message_id", "data")
    assert [json.loads(data)[0] for _, data in sorted_rows] == ids


def test_reconciliation_reports_lost_posts(spark, data_dir):
    batches = read_table(data_dir, "mail_batches")
    known_ids = set(
        sql(data_dir, load_statement("parse_events"))["sg_event_id"].to_pylist()
    ) | {None}
    expected = []
    for row in accepted_posts(data_dir):
        delays = [
            b["publish_time"] - row["received_at"]
            for b in batches
            if b["data"] == row["body"]
        ]
        if not any(timedelta(0) <= delay <= timedelta(seconds=60) for delay in delays):
            lost_batch = make_batch_df(spark, [batch(NOW, row["body"])])
            ids = values(
                sql(data_dir, load_statement("parse_events"), mail_batches=lost_batch),
                "sg_event_id",
            )
            expected.append(
                (
                    row["delivery_id"],
                    row["received_at"],
                    len(ids),
                    len(set(ids) - known_ids),
                )
            )
    actual = webhook_audit.lost_batch_reconciliation(spark, data_dir)
    assert expected and values(actual, *actual.columns) == sorted(expected)


def test_recovery_skips_already_recovered_posts(spark, keys, tmp_path):
    posts = make_df(spark, [post(1, NOW, b"[1]")], schemas.DELIVERIES)
    batches = make_batch_df(spark, [])
    assert (
        webhook_audit.recover_lost_posts(
            posts, keys, batches, f"{tmp_path}/first"
        ).count()
        == 1
    )
    recovered = inputs.read_batches(spark, f"{tmp_path}/first")
    assert webhook_audit.recover_lost_posts(
        posts, keys, recovered, f"{tmp_path}/second"
    ).isEmpty()


def test_invalid_batches_are_quarantined_unchanged(spark, tmp_path):
    payload_classes = {None: "missing", b"\xff[": "malformed", b"{}": "not_array"}
    batches = make_batch_df(
        spark, [batch(NOW, data) for data in (*payload_classes, b"[]", b"[1]")]
    )
    quality.validate_payloads(batches, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path))
    assert quarantine.columns == [*schemas.BATCHES.names, "payload_class"]
    assert collect_as_dict(quarantine, "data", "payload_class") == payload_classes


def test_compaction_publishes_only_validated_tables(spark, tmp_path):
    old = batch("2024-06-01", b"old")
    new = batch(NOW, b"new", pt=None)
    batches = make_batch_df(spark, [old, old, new])
    destination = tmp_path / "compacted"
    with stopped_at(HadoopFiles, "publish"):
        compaction.compact_raw(batches, str(destination), date(2024, 6, 4))
    assert not destination.exists()

    for _ in range(2):
        compaction.compact_raw(batches, str(destination), date(2024, 6, 4))
    assert len(list_data_files(destination)) == 2
    live = inputs.read_batches(spark, f"{destination}/tier=live")
    assert values(live, "data", "pt") == [(b"new", at("2024-06-08"))]

    compacted = compaction.read_compacted(spark, str(destination))
    for invalid_output in (compacted.limit(1), compacted.union(compacted)):
        with pytest.raises(RuntimeError, match="compaction"):
            compaction.validate_compaction(batches, invalid_output)


def test_pipeline_matches_reference_sql(spark, data_dir):
    accepted = sorted(accepted_posts(data_dir), key=lambda row: row["delivery_id"])
    batches = make_batch_df(
        spark, [batch(row["received_at"], row["body"]) for row in accepted]
    )
    build_template = (
        load_statement("daily_build_lastday")
        .replace("06-08", "<run>")
        .replace("06-07", "<day>")
    )
    events = []
    for day in range(7, 11):
        build_sql = build_template.replace("<run>", f"06-{day + 1:02}").replace(
            "<day>", f"06-{day:02}"
        )
        events += rows(sql(data_dir, build_sql, mail_batches=batches))
    summary_sql = load_statement("campaign_summary").replace("2024-05-28", "2024-06-10")
    expected = sql(
        data_dir, summary_sql, mail_events_daily=make_daily_df(spark, events)
    )
    assert expected.num_rows > 0
    assert_same_rows(chain.webhook_to_reports(spark, data_dir), expected)


def test_pipeline_resumes_after_failure_and_runs_incrementally(spark, keys, tmp_path):
    campaign = {
        "marketing_campaign_id": 1,
        "marketing_campaign_name": "spring",
        "url": "a",
    }
    posts = [
        post(delivery_id, time, [element(kind, kind, time, **campaign)])
        for delivery_id, (kind, time) in enumerate(
            [("processed", "2024-06-07"), ("click", NOW)]
        )
    ]

    def run_pipeline(as_of):
        deliveries = make_df(spark, posts, schemas.DELIVERIES).filter(
            col("received_at") <= at(as_of)
        )
        chain.run_chain(
            deliveries, keys, str(tmp_path), date(2024, 6, 7), ReportSettings(at(as_of))
        )
        return values(
            spark.read.parquet(f"{tmp_path}/reports/summary"),
            "processed",
            "click_count",
        )

    with stopped_at(ProgressStore, "record", call=2):
        run_pipeline("2024-06-08 09:00")
    assert run_pipeline("2024-06-08 09:00") == [(1, None)]
    first_day_files = list_data_files(tmp_path / "daily")
    assert run_pipeline("2024-06-09 09:00") == [(1, 1)]
    assert first_day_files < list_data_files(tmp_path / "daily")
    assert daily_table(spark, f"{tmp_path}/daily").read().count() == 2
    assert values(
        spark.read.parquet(f"{tmp_path}/reports/click_ranking"), "url_path"
    ) == ["a"]
    assert spark.read.parquet(f"{tmp_path}/reports/detail").count() == 2
