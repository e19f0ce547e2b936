"""Tests for the audits of the request log, the raw table and the daily table."""

from datetime import date

from tests.support.builders import after, at, batch, element, event, post

SECONDS_PER_DAY = 86_400


def copy(event_id, event_seconds, publish_seconds, **columns):
    return batch(
        after(publish_seconds),
        [element(event_id, "open", after(event_seconds))],
        **columns,
    )


def test_late_events(job_rows):
    publish_times = {
        "a": -1,
        "b": 0,
        "c": SECONDS_PER_DAY - 1,
        "d": SECONDS_PER_DAY,
        "e": SECONDS_PER_DAY + 28_800,
        "f": SECONDS_PER_DAY + 28_800.5,
        None: 0,
    }
    batches = [
        copy(event_id, 10, publish_seconds)
        for event_id, publish_seconds in publish_times.items()
    ]
    batches += [
        copy("a", 10, 9 * SECONDS_PER_DAY),
        copy("ahead", SECONDS_PER_DAY + 1, SECONDS_PER_DAY + 0.5),
    ]
    batches += [
        batch(after(0), [{"sg_event_id": "undated first"}]),
        copy("undated first", 0, 1),
    ]
    assert job_rows("late_events", mail_batches=batches) == [
        (date(2024, 5, 1), 6, 1, 2, 2, 1, 115_190),
        (date(2024, 5, 2), 1, 0, 1, 0, 0, -1),
    ]


def test_redelivery_report(job_rows):
    first_batch = batch(after(-1), [{"sg_event_id": "a", "sg_user_id": 7}, {}, {}])
    equivalent_event = {
        "ip": "other key",
        "sg_user_id": "7",
        "url": None,
        "sg_event_id": "a",
    }
    differing_events = [
        {"sg_event_id": "b", "url": ""},
        {"sg_event_id": "b"},
        {"sg_event_id": "B"},
    ]
    batches = [
        first_batch,
        first_batch,
        batch(after(0), [equivalent_event, *differing_events]),
    ]
    assert job_rows("redelivery_report", mail_batches=batches) == [
        ("a", 3, 2, 2, after(-1), after(0), 1),
        ("b", 2, 1, 1, after(0), after(0), 2),
    ]


def test_ingest_gaps(job_rows):
    batches = [
        batch(after(seconds), None)
        for seconds in (-1800, 0, 1800.5, 2700, 2700.5, SECONDS_PER_DAY)
    ]
    assert job_rows("ingest_gaps", mail_batches=2 * batches) == [
        (after(0), after(1800.5), 1800, 2),
        (after(2700.5), after(SECONDS_PER_DAY), 83_699, 1),
    ]


def test_category_event_counts(job_rows):
    raw_categories = ["a", '["a"]', ["a", "A", "a", 1, ["b"]], [], 5, None]
    events = [
        element(str(n), "open", after(0), category=c, email="x")
        for n, c in enumerate(raw_categories)
    ]
    events += [
        element(event_id, "open", after(0), category="ignored")
        for event_id in ("0", None)
    ]
    assert job_rows(
        "category_event_counts", mail_batches=[batch(after(0), events)]
    ) == [
        ("A", "open", 1, 1),
        ('["a"]', "open", 1, 1),
        ("a", "open", 2, 1),
        (None, "open", 3, 1),
    ]


def test_event_quarantine(job_rows):
    valid_event = element("a", "open", after(3600), email="@", sg_user_id=[1])
    future_event = element(
        "b", "Open", after(3601), email="a@x", marketing_campaign_id=True
    )
    batches = 2 * [
        batch(after(0), [valid_event, future_event, {}, None], message_id="m"),
        batch(after(0), b"["),
    ]
    assert job_rows("event_quarantine", mail_batches=batches) == [
        *(
            ("m", 1, rule)
            for rule in ("bad_integer", "future_timestamp", "unknown_event")
        ),
        *(
            ("m", 2, rule)
            for rule in ("bad_email", "bad_timestamp", "missing_id", "unknown_event")
        ),
        ("m", 3, "not_object"),
    ]


def test_replayed_deliveries(job_rows):
    original = post(5, after(0), b"[]")
    overrides = {
        6: {},
        1: {"received_at": after(1.9)},
        7: {"endpoint": "south"},
        8: {"signature": "x"},
    }
    overrides |= {
        9: {"signature": ""},
        10: {"signature": ""},
        11: {"body": None},
        12: {"body": None},
    }
    posts = [
        original,
        *(
            original | {"delivery_id": n} | override
            for n, override in overrides.items()
        ),
    ]
    assert job_rows("replayed_deliveries", webhook_deliveries=posts) == [
        (1, 5, 2, 1),
        (6, 5, 1, 0),
    ]


def test_cross_day_duplicates(job_rows):
    event_specs = [
        ("a", -1),
        ("a", 0),
        ("a", 9 * SECONDS_PER_DAY),
        ("A", 0),
        (None, 0),
        (None, SECONDS_PER_DAY),
    ]
    events = [
        event("open", after(seconds), sg_event_id=event_id)
        for event_id, seconds in event_specs
    ]
    assert job_rows("cross_day_duplicates", events) == [
        ("a", 3, date(2024, 4, 30), date(2024, 5, 10))
    ]


def test_daily_completeness(job_rows):
    events = [
        event("open", after(s), sg_event_id=event_id)
        for event_id, s in [("stored", 0), ("moved", -1)]
    ]
    arrivals = [
        ("stored", 0),
        ("moved", 2 * SECONDS_PER_DAY - 1),
        ("moved", 9 * SECONDS_PER_DAY),
        ("late", 2 * SECONDS_PER_DAY),
        (None, 0),
    ]
    batches = [
        copy(event_id, 0, publish_seconds) for event_id, publish_seconds in arrivals
    ]
    batches.append(batch(after(0), [element("far ahead", "open", at("9999-12-31"))]))
    assert job_rows("daily_completeness", events, mail_batches=batches) == [
        (date(2024, 5, 1), 3, 1, 2, 1),
        (date(9999, 12, 31), 1, 0, 1, 0),
    ]


def test_daily_column_profile(job_rows):
    events = [
        event("open", after(0), url=url)
        for url in ("🙂é", "a", "A", "a", "", " ", None)
    ]
    profile = job_rows("daily_column_profile", [*events, event(None, after(0))])
    assert len(profile) == 2 * 12
    assert [row for row in profile if row[1] == "url"] == [
        ("open", "url", 7, 1, 1, 5, 2),
        (None, "url", 1, 1, 0, 0, None),
    ]
