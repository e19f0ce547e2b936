"""Tests for the campaign comparison and catalogue jobs."""

from datetime import date

from tests.support.builders import after, event, message

APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)


def test_ab_test_results(job_rows):
    def make_variant(campaign, version, delivered, opened):
        tags = {
            "marketing_campaign_id": campaign,
            "marketing_campaign_version": version,
        }
        emails_by_type = [("delivered", delivered), ("open", opened)]
        return [
            event(event_type, after(0), email=e, **tags)
            for event_type, emails in emails_by_type
            for e in emails
        ]

    events = (
        make_variant(1, "B", "abcdd", "z")
        + make_variant(1, "a", "abcd", "abcdd")
        + make_variant(1, "b", "abcd", "ab")
    )
    events += (
        make_variant(2, "A", "a", "a")
        + make_variant(2, "B", "b", "b")
        + make_variant(2, None, "c", "")
    )
    events += make_variant(3, "A", [None], "a")
    assert job_rows("ab_test_results", events) == [
        (1, "a", "B", 4, 4, 1.0, 2.828427, True),
        (1, "b", "B", 4, 2, 0.5, 1.632993, False),
        (1, "B", "B", 4, 0, 0.0, None, False),
        (2, "A", "A", 1, 1, 1.0, None, False),
        (2, "B", "A", 1, 1, 1.0, None, False),
    ]


def test_campaign_funnel(job_rows):
    steps_by_message = {
        "all at once": [("processed", 0), ("delivered", 0), ("open", 0), ("click", 0)],
        "click too early": [
            ("processed", 0),
            ("delivered", 5),
            ("open", 1),
            ("click", 6),
            ("open", 7),
        ],
        "never opened": [("processed", 0), ("delivered", 1), ("click", 2)],
        "delivered too early": [("delivered", 0), ("processed", 1), ("open", 2)],
        "never processed": [("delivered", 0)],
        None: [("processed", 0)],
    }
    events = [
        row
        for message_id, steps in steps_by_message.items()
        for row in message(message_id, *steps, marketing_campaign_id=1)
    ]
    events += message("all at once", ("processed", 0), marketing_campaign_id=2)
    assert job_rows("campaign_funnel", events) == [
        (1, 4, 3, 2, 1, 0.666667, 0.5),
        (2, 1, 0, 0, 0, None, None),
    ]


def test_campaign_name_conflicts(job_rows):
    event_specs = [
        (1, "a", "processed"),
        (1, "a", "open"),
        (1, "a ", "processed"),
        (1, None, "processed"),
    ]
    event_specs += [
        (2, "a", "processed"),
        (2, "A", "open"),
        (3, "b", "processed"),
        (None, "b", "open"),
    ]
    events = [
        event(
            event_type,
            after(second),
            marketing_campaign_id=campaign,
            marketing_campaign_name=name,
        )
        for second, (campaign, name, event_type) in enumerate(event_specs)
    ]
    assert job_rows("campaign_name_conflicts", events) == [
        (1, "a", 2, 2, 2, after(0), after(1), True),
        (1, "a ", 2, 1, 1, after(2), after(2), True),
        (2, "A", 2, 1, 1, after(5), after(5), False),
        (2, "a", 2, 2, 1, after(4), after(4), False),
    ]


def test_account_volume_rollup(job_rows):
    fields = {"sg_user_id": 7, "marketing_campaign_id": 1, "email": "a"}
    events = [
        event("delivered", f"2024-04-30 {time}", **fields)
        for time in ("14:59:59", "15:00")
    ]
    events += [event("bounce", after(0), sg_user_id=7), event("processed", after(0))]
    assert set(job_rows("account_volume_rollup", events)) == {
        ("campaign", 7, APRIL, 1, 1, 0, 1, 0, 1),
        ("campaign", 7, MAY, 1, 1, 0, 1, 0, 1),
        ("campaign", 7, MAY, None, 1, 0, 0, 1, 0),
        ("campaign", None, MAY, None, 1, 1, 0, 0, 0),
        ("month", 7, APRIL, None, 1, 0, 1, 0, 1),
        ("month", 7, MAY, None, 2, 0, 1, 1, 1),
        ("month", None, MAY, None, 1, 1, 0, 0, 0),
        ("account", 7, None, None, 3, 0, 2, 1, 1),
        ("account", None, None, None, 1, 1, 0, 0, 0),
        ("total", None, None, None, 4, 1, 2, 1, 1),
    }


def test_report_settings_comparison(job_rows):
    # The open is just inside the next day in Tokyo, and the click just outside it in UTC.
    times = {
        "processed": "05-01 03:59:59",
        "open": "05-02 14:59:59",
        "click": "05-03 00:00",
    }
    events = [
        event(k, f"2024-{t}", marketing_campaign_id=1, email="a")
        for k, t in times.items()
    ]
    events.append(event("open", "2024-05-29", marketing_campaign_id=1))
    assert job_rows("report_settings_comparison", events) == [
        ("America/New_York", 1, 1, date(2024, 4, 30), 0, 0, 0, 0),
        ("America/New_York", 7, 1, date(2024, 4, 30), 1, 1, 1, 1),
        ("America/New_York", 28, 1, date(2024, 4, 30), 1, 1, 1, 1),
        ("Asia/Tokyo", 1, 1, MAY, 1, 0, 1, 0),
        ("Asia/Tokyo", 7, 1, MAY, 1, 1, 1, 1),
        ("Asia/Tokyo", 28, 1, MAY, 1, 1, 1, 1),
        ("UTC", 1, 1, MAY, 1, 0, 1, 0),
        ("UTC", 7, 1, MAY, 1, 1, 1, 1),
        ("UTC", 28, 1, MAY, 2, 1, 1, 1),
    ]
