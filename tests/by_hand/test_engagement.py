"""Tests for the jobs that report engagement by recipient, link and time."""

from datetime import date

from tests.support.builders import after, event, message

HOUR, DAY = 3600, 86_400


def test_recipient_engagement_profile(job_rows):
    events = [
        row for n in range(5) for row in message(str(n), ("delivered", n), email="a")
    ]
    events += [
        row for n in range(5) for row in message(str(n), ("delivered", n), email="A")
    ]
    events += message("0", ("open", -1), ("open", 0), email="A")
    events += message(None, ("delivered", 0), ("click", 1), email="b")
    events += message("9", ("open", 0), email="never reached")
    assert job_rows("recipient_engagement_profile", events) == [
        ("A", 5, 1, 0, after(0), 4, False, 1.0),
        ("b", 0, 0, 0, after(1), 0, False, 0.666667),
        ("a", 5, 0, 0, None, 5, True, 0.666667),
    ]


def test_cohort_retention(job_rows):
    event_specs = [("delivered", "01-31 14:59:59", "a"), ("delivered", "01-05", "b")]
    event_specs += [
        ("open", "01-31 15:00", "a"),
        ("click", "02-02", "a"),
        ("open", "02-02", "stranger"),
    ]
    event_specs += [
        ("open", "01-05", "c"),
        ("delivered", "02-01", "c"),
        ("bounce", "03-01", None),
    ]
    events = [
        event(event_type, f"2024-{time}", email=email)
        for event_type, time, email in event_specs
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert job_rows("cohort_retention", events) == [
        (january, 0, 2, 0, 0.0),
        (january, 1, 2, 1, 0.5),
        (january, 2, 2, 0, 0.0),
        (february, 0, 1, 0, 0.0),
        (february, 1, 1, 0, 0.0),
    ]


def test_rolling_active_recipients(job_rows):
    opens = [(0, "a"), (0, "A"), (15 * HOUR, "a"), (29 * DAY, "c"), (40 * DAY, None)]
    events = [event("open", after(seconds), email=email) for seconds, email in opens]
    expected_counts = [
        (2, 2, 2, 2),
        (1, 2, 2, 0),
        *5 * [(0, 2, 2, 0)],
        (0, 1, 2, 0),
        *20 * [(0, 0, 2, 0)],
    ]
    expected_counts += [(0, 0, 1, 0), (1, 1, 1, 1)]
    assert job_rows("rolling_active_recipients", events) == [
        (date(2024, 5, day), *counts)
        for day, counts in enumerate(expected_counts, start=1)
    ]


def test_scanner_click_detection(job_rows):
    def make_clicks(message_id, campaign, *timed_urls):
        fields = {
            "sg_message_id": message_id,
            "marketing_campaign_id": campaign,
            "email": message_id,
        }
        return [
            event("click", after(seconds), url=url, **fields)
            for seconds, url in timed_urls
        ]

    events = [
        *make_clicks("only the middle", 1, (0, "a"), (10, "b"), (20, "c")),
        *make_clicks("burst", 1, (0, "a"), (0, "b"), (0, ""), (1, None)),
        *make_clicks("too slow", 2, (0, "a"), (10, "b"), (21, "c")),
        *make_clicks("two paths", 2, (0, "a?1"), (0, "a?2"), (0, "b"), (0, None)),
        *make_clicks(None, None, (0, "a"), (0, "b"), (0, "c")),
    ]
    assert job_rows("scanner_click_detection", events) == [
        (1, 7, 5, 2, 1),
        (2, 7, 0, 2, 2),
        (None, 3, 0, 0, 0),
    ]


def test_engagement_by_hour_and_device(job_rows):
    user_agents = [
        "Proxy RoBOT",
        "Scanner",
        "tablet proxy",
        "Mobile Tablet",
        "desktop mobile",
        None,
    ]
    events = [
        event("open", "2024-05-05 15:00", useragent=agent, email="a")
        for agent in user_agents
    ]
    events += [
        event(k, "2024-05-05 14:59:59", useragent="DESKTOP")
        for k in ("click", "bounce")
    ]
    assert job_rows("engagement_by_hour_and_device", events) == [
        (1, 0, "mobile", 1, 0, 1),
        (1, 0, "proxy", 1, 0, 1),
        (1, 0, "robot", 2, 0, 1),
        (1, 0, "tablet", 1, 0, 1),
        (1, 0, "unknown", 1, 0, 1),
        (7, 23, "desktop", 0, 1, 0),
    ]


def test_time_to_open_curve(job_rows):
    observation_end = 31 * DAY
    events = [
        *message("prompt", ("delivered", 0), ("open", HOUR - 1)),
        *message("slow", ("open", -1), ("delivered", 0), ("open", 2 * HOUR)),
        *message("unopened", ("delivered", 0)),
        *message(
            "seen briefly",
            ("delivered", observation_end - HOUR),
            ("open", observation_end),
        ),
        *message("tagged later", ("delivered", 0)),
        *message("tagged later", ("open", 0), marketing_campaign_id=1),
    ]
    assert job_rows("time_to_open_curve", events) == [
        ("campaign", 0, 1, 1, 0.0),
        ("other", 0, 4, 1, 0.75),
        ("other", 2, 2, 1, 0.375),
    ]


def test_frequency_fatigue(job_rows):
    events = [
        *message("first", ("delivered", 0), ("open", -5), ("open", 9), email="a"),
        *message("at the same time", ("delivered", 0), ("delivered", 5), email="a"),
        *message("a week later", ("delivered", 7 * DAY), ("spamreport", 0), email="a"),
        *message("and a second", ("delivered", 7 * DAY + 1), ("click", 0), email="a"),
        *message(None, ("delivered", 1), email="a"),
    ]
    assert job_rows("frequency_fatigue", events) == [
        (0, 2, 1, 0, 0, 0.5, 0.0),
        (1, 1, 0, 1, 0, 0.0, 0.0),
        (2, 1, 0, 0, 1, 0.0, 1.0),
    ]


def test_link_tag_performance(job_rows):
    urls = [
        "a?utm_source=A+B&utm_source=second&utm_medium=x=y?z&utm_campaign=caf%C3%89#top",
        "b?utm_campaign=Café&utm_medium=x%3Dy%3Fz&utm_source=a%20b",
        "a?utm_source=&x_utm_medium=no&utm_campaign=50%+Off",
        "a#part?utm_source=hidden",
        None,
    ]
    events = [
        event("click", after(0), url=url, email="a", marketing_campaign_id=1)
        for url in urls
    ]
    assert job_rows("link_tag_performance", events) == [
        ("a b", "x=y?z", "café", 2, 1, 1),
        (None, None, "50%+off", 1, 1, 1),
        (None, None, None, 1, 1, 1),
    ]


def test_top_links_by_week(job_rows):
    sunday = "2024-05-05 14:59:59"
    monday = "2024-05-05 15:00"
    events = [
        event("click", sunday, url=url) for url in [*"abcdefghij", "j?x", "?x", None]
    ]
    events += [
        event("click", sunday, url="k", email="a"),
        event("click", monday, url="i"),
    ]
    events.append(event("click", "2024-05-20", url="i"))
    first_week = date(2024, 4, 29)
    assert job_rows("top_links_by_week", events) == [
        (date(2024, 5, 6), 1, "i", 1, 0, 1.0, 11),
        (first_week, 1, "j", 2, 0, 0.166667, None),
        (first_week, 2, "k", 1, 1, 0.083333, None),
        *(
            (first_week, rank, url, 1, 0, 0.083333, None)
            for rank, url in enumerate("abcdefgh", 3)
        ),
        (date(2024, 5, 20), 1, "i", 1, 0, 1.0, None),
    ]


def test_frequency_trial_effects(job_rows):
    events = message("before", ("delivered", -9), ("open", -1), email="A") + message(
        "during", ("delivered", 0), email="b"
    )
    enrolments = [
        {
            "enrolment_id": enrolment_id,
            "email": email,
            "started_at": after(0),
            "weekly_mails": weekly_mails,
        }
        for enrolment_id, (email, weekly_mails) in enumerate(
            [("a", 1), (" a", 1), ("a", 3), ("a", 3), ("b", 3)]
        )
    ]
    event_specs = [
        (0, "click", -1),
        (1, "click", 28 * DAY),
        (2, "click", 0),
        (2, "click", 28 * DAY - 1),
    ]
    event_specs += [
        (2, "spamreport", 1),
        (2, "unsubscribe", 2),
        (3, "unsubscribe", 0),
        (9, "click", 0),
    ]
    trial_events = [
        {
            "event_id": event_id,
            "enrolment_id": enrolment_id,
            "event": event_type,
            "timestamp": after(seconds),
        }
        for event_id, (enrolment_id, event_type, seconds) in enumerate(event_specs)
    ]
    tables = {"frequency_trial": enrolments, "frequency_trial_events": 2 * trial_events}
    assert job_rows("frequency_trial_effects", events, **tables) == [
        ("regular", 3, 2, 1.0, 0.5, 0.5, 1.0, 0.5, 0.0),
        ("regular", 1, 2, 0.0, None, None, 0.0, None, None),
        ("unknown", 3, 1, 0.0, None, None, 0.0, None, None),
    ]
