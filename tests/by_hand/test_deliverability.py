"""Tests for the message lifecycle, bounce and domain deliverability jobs."""

from datetime import date

from tests.support.builders import after, event, message

SECONDS_PER_DAY = 86_400


def test_lifecycle_violations(job_rows):
    events = [
        *message("sound", ("processed", 1), ("delivered", 1), ("open", 0)),
        *message("a", ("click", 3)),
        *message("b", ("processed", 1), ("Delivered", 0)),
        *message(
            "c", ("delivered", 0), ("processed", 1), ("delivered", 2), ("dropped", 3)
        ),
        *message(None, ("open", 0)),
    ]
    assert job_rows("lifecycle_violations", events) == [
        ("a", "engaged_undelivered", 1, after(3)),
        ("a", "no_processed", 1, after(3)),
        ("b", "no_outcome", 2, after(0)),
        ("c", "conflicting_outcome", 4, after(0)),
        ("c", "delivered_before_processed", 4, after(0)),
    ]


def test_message_path_patterns(job_rows):
    events = [
        *message("tie", ("delivered", 0), ("processed", 0)),
        *message(
            "repeat", ("processed", 0), ("delivered", 1), ("processed", 5), ("Open", 99)
        ),
        *message("backwards", ("click", 0), ("open", 2)),
        *message("unknown type", (None, 0)),
        *message(None, ("open", 0)),
    ]
    assert job_rows("message_path_patterns", events) == [
        ("click>open", 1, 0.333333, 2.0),
        ("processed>delivered", 2, 0.666667, 2.5),
    ]


def test_deferral_retry_outcomes(job_rows):
    events = [
        *message("a", ("deferred", 0), attempt="9"),
        *message("a", ("deferred", 5), ("delivered", 9), ("bounce", 9), attempt="010"),
        *message("b", ("deferred", 3), ("bounce", 3), attempt="10"),
        *message("c", ("delivered", 0), ("deferred", 1), attempt="1234567890"),
        *message(None, ("deferred", 0), attempt="1"),
    ]
    assert job_rows("deferral_retry_outcomes", events) == [
        (10, "bounce", 2, 4.5),
        (None, "unresolved", 1, None),
    ]


def test_bounce_reason_templates(job_rows):
    # These SMTP responses are synthetic.
    events = [
        event(
            "bounce",
            after(0),
            reason=" 550 No\t<A1@x>  5.1.1\n",
            status="5.7.1",
            email="a",
        ),
        event("bounce", after(0), reason="4 no @ 10.0.0", status="5.1.1", email="A"),
        event("bounce", after(0)),
        event("dropped", after(0), reason=" \r\n", status="4"),
        event("deferred", after(0), reason="later"),
    ]
    assert job_rows("bounce_reason_templates", events) == [
        ("bounce", "# no <address> #.#.#", 2, 2, "5.1.1", 0.666667),
        ("dropped", "", 1, 0, "4", 1.0),
        ("bounce", None, 1, 0, None, 0.333333),
    ]


def test_soft_bounce_streaks(job_rows):
    bounces = [
        (" A@x", 0, "4.0"),
        ("a@x", 1, "4.1"),
        ("a@x", SECONDS_PER_DAY, "4.3"),
        ("a@x", SECONDS_PER_DAY, "4.2"),
    ]
    bounces += [
        ("a@x", 2 * SECONDS_PER_DAY, "5.1"),
        ("b@x", 0, "4.1"),
        ("c@x", 0, None),
        (" ", 0, "4.1"),
    ]
    events = [
        event("bounce", after(s), email=email, status=code)
        for email, s, code in bounces
    ]
    events.append(event("delivered", after(0), email="A@X"))
    assert job_rows("soft_bounce_streaks", events) == [
        ("a@x", after(0), 2, after(1), "4.3"),
        ("b@x", None, 1, after(0), "4.1"),
    ]


def test_domain_deliverability(job_rows):
    event_specs = [
        ("delivered", None),
        ("bounce", "5.1"),
        ("bounce", "4.5"),
        ("spamreport", None),
    ]
    events = [
        event(event_type, after(0), email="a@ X @y", status=code)
        for event_type, code in event_specs
    ]
    events += [
        event("deferred", after(-1), email="b@x"),
        event("open", after(0), email="c@z"),
    ]
    events += [
        event("dropped", after(0), status="5"),
        event("bounce", after(0), email="no-at"),
    ]
    assert job_rows("domain_deliverability", events) == [
        ("x", date(2024, 5, 1), 1, 0, 2, 0, 1, 1, 0.666667, 1.0),
        ("x", date(2024, 4, 1), 0, 1, 0, 0, 0, 0, None, None),
        (None, date(2024, 5, 1), 0, 0, 1, 1, 0, 0, 1.0, None),
    ]


def test_delivery_latency_percentiles(job_rows):
    events = message("nobody", ("processed", 0), ("delivered", 0))
    for latency in (-1, 1.9, 2, 3, 4, 5, 6, 7, 8, 9, 10.9):
        steps = [("processed", 0), ("delivered", latency), ("delivered", 99)]
        events += message(str(latency), *steps, email="a@X")
    assert job_rows("delivery_latency_percentiles", events) == [
        ("x", 10, 5, 9, 10, 10),
        (None, 1, 0, 0, 0, 0),
    ]


def test_bounce_rate_anomalies(job_rows):
    def make_day_events(day_offset, delivered, bounced):
        event_types = delivered * ["delivered"] + bounced * ["bounce"]
        return [
            event(event_type, after(day_offset * SECONDS_PER_DAY), email="a@x")
            for event_type in event_types
        ]

    # Day 0 is inside the baseline window on day 28 and outside it on day 29.
    events = (
        make_day_events(0, 8, 0)
        + make_day_events(28, 2, 3)
        + make_day_events(29, 7, 0)
        + make_day_events(30, 0, 4)
    )
    assert job_rows("bounce_rate_anomalies", events) == [
        ("x", date(2024, 5, 29), 5, 3, 0.1, 3.72678, True),
        ("x", date(2024, 5, 30), 7, 0, 0.571429, -3.05505, False),
    ]
