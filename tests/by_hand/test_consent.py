"""Tests for the opt-out and subscription jobs."""

from datetime import date

from tests.support.builders import after, batch, element, event


def delivery(seconds, email, campaign, **fields):
    return event(
        "delivered",
        after(seconds),
        email=email,
        marketing_campaign_id=campaign,
        **fields,
    )


def test_opt_out_attribution(job_rows):
    events = [
        delivery(0, "a", 1),
        delivery(5, "a", 2),
        delivery(5, " A", 3),
        delivery(6, "a", 4),
    ]
    events += [
        delivery(0, "b", 1),
        delivery(1, "b", None),
        delivery(0, "c", 1),
        delivery(0, "", 1),
    ]
    opt_outs = [
        ("unsubscribe", 5, "a"),
        ("spamreport", 5, "A"),
        ("unsubscribe", 2, "b"),
    ]
    opt_outs += [("spamreport", 3, "b"), ("unsubscribe", -1, "c")]
    events += [
        event(event_type, after(seconds), email=email)
        for event_type, seconds, email in opt_outs
    ]
    assert job_rows("opt_out_attribution", events) == [
        (1, 3, 1, 0, 0.333333),
        (2, 1, 0, 0, 0.0),
        (3, 1, 1, 1, 1.0),
        (4, 1, 0, 0, 0.0),
    ]


def test_sends_after_opt_out(job_rows):
    opt_outs = [
        ("unsubscribe", 0),
        ("unsubscribe", 5),
        ("spamreport", 5),
        ("group_unsubscribe", -9),
    ]
    events = [
        event(event_type, after(s), email=email)
        for event_type, s in opt_outs
        for email in (" A", "")
    ]
    events += [
        delivery(seconds, "a", 1, sg_event_id=f"at {seconds}") for seconds in (0, 5, 6)
    ]
    events += [delivery(9, "a", None), delivery(9, "", 1)]
    assert job_rows("sends_after_opt_out", events) == [
        (date(2024, 5, 1), "at 5", "a", 1, after(5), after(0), "unsubscribe"),
        (date(2024, 5, 1), "at 6", "a", 1, after(6), after(5), "spamreport"),
    ]


def test_group_subscription_history(job_rows):
    changes = [
        ("re", 9, 1),
        ("re", 0, 1),
        ("re", 1, "1"),
        ("re", 2, 1),
        ("un", 2, 1),
        ("un", 3, 1),
    ]
    changes += [("un", 4, 2), ("un", 5, "x"), ("un", 5, None)]
    elements = [
        element(
            None,
            f"group_{prefix}subscribe",
            after(seconds),
            asm_group_id=group,
            email=email,
        )
        for prefix, seconds, group in changes
        for email in ("a", " A", "")
    ]
    assert job_rows(
        "group_subscription_history", mail_batches=[batch(after(0), elements)]
    ) == [
        ("a", 1, after(0), after(2), "in"),
        ("a", 1, after(2), after(9), "out"),
        ("a", 1, after(9), None, "in"),
        ("a", 2, after(4), None, "out"),
    ]
