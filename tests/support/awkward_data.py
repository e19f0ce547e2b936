"""Synthetic tables with a high proportion of edge cases.

Values are sampled from small pools to produce key collisions, timestamp ties and intervals that end
exactly on a boundary. Malformed addresses, URLs and payloads are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from postledger.functions.events import EVENT_TYPES
from postledger.functions.times import DAY, midnight
from tests.support.builders import at, batch, event, post

EVENTS = [
    *EVENT_TYPES,
    *3 * ["processed", "delivered", "open", "click"],
    "bounce",
    "Open",
    None,
]
EMAILS = [
    *(f"reader{i}@big.example" for i in range(8)),
    *(
        "ann@mail.example",
        "Ann@Mail.Example",
        " ann@mail.example ",
        "\tann@mail.example",
    ),
    *("ÉMILE@mail.example", "émile@mail.example", "😀@mial.example", "～@mail.example"),
    *("two@at@mail.example", "no-at", "cut@", "", " ", None, "probe@test.example"),
]
URLS = [
    *(
        f"https://shop.example/{category}/{i}"
        for category in ("tea", "ink")
        for i in range(7)
    ),
    *("a?", "a?b?c", "?only=query", "", None, "a#part?utm_source=hidden"),
    "a?utm_source=News+Letter&utm_medium=e%2Dmail&utm_campaign=caf%C3%A9#top",
    "b?utm_source&utm_source=second&x_utm_medium=no&utm_campaign=50%+off",
    "b?utm_source=%E3%81+x&utm_medium=a=b?c\nd&utm_campaign=%+1",
    "c?utm_medium=%EF%BF%BD%41&utm_source=",
]
REASONS = [
    *("550 Nobody called <Ann@Mail.example> here", "550 nobody  called b@c\there\r\n"),
    *(
        "452 full, try in 12 hours",
        "4 FULL, try in ٣ hours",
        '"quoted"\\',
        " ",
        "",
        None,
    ),
]
STATUSES = ["5.1.1", "5.7.1", "4.2.2", "", None]
AGENTS = [
    "Reader/1 (Tablet) Mobile",
    "LinkBOT proxy",
    "ImageProxy",
    "DESKTOP",
    "[1]",
    "",
    None,
]
ATTEMPTS = ["1", "2", "007", "1234567890", "3\n", "-1", "x", None]
CAMPAIGN_IDS = [None, -1, 1, 2, 3, 4, 5, 2**53 + 1]
CAMPAIGN_NAMES = [None, "spring", "spring", "Spring", "spring ", "😀", "～", ""]

# Dates around the report range boundaries, the training cutoff and a New York DST transition.
STORED_DAYS = [
    *(
        "2023-06-24",
        "2023-06-26",
        "2023-06-27",
        "2023-12-31",
        "2024-03-03",
        "2024-03-10",
    ),
    *(
        "2024-03-31",
        "2024-04-01",
        "2024-04-29",
        "2024-05-20",
        "2024-05-27",
        "2024-05-28",
    ),
]
RAW_DAYS = ["2024-06-03", "2024-06-06", "2024-06-07", "2024-06-08", "2024-06-09"]
HOURS = [0, 4, 8, 15]
# Offsets in seconds from a message's start time, chosen to fall on or next to a threshold.
DELAYS = [
    0,
    0,
    0,
    -1,
    1,
    9,
    10,
    11,
    20,
    900,
    1800,
    1801,
    3600,
    21_600,
    21_601,
    86_399,
    604_800,
]


def _random_timestamp(rng: random.Random, days: list[str]) -> datetime:
    return at(rng.choice(days)) + timedelta(hours=rng.choice(HOURS))


def _generate_events(rng: random.Random, days: list[str], messages: int) -> list[dict]:
    """Generate groups of events that mostly share a message ID, recipient and campaign."""

    def generate_message_fields() -> dict:
        return {
            "sg_message_id": rng.choice(
                [None, "hot", *(f"s{rng.randrange(messages)}",) * 8]
            ),
            "email": rng.choice(EMAILS),
            "marketing_campaign_id": rng.choice(CAMPAIGN_IDS),
            "marketing_campaign_name": rng.choice(CAMPAIGN_NAMES),
            "marketing_campaign_version": rng.choice([None, "A", "B", "a"]),
            "sg_user_id": rng.choice([None, 7, 8]),
        }

    events = []
    for _ in range(messages):
        start = _random_timestamp(rng, days)
        shared_fields = generate_message_fields()
        event_types = rng.choice(
            [EVENTS, EVENTS, EVENTS, ["click"], ["processed", "deferred"]]
        )
        for _ in range(rng.randint(1, 9)):
            details = {
                "timestamp": start + timedelta(seconds=rng.choice(DELAYS)),
                "event": rng.choice(event_types),
                "url": rng.choice(URLS),
                "reason": rng.choice(REASONS),
                "status": rng.choice(STATUSES),
                "useragent": rng.choice(AGENTS),
                "attempt": rng.choice(ATTEMPTS),
            }
            events.append(
                (shared_fields if rng.random() < 0.9 else generate_message_fields())
                | details
            )
    for row in events:
        row["sg_event_id"] = rng.choice(
            [None, *(f"e{rng.randrange(len(events))}",) * 30]
        )
    return events


def _generate_daily_rows(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for fields in _generate_events(rng, [*STORED_DAYS, RAW_DAYS[0]], messages=400):
        time = fields.pop("timestamp") + timedelta(
            microseconds=rng.choice([0] * 9 + [1])
        )
        rows_by_key[time.date(), fields["sg_event_id"]] = event(
            fields.pop("event"), time, **fields
        )
    mailbox_full_bounces = [
        event("bounce", day, email=email, status="4.2.2")
        for day in ("2024-05-20", "2024-05-20 09:00", "2024-06-30")
        for email in ("full@mail.example", EMAILS[0])
    ]
    return [*rows_by_key.values(), *mailbox_full_bounces]


def _generate_payload_element(rng: random.Random, fields: dict) -> object:
    if rng.random() < 0.03:
        return rng.choice(
            [None, 17, "ping", [], [{"event": "open"}], '{"event":"open"}', True]
        )
    record = fields | {
        "timestamp": int(fields["timestamp"].timestamp()),
        "category": rng.choice(
            ["news", '["news"]', ["a", "A", "a", 1, "1", ["b"]], [], 5, None]
        ),
        "asm_group_id": rng.choice([1, 1, "2", "x", None]),
        "ip": rng.choice(
            ["", None, "gateway", *(f"192.0.2.{rng.randrange(3000)}",) * 2]
        ),
    }
    if rng.random() < 0.2:
        edge_values = [
            " 7",
            "007",
            "-0",
            "1e3",
            1.5,
            2**63,
            -1,
            0,
            253402300800,
            True,
            "true",
            [1],
            {"a": 1},
        ]
        record[rng.choice(list(record))] = rng.choice(edge_values)
    return {
        key: value
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    }


def _generate_batch_rows(rng: random.Random) -> list[dict]:
    events = _generate_events(rng, RAW_DAYS, messages=250)
    batches = []
    bad_payloads = [
        None,
        b"",
        b"[]",
        b" [ ] ",
        b"null",
        b'{"a":1}',
        b"<html>",
        b'[{"a":1}',
        b"[1] x",
    ]
    while events:
        batch_events = [
            events.pop() for _ in range(min(len(events), rng.randint(1, 6)))
        ]
        lag = rng.choice([0, 0, 0.5, 60, 8 * 3600, 86_400, 2 * 86_400, -3600, -3601])
        publish_time = batch_events[0]["timestamp"] + timedelta(seconds=lag)
        payload_json = json.dumps(
            [_generate_payload_element(rng, e) for e in batch_events],
            ensure_ascii=rng.random() < 0.5,
        )
        data = payload_json.encode().replace(b"DESKTOP", b"DESK\xffTOP")
        day = midnight(publish_time.date())
        row = batch(
            publish_time,
            rng.choice(bad_payloads) if rng.random() < 0.08 else data,
            message_id=str(rng.randrange(10 ** rng.randint(6, 9))),
            pt=rng.choice([day, day, day, day + DAY, None]),
        )
        duplicates = [
            [row],
            [row | {"pt": None}],
            [row | {"message_id": row["message_id"] + "b"}],
        ]
        batches += [row, *rng.choice(duplicates + 12 * [[]])]
    return batches


def _generate_delivery_rows(rng: random.Random, batches: list[dict]) -> list[dict]:
    deliveries = []
    for row in rng.sample([row for row in batches if row["data"] is not None], 60):
        publish_lag = timedelta(seconds=rng.choice([0, 0, 1, 60, 60.000001, -0.000001]))
        unpublished_events = [
            {"sg_event_id": event_id} for event_id in ("e1", "new", "new", None)
        ]
        body = rng.choice([row["data"]] * 5 + [unpublished_events])
        faults = [
            {"signature": ""},
            {"signed_at": None},
            {"body": b"x"},
            {"endpoint": "unknown"},
        ]
        delivery = post(
            0, row["publish_time"] - publish_lag, body, rng.choice(["north", "south"])
        )
        delivery |= rng.choice(faults + 16 * [{}])
        for delay in rng.choice([[0], [0], [0], [0, 0, 1.5]]):
            deliveries.append(
                delivery
                | {"received_at": delivery["received_at"] + timedelta(seconds=delay)}
            )
    delivery_ids = rng.sample(range(-20, 200), len(deliveries))
    return [
        row | {"delivery_id": delivery_id}
        for row, delivery_id in zip(deliveries, delivery_ids, strict=True)
    ]


def _generate_trial_tables(rng: random.Random) -> dict[str, list[dict]]:
    start = at("2024-03-31")
    enrolments = [
        {
            "enrolment_id": n,
            "email": rng.choice(EMAILS),
            "weekly_mails": rng.choice([1, 3, 6]),
        }
        for n in range(60)
    ]
    trial_events = [
        {
            "event_id": event_id,
            "enrolment_id": rng.choice([None, *range(62)]),
            "timestamp": start
            + timedelta(days=rng.choice([0, 28]), seconds=rng.choice([-1, 0])),
            "event": rng.choice(EVENTS),
        }
        for event_id in range(600)
    ]
    return {
        "frequency_trial": [
            row | {"wave": 1, "started_at": start} for row in enrolments
        ],
        "frequency_trial_events": trial_events + trial_events[:100],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table except ``webhook_keys``."""
    rng = random.Random(seed)
    batches = _generate_batch_rows(rng)
    runs = [
        {
            "run_id": run_id,
            "job": rng.choice(["today", "lastday", "lastday", "vacuum"]),
            "run_time": _random_timestamp(rng, [*RAW_DAYS, "2024-05-28"]),
        }
        for run_id in rng.sample(range(100), 14)
    ]
    erasure_emails = [
        "ANN@mail.example ",
        "ann@mail.example",
        "émile@mail.example",
        "nobody@x",
        "",
        None,
    ]
    requests = [(email, "2024-06-09 23:59:59") for email in erasure_emails] + [
        (EMAILS[0], "2024-06-10")
    ]
    return {
        "mail_events_daily": _generate_daily_rows(rng),
        "mail_batches": batches,
        "webhook_deliveries": _generate_delivery_rows(rng, batches),
        "build_runs": runs,
        "erasure_requests": [
            {"request_id": request_id, "email": email, "requested_at": at(time)}
            for request_id, (email, time) in enumerate(requests)
        ],
        **_generate_trial_tables(rng),
    }
