"""Compare payload parsing with Python's JSON parser, using deliberately corrupted payloads."""

import json
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postledger.functions.json_editing import remove_elements
from postledger.operators.payloads import (
    classify_payloads,
    event_copies,
    deduplicate_earliest,
    payload_elements,
)
from postledger.plans.ingest.quality import profile_payload_keys
from postledger.plans.ingest.raw_events import explode_batches
from tests.support.builders import at, batch, make_batch_df, element, read_table
from tests.support.results import get_executed_plan, collect_as_dict, rows, values

NOW = "2024-06-08 12:00"
INVALID_JSON = object()

EDGE_CASE_PAYLOADS = [
    rb'[{"email":"[1]","url":"{a}","sg_user_id":"12"},{"email":[1],"url":{"email":"x"}}]',
    rb'[{"email":"[1]","url":"{a","[k":"[}"},"{\"email\":\"x\"}"," {}",null,[],7,"7"]',
    rb'[{"email":"say \"[hi]\" \\","url":"\\\"{","sg_user_id":"1"},"true","true"]',
    '[ {"email":"é😀","Email":1,"sg_user_id":-9223372036854775808,"url":true} ,\r\n{} ]\n'.encode(),
    b'[{"email":"a\xff\xe3\x81b\xed\xa0\x80\xf0\x9f\xc0\x80","sg_user_id":9223372036854775808}]',
]


def refuse(constant):
    raise ValueError(constant)


def parse_payload(data):
    try:
        return json.loads(data.decode("utf-8", "replace"), parse_constant=refuse)
    except ValueError:
        return INVALID_JSON


def parse_elements(data):
    parsed = None if data is None else parse_payload(data)
    return parsed if isinstance(parsed, list) else []


def text_field(item, key):
    value = item.get(key) if isinstance(item, dict) else None
    if isinstance(value, list | dict | None):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def integer_field(item, key):
    text = text_field(item, key) or ""
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


@pytest.fixture(scope="module")
def damaged_batches():
    """Return batches of edge-case payloads and fuzzed variants with bytes inserted or deleted."""
    rng = random.Random(0)
    fragments = [
        b"",
        b"",
        b'"',
        b"\\",
        b"[",
        b"]",
        b"{",
        b"}",
        b",",
        b":",
        b"\n",
        b"'",
        b"NaN",
        b"],[",
    ]
    payloads = [
        *EDGE_CASE_PAYLOADS,
        b"[1],[2]",
        b"[1]]}",
        b"[['a']]",
        b"[NaN]",
        b"[1,]",
        b"\xef\xbb\xbf[1]",
        b"1",
    ]
    for _ in range(6000):
        data = rng.choice(EDGE_CASE_PAYLOADS)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(data) + 1)
            data = (
                data[:offset]
                + rng.choice(fragments)
                + data[offset + rng.choice([0, 1, 1, 4]) :]
            )
        payloads.append(data)
    return [batch(NOW, data) for data in payloads]


def test_fields_match_strict_parser(spark, damaged_batches):
    events = event_copies(
        make_batch_df(spark, damaged_batches), ["email", "url", "sg_user_id"]
    )
    actual = {
        (row["message_id"], row["position"]): (
            row["email"],
            row["url"],
            row["sg_user_id"],
        )
        for row in rows(events)
    }
    for row in damaged_batches:
        for position, item in enumerate(parse_elements(row["data"])):
            text_values = (text_field(item, "email"), text_field(item, "url"))
            expected = (*text_values, integer_field(item, "sg_user_id"))
            assert actual.pop((row["message_id"], position), None) == expected, row[
                "data"
            ]
    assert not actual


def test_payload_classes_match_strict_parser(spark, damaged_batches):
    classified = classify_payloads(make_batch_df(spark, damaged_batches))
    actual = collect_as_dict(classified, "message_id", "payload_class")
    for row in damaged_batches:
        parsed = parse_payload(row["data"])
        if isinstance(parsed, list):
            expected = "ok" if parsed else "empty"
        else:
            expected = "malformed" if parsed is INVALID_JSON else "not_array"
        assert actual[row["message_id"]] == expected, row["data"]


def test_key_types_match_strict_parser(spark, damaged_batches):
    json_types = {
        str: "string",
        int: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (key, json_types.get(type(value), "null"))
        for row in damaged_batches
        for item in parse_elements(row["data"])
        if isinstance(item, dict)
        for key, value in item.items()
    )
    profile = rows(profile_payload_keys(make_batch_df(spark, damaged_batches)))
    assert {
        (row["json_key"], row["json_type"]): row["copies"] for row in profile
    } == expected


def check_elements_preserved(elements, batches):
    actual = Counter(
        (row["message_id"], row["position"], json.dumps(json.loads(row["element"])))
        for row in rows(elements)
    )
    assert actual == Counter(
        (row["message_id"], position, json.dumps(item))
        for row in batches
        for position, item in enumerate(parse_elements(row["data"]))
    )


def test_payload_elements_preserves_json_values(spark, damaged_batches):
    check_elements_preserved(
        payload_elements(make_batch_df(spark, damaged_batches)), damaged_batches
    )


def test_explode_batches_preserves_all_elements(spark, sample_dir):
    check_elements_preserved(
        explode_batches(spark, sample_dir), read_table(sample_dir, "mail_batches")
    )


def test_parses_payload_with_duplicate_keys(spark):
    batches = make_batch_df(
        spark, [batch(NOW, b'[{"url":"a","url":"a","x":{"y":1,"y":2}}]')]
    )
    assert values(event_copies(batches), "url") == ["a"]
    assert values(profile_payload_keys(batches), "json_key", "copies") == [
        ("url", 1),
        ("x", 1),
    ]


def test_timestamps_must_be_whole_seconds_in_range(spark):
    raw_values = [
        0,
        "1717848000",
        253402300799,
        253402300800,
        -1,
        1717848000.5,
        "noon",
        " 5",
        "+5",
    ]
    batches = make_batch_df(
        spark, [batch(NOW, [{"timestamp": value} for value in raw_values])]
    )
    parsed = collect_as_dict(event_copies(batches), "position", "timestamp")
    valid = [at("1970-01-01"), at(NOW), at("9999-12-31 23:59:59")]
    assert [parsed[position] for position in range(len(raw_values))] == valid + 6 * [
        None
    ]


def test_long_value_is_not_truncated(spark):
    reason = '["' + '\\"x' * 300_000
    batches = make_batch_df(spark, [batch(NOW, [{"reason": reason}])])
    assert values(event_copies(batches), "reason") == [reason]


def test_rejects_json_injection_into_parser_wrapper(spark):
    injection_payloads = [
        b'[]],"parts":[[{"sg_event_id":"forged"}]',
        b'[1],"":[2]',
        b'[1]],"":[[2]',
    ]
    batches = make_batch_df(spark, [batch(NOW, data) for data in injection_payloads])
    assert event_copies(batches).isEmpty()
    assert values(classify_payloads(batches), "payload_class") == 3 * ["malformed"]


def test_oversized_tokens_and_deep_nesting_do_not_drop_events(spark):
    nested = 20_000 * "[" + 20_000 * "]"
    long_key = 50_001 * "k"
    members = [
        f'"attempt":{1001 * "7"}',
        f'"x":{nested}',
        f'"{long_key}":1',
        f'"x":"{20_000_001 * "s"}"',
    ]
    payloads = [
        f'[{{"url":"a"}}, {{{member},"url":"[b"}} ,null,{{"url":"c"}}]'
        for member in members
    ]
    batches = make_batch_df(
        spark, [batch(NOW, payload.encode()) for payload in payloads]
    )
    assert values(classify_payloads(batches), "payload_class", "elements") == 4 * [
        ("ok", 4)
    ]
    events = event_copies(batches).toArrow()
    assert Counter(values(events, "position", "url")) == dict.fromkeys(
        enumerate(["a", "[b", None, "c"]), 4
    )
    assert values(events, "attempt")[0] == 1001 * "7"
    assert values(profile_payload_keys(batches), "json_key", "json_type") == [
        ("attempt", "number"),
        (long_key, "number"),
        ("url", "string"),
        ("x", "array"),
        ("x", "string"),
    ]
    assert (
        remove_elements(payloads[1].encode(), {0, 2, 3})
        == f'[{{"x":{nested},"url":"[b"}}]'.encode()
    )

    unbalanced = make_batch_df(spark, [batch(NOW, f"[{nested[:-1]}}}]".encode())])
    assert values(classify_payloads(unbalanced), "payload_class") == ["malformed"]


def test_negative_zero_keeps_sign_without_affecting_other_fields(
    spark, damaged_batches
):
    prefix = b'[{"attempt": -0 ,"sg_user_id":-0},'
    batches = [
        row | {"data": prefix + row["data"][1:]} for row in damaged_batches[:1500]
    ]
    events = event_copies(
        make_batch_df(spark, batches), ["attempt", "sg_user_id", "email"]
    ).toArrow()
    assert {
        (row["attempt"], row["sg_user_id"])
        for row in rows(events)
        if not row["position"]
    } == {("-0", 0)}
    assert Counter(values(events, "message_id", "position", "email")) == Counter(
        (row["message_id"], position, text_field(item, "email"))
        for row in batches
        for position, item in enumerate(parse_elements(row["data"]))
    )


def test_deduplication_orders_by_publish_time_message_id_position_and_ingest_date(
    spark,
):
    def make_open(event_id, label):
        return element(event_id, "open", NOW, url=label)

    null_id_events = [make_open(None, "first"), make_open(None, "late")]
    batches = [
        batch(
            "2024-06-08 12:01",
            [make_open("time", "late"), make_open(None, "late")],
            message_id="0",
        ),
        batch(
            NOW,
            [make_open("message", "late"), make_open("time", "first")],
            message_id="9",
        ),
        batch(NOW, [*null_id_events, make_open("message", "first")], message_id="10"),
        batch(NOW, [make_open("day", "late")], message_id="x"),
        batch(NOW, [make_open("day", "first")], message_id="x", pt=None),
    ]
    deduplicated = deduplicate_earliest(event_copies(make_batch_df(spark, batches)))
    assert values(deduplicated, "url") == 4 * ["first"]
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(deduplicated))


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=8,
)


@settings(deadline=None, database=None)
@given(
    st.lists(json_values, max_size=6),
    st.sets(st.integers(0, 6)),
    st.sampled_from([None, 1]),
)
def test_remove_elements_preserves_remaining_elements(items, positions, indent):
    payload = json.dumps(items, indent=indent, ensure_ascii=False).encode()
    expected = [
        item for position, item in enumerate(items) if position not in positions
    ]
    assert json.loads(remove_elements(payload, positions)) == expected
