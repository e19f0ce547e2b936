"""Test signature verification. All keys are synthetic, except for one published test vector."""

import base64
import hashlib

import pytest

from postledger.functions import openssl, p256
from postledger.operators.signatures import with_signature_verdict
from postledger.sources import schemas
from tests.support import signing
from tests.support.builders import PUBLIC_KEY_ROWS, make_df, post
from tests.support.results import collect_as_dict

NOW = "2024-06-08 12:00"
MESSAGE = b"1717848000[]"
SECRET = signing.SECRETS["north"]
KEY = signing.public_key(SECRET)
R, S = signing.sign(SECRET, MESSAGE)
DER = base64.b64decode(signing.encode_signature(R, S))


@pytest.fixture(params=[p256.Verifier, openssl.find_verifier])
def verifier(request):
    return request.param() or pytest.skip("this machine has no OpenSSL library")


@pytest.fixture
def verifies(verifier):
    def verify_signature(signature, message=MESSAGE, key=KEY):
        return verifier.verify(key, [signature], [hashlib.sha256(message).digest()])[0]

    return verify_signature


def test_verifies_rfc_6979_test_vector(verifies):
    x = 0x60FED4BA255A9D31C961EB74C6356D68C049B8923B61FA6CE669622E60F29FB6
    y = 0x7903FE1008B8BC99A41AE9E95628BC64F2F1B20C2D7E9F5177A3C294D4462299
    r = 0xEFD48B2AACB6A8FD1140DD9CD45E81D69D2C877B56AAF991C34D0EA84EAF3716
    s = 0xF7CB1C942D657C41D436C7A1B6E29F65F3E900DBB9AFF4064DC4AB2F843ACDA8
    key = base64.b64encode(p256.KEY_HEADER + x.to_bytes(32) + y.to_bytes(32)).decode()
    assert verifies(signing.encode_signature(r, s), b"sample", key)
    assert not verifies(signing.encode_signature(r, s), b"sample.", key)


def test_accepts_low_s_and_high_s_signatures(verifies):
    assert verifies(signing.encode_signature(R, S))
    assert verifies(signing.encode_signature(R, p256.ORDER - S))


@pytest.mark.parametrize(
    "signature",
    [
        "NG",
        "é",
        signing.encode_signature(0, 0),
        signing.encode_signature(R, S + p256.ORDER),
        signing.encode_signature(S, R),
        signing.encode_signature(R, S) + "\n",
        base64.b64encode(DER + b"\0").decode(),
        base64.b64encode(DER[:-1]).decode(),
        base64.b64encode(b"\x30\x81" + DER[1:]).decode(),
        base64.b64encode(b"\x31" + DER[1:]).decode(),
    ],
)
def test_rejects_corrupted_signatures(verifies, signature):
    assert not verifies(signature)


def test_rejects_off_curve_public_key(verifies):
    off_curve_key = base64.b64encode(p256.KEY_HEADER + bytes(63) + b"\1").decode()
    assert p256.decode_key(off_curve_key) is None
    assert not verifies(signing.encode_signature(R, S), key=off_curve_key)


def test_point_at_infinity_does_not_affect_other_signatures_in_batch(verifier):
    digest = hashlib.sha256(MESSAGE).digest()
    infinity_r = -int.from_bytes(digest) * pow(SECRET, -1, p256.ORDER) % p256.ORDER
    signatures = [signing.encode_signature(r, S) for r in (R, infinity_r, R)]
    results = verifier.verify(KEY, signatures, 3 * [digest])
    assert results == [True, False, True]


def test_assigns_signature_verdict_to_each_delivery(spark):
    cases = [
        ("accepted", post(0, NOW, [])),
        ("accepted", post(1, NOW, b"", "south")),
        ("accepted", post(2, "1999-01-01", b"\xff not json")),
        ("missing_header", post(3, NOW, [], signature=None)),
        ("missing_header", post(4, NOW, [], signed_at="", endpoint="unknown")),
        ("missing_header", post(5, NOW, [], body=None)),
        ("bad_signature", post(6, NOW, [], body=b"[ ]")),
        ("bad_signature", post(7, NOW, [], signed_at="1")),
        ("bad_signature", post(8, NOW, [], endpoint="south")),
        ("bad_signature", post(9, NOW, [], endpoint="unknown")),
        ("bad_signature", post(10, NOW, [], endpoint="garbled")),
    ]
    keys = make_df(
        spark,
        [*PUBLIC_KEY_ROWS, {"endpoint": "garbled", "public_key": "?"}],
        schemas.WEBHOOK_KEYS,
    )
    result = with_signature_verdict(
        make_df(spark, [row for _, row in cases], schemas.DELIVERIES), keys
    )
    assert collect_as_dict(result, "delivery_id", "verdict") == {
        row["delivery_id"]: v for v, row in cases
    }
