"""Reference double-and-add ECDSA for signing test webhooks and checking the optimized verifier."""

import base64
import hashlib

from postledger.functions.p256 import BASE_POINT, KEY_HEADER, ORDER, PRIME

# Test-only private keys.
SECRETS = {"north": 0x1234567, "south": ORDER - 0x89ABCDEF}


def add(left, right):
    if left is None or right is None:
        return left or right
    if left[0] == right[0] and left[1] != right[1]:
        return None
    if left == right:
        slope = (3 * left[0] ** 2 - 3) * pow(2 * left[1], -1, PRIME)
    else:
        slope = (right[1] - left[1]) * pow(right[0] - left[0], -1, PRIME)
    x = (slope**2 - left[0] - right[0]) % PRIME
    return x, (slope * (left[0] - x) - left[1]) % PRIME


def multiply(scalar, point):
    total = None
    for bit in f"{scalar:b}":
        total = add(add(total, total), point if bit == "1" else None)
    return total


def public_key(private_key: int) -> str:
    x, y = multiply(private_key, BASE_POINT)
    return base64.b64encode(KEY_HEADER + x.to_bytes(32) + y.to_bytes(32)).decode()


def encode_signature(r: int, s: int) -> str:
    encoded_ints = [n.to_bytes(n.bit_length() // 8 + 1) for n in (r, s)]
    content = b"".join(
        bytes([2, len(encoded_int)]) + encoded_int for encoded_int in encoded_ints
    )
    return base64.b64encode(bytes([0x30, len(content)]) + content).decode()


def _digest(message: bytes) -> int:
    return int.from_bytes(hashlib.sha256(message).digest())


def sign(private_key: int, message: bytes) -> tuple[int, int]:
    nonce = _digest(b"nonce" + message) % ORDER
    r = multiply(nonce, BASE_POINT)[0] % ORDER
    return r, (_digest(message) + r * private_key) * pow(nonce, -1, ORDER) % ORDER


def verdict(delivery: dict, public_keys: dict[str, str]) -> str:
    if (
        not delivery["signature"]
        or not delivery["signed_at"]
        or delivery["body"] is None
    ):
        return "missing_header"
    try:
        key = base64.b64decode(public_keys[delivery["endpoint"]])
        der = base64.b64decode(delivery["signature"], validate=True)
        r = int.from_bytes(der[4 : 4 + der[3]])
        s = int.from_bytes(der[6 + der[3] :])
        inverse = pow(s, -1, ORDER)
    except (KeyError, IndexError, ValueError):
        return "bad_signature"
    digest = _digest(delivery["signed_at"].encode() + delivery["body"])
    point = add(
        multiply(digest * inverse % ORDER, BASE_POINT),
        multiply(
            r * inverse % ORDER,
            (int.from_bytes(key[-64:-32]), int.from_bytes(key[-32:])),
        ),
    )
    return "accepted" if point and point[0] % ORDER == r else "bad_signature"
