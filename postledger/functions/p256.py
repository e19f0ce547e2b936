"""ECDSA verification on the NIST P-256 curve with SHA-256 (FIPS 186-4, section 6.4).

Spark has no built-in function for this. Tasks use OpenSSL when available and fall back to this
pure-Python version. Only public values are involved, so it does not need to run in constant time.
"""

import base64

# Parameters of P-256: the curve y^2 = x^3 - 3x + B modulo PRIME, its base point and its order.
PRIME = 2**256 - 2**224 + 2**192 + 2**96 - 1
B = 0x5AC635D8AA3A93E7B3EBBD55769886BC651D06B0CC53B0F63BCE3C3E27D2604B
BASE_POINT = (
    0x6B17D1F2E12C4247F8BCE6E563A440F277037D812DEB33A0F4A13945D898C296,
    0x4FE342E2FE1A7F9B8EE7EB4A7C0F9E162BCE33576B315ECECBB6406837BF51F5,
)
ORDER = 0xFFFFFFFF00000000FFFFFFFFFFFFFFFFBCE6FAADA7179E84F3B9CAC2FC632551

# DER SubjectPublicKeyInfo prefix that precedes the coordinates of an uncompressed P-256 point.
KEY_HEADER = bytes.fromhex("3059301306072a8648ce3d020106082a8648ce3d03010703420004")

_DIGIT_BITS = 6

Point = tuple[int, int] | None
Multiples = list[list[Point]]


def from_base64(text: str) -> bytes:
    """Decode strict base64, returning empty bytes for invalid input."""
    try:
        return base64.b64decode(text, validate=True)
    except ValueError:
        return b""


def decode_key(text: str) -> Point:
    """Decode a base64 SubjectPublicKeyInfo to a point; None if malformed or not on the curve."""
    der = from_base64(text)
    if len(der) != len(KEY_HEADER) + 64 or not der.startswith(KEY_HEADER):
        return None
    x = int.from_bytes(der[-64:-32])
    y = int.from_bytes(der[-32:])
    on_curve = max(x, y) < PRIME and (y * y - x**3 + 3 * x - B) % PRIME == 0
    return (x, y) if on_curve else None


def _der(tag: int, content: bytes) -> bytes:
    return bytes([tag, len(content)]) + content


def decode_signature(text: str) -> tuple[int, int] | None:
    """Decode a base64 signature to ``(r, s)``; None unless it is strict DER and in range."""
    der = from_base64(text)
    if len(der) < 8:
        return None
    r_end = 4 + der[3]
    r = int.from_bytes(der[4:r_end])
    s = int.from_bytes(der[r_end + 2 :])
    if not (0 < r < ORDER and 0 < s < ORDER):
        return None
    # DER is canonical, so re-encoding and comparing validates every tag and length.
    encoded_ints = b"".join(
        _der(0x02, n.to_bytes(n.bit_length() // 8 + 1)) for n in (r, s)
    )
    return (r, s) if der == _der(0x30, encoded_ints) else None


def _batch_inverse(values: list[int], modulus: int) -> list[int]:
    """Invert non-zero values using a single modular inversion (Montgomery's trick)."""
    products = [1]
    for value in values:
        products.append(products[-1] * value % modulus)
    running_inverse = pow(products.pop(), -1, modulus)
    for index in reversed(range(len(values))):
        products[index] = products[index] * running_inverse % modulus
        running_inverse = running_inverse * values[index] % modulus
    return products


def _batch_add_points(
    left_points: list[Point], right_points: list[Point]
) -> list[Point]:
    """Add points pairwise, with None representing the point at infinity."""
    sums: list[Point] = [None] * len(left_points)
    slopes = []
    for index, (left, right) in enumerate(zip(left_points, right_points, strict=True)):
        if left is None or right is None:
            sums[index] = left or right
        elif left[0] != right[0]:
            slopes.append((index, right[1] - left[1], right[0] - left[0]))
        elif left == right:
            slopes.append((index, 3 * left[0] * left[0] - 3, 2 * left[1]))
    inverses = _batch_inverse([denominator for _, _, denominator in slopes], PRIME)
    for (index, numerator, _), inverse in zip(slopes, inverses, strict=True):
        (left_x, left_y), slope = left_points[index], numerator * inverse % PRIME
        x = (slope * slope - left_x - right_points[index][0]) % PRIME
        sums[index] = (x, (slope * (left_x - x) - left_y) % PRIME)
    return sums


def _precompute_multiples(point: Point) -> Multiples:
    """Precompute ``table[digit][window] = digit * 2**(window * _DIGIT_BITS) * point``."""
    doublings = [point]
    for _ in range(255):
        doublings += _batch_add_points(doublings[-1:], doublings[-1:])
    window_bases = doublings[::_DIGIT_BITS]
    table = [[None] * len(window_bases)]
    for _ in range(2**_DIGIT_BITS - 1):
        table.append(_batch_add_points(table[-1], window_bases))
    return table


class Verifier:
    """Verifies signatures in batches, caching a table of point multiples for each public key."""

    def __init__(self) -> None:
        self._tables: dict[Point, Multiples] = {}

    def _add_products(
        self, sums: list[Point], point: Point, scalars: list[int]
    ) -> list[Point]:
        if point not in self._tables:
            self._tables[point] = _precompute_multiples(point)
        table = self._tables[point]
        mask = 2**_DIGIT_BITS - 1
        for window in range(len(table[0])):
            shift = window * _DIGIT_BITS
            sums = _batch_add_points(
                sums, [table[scalar >> shift & mask][window] for scalar in scalars]
            )
        return sums

    def verify(
        self, public_key: str, signatures: list[str], digests: list[bytes]
    ) -> list[bool]:
        """Verify each signature against its SHA-256 digest using ``public_key``."""
        key = decode_key(public_key)
        valid = [False] * len(signatures)
        decoded = [
            (i, *pair)
            for i, pair in enumerate(map(decode_signature, signatures))
            if pair
        ]
        if key is None or not decoded:
            return valid
        s_inverses = _batch_inverse([s for _, _, s in decoded], ORDER)
        base_scalars, key_scalars = [], []
        for (index, r, _), s_inverse in zip(decoded, s_inverses, strict=True):
            base_scalars.append(int.from_bytes(digests[index]) * s_inverse % ORDER)
            key_scalars.append(r * s_inverse % ORDER)
        sums = self._add_products([None] * len(decoded), BASE_POINT, base_scalars)
        sums = self._add_products(sums, key, key_scalars)
        for (index, r, _), point in zip(decoded, sums, strict=True):
            valid[index] = point is not None and point[0] % ORDER == r
        return valid
