"""Signature verification for webhook requests."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, sha2, unhex, when

from postledger.functions import openssl, p256
from postledger.functions.shipping import register_modules_by_value

ACCEPTED = "accepted"
MISSING_HEADER = "missing_header"
BAD_SIGNATURE = "bad_signature"

register_modules_by_value(__name__, openssl.__name__, p256.__name__)


def is_complete_post() -> Column:
    """Check whether a request has both headers and a (possibly empty) body. Never returns null."""
    has_headers = (col("signature") != "") & (col("signed_at") != "")
    return has_headers.eqNullSafe(True) & col("body").isNotNull()


def _check_signatures(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    verifier = openssl.find_verifier() or p256.Verifier()
    for batch in batches:
        public_keys, signatures, digests = (column.to_pylist() for column in batch)
        indices_by_key: dict[str, list[int]] = {}
        for i, (key, digest) in enumerate(zip(public_keys, digests, strict=True)):
            if key is not None and digest is not None:
                indices_by_key.setdefault(key, []).append(i)
        valid_mask = [False] * len(public_keys)
        for key, indices in indices_by_key.items():
            results = verifier.verify(
                key, [signatures[i] for i in indices], [digests[i] for i in indices]
            )
            for i, is_valid in zip(indices, results, strict=True):
                valid_mask[i] = is_valid
        yield pa.array(valid_mask, pa.bool_())


def with_signature_verdict(deliveries: DataFrame, public_keys: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each request: accepted, missing_header or bad_signature.

    A request is accepted if ``signature`` is valid for ``signed_at`` concatenated with ``body``
    under its endpoint's public key. Its age and content are not validated. Bodies are hashed in the
    JVM, so only a 32-byte digest of each is sent to Python.
    """
    signed_payload = concat(col("signed_at").cast("binary"), col("body"))
    digest = when(is_complete_post(), unhex(sha2(signed_payload, 256)))
    is_valid = arrow_udf(_check_signatures, "boolean")(
        "public_key", "signature", digest
    )
    verdict = (
        when(~is_complete_post(), MISSING_HEADER)
        .when(is_valid, ACCEPTED)
        .otherwise(BAD_SIGNATURE)
    )
    joined_df = deliveries.join(public_keys, "endpoint", "left")
    return joined_df.select(*deliveries.columns, verdict.alias("verdict"))
