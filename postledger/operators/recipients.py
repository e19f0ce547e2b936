"""Pseudonymize recipients in event rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5

from postledger.functions.addresses import TEST_ADDRESSES, raw_domain


def with_hashed_recipients(
    events: DataFrame, test_addresses: Sequence[str] = TEST_ADDRESSES
) -> DataFrame:
    """Replace ``email`` with ``mail_hashed`` and ``email_domain``; drop null and test addresses.

    The hash is an unsalted MD5, so it is consistent across listings. This only pseudonymizes the
    data: anyone who knows an address can find its rows.
    """
    email = col("email")
    return (
        events.filter(email.isNotNull() & ~email.isin(*test_addresses))
        .withColumns({"mail_hashed": md5(email), "email_domain": raw_domain(email)})
        .drop("email")
    )
