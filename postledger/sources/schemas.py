"""Explicit schemas for the standard tables. No job relies on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_ID = "sg_event_id"
MESSAGE_ID = "sg_message_id"
ACCOUNT_ID = "sg_user_id"
CAMPAIGN_ID = "marketing_campaign_id"
CAMPAIGN_NAME = "marketing_campaign_name"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The sixteen payload fields stored in the daily table, with their target types.
_PAYLOAD_COLUMNS = {
    "sg_event_id": StringType(),
    "sg_message_id": StringType(),
    "timestamp": TimestampType(),
    "event": StringType(),
    "email": StringType(),
    "useragent": StringType(),
    "url": StringType(),
    "reason": StringType(),
    "status": StringType(),
    "attempt": StringType(),
    "category": StringType(),
    "marketing_campaign_id": LongType(),
    "marketing_campaign_name": StringType(),
    "marketing_campaign_version": StringType(),
    "marketing_campaign_split_id": StringType(),
    "sg_user_id": LongType(),
}
EVENT_FIELDS = tuple(_PAYLOAD_COLUMNS)

DAILY_EVENTS = _build_schema(
    **_PAYLOAD_COLUMNS,
    publish_time=TimestampType(),
    pt=TimestampType(),
    event_date=DateType(),
)

BATCHES = _build_schema(
    message_id=StringType(),
    subscription_name=StringType(),
    data=BinaryType(),
    publish_time=TimestampType(),
    attributes=StringType(),
    pt=TimestampType(),
)

# Stored batches are partitioned by ingest_date, which is the UTC date of pt.
RAW_TABLE = StructType([*BATCHES.fields, StructField("ingest_date", DateType())])

DELIVERIES = _build_schema(
    delivery_id=LongType(),
    endpoint=StringType(),
    received_at=TimestampType(),
    signature=StringType(),
    signed_at=StringType(),
    body=BinaryType(),
)

WEBHOOK_KEYS = _build_schema(endpoint=StringType(), public_key=StringType())

BUILD_RUNS = _build_schema(
    run_id=LongType(), job=StringType(), run_time=TimestampType()
)

ERASURE_REQUESTS = _build_schema(
    request_id=LongType(), email=StringType(), requested_at=TimestampType()
)

TRIAL_ENROLMENTS = _build_schema(
    enrolment_id=LongType(),
    email=StringType(),
    wave=IntegerType(),
    started_at=TimestampType(),
    weekly_mails=IntegerType(),
)

TRIAL_EVENTS = _build_schema(
    event_id=LongType(),
    enrolment_id=LongType(),
    timestamp=TimestampType(),
    event=StringType(),
)
