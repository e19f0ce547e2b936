"""Builders for test rows, DataFrames and data directories."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postledger.functions.times import midnight
from postledger.sources import schemas
from tests.support import signing

TABLE_SCHEMAS = {
    "mail_events_daily": schemas.DAILY_EVENTS,
    "mail_batches": schemas.BATCHES,
    "webhook_deliveries": schemas.DELIVERIES,
    "webhook_keys": schemas.WEBHOOK_KEYS,
    "build_runs": schemas.BUILD_RUNS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "frequency_trial": schemas.TRIAL_ENROLMENTS,
    "frequency_trial_events": schemas.TRIAL_EVENTS,
}

PUBLIC_KEY_ROWS = [
    {"endpoint": endpoint, "public_key": signing.public_key(private_key)}
    for endpoint, private_key in signing.SECRETS.items()
]

_id_counter = itertools.count()


def at(time: str | datetime) -> datetime:
    """A UTC instant from text such as ``2024-06-08 15:00``."""
    return (
        datetime.fromisoformat(time).replace(tzinfo=UTC)
        if isinstance(time, str)
        else time
    )


def event(event_type: str | None, time: str | datetime, **fields) -> dict:
    """Build a daily table row, generating a unique event ID unless one is given."""
    time = at(time)
    time_fields = {"timestamp": time, "publish_time": time, "event_date": time.date()}
    return {
        "sg_event_id": f"e{next(_id_counter)}",
        "event": event_type,
        **time_fields,
        **fields,
    }


def after(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-05-01 00:00 UTC, a Wednesday."""
    return at("2024-05-01") + timedelta(seconds=seconds)


def message(message_id: str | None, *steps: tuple[str, float], **fields) -> list[dict]:
    """Build one message's daily rows from (event type, offset in seconds) pairs; see ``after``."""
    return [
        event(event_type, after(delay), sg_message_id=message_id, **fields)
        for event_type, delay in steps
    ]


def element(
    event_id: str | None, event_type: str, time: str | datetime, **fields
) -> dict:
    """Build an event in the webhook payload format."""
    return {
        "sg_event_id": event_id,
        "event": event_type,
        "timestamp": int(at(time).timestamp()),
        **fields,
    }


def _encode_payload(payload: list | bytes | None) -> bytes | None:
    return json.dumps(payload).encode() if isinstance(payload, list) else payload


def batch(time: str | datetime, payload: list | bytes | None, **columns) -> dict:
    """Build a raw batch row. The ingestion partition ``pt`` defaults to the publish date."""
    return {
        "message_id": f"m{next(_id_counter):06}",
        "subscription_name": "feed",
        "data": _encode_payload(payload),
        "publish_time": at(time),
        "pt": midnight(at(time).date()),
        **columns,
    }


def post(
    delivery_id: int,
    time: str | datetime,
    payload: list | bytes,
    signer: str = "north",
    **columns,
) -> dict:
    """Build a validly signed webhook delivery; ``columns`` overrides are applied after signing."""
    body = _encode_payload(payload)
    signed_at = str(int(at(time).timestamp()))
    signature = signing.sign(signing.SECRETS[signer], signed_at.encode() + body)
    return {
        "delivery_id": delivery_id,
        "endpoint": signer,
        "received_at": at(time),
        "signature": signing.encode_signature(*signature),
        "signed_at": signed_at,
        "body": body,
        **columns,
    }


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_daily_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.DAILY_EVENTS)


def make_batch_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.BATCHES)


def write_parquet_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder``. Omitted tables are empty, except for ``webhook_keys``."""
    tables = {"webhook_keys": PUBLIC_KEY_ROWS, **tables}
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_data_files(folder: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a name, so equal sets imply no writes."""
    return set(Path(folder).rglob("*.parquet"))
