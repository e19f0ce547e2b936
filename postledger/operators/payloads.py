"""Parse raw batches into events.

A batch's ``data`` normally holds a JSON array of event objects. Each element is an *event copy*:
queues and senders can deliver the same event more than once, so copies still need deduplication.
Payloads that are not a JSON array yield no copies, and these operators never fail on bad content.
"""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    posexplode,
    posexplode_outer,
    row_number,
    timestamp_seconds,
    when,
    zeroifnull,
)

from postledger.functions import json_text
from postledger.functions.json_splitting import is_single_json_value
from postledger.functions.times import DAY, midnight, utc_date
from postledger.sources.schemas import ACCOUNT_ID, CAMPAIGN_ID, EVENT_FIELDS, EVENT_ID

INTEGER_FIELDS = ("timestamp", CAMPAIGN_ID, ACCOUNT_ID, "asm_group_id")

# The last second of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799

UNREADABLE_CLASSES = ("missing", "malformed", "not_array")

# Ascending sort columns that determine which duplicate arrived first.
ARRIVAL_ORDER = ("publish_time", "message_id", "position", "pt")


def filter_by_ingest_days(
    batches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep batches ingested in the inclusive date range, and those with no ingest date yet."""
    if "ingest_date" in batches.columns:
        ingest_date = col("ingest_date")
        return batches.filter(
            ingest_date.isNull() | ingest_date.between(start_date, end_date)
        )
    pt = col("pt")
    return batches.filter(
        pt.isNull() | ((pt >= midnight(start_date)) & (pt < midnight(end_date + DAY)))
    )


def ingest_day() -> Column:
    """Return a batch's ingest date, falling back to its publish date."""
    return utc_date(coalesce("pt", "publish_time"))


def payload_text(payload_col: str = "data") -> Column:
    """Decode a payload column as UTF-8 text."""
    return json_text.utf8_text(col(payload_col))


def typed_field(record: Column, name: str) -> Column:
    """Extract a typed field from a parsed element; null if missing, non-scalar or unconvertible."""
    value = json_text.scalar_text(record[name])
    if name in INTEGER_FIELDS:
        value = json_text.parse_integer(value)
    if name == "timestamp":
        value = timestamp_seconds(when(value.between(0, MAX_EPOCH_SECONDS), value))
    return value.alias(name)


def is_unconvertible(record: Column, name: str) -> Column:
    """Check whether a field is a string, number or boolean that ``typed_field`` cannot convert."""
    return (
        json_text.scalar_text(record[name]).isNotNull()
        & typed_field(record, name).isNull()
    )


@cache
def _cached_records_expr(fields: tuple[str, ...]) -> Column:
    """Return the parse expression, cached as building it is slower than parsing a small table."""
    return json_text.array_records(col("marked"), fields).alias("records")


@cache
def _typed_record_field(name: str) -> Column:
    return typed_field(col("record"), name)


def payload_records(
    batches: DataFrame, fields: Sequence[str], *, keep_types: bool = False
) -> DataFrame:
    """Explode payloads into rows of batch metadata, ``position`` and an untyped ``record``.

    A batch without elements yields one row with a null position; ``readable`` distinguishes an
    empty array from a non-array payload. With ``keep_types``, the record's values also distinguish
    strings from numbers and booleans.
    """
    passthrough_cols = [name for name in batches.columns if name != "data"]
    mark_types = json_text.mark_all_types if keep_types else json_text.mark_structures
    return (
        batches.select(*passthrough_cols, payload_text().alias("text"))
        .select(*passthrough_cols, mark_types(col("text")).alias("marked"))
        .select(*passthrough_cols, _cached_records_expr(tuple(fields)))
        .withColumn("readable", col("records").isNotNull())
        .select(
            *passthrough_cols,
            "readable",
            posexplode_outer("records").alias("position", "record"),
        )
    )


def with_typed_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``record`` in the output of ``payload_records`` with one typed column per field."""
    return records.select("*", *map(_typed_record_field, fields)).drop(
        "record", "readable"
    )


def event_copies(batches: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Explode payloads into rows of batch metadata, ``position`` and typed ``fields``.

    The parser skips all other keys, so a job should request only the fields it uses.
    """
    records = payload_records(batches, fields).filter(col("position").isNotNull())
    return with_typed_fields(records, fields)


def payload_elements(batches: DataFrame) -> DataFrame:
    """Explode payloads into rows of batch metadata, ``position`` and the array element.

    ``element`` is its JSON text, and ``marked`` is the type-tagged form that ``json_text`` parses.
    """
    passthrough_cols = [name for name in batches.columns if name != "data"]
    elements = json_text.array_elements(json_text.mark_all_types(payload_text()))
    exploded_df = batches.select(
        *passthrough_cols, posexplode(elements).alias("position", "marked")
    )
    return exploded_df.withColumn("element", json_text.to_json_text(col("marked")))


def with_element_record(elements: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the ``record`` that ``typed_field`` reads to the output of ``payload_elements``."""
    return _with_parsed(
        elements, "record", json_text.object_record(col("marked"), fields)
    )


def _with_parsed(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column through a generator, so that downstream filters do not parse it again."""
    return df.withColumn(name, explode(array(parse_expr)))


def classify_payloads(batches: DataFrame) -> DataFrame:
    """Add ``elements`` (the payload's array size) and ``payload_class`` to each batch.

    The class is ``ok``, ``empty`` (an array without elements), ``not_array`` (another JSON value),
    ``malformed`` (not a single JSON value) or ``missing`` (null).
    """
    array_size = F.array_size(json_text.array_elements(payload_text()))
    element_count = col("elements")
    payload_class = (
        when(element_count > 0, "ok")
        .when(element_count == 0, "empty")
        .when(col("data").isNull(), "missing")
        .when(is_single_json_value(payload_text()), "not_array")
        .otherwise("malformed")
    )
    sized_df = _with_parsed(batches, "elements", array_size)
    return sized_df.withColumns(
        {"payload_class": payload_class, "elements": zeroifnull(element_count)}
    )


def deduplicate_earliest(
    df: DataFrame, keys: Sequence[Column | str] = (EVENT_ID,)
) -> DataFrame:
    """Keep the earliest published row per key, treating null as a regular key value.

    Spark applies the limit on both sides of the shuffle, so even a heavily skewed key shuffles only
    one row per task.
    """
    arrival_window = Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER)
    ranked_df = df.withColumn("arrival_rank", row_number().over(arrival_window))
    return ranked_df.filter(col("arrival_rank") == 1).drop("arrival_rank")


def is_timely() -> Column:
    """Check whether an event copy was published on the UTC day of its timestamp or the next day."""
    return datediff(utc_date("publish_time"), utc_date("timestamp")).between(0, 1)


def timely_copies(batches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return event copies that arrived in time for live jobs, with ``timestamp`` and ``fields``."""
    return event_copies(batches, sorted({"timestamp", *fields})).filter(is_timely())
