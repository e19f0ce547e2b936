"""Add payload keys to the daily table schema and backfill them from the retained raw batches."""

from collections.abc import Sequence
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2, struct

from postledger.functions import json_text
from postledger.functions.times import utc_date
from postledger.operators.joins import materialize_with_size
from postledger.operators.payloads import (
    ARRIVAL_ORDER,
    deduplicate_earliest,
    payload_records,
    typed_field,
)
from postledger.plans.daily import repair
from postledger.plans.daily.build import copy_daily_table
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.schemas import EVENT_ID
from postledger.sources.sliced_table import (
    add_daily_columns,
    daily_table,
    get_partition_values,
)
from postledger.sources.workspace import new_output_folder

_JOIN_KEY = [EVENT_ID, "timestamp"]


class NewColumn(NamedTuple):
    """A column to add, defined by its name, top-level payload key and data type."""

    name: str
    key: str
    type: Literal["string", "bigint"] = "string"

    def read_from(self, record: Column) -> Column:
        """Extract this column's value from a parsed payload record."""
        text = json_text.scalar_text(record[self.key])
        return {"string": text, "bigint": json_text.parse_integer(text)}[
            self.type
        ].alias(self.name)


DEFAULT_COLUMNS = (
    NewColumn("ip", "ip"),
    NewColumn("response", "response"),
    NewColumn("smtp_id", "smtp-id"),
    NewColumn("asm_group_id", "asm_group_id", "bigint"),
)


def _extract_first_values(
    batches: DataFrame, columns: Sequence[NewColumn]
) -> DataFrame:
    """Extract the new columns into a ``found`` struct, keeping the first arrival per join key."""
    record = col("record")
    payload_keys = list(
        dict.fromkeys([*_JOIN_KEY, *(column.key for column in columns)])
    )
    raw_events = payload_records(batches, payload_keys).select(
        *ARRIVAL_ORDER,
        *(typed_field(record, name) for name in _JOIN_KEY),
        struct(*(column.read_from(record) for column in columns)).alias("found"),
    )
    return deduplicate_earliest(raw_events.dropna(subset=_JOIN_KEY), _JOIN_KEY).select(
        *_JOIN_KEY, "found"
    )


def evolve_daily_schema(
    batches: DataFrame, path: str, columns: Sequence[NewColumn]
) -> list[date]:
    """Add and backfill columns in the daily table at ``path``, and return the rewritten dates.

    Each row takes all new values from the earliest raw record with the same event ID and timestamp.
    Unmatched rows are unchanged. Only partitions with changed values are rewritten, so a rerun
    resumes an interrupted run and also backfills any partitions built since.
    """
    new_values = materialize_with_size(_extract_first_values(batches, columns))
    table = add_daily_columns(
        batches.sparkSession, path, {c.name: c.type for c in columns}
    )
    column_names = [column.name for column in columns]

    # The daily table has far more history than the raw table, so filter by date before the join.
    retained_days = materialize_with_size(
        new_values.rows.select(utc_date("timestamp").alias("held_day")).distinct()
    )
    candidate_rows = table.read().join(
        retained_days.for_join, utc_date("timestamp") == col("held_day"), "left_semi"
    )
    changed_rows = candidate_rows.join(new_values.for_join, _JOIN_KEY).filter(
        struct(*column_names) != col("found")
    )
    days = get_partition_values(changed_rows, "event_date")

    backfill_exprs = {
        name: nvl2("found", col("found")[name], col(name)) for name in column_names
    }
    table.replace(
        table.read(days)
        .join(new_values.for_join, _JOIN_KEY, "left")
        .withColumns(backfill_exprs),
        days,
    )
    return sorted(days)


def daily_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the daily table, add the four default columns and return their values."""
    table = copy_daily_table(spark, data_dir)
    batches = inputs.load_batches_for_parsing(spark, data_dir)
    progress = ProgressStore(spark, new_output_folder(spark, "backfilled-days"))
    repair.backfill(
        batches, table, progress, repair.DEFAULT_FIRST_DAY, repair.DEFAULT_LAST_DAY
    )
    evolve_daily_schema(batches, table.path, DEFAULT_COLUMNS)
    added_columns = (column.name for column in DEFAULT_COLUMNS)
    return (
        daily_table(spark, table.path)
        .read()
        .select("event_date", *_JOIN_KEY, "event", *added_columns)
    )
