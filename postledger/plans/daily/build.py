"""The two scheduled builds of the daily table.

``today`` builds the current UTC day's partition from the data ingested so far. ``lastday`` runs the
next morning and rebuilds it from two ingest days, which captures most late-arriving events.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, octet_length, struct

from postledger.functions.rules import true_condition_names
from postledger.functions.times import (
    DAY,
    date_range_inclusive,
    midnight,
    utc_date,
    utc_day,
)
from postledger.operators.joins import lookup_join
from postledger.operators.payloads import (
    event_copies,
    deduplicate_earliest,
    filter_by_ingest_days,
    is_unconvertible,
    payload_records,
    with_typed_fields,
)
from postledger.sources import inputs
from postledger.sources.schemas import (
    ACCOUNT_ID,
    CAMPAIGN_ID,
    DAILY_EVENTS,
    EVENT_FIELDS,
    EVENT_ID,
)
from postledger.sources.sliced_table import PartitionedTable, daily_table
from postledger.sources.workspace import create_local_df, new_output_folder

log = logging.getLogger(__name__)

# Days to subtract from each job's run date to get its target date.
DAYS_BACK = {"today": 0, "lastday": 1}
MORNING_BUILD_TIME = timedelta(hours=8)

# The fields of the daily table that are cast to integers.
_INTEGER_FIELDS = ("timestamp", CAMPAIGN_ID, ACCOUNT_ID)

DEFAULT_TODAY_RUN = datetime(2024, 6, 8, 15, tzinfo=UTC)
DEFAULT_LASTDAY_RUN = datetime(2024, 6, 8, 8, tzinfo=UTC)


@dataclass(frozen=True)
class Build:
    """A single job run. It ignores data published after ``run_time``, so it is reproducible."""

    job: str
    run_time: datetime

    @classmethod
    def morning_after(cls, day: date) -> "Build":
        """Return the scheduled run that finalizes the partition for ``day``."""
        return cls("lastday", midnight(day + DAY) + MORNING_BUILD_TIME)

    @property
    def day(self) -> date:
        """The event date of the target partition."""
        return utc_day(self.run_time) - DAYS_BACK[self.job] * DAY

    @property
    def ingest_days(self) -> list[date | None]:
        """The raw table partitions that this run reads, including the null partition."""
        return [None, *date_range_inclusive(self.day, utc_day(self.run_time))]

    def scan(self, batches: DataFrame) -> DataFrame:
        """Return the batches in this run's ingest days published at or before ``run_time``."""
        ingested = filter_by_ingest_days(batches, self.day, utc_day(self.run_time))
        return ingested.filter(col("publish_time") <= self.run_time)


@dataclass(frozen=True)
class BuildReport:
    """Parse error counts for a build.

    Unparseable payloads produce no events, and invalid integers become null.
    """

    day: date
    unreadable_payloads: int = 0
    unreadable_integers: int = 0


class BadValueError(ValueError):
    """Raised when a strict build finds an invalid integer. The table is left unchanged."""


def _filter_to_day(events: DataFrame, day: date) -> DataFrame:
    # Apply only after deduplication, so that later duplicates are dropped even when the earliest
    # record has a different event date.
    dated_events = events.withColumn("event_date", utc_date("timestamp"))
    return dated_events.filter(col("event_date") == day).select(*DAILY_EVENTS.names)


def extract_build_events(batches: DataFrame, build: Build) -> DataFrame:
    """Deduplicate the scanned events, keeping the earliest, and filter to the build's date."""
    return _filter_to_day(
        deduplicate_earliest(event_copies(build.scan(batches))), build.day
    )


def parse_batches_per_build(
    batches: DataFrame, builds: Sequence[Build], parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse`` to the batches once and emit each row for every build that scans it.

    The ``build`` column is the index in ``builds``, and ``event_date`` is the build's target date.
    """
    scan_rows = [
        (index, build.day, build.run_time, ingest_date)
        for index, build in enumerate(builds)
        for ingest_date in build.ingest_days
    ]
    schema = "build int, event_date date, run_time timestamp, ingest_date date"
    build_lookup = create_local_df(batches.sparkSession, scan_rows, schema)
    days = [ingest_date for *_, ingest_date in scan_rows if ingest_date]
    parsed = parse(filter_by_ingest_days(batches, min(days), max(days)))
    scanned = lookup_join(
        parsed.withColumn("ingest_date", utc_date("pt")), build_lookup, ["ingest_date"]
    )
    return scanned.filter(col("publish_time") <= col("run_time"))


def extract_multi_build_events(
    batches: DataFrame, builds: Sequence[Build], fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return the deduplicated events of several builds, identified by the ``build`` column."""
    raw_events = parse_batches_per_build(
        batches, builds, partial(event_copies, fields=fields)
    )
    deduplicated = deduplicate_earliest(raw_events, ["build", EVENT_ID])
    return deduplicated.filter(utc_date("timestamp") == col("event_date"))


def bad_values(batches: DataFrame) -> DataFrame:
    """Return one row per invalid integer, with its batch metadata, ``position`` and ``field``."""
    cast_failures = {
        name: is_unconvertible(col("record"), name) for name in _INTEGER_FIELDS
    }
    records = payload_records(batches, _INTEGER_FIELDS).filter(
        greatest(*cast_failures.values())
    )
    return records.withColumn(
        "field", explode(true_condition_names(**cast_failures))
    ).drop("record", "readable")


def build_partition(
    batches: DataFrame, table: PartitionedTable, build: Build, *, strict: bool = False
) -> BuildReport:
    """Overwrite the build's partition in the daily table, even if there are no events.

    A ``strict`` build first validates all scanned batches and raises ``BadValueError`` for the
    first invalid integer. Report metrics are observed during the write, without a second pass.
    Tasks recomputed after an executor loss can inflate them.
    """
    if strict:
        first_location = F.min(struct("message_id", "position", "field"))
        if failure := bad_values(build.scan(batches)).agg(first_location).first()[0]:
            raise BadValueError(
                f"{build.day} was not built: {failure.field} of element {failure.position} "
                f"in message {failure.message_id} cannot be converted"
            )

    # Spark discards the observed metrics of a stage that outputs no rows. To prevent that, always
    # add an empty batch and pass batches without events through the shuffle as a separate group.
    empty_batch = create_local_df(batches.sparkSession, [(b"[]",)], "data binary")
    scanned = build.scan(batches).unionByName(empty_batch, allowMissingColumns=True)

    cast_failure_count = sum(
        count_if(is_unconvertible(col("record"), name)) for name in _INTEGER_FIELDS
    )
    observation = Observation()
    records = payload_records(scanned, EVENT_FIELDS).observe(
        observation,
        count_if(~col("readable")).alias("unreadable_payloads"),
        cast_failure_count.alias("unreadable_integers"),
    )
    raw_events = with_typed_fields(records, EVENT_FIELDS)
    events = deduplicate_earliest(raw_events, [EVENT_ID, col("position").isNull()])
    table.replace(_filter_to_day(events, build.day), [build.day])

    report = BuildReport(build.day, **observation.get)
    log.info("built %s", report)
    return report


def copy_daily_table(
    spark: SparkSession, data_dir: str, *, versioned: bool = False
) -> PartitionedTable:
    """Create a writable copy of the daily table in ``data_dir``."""
    table = daily_table(spark, new_output_folder(spark, "daily"), versioned=versioned)
    table.overwrite(inputs.load_daily_events(spark, data_dir))
    return table


def _build_new_table(spark: SparkSession, data_dir: str, build: Build) -> DataFrame:
    table = daily_table(spark, new_output_folder(spark, "daily"))
    scanned = build.scan(inputs.batches(spark, data_dir, build.ingest_days))
    build_partition(inputs.repartition_for_parsing(scanned), table, build)
    return table.read([build.day])


def daily_build_today(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_TODAY_RUN
) -> DataFrame:
    """Build the partition for the run date."""
    return _build_new_table(spark, data_dir, Build("today", run_time))


def daily_build_lastday(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_LASTDAY_RUN
) -> DataFrame:
    """Build the partition for the day before the run, including late-arriving events."""
    return _build_new_table(spark, data_dir, Build("lastday", run_time))


def _list_batch_sizes(batches: DataFrame) -> DataFrame:
    size = octet_length("data").cast("bigint").alias("data_bytes")
    return batches.select("message_id", "subscription_name", "publish_time", "pt", size)


def raw_scan_today(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_TODAY_RUN
) -> DataFrame:
    """List the batches that a ``today`` build would read, with their sizes."""
    return _list_batch_sizes(
        Build("today", run_time).scan(inputs.batches(spark, data_dir))
    )


def raw_scan_two_days(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_LASTDAY_RUN
) -> DataFrame:
    """List the batches that a ``lastday`` build would read, with their sizes."""
    return _list_batch_sizes(
        Build("lastday", run_time).scan(inputs.batches(spark, data_dir))
    )
