"""Campaign totals over a sliding lookback window, updated incrementally without a full rescan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from postledger.functions.times import DAY, date_range_inclusive
from postledger.operators.upserts import DEFAULT_BUCKETS, AggregatingTable, UpsertTable
from postledger.plans.campaigns.settings import DEFAULT_SETTINGS
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.schemas import CAMPAIGN_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import materialize, new_output_folder

DEFAULT_START_DAY = date(2024, 5, 25)

_GROUP_KEY = [CAMPAIGN_ID, "event"]
_GROUP_KEY_SCHEMA = f"{CAMPAIGN_ID} bigint, event string"
_RECIPIENT_KEY = [*_GROUP_KEY, "recipient"]


def _tallies(daily: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count events per group, day and recipient, identifying recipients by hashed email address."""
    email_hash = substring(unhex(sha2("email", 256)), 1, 16).alias("recipient")
    return (
        daily.filter(col("event_date").between(first_day, last_day))
        .dropna(subset=_GROUP_KEY)
        .groupBy(*_GROUP_KEY, email_hash, "event_date")
        .agg(count("*").alias("events"))
    )


def _last_seen(df: DataFrame) -> DataFrame:
    with_recipient = df.dropna(subset="recipient")
    return with_recipient.groupBy(*_RECIPIENT_KEY).agg(
        F.max("event_date").alias("event_date")
    )


class RollingTotals:
    """Event and unique recipient counts per campaign id and event type, stored under ``path``.

    Advancing the window adds the incoming day's counts and subtracts the expired day's, without
    reading other days. A recipient is added if not already in the window, and removed if last seen
    on the expired day. Last-seen dates are stored in ``buckets`` partitions, bucketed by campaign.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback_days: int = DEFAULT_SETTINGS.lookback_days,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self._lookback = lookback_days * DAY
        self._buckets = buckets
        self._progress = ProgressStore(spark, f"{path}/progress")
        activity_schema = f"{_GROUP_KEY_SCHEMA}, recipient binary, event_date date"
        self._tallies = PartitionedTable(
            spark, f"{path}/tallies", f"{activity_schema}, events bigint", "event_date"
        )
        self._last_seen = AggregatingTable(
            spark,
            f"{path}/last_seen",
            activity_schema,
            _RECIPIENT_KEY,
            self._still_in_window,
        )
        metrics_schema = "events bigint, uu bigint, days array<date>"
        totals_schema = f"{_GROUP_KEY_SCHEMA}, {metrics_schema}, as_of date, part int"
        self._totals = UpsertTable(
            spark, f"{path}/totals", totals_schema, _GROUP_KEY, "part"
        )

    @property
    def last_day(self) -> date | None:
        """The latest day included in the totals, or None before the initial load."""
        return max(map(date.fromisoformat, self._progress.finished()), default=None)

    def read(self) -> DataFrame:
        """Return the current totals."""
        date_bounds = array_min("days").alias("first_date"), array_max("days").alias(
            "last_date"
        )
        return self._totals.read().select(*_GROUP_KEY, "events", "uu", *date_bounds)

    def advance_to(self, daily: DataFrame, day: date) -> None:
        """Advance the window to end on ``day``, skipping days that were already processed.

        The first call reads the whole window; later calls read one partition per new day.
        """
        last_processed = self.last_day
        if last_processed is None:
            self._start(daily, day)
            return
        for incoming_day in date_range_inclusive(last_processed + DAY, day):
            self._advance(daily, incoming_day)

    def _still_in_window(self, activity: DataFrame) -> DataFrame:
        return _last_seen(
            activity.filter(col("event_date") >= self.last_day - self._lookback)
        )

    def _stamped(self, totals: DataFrame, day: date) -> DataFrame:
        bucket = pmod(xxhash64(CAMPAIGN_ID), DEFAULT_BUCKETS).cast("int")
        return totals.withColumns({"as_of": lit(day), "part": bucket})

    def _start(self, daily: DataFrame, day: date) -> None:
        counts = materialize(_tallies(daily, day - self._lookback, day))
        self._tallies.overwrite(counts)
        self._last_seen.load(_last_seen(counts), self._buckets)
        totals = counts.groupBy(*_GROUP_KEY).agg(
            F.sum("events").alias("events"), collect_set("event_date").alias("days")
        )
        reach = counts.groupBy(*_GROUP_KEY).agg(count_distinct("recipient").alias("uu"))
        self._totals.supersede(
            self._totals.read(), self._stamped(totals.join(reach, _GROUP_KEY), day)
        )
        self._progress.record(day)

    def _changes(self, incoming_day: date, expired_day: date) -> DataFrame:
        """Compute event and recipient deltas per group, flagging groups seen on the incoming day."""
        is_incoming = col("event_date") == incoming_day
        recipient_deltas = materialize(
            self._tallies.read([incoming_day, expired_day])
            .groupBy(*_RECIPIENT_KEY)
            .agg(
                F.sum(when(is_incoming, col("events")).otherwise(-col("events"))).alias(
                    "events"
                ),
                bool_or(is_incoming).alias("enters"),
            )
        )
        existing_recipients = self._last_seen.read(
            among=recipient_deltas.select(*_RECIPIENT_KEY)
        )
        last_seen = col("event_date")
        is_incoming = col("enters")
        added_count = count_if(
            is_incoming & col("recipient").isNotNull() & last_seen.isNull()
        )
        return (
            recipient_deltas.join(existing_recipients, _RECIPIENT_KEY, "left")
            .groupBy(*_GROUP_KEY)
            .agg(
                F.sum("events").alias("more_events"),
                (
                    added_count - count_if(~is_incoming & (last_seen == expired_day))
                ).alias("more_uu"),
                bool_or(is_incoming).alias("enters"),
            )
        )

    def _advance(self, daily: DataFrame, incoming_day: date) -> None:
        expired_day = incoming_day - self._lookback - DAY
        self._tallies.replace(
            _tallies(daily, incoming_day, incoming_day), [incoming_day]
        )
        deltas = materialize(self._changes(incoming_day, expired_day))
        existing = self._totals.read(among=deltas.select(*_GROUP_KEY))
        # On retry, skip totals already at this as_of. Last-seen dates update only after all totals.
        pending = deltas.join(existing, _GROUP_KEY, "left").filter(
            ~col("as_of").eqNullSafe(incoming_day)
        )
        new_day = array_compact(array(when(col("enters"), lit(incoming_day))))
        updated = pending.select(
            *_GROUP_KEY,
            (zeroifnull("events") + col("more_events")).alias("events"),
            (zeroifnull("uu") + col("more_uu")).alias("uu"),
            coalesce(concat(array_remove("days", expired_day), new_day), new_day).alias(
                "days"
            ),
        )
        self._totals.supersede(
            pending.dropna(subset="as_of"),
            self._stamped(updated.filter("events > 0"), incoming_day),
        )
        self._last_seen.merge(_last_seen(self._tallies.read([incoming_day])))
        self._progress.record(incoming_day)


def campaign_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    start_day: date = DEFAULT_START_DAY,
    last_day: date = DEFAULT_SETTINGS.last_day,
) -> DataFrame:
    """Build totals for ``start_day`` and advance them day by day to ``last_day``."""
    daily = inputs.load_daily_events(spark, data_dir)
    totals = RollingTotals(spark, new_output_folder(spark, "campaign-totals"))
    totals.advance_to(daily, start_day)
    totals.advance_to(daily, last_day)
    return totals.read()
