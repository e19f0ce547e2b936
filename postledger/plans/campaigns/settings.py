"""Date range, time zone and attribution settings for campaign reports."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from postledger.functions.times import (
    DAY,
    REPORT_ZONE,
    date_range_inclusive,
    local_date,
    utc_day,
)


@dataclass(frozen=True)
class ReportSettings:
    """The as-of time and attribution rules of a report.

    Dates are local to ``zone``. Opens and clicks are attributed to a campaign until ``period_days``
    after its issue date, and the report range starts ``lookback_days`` before its last day.
    """

    as_of: datetime
    zone: str = REPORT_ZONE
    period_days: int = 7
    lookback_days: int = 336

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError(f"{self.as_of} has no time zone")
        if min(self.period_days, self.lookback_days) < 0:
            raise ValueError("period_days and lookback_days cannot be negative")

    @property
    def last_day(self) -> date:
        """The latest partition to read: the UTC date at the start of the local as-of day.

        In time zones ahead of UTC, this is the day before the local as-of date. Partitions are UTC
        days, so the latest local date in a report is only partially covered.
        """
        zone = ZoneInfo(self.zone)
        return utc_day(
            datetime.combine(self.as_of.astimezone(zone).date(), time.min, zone)
        )

    @property
    def first_day(self) -> date:
        """The earliest partition to read."""
        return self.last_day - self.lookback_days * DAY

    @property
    def days(self) -> list[date]:
        """The dates of all partitions to read."""
        return date_range_inclusive(self.first_day, self.last_day)

    def covers_slice(self) -> Column:
        """Return a predicate for rows in the report range. Its bounds enable partition pruning."""
        return col("event_date").between(self.first_day, self.last_day)

    def window(self, daily: DataFrame) -> DataFrame:
        """Filter daily events to the report range and add their local ``date``."""
        return daily.filter(self.covers_slice()).withColumn(
            "date", local_date("timestamp", self.zone)
        )


DEFAULT_SETTINGS = ReportSettings(as_of=datetime(2024, 5, 29, tzinfo=UTC))
