"""The three standard campaign reports: summary, daily detail, and click ranking.

These reports have two caveats. ``aligned.py`` provides a summary that avoids both.

* Each event type is dated by its own earliest event, and a campaign's row includes only the types
  first seen on the date of its first ``processed`` event. Bounces that start later show as 0.
* Campaigns are keyed by id and name, but opens and clicks are joined on id only. They are
  double-counted for an id that was sent under two names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    desc,
    inline_outer,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from postledger.functions.events import ENGAGEMENTS, is_event
from postledger.functions.links import url_path, url_query
from postledger.operators.joins import lookup_join, materialize_with_size
from postledger.plans.campaigns.settings import DEFAULT_SETTINGS, ReportSettings
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, CAMPAIGN_NAME
from postledger.sources.workspace import materialize, new_output_folder, stored

# Event types with a column in the summary, and the extended set used by the grid.
SUMMARY_TYPES = ("processed", "delivered", "deferred", "dropped", "bounce")
PIVOT_TYPES = (
    *SUMMARY_TYPES,
    "spamreport",
    "unsubscribe",
    "group_unsubscribe",
    "group_resubscribe",
)

# The only columns that the reports read from the daily table.
REPORT_INPUT_COLUMNS = (
    "event_date",
    "timestamp",
    "event",
    "email",
    "url",
    CAMPAIGN_ID,
    CAMPAIGN_NAME,
)

ENGAGEMENT_COLUMNS = ("open_count", "click_count", "open_uu", "click_uu")

# The last day of the attribution period. Consumers of the summary depend on this misspelling.
PERIOD_END = "pediod_date"

# The event type used for per-link click counts.
LINK_CLICKS = "click_detail"

_CAMPAIGN_KEY = [CAMPAIGN_ID, CAMPAIGN_NAME]
_SERIES_KEY = [CAMPAIGN_ID, "event", "url_path"]
_QUERY_RANGE = ("least_query", "greatest_query")


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Return the event count and earliest date per named campaign and event type."""
    return (
        events.filter(col(CAMPAIGN_NAME).isNotNull())
        .groupBy(*_CAMPAIGN_KEY, "event")
        .agg(F.min("date").alias("issue_date"), count("*").alias("count"))
    )


def pivot_event_counts(
    events: DataFrame, event_types: Sequence[str] = PIVOT_TYPES
) -> DataFrame:
    """Pivot ``count_events_by_type`` to a column per type and a row per campaign and first-seen date."""
    counts = count_events_by_type(events.filter(is_event(*event_types)))
    return counts.groupBy("issue_date", *_CAMPAIGN_KEY).agg(
        *(F.sum(when(is_event(name), col("count"))).alias(name) for name in event_types)
    )


def aggregate_activity_by_date(
    engagements: DataFrame, *, daily_uu: bool = False
) -> DataFrame:
    """Aggregate opens or clicks to one row per series and date, as the basis for all reports.

    ``newcomers`` counts the recipients whose first event in the series is on that date, so its
    cumulative sum is the exact distinct recipient count. Campaigns can therefore be joined to this
    small aggregate instead of individual events, however many names an id has. ``uu``, the daily
    distinct recipient count, doubles the work and is computed only when ``daily_uu`` is set.
    """
    by_date = [*_SERIES_KEY, "date", "email"] if daily_uu else [*_SERIES_KEY, "date"]
    by_recipient = [*_SERIES_KEY, "email"]
    groups = engagements.groupingSets(
        [by_date, by_recipient], *_SERIES_KEY, "date", "email"
    ).agg(count("*").alias("count"), F.min("date").alias("first_date"))
    has_date = col("date").isNotNull()
    activity = groups.groupBy(*_SERIES_KEY, "first_date").agg(
        F.sum(when(has_date, col("count"))).alias("count"),
        count(when(has_date, col("email"))).alias("uu"),
        count(when(~has_date, col("email"))).alias("newcomers"),
    )
    return activity.withColumnRenamed("first_date", "date")


def _with_query_range(activity: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add the min and max URL query string to per-link rows, and empty strings to other rows.

    String min/max requires a sort-based aggregate, so it is computed separately from the much
    larger per-recipient aggregation.
    """
    query_ranges = clicks.groupBy(CAMPAIGN_ID, "url_path", "date").agg(
        F.min("url_query").alias("least_query"),
        F.max("url_query").alias("greatest_query"),
    )
    return lookup_join(
        activity, query_ranges, [CAMPAIGN_ID, "url_path", "date"], "left"
    ).withColumns(
        {
            name: when(is_event(LINK_CLICKS), col(name)).otherwise("")
            for name in _QUERY_RANGE
        }
    )


class CampaignReports:
    """Reports built from one snapshot of the daily table, sharing one list of sent campaigns."""

    def __init__(self, daily: DataFrame, settings: ReportSettings) -> None:
        self._settings = settings
        events = settings.window(daily)
        self._campaigns = materialize_with_size(
            pivot_event_counts(events, SUMMARY_TYPES).dropna(subset="processed")
        )
        periods = self._campaigns.for_join.select(
            col(CAMPAIGN_ID).alias("sent_id"),
            date_add("issue_date", settings.period_days).alias(PERIOD_END),
        )
        join_condition = (col(CAMPAIGN_ID) == col("sent_id")) & (
            col("date") <= col(PERIOD_END)
        )
        self._engagements = (
            events.filter(is_event(*ENGAGEMENTS))
            .join(periods, join_condition, "left_semi")
            .withColumns({"url_path": url_path(), "url_query": url_query()})
        )
        self._prepared: DataFrame | None = None

    def prepare_all(self) -> None:
        """Materialize open and click activity once, to avoid recomputing it for each report."""
        self._prepared = materialize(
            self._activity(by_type=True, by_link=True, daily_uu=True)
        )

    def engagement_events(self) -> DataFrame:
        """Return each open and click once for every campaign it is attributed to."""
        issue_dates = self._campaigns.for_join.select(CAMPAIGN_ID, "issue_date")
        return self._attributed(self._engagements, issue_dates).select(
            *_CAMPAIGN_KEY,
            *("issue_date", "email", "days", "date", "timestamp", "event"),
            *("url", "url_path", "url_query"),
        )

    def engagement_totals(self) -> DataFrame:
        """Return event and unique recipient counts for opens and clicks, per campaign id."""
        return self._totals(self._activity(by_type=True)).drop("url_path", "url_query")

    def summary(self) -> DataFrame:
        """Return one row per campaign. Missing delivery counts are 0; missing engagement is null."""
        metrics = (
            F.max(when(is_event(event), col(metric))).alias(f"{event}_{metric}")
            for metric in ("count", "uu")
            for event in ENGAGEMENTS
        )
        engagement = self.engagement_totals().groupBy(CAMPAIGN_ID).agg(*metrics)
        return (
            self._with_period(
                self._campaigns.rows.join(engagement, CAMPAIGN_ID, "left")
            )
            .select(
                *("issue_date", "target_last_date", "days", PERIOD_END),
                *_CAMPAIGN_KEY,
                *(zeroifnull(name).alias(name) for name in SUMMARY_TYPES),
                (col("delivered") - zeroifnull("dropped")).alias("received"),
                *ENGAGEMENT_COLUMNS,
            )
            .orderBy("issue_date", CAMPAIGN_NAME)
        )

    def daily_totals(self) -> DataFrame:
        """Return opens and clicks per campaign id and day, with running totals."""
        return self._running_totals(self._activity(by_type=True, daily_uu=True))

    def daily_click_totals(self) -> DataFrame:
        """Return clicks per campaign id, link and day, with running totals."""
        return self._running_totals(self._activity(by_link=True, daily_uu=True))

    def detail(self) -> DataFrame:
        """Return per-type and per-link daily totals, joined to every campaign with the same id."""
        totals = self._running_totals(
            self._activity(by_type=True, by_link=True, daily_uu=True)
        )
        return (
            self._with_campaigns(totals)
            .select("issue_date", *_CAMPAIGN_KEY, *totals.drop(CAMPAIGN_ID).columns)
            .orderBy("issue_date", CAMPAIGN_NAME, desc("event"), "url_path", "date")
        )

    def click_ranking(self) -> DataFrame:
        """Return all of each campaign's links, ordered by descending click count."""
        return (
            self._with_period(
                self._with_campaigns(self._totals(self._activity(by_link=True)))
            )
            .select(
                *("issue_date", "target_last_date", "days"),
                *_CAMPAIGN_KEY,
                *("url_path", "url_query", "count", "uu"),
            )
            .orderBy("issue_date", CAMPAIGN_NAME, desc("count"), desc("uu"))
        )

    def _activity(
        self, *, by_type: bool = False, by_link: bool = False, daily_uu: bool = False
    ) -> DataFrame:
        """Return daily activity with a series per event type (open, click), per link, or both."""
        if self._prepared is not None:
            return self._prepared.filter(
                when(is_event(LINK_CLICKS), by_link).otherwise(by_type)
            )
        clicks = self._engagements.filter(is_event("click"))
        type_key = struct("event", lit("").alias("url_path"))
        link_key = struct(lit(LINK_CLICKS).alias("event"), "url_path")
        click_keys = array(*by_type * [type_key], *by_link * [link_key])
        series_keys = when(is_event("click"), click_keys).otherwise(array(type_key))
        events = self._engagements if by_type else clicks
        activity = aggregate_activity_by_date(
            events.select(CAMPAIGN_ID, "date", "email", inline_outer(series_keys)),
            daily_uu=daily_uu,
        )
        if by_link:
            return _with_query_range(activity, clicks)
        return activity.withColumns(dict.fromkeys(_QUERY_RANGE, lit("")))

    def _attributed(self, df: DataFrame, issue_dates: DataFrame) -> DataFrame:
        """Join rows to each issue date they are attributed to, including rows dated before it."""
        return (
            lookup_join(df, issue_dates, [CAMPAIGN_ID])
            .withColumn("days", datediff("date", "issue_date").cast("bigint"))
            .filter(col("days") <= self._settings.period_days)
        )

    def _attributed_activity(self, activity: DataFrame) -> DataFrame:
        """Attribute activity to issue dates, multiplying ``count`` by each date's number of names.

        Activity attributed to any issue date is also attributed to the latest one, so
        ``newcomers`` is kept only for the latest to avoid double-counting.
        """
        id_window = Window.partitionBy(CAMPAIGN_ID)
        issue_dates = (
            self._campaigns.for_join.groupBy(CAMPAIGN_ID, "issue_date")
            .agg(count("*").alias("names"))
            .withColumn(
                "is_last", col("issue_date") == F.max("issue_date").over(id_window)
            )
        )
        return self._attributed(activity, issue_dates).withColumns(
            {
                "count": col("count") * col("names"),
                "newcomers": when(col("is_last"), col("newcomers")).otherwise(0),
            }
        )

    def _totals(self, activity: DataFrame) -> DataFrame:
        return (
            self._attributed_activity(activity)
            .groupBy(*_SERIES_KEY)
            .agg(
                F.max("greatest_query").alias("url_query"),
                F.sum("count").alias("count"),
                F.sum("newcomers").alias("uu"),
            )
        )

    def _running_totals(self, activity: DataFrame) -> DataFrame:
        # Use a range frame, because an id with multiple issue dates has multiple rows per date.
        running_window = Window.partitionBy(*_SERIES_KEY).orderBy("date")
        return self._attributed_activity(activity).select(
            *_SERIES_KEY,
            col("least_query").alias("url_query"),
            *("date", "days", "count", "uu"),
            F.sum("count").over(running_window).alias("total_count"),
            F.sum("newcomers").over(running_window).alias("total_uu"),
        )

    def _with_campaigns(self, df: DataFrame) -> DataFrame:
        return df.join(
            self._campaigns.for_join.select("issue_date", *_CAMPAIGN_KEY), CAMPAIGN_ID
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        """Add the attribution period's end date, and the last date and number of days observed."""
        period_end = date_add("issue_date", self._settings.period_days)
        observed_end = least(period_end, lit(self._settings.last_day))
        observed_days = datediff(observed_end, "issue_date").cast("bigint")
        return df.withColumns(
            {
                PERIOD_END: period_end,
                "target_last_date": observed_end,
                "days": observed_days,
            }
        )


def write_reports(daily: DataFrame, settings: ReportSettings, folder: str) -> None:
    """Write the ``summary``, ``detail`` and ``click_ranking`` tables under ``folder``.

    A DataFrame lists its input files once, so all three use the same snapshot of the daily table.
    """
    reports = CampaignReports(daily, settings)
    reports.prepare_all()
    reports.summary().write.mode("overwrite").parquet(f"{folder}/summary")
    reports.detail().write.mode("overwrite").parquet(f"{folder}/detail")
    reports.click_ranking().write.mode("overwrite").parquet(f"{folder}/click_ranking")


def _load_reports(
    spark: SparkSession, data_dir: str, settings: ReportSettings
) -> CampaignReports:
    return CampaignReports(
        inputs.load_daily_events(spark, data_dir, settings.days), settings
    )


def daily_range_scan(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the events in the report's date range and add their local date."""
    return settings.window(inputs.load_daily_events(spark, data_dir, settings.days))


def campaign_event_counts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count events per campaign and event type, including unknown types."""
    return count_events_by_type(daily_range_scan(spark, data_dir, settings))


def campaign_grid(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all delivery and opt-out counts per campaign, including those the summary omits."""
    return pivot_event_counts(daily_range_scan(spark, data_dir, settings))


def engagement_events(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return the individual opens and clicks underlying the reports, for drill-down."""
    reports = _load_reports(spark, data_dir, settings)
    return stored(
        reports.engagement_events(), new_output_folder(spark, "engagement-events")
    )


def engagement_totals(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total and unique attributed opens and clicks per campaign id."""
    return _load_reports(spark, data_dir, settings).engagement_totals()


def campaign_summary(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return delivery, open and click counts for each sent campaign."""
    return _load_reports(spark, data_dir, settings).summary()


def daily_totals(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return opens and clicks per campaign id and day, with running totals."""
    return _load_reports(spark, data_dir, settings).daily_totals()


def daily_click_totals(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return clicks per campaign id, link and day, with running totals."""
    return _load_reports(spark, data_dir, settings).daily_click_totals()


def event_detail(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return opens, clicks and per-link clicks by campaign and day, with running totals."""
    return _load_reports(spark, data_dir, settings).detail()


def click_ranking(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each campaign's links by clicks and unique clickers."""
    return _load_reports(spark, data_dir, settings).click_ranking()
