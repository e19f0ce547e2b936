"""Engagement sessions: each recipient's opens and clicks, sessionized by an inactivity gap.

Spark's session windows emit a session only after it has closed, and cannot count distinct events.
This job writes sessions while they are still open. New events reopen any stored sessions of the
same recipient that they could extend or merge, and those are rebuilt from the stored events. Only
the day partitions around the new events are read, even for late data, and only changes are written.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit, sequence, when

from postledger.functions.events import ENGAGEMENTS, count_events, is_event
from postledger.functions.times import DAY, add_duration, utc_date
from postledger.operators.joins import SizedTable, lookup_join, materialize_with_size
from postledger.operators.ordered import with_session_start
from postledger.operators.payloads import timely_copies
from postledger.operators.upserts import UpsertTable
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import materialize, new_output_folder
from postledger.streaming.runner import StreamRunConfig, for_each_batch

SESSION_GAP = timedelta(minutes=30)

_FIELDS = ["email", EVENT_ID, "event", "timestamp"]
_SESSION_KEY = ["email", "session_start"]


def _session_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the session table, partitioned by end ``day`` (null for rare sessions over a day)."""
    schema = (
        "email string, session_start timestamp, session_end timestamp, open_count bigint, "
        "click_count bigint, day date"
    )
    return UpsertTable(spark, path, schema, [*_SESSION_KEY, "day"], "day")


def _event_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        f"email string, {EVENT_ID} string, event string, timestamp timestamp, day date"
    )
    return PartitionedTable(spark, f"{path}/_state/events", schema, "day", ["email"])


def build_sessions(events: DataFrame) -> DataFrame:
    """Sessionize opens and clicks, counting the distinct events of each type per session."""
    return (
        with_session_start(events, ["email"], "timestamp", SESSION_GAP)
        .groupBy(*_SESSION_KEY, "event", EVENT_ID)
        .agg(F.max("timestamp").alias("timestamp"))
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("timestamp").alias("session_end"),
            *(count_events(event).alias(f"{event}_count") for event in ENGAGEMENTS),
        )
    )


def _merge_spans_by_day(spans: DataFrame, days: Column) -> SizedTable:
    """Explode spans over ``days`` and return one bounding span per email and day."""
    grouped = spans.withColumn("day", explode(days)).groupBy("email", "day")
    return materialize_with_size(
        grouped.agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, spans: SizedTable
) -> DataFrame:
    overlaps = (col(start_col) <= col("until")) & (col(end_col) >= col("since"))
    return (
        lookup_join(df, spans.for_join, ["email", "day"])
        .filter(overlaps)
        .select(*df.columns)
    )


def _find_affected_sessions(
    session_table: UpsertTable, new_events: DataFrame
) -> DataFrame:
    """Return the stored sessions that the new events could extend or merge."""
    spans = new_events.withColumns(
        {
            "since": add_duration("timestamp", -SESSION_GAP),
            "until": add_duration("timestamp", SESSION_GAP),
        }
    )
    end_days = sequence(utc_date("since"), utc_date(add_duration("until", DAY)))
    search_spans = _merge_spans_by_day(
        spans, array_append(end_days, lit(None).cast("date"))
    )
    candidates = session_table.read(
        session_table.slices.slices_in(search_spans.rows),
        search_spans.rows.select("email"),
    )
    return _filter_overlapping(candidates, "session_start", "session_end", search_spans)


def update_sessions(new_events: DataFrame, table_path: str) -> None:
    """Idempotently merge one micro-batch of opens and clicks into the session table."""
    session_table = _session_table(new_events.sparkSession, table_path)
    event_table = _event_table(new_events.sparkSession, table_path)
    event_table.append(new_events.withColumn("day", utc_date("timestamp")))
    affected_sessions = materialize(_find_affected_sessions(session_table, new_events))

    spans = new_events.selectExpr(
        "email", "timestamp AS since", "timestamp AS until"
    ).union(affected_sessions.select(*_SESSION_KEY, "session_end"))
    rebuild_spans = _merge_spans_by_day(
        spans, sequence(utc_date("since"), utc_date("until"))
    )
    candidate_events = event_table.read(event_table.slices_in(rebuild_spans.rows))
    rebuilt_sessions = build_sessions(
        materialize(
            _filter_overlapping(
                candidate_events, "timestamp", "timestamp", rebuild_spans
            )
        )
    )
    day = when(
        col("session_end") <= add_duration("session_start", DAY),
        utc_date("session_end"),
    )
    session_table.supersede(affected_sessions, rebuilt_sessions.withColumn("day", day))


def track_sessions(batches: DataFrame, table_path: str, run: StreamRunConfig) -> None:
    """Maintain the session table from a stream of batches."""
    events = (
        timely_copies(batches, _FIELDS)
        .filter(is_event(*ENGAGEMENTS))
        .select(*_FIELDS)
        .dropna()
    )
    run.execute(
        for_each_batch(
            events, lambda batch_df, _: update_sessions(batch_df, table_path)
        )
    )


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all stored sessions, including those that are still open."""
    return _session_table(spark, table_path).read().drop("day")


def stream_engagement_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new table of engagement sessions."""
    path = new_output_folder(spark, "sessions")
    track_sessions(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_sessions(spark, path)
