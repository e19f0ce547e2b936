"""Incrementally maintain the daily table from a stream of batches, with exact deduplication.

Each date partition holds the earliest event copies from batches ingested on that day or the next.
A state table tracks the arrival order of the earliest copy seen per ID, without its payload. Each
micro-batch looks up only its own IDs and appends new events. If an incoming copy was published
before the stored one, the file containing the stored row is rewritten; if that file came from a
previous run, the whole partition is rewritten. The result is independent of processing order, and
events erased from the table are never reinserted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    date_sub,
    explode,
    input_file_name,
    lit,
    size,
    struct,
    when,
)

from postledger.functions.times import utc_date
from postledger.operators.joins import lookup_join, semi_join, materialize_with_size
from postledger.operators.payloads import (
    ARRIVAL_ORDER,
    event_copies,
    deduplicate_earliest,
    ingest_day,
)
from postledger.sources import inputs
from postledger.sources.schemas import DAILY_EVENTS, EVENT_ID
from postledger.sources.sliced_table import (
    PartitionedTable,
    daily_table,
    get_partition_values,
)
from postledger.sources.workspace import materialize, new_output_folder
from postledger.streaming.runner import StreamRunConfig, for_each_batch

_EVENT_KEY = [EVENT_ID, "event_date"]


def _first_copies_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        f"{EVENT_ID} string, publish_time timestamp, message_id string, position int, "
        "pt timestamp, belongs boolean, event_date date"
    )
    return PartitionedTable(
        spark, f"{path}/_state/firsts", schema, "event_date", [EVENT_ID]
    )


def _select_candidates(copies: DataFrame) -> DataFrame:
    """Select the earliest copy per ID for the partitions of its ingest day and the day before.

    ``row`` is populated only when the event's UTC date matches the partition date.
    """
    partition_dates = array(date_sub(ingest_day(), 1), ingest_day())
    is_in_partition = utc_date("timestamp").eqNullSafe(col("event_date"))
    candidates = copies.withColumn("event_date", explode(partition_dates)).select(
        *_EVENT_KEY,
        *ARRIVAL_ORDER,
        is_in_partition.alias("belongs"),
        when(is_in_partition, struct(*DAILY_EVENTS.names)).alias("row"),
    )
    return deduplicate_earliest(candidates, _EVENT_KEY)


def _find_new_first_copies(
    candidates: DataFrame, state: DataFrame, events: DataFrame
) -> DataFrame:
    """Return candidates that precede all known copies, with the files of rows they supersede."""
    event_files = events.select(*_EVENT_KEY, input_file_name().alias("file"))
    seen = state.select(*_EVENT_KEY, struct(*ARRIVAL_ORDER, "belongs").alias("holder"))
    current_first_copies = (
        semi_join(
            seen.unionByName(event_files, allowMissingColumns=True),
            candidates.select(*_EVENT_KEY),
        )
        .groupBy(*_EVENT_KEY)
        .agg(F.min("holder").alias("holder"), collect_set("file").alias("files"))
    )
    was_erased = col("holder.belongs") & (size("files") == 0)
    return (
        lookup_join(candidates, current_first_copies, _EVENT_KEY, "left")
        .filter(
            col("holder").isNull() | (struct(*ARRIVAL_ORDER, "belongs") < col("holder"))
        )
        .withColumn("row", when(was_erased, None).otherwise(col("row")))
    )


def _apply(upserts: DataFrame, superseded: DataFrame, target: PartitionedTable) -> None:
    def drop_superseded(events: DataFrame) -> DataFrame:
        return lookup_join(
            events,
            materialize_with_size(superseded.select(*_EVENT_KEY)).for_join,
            _EVENT_KEY,
            "anti",
        )

    files = [
        row.file
        for row in superseded.select(explode("files").alias("file"))
        .distinct()
        .collect()
    ]
    if not target.amend(upserts, files, drop_superseded):
        # Rewriting the partitions also removes duplicate rows left by an interrupted amend().
        dates = get_partition_values(superseded, "event_date")
        retained = drop_superseded(target.read(dates)).distinct()
        is_rewritten = col("event_date").isin(dates)
        target.replace(
            retained.unionByName(
                upserts.filter(is_rewritten), allowMissingColumns=True
            ),
            dates,
        )
        target.append(upserts.filter(~is_rewritten))


def refresh_partitions(candidates: DataFrame, table_path: str) -> None:
    """Idempotently upsert one micro-batch of candidates into the daily table."""
    target = daily_table(candidates.sparkSession, table_path)
    state = _first_copies_table(candidates.sparkSession, table_path)
    new_first_copies = candidates.withColumn("files", lit(None).cast("array<string>"))
    if dates := {*state.slices_in(candidates), *target.slices_in(candidates)}:
        new_first_copies = materialize(
            _find_new_first_copies(candidates, state.read(dates), target.read(dates))
        )
    upserts = new_first_copies.filter(col("row").isNotNull()).select("row.*")
    _apply(upserts, new_first_copies.filter(array_size("files") > 0), target)
    # Write state last, so a tracked ID with no row in the daily table can only have been erased.
    state.append(new_first_copies)


def refresh_daily(batches: DataFrame, table_path: str, run: StreamRunConfig) -> None:
    """Maintain the daily table at ``table_path`` from a stream of batches."""
    copies = event_copies(batches.select("message_id", "publish_time", "pt", "data"))
    run.execute(
        for_each_batch(
            copies, lambda df, _: refresh_partitions(df, table_path), _select_candidates
        )
    )


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current contents of the daily table."""
    return daily_table(spark, table_path).read()


def stream_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new daily table."""
    path = new_output_folder(spark, "daily")
    refresh_daily(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_daily(spark, path)
