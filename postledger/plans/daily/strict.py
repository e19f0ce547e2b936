"""Replay a build log in strict mode: builds with an unparsable integer write nothing."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from postledger.plans.daily.build import (
    Build,
    bad_values,
    extract_multi_build_events,
    parse_batches_per_build,
)
from postledger.plans.daily.replay import apply_builds, get_logged_builds
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.schemas import EVENT_ID
from postledger.sources.sliced_table import PartitionedTable, daily_table
from postledger.sources.workspace import create_local_df, new_output_folder

BUILDS_PER_STEP = 64

_OUTCOME_SCHEMA = (
    "run_id bigint, event_date date, outcome string, bad_values bigint, bad_message_id string, "
    "bad_position int, bad_field string, events bigint"
)


def _find_bad_values_by_run(
    batches: DataFrame, builds: dict[int, Build]
) -> dict[int, tuple]:
    """Return the distinct count and first location (in sort order) of invalid values per run ID."""
    run_ids = list(builds)
    location = struct("message_id", "position", "field")
    invalid_by_build = parse_batches_per_build(
        batches, list(builds.values()), bad_values
    ).groupBy("build")
    summaries = invalid_by_build.agg(
        count_distinct(location), F.min(location)
    ).collect()
    return {
        run_ids[build_index]: (count, *min_location)
        for build_index, count, min_location in summaries
    }


def _count_events_by_run(
    batches: DataFrame, builds: dict[int, Build]
) -> dict[int, int]:
    run_ids = list(builds)
    events = extract_multi_build_events(
        batches, list(builds.values()), [EVENT_ID, "timestamp"]
    )
    return {
        run_ids[build_index]: count
        for build_index, count in events.groupBy("build").count().collect()
    }


def apply_runs_strictly(
    runs: DataFrame,
    batches: DataFrame,
    table: PartitionedTable,
    progress: ProgressStore,
) -> DataFrame:
    """Apply the logged builds whose input has no invalid values and return every build's outcome.

    Builds are validated and counted in chunks to avoid reparsing each payload for every build.
    """
    builds, rejections, counts_by_run = get_logged_builds(runs), {}, {}
    for chunk in batched(builds.items(), BUILDS_PER_STEP):
        rejections |= _find_bad_values_by_run(batches, dict(chunk))
    valid_builds = {
        run_id: build for run_id, build in builds.items() if run_id not in rejections
    }
    for chunk in batched(valid_builds.items(), BUILDS_PER_STEP):
        counts_by_run |= _count_events_by_run(batches, dict(chunk))

    existing_events = table.read({build.day for build in builds.values()})
    counts_by_day = dict(existing_events.groupBy("event_date").count().collect())
    outcomes = []
    for run_id, build in builds.items():
        if run_id in valid_builds:
            counts_by_day[build.day] = counts_by_run.get(run_id, 0)
            outcome = ("written", 0, None, None, None)
        else:
            outcome = ("refused", *rejections[run_id])
        outcomes.append((run_id, build.day, *outcome, counts_by_day.get(build.day, 0)))
    apply_builds(valid_builds, batches, table, progress)
    return create_local_df(table.spark, outcomes, _OUTCOME_SCHEMA)


def daily_build_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged builds into a new daily table in strict mode and return their outcomes."""
    folder = new_output_folder(spark, "strict-builds")
    return apply_runs_strictly(
        inputs.build_runs(spark, data_dir),
        inputs.load_batches_for_parsing(spark, data_dir),
        daily_table(spark, f"{folder}/daily"),
        ProgressStore(spark, f"{folder}/progress"),
    )
