"""Export and import the daily table as JSON Lines shards, one date-suffixed directory per day."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    octet_length,
    right,
    split_part,
    to_date,
    zeroifnull,
)

from postledger.operators.joins import lookup_join
from postledger.plans.campaigns.reports import REPORT_INPUT_COLUMNS, write_reports
from postledger.plans.campaigns.settings import DEFAULT_SETTINGS, ReportSettings
from postledger.sources import inputs
from postledger.sources.files import HadoopFiles
from postledger.sources.schemas import CAMPAIGN_ID, CAMPAIGN_NAME, DAILY_EVENTS
from postledger.sources.sliced_table import cluster_by_partition, write_empty_partitions
from postledger.sources.workspace import (
    create_local_df,
    new_output_folder,
    get_shared_folder,
    stored,
)

DEFAULT_SHARD_SETTINGS = ReportSettings(as_of=datetime(2024, 6, 1, tzinfo=UTC))

SHARD_PREFIX = "mail_events_daily_"
# The event date is encoded in the directory name, so it is omitted from the rows.
SHARD_SCHEMA = DAILY_EVENTS[:-1]
# Gzip is not splittable, so large shards are written as multiple files.
ROWS_PER_GZIP_FILE = 250_000

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MAX_PARALLEL_FOLDERS = 8


def _shard_suffix(day: date) -> str:
    return day.isoformat().replace("-", "")


def _list_shard_names(
    fs: HadoopFiles, folder: str, first_day: date, last_day: date
) -> list[str]:
    first, last = (SHARD_PREFIX + _shard_suffix(day) for day in (first_day, last_day))
    return [
        name
        for name in fs.names(folder, SHARD_PREFIX + "[0-9]" * 8)
        if first <= name <= last
    ]


def export_shards(
    daily: DataFrame,
    folder: str,
    first_day: date = date.min,
    last_day: date = date.max,
    *,
    compressed: bool = False,
) -> None:
    """Write each day in the range to ``mail_events_daily_<yyyyMMdd>``, overwriting existing shards.

    Existing shards in the range are emptied if their day no longer has rows. All days are staged in
    a single job, so publishing a new shard only requires a rename.

    JSON Lines repeats the column names in every record, so set ``compressed`` to write gzip files
    for large tables. ``read_shards`` accepts any mix of compressed and uncompressed shards.
    """
    spark = daily.sparkSession
    fs = HadoopFiles(spark)
    rows = daily.select(
        *SHARD_SCHEMA.names, date_format("event_date", "yyyyMMdd").alias("day")
    )
    rows = rows.filter(
        col("day").between(_shard_suffix(first_day), _shard_suffix(last_day))
    )
    existing_shards = set(_list_shard_names(fs, folder, first_day, last_day))
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_GZIP_FILE}
        if compressed
        else {}
    )

    with fs.staging_folder(f"{folder}/_staging") as staging_dir:
        writer = (
            cluster_by_partition(rows, "day")
            .write.options(**compression_options)
            .partitionBy("day")
        )
        writer.options(ignoreNullFields=False, **_JSON_OPTIONS).json(
            f"{staging_dir}/days"
        )

        def publish_shard(partition_name: str) -> str:
            staged_path = f"{staging_dir}/days/{partition_name}"
            name = SHARD_PREFIX + partition_name.removeprefix("day=")
            if name in existing_shards:
                lines = spark.read.text(staged_path)
                lines.write.options(**compression_options).mode("overwrite").text(
                    f"{folder}/{name}"
                )
            else:
                fs.publish(staged_path, f"{folder}/{name}")
            return name

        with ThreadPoolExecutor(_MAX_PARALLEL_FOLDERS) as pool:
            written_shards = set(
                pool.map(publish_shard, fs.names(f"{staging_dir}/days", "day=*"))
            )
    write_empty_partitions(
        spark, (f"{folder}/{name}" for name in existing_shards - written_shards)
    )


def read_shards(
    spark: SparkSession, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Read the shards in a date range as daily events, with the shard ``suffix`` as a column."""
    paths = [
        f"{folder}/{name}"
        for name in _list_shard_names(HadoopFiles(spark), folder, first_day, last_day)
    ]
    if not paths:
        return create_local_df(spark, [], f"{DAILY_EVENTS.toDDL()}, suffix string")
    rows = (
        spark.read.schema(SHARD_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(paths)
    )
    suffix = right(split_part(col("_metadata.file_path"), lit("/"), lit(-2)), lit(8))
    return rows.withColumns(
        {"event_date": to_date(suffix, "yyyyMMdd"), "suffix": suffix}
    )


def write_shard_reports(
    spark: SparkSession, folder: str, settings: ReportSettings, reports_folder: str
) -> None:
    """Write the three campaign reports from the shards in the configured date range.

    Reading any JSON column parses the whole record, so the report columns are staged once up front.
    """
    events = read_shards(spark, folder, settings.first_day, settings.last_day)
    with HadoopFiles(spark).staging_folder(get_shared_folder(spark)) as staging_dir:
        staged_events = stored(
            events.select(*REPORT_INPUT_COLUMNS), f"{staging_dir}/events"
        )
        write_reports(staged_events, settings, reports_folder)


def shard_reports(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SHARD_SETTINGS,
) -> DataFrame:
    """Export all days, build reports from the shards and return the summary with row counts."""
    folder = new_output_folder(spark, "shard-reports")
    export_shards(
        inputs.load_daily_events(spark, data_dir), f"{folder}/shards", compressed=True
    )
    write_shard_reports(spark, f"{folder}/shards", settings, folder)
    join_keys = [CAMPAIGN_ID, CAMPAIGN_NAME]
    summary = spark.read.parquet(f"{folder}/summary")
    for report, count_col in (
        ("detail", "detail_rows"),
        ("click_ranking", "ranking_rows"),
    ):
        row_counts = (
            spark.read.parquet(f"{folder}/{report}").groupBy(*join_keys).count()
        )
        summary = lookup_join(
            summary, row_counts.toDF(*join_keys, count_col), join_keys, "left"
        ).fillna(0, [count_col])
    return summary


def daily_shard_export(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_SETTINGS.first_day,
    last_day: date = DEFAULT_SETTINGS.last_day,
) -> DataFrame:
    """Export all days, read back a date range and return control totals per shard."""
    folder = new_output_folder(spark, "shards")
    export_shards(inputs.load_daily_events(spark, data_dir), folder, compressed=True)
    text_bytes = sum(
        zeroifnull(octet_length(c)) for c in ("url", "reason", CAMPAIGN_NAME)
    )
    return (
        read_shards(spark, folder, first_day, last_day)
        .groupBy("suffix")
        .agg(
            count("*").alias("events"),
            count_distinct("email").alias("recipients"),
            count_if(col("url").isNull()).alias("null_urls"),
            count_if(col("url") == "").alias("empty_urls"),
            F.sum(text_bytes).alias("text_bytes"),
            F.max("publish_time").alias("last_publish_time"),
        )
    )
