"""Readers for the standard tables, each stored as ``<name>.parquet`` in the data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postledger.sources import schemas
from postledger.sources.files import HadoopFiles
from postledger.sources.sliced_table import daily_table, raw_table


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism ahead of expensive per-row work.

    Payloads compress about tenfold, so even a small file can take minutes to parse. A DataFrame
    that already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _detect_batch_schema(files: HadoopFiles, path: str) -> StructType:
    return schemas.RAW_TABLE if files.names(path, "ingest_date=*") else schemas.BATCHES


def read_batches(
    spark: SparkSession, path: str, days: Collection | None = None
) -> DataFrame:
    """Read raw batches from unpartitioned files or a table partitioned by ``ingest_date``.

    For a partitioned table, pass ``days`` to list and read only those partitions.
    """
    schema = _detect_batch_schema(HadoopFiles(spark), path)
    if days is not None and schema is schemas.RAW_TABLE:
        return raw_table(spark, path).read(days)
    return spark.read.schema(schema).parquet(path)


def read_batch_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw batches from a directory of incoming Parquet files or from a single file."""
    files = HadoopFiles(spark)
    reader = spark.readStream.schema(_detect_batch_schema(files, path))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_file(path):
        return reader.parquet(path).select(*schemas.BATCHES.names)
    # The file source only accepts directories and globs. One file has few splits, so repartition.
    parent_dir, separator, file_name = path.rpartition("/")
    stream_df = reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
    return stream_df.repartition(spark.sparkContext.defaultParallelism)


def read_daily(
    spark: SparkSession, path: str, days: Collection | None = None
) -> DataFrame:
    """Read typed events from unpartitioned files or a table partitioned by ``event_date``.

    For a partitioned table, pass ``days`` to list and read only those partitions.
    """
    if HadoopFiles(spark).names(path, "event_date=*"):
        return daily_table(spark, path).read(days)
    return spark.read.schema(schemas.DAILY_EVENTS).parquet(path)


def batches(
    spark: SparkSession, data_dir: str, days: Collection | None = None
) -> DataFrame:
    """Load ``mail_batches``: one row per queue delivery of a batch."""
    return read_batches(spark, f"{data_dir}/mail_batches.parquet", days)


def load_batches_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``mail_batches`` with enough partitions to parse payloads on all cores."""
    return repartition_for_parsing(batches(spark, data_dir))


def load_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``mail_batches`` as a stream."""
    return read_batch_stream(spark, f"{data_dir}/mail_batches.parquet")


def load_daily_events(
    spark: SparkSession, data_dir: str, days: Collection | None = None
) -> DataFrame:
    """Load ``mail_events_daily``: one typed row per event."""
    return read_daily(spark, f"{data_dir}/mail_events_daily.parquet", days)


def load_webhook_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``webhook_deliveries``: one row per webhook POST request."""
    return spark.read.schema(schemas.DELIVERIES).parquet(
        f"{data_dir}/webhook_deliveries.parquet"
    )


def webhook_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``webhook_keys``: the verification key of each endpoint."""
    return spark.read.schema(schemas.WEBHOOK_KEYS).parquet(
        f"{data_dir}/webhook_keys.parquet"
    )


def build_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``build_runs``: the log of daily builds that were started."""
    return spark.read.schema(schemas.BUILD_RUNS).parquet(
        f"{data_dir}/build_runs.parquet"
    )


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``erasure_requests``: requests to delete a recipient's personal data."""
    path = f"{data_dir}/erasure_requests.parquet"
    return spark.read.schema(schemas.ERASURE_REQUESTS).parquet(path)


def load_trial_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``frequency_trial``: recipients and their assigned weekly send frequency."""
    path = f"{data_dir}/frequency_trial.parquet"
    return spark.read.schema(schemas.TRIAL_ENROLMENTS).parquet(path)


def load_trial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``frequency_trial_events``: recipient response events for the trial's emails."""
    path = f"{data_dir}/frequency_trial_events.parquet"
    return spark.read.schema(schemas.TRIAL_EVENTS).parquet(path)
