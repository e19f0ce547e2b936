"""Helpers for running streaming queries, either over the available data or continuously."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postledger.sources.files import HadoopFiles
from postledger.sources.workspace import get_shared_folder


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch's new or updated rows and its id.

    The rows are staged in a temporary table, after applying ``condense`` if given. This way they
    are computed once and processed in the caller's session, which, unlike a stateful stream's
    session, can use adaptive query execution to handle skewed keys.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = condense(batch_df) if condense else batch_df
        with HadoopFiles(spark).staging_folder(get_shared_folder(spark)) as folder:
            rows.write.parquet(f"{folder}/rows")
            handler(spark.read.schema(rows.schema).parquet(f"{folder}/rows"), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location and trigger interval for a streaming query.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes the
    available data and stops. Either way, a later run with the same ``progress_path`` resumes from
    the checkpoint.
    """

    progress_path: str
    every: str | None = None

    def identity(self, spark: SparkSession) -> str:
        """Return the started query's id, which is stable across restarts from this checkpoint."""
        return HadoopFiles(spark).read_json(f"{self.progress_path}/metadata")["id"]

    def execute(self, writer: DataStreamWriter) -> None:
        """Start the query and block until it terminates."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
