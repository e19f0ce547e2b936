"""Partitioned Parquet tables that are updated by overwriting whole partitions.

A table is a Hive-style ``column=value`` folder tree that any engine can read. Updates use Spark's
dynamic partition overwrite, with two additions:

* Overwriting a partition with no rows deletes its files; Spark would leave the old rows in place.
  Data from earlier runs is only ever deleted by Spark's writer, so the empty folder remains.
* New data for existing partitions is first staged in full under ``_pending``. From then on ``read``
  serves these partitions from staging, so it never returns a partially overwritten one. If the
  overwrite is interrupted, the next write completes it.

Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from postledger.sources import schemas
from postledger.sources.files import HadoopFiles, FilePublisher
from postledger.sources.workspace import to_struct_type, create_local_df

_READY_MARKER = "slices.json"
_APPLIED_MARKER = "applied.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VISIBLE_GLOB = "[^_.]*"
_MAX_PARALLEL_FOLDERS = 8


def slice_name(value: object) -> str:
    """Format a partition value as it appears in the partition's folder name."""
    return _NULL_PARTITION if value is None else str(value)


def _partition_names(partitions: Collection) -> set[str]:
    return set(map(slice_name, partitions))


def get_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct partition values. The result is small: one per day or bucket."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def cluster_by_partition(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by partition to avoid small files; large partitions still span several tasks."""
    return rows.hint("rebalance", column)


def write_empty_partitions(spark: SparkSession, folders: Iterable[str]) -> None:
    """Truncate partition folders with an empty partitioned write, which produces no files."""
    empty_df = create_local_df(spark, [], "value int, slice int")

    def truncate(folder: str) -> None:
        writer = empty_df.write.partitionBy("slice").option(
            "partitionOverwriteMode", "static"
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.mode("overwrite").parquet(folder)

    with ThreadPoolExecutor(_MAX_PARALLEL_FOLDERS) as pool:
        list(pool.map(truncate, folders))


class PartitionedTable:
    """A Parquet table at ``path``, partitioned by ``column``. It need not exist yet.

    Files are sorted by ``order`` to enable data skipping for range filters. Writers may omit the
    ``optional`` columns, which default to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        column: str,
        order: Sequence[str] = (),
        optional: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = to_struct_type(schema)
        self.column = column
        self._order = order
        self._optional = optional
        self._files = HadoopFiles(spark)
        self._pending = f"{self.path}/_pending"

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in others."""
        stages = self._unfinished_stages()
        rows = self._read_folders(partitions)
        if stages != self._unfinished_stages():
            # Retry: an overwrite started or finished while the folders were being listed.
            return self.read(partitions)
        for stage in stages:
            staged_partitions = self._files.read_json(f"{stage}/{_READY_MARKER}")
            staged_rows = self._read_stage(stage)
            if partitions is not None:
                staged_rows = staged_rows.filter(self._is_among(partitions))
            rows = rows.filter(~self._is_among(staged_partitions)).unionByName(
                staged_rows
            )
        return rows

    def slices_in(self, rows: DataFrame) -> list:
        """Return the partition values in ``rows``, collecting only those already in the table."""
        existing = self._stored()
        return (
            get_partition_values(rows.filter(self._is_among(existing)), self.column)
            if existing
            else []
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which must not be read from this table.

        Raises if the folder contains anything but partitions, so a mistyped path deletes no data.
        """
        self._begin_write()
        writer = self._writer(self._cluster(rows)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.path)

    def append(self, rows: DataFrame, *, gather: bool = True) -> None:
        """Append rows to their partitions without modifying existing files.

        ``gather`` shuffles the rows by partition first, which is unnecessary for time-ordered rows.
        """
        self._begin_write()
        rows = self._cluster(rows) if gather else self._conform(rows)
        self._writer(rows).mode("append").parquet(self.path)

    def append_once(self, rows: DataFrame, idempotency_key: str) -> None:
        """Append rows once per ``idempotency_key``. A retry completes an interrupted append."""
        self._begin_write()
        marker_path = f"{self.path}/_appended/{idempotency_key}.json"
        if self._files.exists(marker_path):
            self._move_in(self._files.read_json(marker_path), self._files)
            return
        with self._files.staging_folder(f"{self.path}/_incoming") as stage:
            self._writer(self._conform(rows)).parquet(f"{stage}/rows")
            self._files.write_json(marker_path, stage.rpartition("/")[2])
            self._move_in(self._files.read_json(marker_path), self._files)

    def amend(
        self, rows: DataFrame, stale_files: Collection[str], filter_fn: Callable
    ) -> bool:
        """Append rows and rewrite ``stale_files``, retaining the rows that ``filter_fn`` returns.

        Only files that this process added through ``amend`` can be rewritten. If any other file is
        listed, return False without amending. An interruption may leave retained rows duplicated.
        """
        self._begin_write()
        publisher = FilePublisher(self.spark)
        labels = [publisher.label(path) for path in stale_files]
        if (paths := publisher.paths(labels)) is None:
            return False
        rows = self._conform(rows)
        if paths:
            rows = rows.union(filter_fn(self._read_paths(paths)))
        with publisher.superseding(labels), publisher.staging_folder(
            f"{self.path}/_incoming"
        ) as stage:
            self._writer(self._cluster(rows)).parquet(f"{stage}/rows")
            self._move_in(stage.rpartition("/")[2], publisher)
        return True

    def replace(self, rows: DataFrame, partitions: Collection) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving all other partitions unchanged.

        The rows must belong to these partitions. They may be derived from the table itself.
        """
        self._begin_write()
        if not partitions:
            return
        # Rows for a single partition already go to a single folder, so they need no shuffle.
        rows = self._cluster(rows) if len(partitions) > 1 else self._conform(rows)
        if not self._stored_among(partitions):
            self._overwrite_slices(rows)
            return
        with self._files.staging_folder(self._pending) as stage:
            rows.sortWithinPartitions(self.column, *self._order).write.parquet(
                f"{stage}/rows"
            )
            self._files.write_json(
                f"{stage}/{_READY_MARKER}", sorted(_partition_names(partitions))
            )
            self._apply(stage)

    def forget_replaced(self) -> None:
        """Purge overwritten data retained for readers. A no-op, as this table type retains none."""

    def _conform(self, rows: DataFrame) -> DataFrame:
        missing_columns = [name for name in self._optional if name not in rows.columns]
        nulls = {
            name: lit(None).cast(self.schema[name].dataType) for name in missing_columns
        }
        return rows.withColumns(nulls).select(*self.schema.names)

    def _cluster(self, rows: DataFrame) -> DataFrame:
        return cluster_by_partition(self._conform(rows), self.column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_rows = (
            rows.sortWithinPartitions(self.column, *self._order)
            if self._order
            else rows
        )
        return sorted_rows.write.partitionBy(self.column)

    def _move_in(self, stage_name: str, files: HadoopFiles) -> None:
        staged_path = f"{self.path}/_incoming/{stage_name}/rows"
        for folder in files.names(staged_path, _VISIBLE_GLOB):
            for name in files.names(f"{staged_path}/{folder}", _VISIBLE_GLOB):
                files.publish(
                    f"{staged_path}/{folder}/{name}", f"{self.path}/{folder}/{name}"
                )

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.column}={value}"

    def _slice_name(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit(_NULL_PARTITION))

    def _is_among(self, partitions: Collection) -> Column:
        return self._slice_name().isin(sorted(_partition_names(partitions)))

    def _stored(self) -> set[str]:
        return {name.partition("=")[2] for name in self._checked_folder_names()}

    def _checked_folder_names(self) -> list[str]:
        names = self._files.names(self.path, _VISIBLE_GLOB)
        if self._files.is_file(self.path) or any(
            n.partition("=")[0] != self.column for n in names
        ):
            raise ValueError(f"{self.path} is not a table partitioned by {self.column}")
        return names

    def _stored_among(self, partitions: Collection) -> set[str]:
        return self._stored() & _partition_names(partitions)

    def _read_folders(self, partitions: Collection | None) -> DataFrame:
        existing = (
            self._stored() if partitions is None else self._stored_among(partitions)
        )
        if partitions is None and existing:
            return self._read_paths([self.path])
        return self._read_paths([self._folder(name) for name in sorted(existing)])

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _read_stage(self, stage: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{stage}/rows")

    def _overwrite_slices(self, rows: DataFrame) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _unfinished_stages(self) -> list[str]:
        stages = (
            f"{self._pending}/{name}" for name in self._files.names(self._pending)
        )
        return [
            stage
            for stage in stages
            if self._files.names(stage, "*.json") == [_READY_MARKER]
        ]

    def _apply(self, stage: str) -> None:
        rows = self._read_stage(stage)
        partitions = self._files.read_json(f"{stage}/{_READY_MARKER}")
        self._overwrite_slices(rows)
        to_truncate = self._stored_among(partitions) - _partition_names(
            get_partition_values(rows, self.column)
        )
        write_empty_partitions(self.spark, map(self._folder, to_truncate))
        self._files.publish(f"{stage}/{_READY_MARKER}", f"{stage}/{_APPLIED_MARKER}")

    def _begin_write(self) -> None:
        if self._files.exists(f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is kept by a stream; readers would ignore other writes"
            )
        self._checked_folder_names()
        for stage in self._unfinished_stages():
            self._apply(stage)


class VersionedTable(PartitionedTable):
    """A partitioned table that can be overwritten while it is being read.

    Each partition has the folders ``generation=0`` and ``generation=1``, and the latest manifest
    under ``_published`` records which is active. New rows are written once, to the inactive
    generation, and become visible together with the next manifest. In-flight readers finish on the
    old rows, which are retained until the partition is overwritten again. Other engines must also
    read through the manifest.
    """

    def read(self, partitions: Collection | None = None) -> DataFrame:
        manifest = self._published()
        selected = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & _partition_names(partitions)
        )
        non_empty = [name for name in sorted(selected) if manifest[name]["filled"]]
        return self._read_paths(
            [self._generation(n, manifest[n]["generation"]) for n in non_empty]
        )

    def amend(
        self, rows: DataFrame, stale_files: Collection[str], filter_fn: Callable
    ) -> bool:
        """Always return False, because published files are immutable."""
        return False

    def overwrite(self, rows: DataFrame) -> None:
        self.replace(
            rows, {*self._published(), *get_partition_values(rows, self.column)}
        )

    def append(self, rows: DataFrame, *, gather: bool = True) -> None:
        """Append rows by publishing new versions of their partitions."""
        partitions = get_partition_values(rows, self.column)
        self.replace(self.read(partitions).union(self._conform(rows)), partitions)

    def replace(self, rows: DataFrame, partitions: Collection) -> None:
        manifest = self._published()
        if not self._files.exists(self._lists):
            self._files.add_version(self._lists, manifest)
        if not partitions:
            return
        inactive = {
            name: 1 - manifest.get(name, {}).get("generation", 1)
            for name in _partition_names(partitions)
        }
        folders = {
            name: self._generation(name, generation)
            for name, generation in inactive.items()
        }
        files_before = {
            name: self._files.names(folder, _VISIBLE_GLOB)
            for name, folder in folders.items()
        }

        is_generation_one = self._is_among(
            [name for name, generation in inactive.items() if generation]
        )
        writer = (
            self._cluster(rows)
            .withColumn("generation", is_generation_one.cast("int"))
            .write
        )
        writer = writer.partitionBy(self.column, "generation").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

        has_rows = {
            name: self._files.names(folders[name], _VISIBLE_GLOB) != files_before[name]
            for name in inactive
        }
        write_empty_partitions(
            self.spark,
            (folders[n] for n in inactive if files_before[n] and not has_rows[n]),
        )
        updates = {
            name: {"generation": inactive[name], "filled": has_rows[name]}
            for name in inactive
        }
        self._files.add_version(self._lists, manifest | updates)

    def forget_replaced(self) -> None:
        """Truncate the inactive generations. Queries that are still reading them will fail."""
        inactive_folders = (
            self._generation(n, 1 - entry["generation"])
            for n, entry in self._published().items()
        )
        write_empty_partitions(
            self.spark,
            [f for f in inactive_folders if self._files.names(f, _VISIBLE_GLOB)],
        )

    @property
    def _lists(self) -> str:
        return f"{self.path}/_published"

    def _published(self) -> dict[str, dict]:
        if self._stored() and not self._files.exists(self._lists):
            raise ValueError(f"{self.path} was not created as a versioned table")
        return self._files.latest_version(self._lists) or {}

    def _generation(self, partition: str, generation: int) -> str:
        return f"{self._folder(partition)}/generation={generation}"


def daily_table(
    spark: SparkSession, path: str, *, versioned: bool = False
) -> PartitionedTable:
    """Open the typed events table, partitioned by UTC event date, including any added columns.

    ``versioned`` creates a new table as a ``VersionedTable``. An existing table's type is detected.
    """
    files = HadoopFiles(spark)
    added_columns = files.latest_version(f"{path}/_columns") or {}
    columns = [
        schemas.DAILY_EVENTS.toDDL(),
        *(f"`{name}` {dtype}" for name, dtype in added_columns.items()),
    ]
    table_cls = (
        VersionedTable
        if versioned or files.exists(f"{path}/_published")
        else PartitionedTable
    )
    return table_cls(
        spark, path, ", ".join(columns), "event_date", optional=list(added_columns)
    )


def add_daily_columns(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> PartitionedTable:
    """Add columns to the daily table without rewriting data. They are null for existing rows."""
    files = HadoopFiles(spark)
    added_columns = files.latest_version(f"{path}/_columns") or {}
    for name, dtype in column_types.items():
        if (
            name.lower() in schemas.DAILY_EVENTS.names
            or added_columns.get(name, dtype) != dtype
        ):
            raise ValueError(f"{path} already has another column named {name}")
    if column_types.keys() - added_columns.keys():
        files.add_version(f"{path}/_columns", added_columns | dict(column_types))
    return daily_table(spark, path)


def raw_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the raw batch table, partitioned by ingest date; undated rows use the null partition."""
    return PartitionedTable(spark, path, schemas.RAW_TABLE, "ingest_date")
