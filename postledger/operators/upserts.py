"""Merge-on-read tables with one row per key, where upsert cost scales with the rows changed.

Changes are appended to their partitions as delta files and merged when the table is read. A
partition is compacted only once deltas make up a large share of its rows or span many files, so
each row is written a few times over its lifetime rather than once per update. The statistics that
trigger compaction are stored under ``_tallies``, so an update does not scan existing rows.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    nvl2,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from postledger.operators.joins import lookup_join, semi_join, materialize_with_size
from postledger.sources.files import HadoopFiles
from postledger.sources.sliced_table import (
    PartitionedTable,
    slice_name,
    get_partition_values,
)
from postledger.sources.workspace import create_local_df, materialize

DEFAULT_BUCKETS = 16

# (min, max) updates before compaction. The min applies once the delta ratio reaches the threshold.
COMPACT_AFTER = (8, 256)
COMPACTION_THRESHOLD = 1 / 3

# Per-partition update sequence number, reset by compaction.
_UPDATE = "_update"
_DELETED = "_deleted"


class _Tally(NamedTuple):
    """Partition statistics: latest update sequence number, total row count and delta row count."""

    update: int = 0
    rows: int = 0
    changes: int = 0

    @property
    def needs_compaction(self) -> bool:
        min_updates, max_updates = COMPACT_AFTER
        return self.update >= (
            min_updates
            if self.changes >= COMPACTION_THRESHOLD * self.rows
            else max_updates
        )

    def after_adding(self, rows: int) -> "_Tally":
        if not self.rows:
            return _Tally(rows=rows)
        return _Tally(self.update + 1, self.rows + rows, self.changes + rows)


class UpsertTable:
    """A table partitioned by ``column``, with last-write-wins semantics per key.

    A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        column: str,
    ) -> None:
        self.keys = list(keys)
        storage_schema = f"{columns}, {_UPDATE} int, {_DELETED} boolean"
        self.slices = PartitionedTable(
            spark, path, storage_schema, column, order=self.keys[:1]
        )
        self._columns = self.slices.schema.names[:-2]
        self._files = HadoopFiles(spark)
        self._tally_folder = f"{self.slices.path}/_tallies"

    def read(
        self, partitions: Collection | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions`` and the keys in ``among``."""
        rows = self.slices.read(partitions)
        if partitions is not None and not partitions:
            return rows.select(*self._columns)
        if among is not None:
            return self._resolve(semi_join(rows, among))
        changed_keys = materialize_with_size(
            rows.filter(col(_UPDATE) > 0).select(*self.keys).distinct()
        )
        if not changed_keys.size_bytes:
            return rows.select(*self._columns)
        if not changed_keys.is_small:
            return self._resolve(rows)
        unchanged_df = lookup_join(
            rows, changed_keys.for_join, self.keys, "left_anti"
        ).select(*self._columns)
        return unchanged_df.union(
            self._resolve(
                lookup_join(rows, changed_keys.for_join, self.keys, "left_semi")
            )
        )

    def supersede(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the difference.

        Keys without a new row are deleted. Deletes are written after upserts, so a failure between
        the two loses no data.
        """
        row_struct = struct(*self._columns)
        join_sides = (
            df.select(*self.keys, row_struct.alias(name))
            for name, df in (("_old", old_df), ("_new", new_df))
        )
        changes = materialize(
            lookup_join(*join_sides, self.keys, "full")
            .filter("_old IS DISTINCT FROM _new")
            .select(
                coalesce("_new", "_old").alias("_row"), isnull("_new").alias(_DELETED)
            )
            .select("_row.*", _DELETED)
        )
        for is_deletion in (False, True):
            self._append(changes.filter(col(_DELETED) == is_deletion))

    def compact(self, partitions: Collection) -> None:
        """Rewrite the given partitions, keeping only their current rows."""
        self.slices.replace(
            self._as_base(self._resolve(self.slices.read(partitions))), partitions
        )
        reset_stats = dict.fromkeys(map(slice_name, partitions), _Tally())
        self._files.add_version(
            self._tally_folder, self._tallies() | reset_stats | self._count(partitions)
        )

    def _resolve(self, rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(desc(_UPDATE))
        latest_df = rows.withColumn("_age", row_number().over(window)).filter(
            "_age = 1"
        )
        return latest_df.filter(~col(_DELETED)).select(*self._columns)

    def _as_base(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({_UPDATE: lit(0), _DELETED: lit(False)})

    def _count(self, partitions: Collection | None = None) -> dict[str, _Tally]:
        if not self._files.exists(self.slices.path):
            return {}
        by_partition = self.slices.read(partitions).groupBy(self.slices.column)
        stats_df = by_partition.agg(
            F.max(_UPDATE), count("*"), count_if(col(_UPDATE) > 0)
        )
        return {
            slice_name(partition): _Tally(*counts)
            for partition, *counts in stats_df.collect()
        }

    def _tallies(self) -> dict[str, _Tally]:
        stats = self._files.latest_version(self._tally_folder) or self._count()
        return defaultdict(
            _Tally, {name: _Tally(*counts) for name, counts in stats.items()}
        )

    def _append(self, changes: DataFrame) -> DataFrame:
        """Append materialized changes and return the affected partitions' previous contents."""
        partition_col = self.slices.column
        row_counts = dict(changes.groupBy(partition_col).count().collect())
        if not row_counts:
            return self.slices.read([])
        stats = self._tallies()
        if to_compact := [
            partition
            for partition in row_counts
            if stats[slice_name(partition)].needs_compaction
        ]:
            self.compact(to_compact)
            stats = self._tallies()
        for partition, row_count in row_counts.items():
            stats[slice_name(partition)] = stats[slice_name(partition)].after_adding(
                row_count
            )
        # Save the statistics before the rows, so that no sequence number is reused after a failure.
        self._files.add_version(self._tally_folder, stats)

        existing_df = self.slices.read(row_counts)
        sequence_numbers = create_local_df(
            changes.sparkSession,
            [
                (partition, stats[slice_name(partition)].update)
                for partition in row_counts
            ],
            existing_df.select(partition_col, _UPDATE).schema,
        )
        self.slices.append(lookup_join(changes, sequence_numbers, [partition_col]))
        return existing_df


class AggregatingTable(UpsertTable):
    """A table that aggregates rows per key, hash-partitioned by the first key column.

    ``combine`` reduces rows to one per key and must be order-independent and idempotent, so an
    update does not need to read existing rows. The number of buckets is fixed at load time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, f"{columns}, bucket int", keys, "bucket")
        self._combine = combine
        self._layout = f"{path}/_layout.json"

    def read(
        self, partitions: Collection | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        if partitions is None and among is not None:
            partitions = get_partition_values(self._with_bucket(among), "bucket")
        return super().read(partitions, among).drop("bucket")

    def load(self, rows: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
        """Overwrite the table with ``rows``, which must have one row per key."""
        self.slices.overwrite(self._as_base(self._with_bucket(rows, buckets)))
        self._files.add_version(self._tally_folder, self._count())
        self._files.write_json(self._layout, {"buckets": buckets})

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge a batch with one row per key. Replaying an identical batch writes nothing.

        Returns the changed rows, with ``change_type`` inserted or updated. Existing rows are read
        only if that result is evaluated, which must happen before the next update.
        """
        batch = materialize_with_size(self._with_bucket(updates))
        row_hash = xxhash64(*updates.columns, *map(isnull, updates.columns))
        checksum = F.sum(row_hash.cast("decimal(20, 0)"))
        marker_path = (
            f"{self.slices.path}/_merged/{batch.rows.agg(checksum).first()[0]}.json"
        )
        if self._files.exists(marker_path):
            return updates.limit(0).withColumn("change_type", lit("updated"))
        existing_df = self._append(batch.rows.withColumn(_DELETED, lit(False)))
        self._files.write_json(marker_path, {})

        previous_df = self._combine(
            lookup_join(existing_df, batch.for_join, self.keys, "left_semi")
        )
        row_struct = struct(*updates.columns)
        return (
            self._combine(previous_df.unionByName(batch.rows.drop("bucket")))
            .join(
                previous_df.select(*self.keys, row_struct.alias("_before")),
                self.keys,
                "left",
            )
            .filter(~row_struct.eqNullSafe(col("_before")))
            .withColumn("change_type", nvl2("_before", lit("updated"), lit("inserted")))
            .drop("_before")
        )

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return self._with_bucket(self._combine(rows)).select(*self._columns)

    def _with_bucket(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        buckets = buckets or self._files.read_json(self._layout)["buckets"]
        return rows.withColumn(
            "bucket", pmod(xxhash64(self.keys[0]), buckets).cast("int")
        )
