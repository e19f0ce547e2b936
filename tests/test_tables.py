"""Tests for writable tables and the shared workspace."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from postledger.operators import upserts
from postledger.operators.upserts import AggregatingTable, UpsertTable
from postledger.sources import workspace
from postledger.sources.files import HadoopFiles
from postledger.sources.sliced_table import PartitionedTable, VersionedTable
from postledger.sources.workspace import create_local_df
from tests.support.builders import list_data_files
from tests.support.faults import stopped_at
from tests.support.results import collect_as_dict, values

SCHEMA = "name string, day date"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 6, day) for day in (3, 4, 5))


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    table.overwrite(
        create_local_df(
            spark, [("a", MONDAY), ("b", TUESDAY), ("c", WEDNESDAY)], SCHEMA
        )
    )
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = PartitionedTable(spark, str(tmp_path / "none"), SCHEMA, "day").read()
    assert df.columns == ["name", "day"] and df.isEmpty()


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    spark, table
):
    untouched_files = list_data_files(f"{table.path}/day={WEDNESDAY}")
    table.replace(create_local_df(spark, [("new", MONDAY)], SCHEMA), [MONDAY, TUESDAY])
    assert values(spark.read.parquet(table.path), "name") == ["c", "new"]
    assert list_data_files(f"{table.path}/day={WEDNESDAY}") == untouched_files
    assert not list_data_files(f"{table.path}/_pending")
    assert not any(Path(f"{table.path}/day={TUESDAY}").iterdir())


def test_replace_can_read_from_target_partition(table):
    table.replace(table.read([MONDAY]).withColumn("name", upper("name")), [MONDAY])
    assert values(table.read(), "name") == ["A", "b", "c"]


def test_replace_interrupted_before_staging_is_not_visible(spark, table):
    with stopped_at(HadoopFiles, "write_json"):
        table.replace(
            create_local_df(spark, [("new", MONDAY)], SCHEMA), [MONDAY, TUESDAY]
        )
    table.append(create_local_df(spark, [("d", None)], SCHEMA))
    assert values(table.read(), "name") == ["a", "b", "c", "d"]


@pytest.mark.parametrize("after", [False, True])
def test_staged_replace_is_fully_visible_and_completed_by_next_write(
    spark, table, after
):
    with stopped_at(PartitionedTable, "_overwrite_slices", after=after):
        table.replace(
            create_local_df(spark, [("new", MONDAY)], SCHEMA), [MONDAY, TUESDAY]
        )
    assert values(table.read(), "name") == ["c", "new"]
    assert values(table.read([TUESDAY, WEDNESDAY]), "name") == ["c"]

    for name in ("next", "other"):
        table.append(create_local_df(spark, [(name, MONDAY)], SCHEMA))
    assert values(spark.read.parquet(table.path), "name") == [
        "c",
        "new",
        "next",
        "other",
    ]


def test_streaming_file_sink_table_rejects_batch_writes(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="kept by a stream"):
        PartitionedTable(spark, str(tmp_path), SCHEMA, "day").append(
            create_local_df(spark, [], SCHEMA)
        )


def test_read_and_overwrite_reject_non_table_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    invalid_table = PartitionedTable(spark, str(tmp_path), SCHEMA, "day")
    with pytest.raises(ValueError, match="not a table"):
        invalid_table.read()
    with pytest.raises(ValueError, match="not a table"):
        invalid_table.overwrite(create_local_df(spark, [], SCHEMA))
    assert (tmp_path / "notes.txt").exists()


def test_append_once_is_idempotent_per_label_after_interruption(spark, table):
    batch_df = create_local_df(spark, [("d", MONDAY), ("e", None)], SCHEMA)
    with stopped_at(HadoopFiles, "publish", call=3):
        table.append_once(batch_df, "first")
    for label in ("first", "first", "second"):
        table.append_once(batch_df, label)
    assert values(spark.read.parquet(table.path), "name") == [
        "a",
        "b",
        "c",
        "d",
        "d",
        "e",
        "e",
    ]


def test_versioned_table_reader_keeps_snapshot_after_replace(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day")
    table.overwrite(
        create_local_df(spark, [("a", MONDAY), ("b", TUESDAY), ("c", None)], SCHEMA)
    )
    snapshot_df = table.read()
    files_before = list_data_files(tmp_path)
    uppercased_df = table.read([MONDAY]).withColumn("name", upper("name"))
    with stopped_at(HadoopFiles, "add_version"):
        table.replace(uppercased_df, [MONDAY, TUESDAY])
    assert values(table.read(), "name") == ["a", "b", "c"]

    table.replace(uppercased_df, [MONDAY, TUESDAY])
    assert values(snapshot_df, "name") == ["a", "b", "c"]
    assert values(table.read(), "name") == ["A", "c"]
    assert len(list_data_files(tmp_path) - files_before) == 1

    table.append(create_local_df(spark, [("d", TUESDAY)], SCHEMA))
    table.replace(create_local_df(spark, [], SCHEMA), [MONDAY])
    table.forget_replaced()
    assert values(table.read(), "name") == ["c", "d"]
    assert values(spark.read.parquet(table.path), "name") == ["c", "d"]


def test_unversioned_table_cannot_be_read_as_versioned(spark, table):
    with pytest.raises(ValueError, match="not created as a versioned"):
        VersionedTable(spark, table.path, SCHEMA, "day").read()


def test_upsert_table_inserts_updates_and_deletes_without_rewriting_files(
    spark, tmp_path, monkeypatch
):
    def make_df(records):
        return create_local_df(
            spark, [(*entry, entry[0] % 3) for entry in records.items()], schema
        )

    schema, records = "key int, value int, part int", dict.fromkeys(range(40), 0)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], "part")
    table.supersede(table.read(), make_df(records))
    files_before = list_data_files(tmp_path)
    table.supersede(make_df({1: 0, 2: 0, 3: 0}), make_df({1: 5, 3: 0, 100: 7}))
    records = {key: 0 for key in range(40) if key != 2} | {1: 5, 100: 7}
    assert collect_as_dict(table.read(), "key", "value") == records
    assert (
        files_before < list_data_files(tmp_path)
        and spark.read.parquet(str(tmp_path)).count() == 43
    )
    assert values(table.read(among=make_df({1: 0, 2: 0}).select("key")), "value") == [5]

    monkeypatch.setattr(upserts, "COMPACT_AFTER", (1, 1))
    table.supersede(make_df({1: 5}), make_df({1: 6, 2: 8}))
    assert collect_as_dict(table.read(), "key", "value") == records | {1: 6, 2: 8}
    assert spark.read.parquet(str(tmp_path)).count() == 42


@pytest.mark.parametrize("large", [False, True])
def test_small_merge_does_not_rewrite_existing_files(spark, tmp_path, request, large):
    def make_df(keys, value):
        return create_local_df(
            spark, [(key, value) for key in keys], "key int, value int"
        )

    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    if large:
        request.getfixturevalue("as_if_large")
    table = AggregatingTable(
        spark, str(tmp_path), "key int, value int", ["key"], get_max_per_key
    )
    table.load(make_df(range(5000), 1))
    files_before = list_data_files(tmp_path)
    changes_df = table.merge(make_df(range(4950, 5050), 2))
    assert collect_as_dict(
        changes_df.groupBy("change_type").count(), "change_type", "count"
    ) == {"inserted": 50, "updated": 50}
    assert table.merge(make_df(range(4900, 5000), 0)).isEmpty()
    assert files_before < list_data_files(tmp_path)

    expected = dict.fromkeys(range(4950), 1) | dict.fromkeys(range(4950, 5050), 2)
    assert collect_as_dict(table.read(), "key", "value") == expected
    table.compact(range(upserts.DEFAULT_BUCKETS))
    assert (
        collect_as_dict(spark.read.parquet(str(tmp_path)), "key", "value") == expected
    )


def test_merge_does_not_read_existing_files(spark, tmp_path):
    table = AggregatingTable(
        spark, str(tmp_path), "id long", ["id"], lambda df: df.select("id")
    )
    table.load(spark.range(100), buckets=2)
    original_contents = {file: file.read_bytes() for file in list_data_files(tmp_path)}
    # Deliberately corrupt the data files so that reading any of them would fail.
    for file in original_contents:
        file.write_bytes(b"spoilt for the test")
    for start in (100, 110):
        table.merge(spark.range(start, start + 10))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert values(table.read(), "id") == list(range(120))


@pytest.mark.parametrize("after", [False, True])
def test_later_upsert_overrides_interrupted_upsert(spark, tmp_path, after):
    def make_df(value):
        return create_local_df(spark, [(1, value, None)], schema)

    schema = "key int, value int, part int"
    table = UpsertTable(spark, str(tmp_path / "table"), schema, ["key"], "part")
    with stopped_at(PartitionedTable, "append", after=after):
        table.supersede(table.read(), make_df(1))
    table.supersede(table.read(), make_df(2))
    assert values(table.read(), "value") == [2]


def test_latest_version_is_found_regardless_of_version_count(spark, tmp_path):
    files = HadoopFiles(spark)
    assert files.latest_version(str(tmp_path)) is None
    for version in range(20):
        files.add_version(str(tmp_path), version)
        assert files.latest_version(str(tmp_path)) == version


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in workspace.new_scratch_folder(
        spark, "work"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "postledger.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
