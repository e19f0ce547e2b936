"""Shared storage for checkpoints and intermediate tables, and small DataFrame helpers."""

import atexit
import logging
import tempfile
from collections.abc import Iterable, Sequence
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_DIR_CONFIG_KEY = "spark.postledger.output.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="postledger-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for this run's temporary data."""
    return f"{get_shared_folder(spark)}/{label}-{uuid4().hex[:12]}"


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.postledger.output.dir`` for tables, exports and models.

    If that is not set, the output is treated as temporary: it is written to the checkpoint folder
    and removed along with it.
    """
    parent = spark.conf.get(OUTPUT_DIR_CONFIG_KEY, None) or get_shared_folder(spark)
    folder = f"{parent.rstrip('/')}/{label}-{uuid4().hex[:12]}"
    log.info("writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python worker."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
