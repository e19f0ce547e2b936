"""Shared fixtures for the local Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postledger.jobs import folder_jobs
from postledger.operators import joins
from postledger.session import build_session
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.builders import write_data_dir
from tests.support.results import values


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("postledger tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings until the end of the test."""
    originals = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-input query plans: multiple shuffle partitions and no broadcast joins."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with about 17,000 events."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of sample tables large enough to evaluate models and estimates."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with ties, boundary values, nulls and malformed text."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables that are all empty except for the verification keys."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def job_rows(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a job on daily events or other tables and returns sorted tuples.

    Floats are rounded to six decimal places, and nulls sort last.
    """

    def run_job(
        name: str, events: Sequence[dict] = (), **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_data_dir(tmp_path, mail_events_daily=list(events), **tables)
        result = folder_jobs()[name](spark, data_dir)
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in values(result, *result.columns)
        ]

    return run_job
