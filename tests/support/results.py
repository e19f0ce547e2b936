"""Helpers for collecting and comparing Spark and DuckDB results."""

import re
from collections.abc import Callable, Iterator
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.support.builders import TABLE_SCHEMAS


def rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts, with timestamps as UTC datetimes."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _order(row: tuple) -> tuple:
    non_float_keys = [
        (v is not None, v) for v in row if not isinstance(v, float | None)
    ]
    return (
        [v is None for v in row],
        non_float_keys,
        [round(v, 6) for v in row if isinstance(v, float)],
    )


def values(result: DataFrame | pa.Table, *columns: str) -> list:
    """Collect columns as sorted tuples, or scalars for one column. Rows with nulls sort last."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in rows(result)), key=_order
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def collect_as_dict(result: DataFrame | pa.Table, key_col: str, value_col: str) -> dict:
    pairs = values(result, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def sql(data_dir: str, query: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query over the ``data_dir`` tables and any DataFrames, which may shadow them."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS.keys() - dataframes.keys():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def fetch_sql_row(data_dir: str, query: str, **dataframes: DataFrame) -> tuple:
    (row,) = rows(sql(data_dir, query, **dataframes))
    return tuple(row.values())


def _normalize_row(row: tuple) -> tuple:
    return tuple(str(v.timestamp()) if isinstance(v, datetime) else v for v in row)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        values(table, *table.column_names) for table in (actual, expected)
    )
    if actual.num_columns == 1:
        actual_rows, expected_rows = [(v,) for v in actual_rows], [
            (v,) for v in expected_rows
        ]
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in _normalize_row(expected_row)
        )
        assert (
            _normalize_row(actual_row) == approx_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan, including adaptive execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_plan_lines(node) -> Iterator[str]:
    """Yield one line per operator in the initial (pre-AQE) plan, including cached subplans."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_lines(node.initialPlan())
    elif node.nodeName() == "InMemoryTableScan":
        yield from _iter_plan_lines(node.relation().cachedPlan())
    else:
        yield node.simpleString(25)
        for index in range(node.children().size()):
            yield from _iter_plan_lines(node.children().apply(index))


def get_shuffle_keys(job: Callable[..., DataFrame], *args: object) -> list[str]:
    """Return the hash partitioning keys of each shuffle in a job's checkpoint and result plans."""
    original_checkpoint = ClassicDataFrame.checkpoint
    keys = []

    def record_keys(df: DataFrame) -> DataFrame:
        plan = "\n".join(_iter_plan_lines(df._jdf.queryExecution().executedPlan()))
        plan = re.sub(r"#\d+L?", "", plan)
        keys.extend(re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            lambda df: original_checkpoint(record_keys(df)),
        )
        record_keys(job(*args))
    return keys
