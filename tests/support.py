"""Helpers for reading report output and comparing Spark results with reference SQL or with each other."""

import csv
import json
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from wearline.operators.skew import HOT_KEY_THRESHOLD_CONF

# Treat engines with more than 150 rows as hot keys, and disable automatic broadcast joins.
LARGE_DATA_CONF = {
    HOT_KEY_THRESHOLD_CONF: "150",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def get_shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def restore_settings(
    spark: SparkSession, original_conf: Mapping[str, str | None]
) -> None:
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def run_concurrently(action: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``action`` on each case in a thread pool and return the completed futures, keyed by case.

    A single query on small tables leaves most cores idle.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(action, case) for case in cases}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def read_output_lines(folder: Path) -> list[str]:
    """Read all lines from a report's part files, in filename order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    parts = sorted(folder.glob("part-*"))
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def read_json_records(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(folder)]


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` run in DuckDB."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    columns = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in result_df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding differences cannot change the row order."""
    exact_values = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return exact_values, tuple(
        value if isinstance(value, float) else -math.inf for value in row
    )
