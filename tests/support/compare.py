"""Helpers for collecting and comparing Spark and DuckDB results."""

import json
import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.support.builders import make_df


def _normalize_value(column_name: str, value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if column_name == "document":
        # Whitespace and escaping in logged JSON are unspecified, so compare documents by value.
        return json.dumps(json.loads(value))
    return value


def _row_sort_key(row: tuple) -> list:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    return [
        tuple(_normalize_value(*item) for item in row.items())
        for row in table.to_pylist()
    ]


def evaluate_column_function(
    spark: SparkSession, column_fn: Callable[[Column], Column], inputs: list
) -> list:
    """Apply a column function to each input string and return the results in input order."""
    df = make_df(spark, "n int, text string", list(enumerate(inputs))).repartition(1)
    return [
        value
        for _, value in sorted(collect_rows(df.select("n", column_fn(col("text")))))
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_rows(result),
            key=_row_sort_key,
        )
        for result in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "timestamp"
        return "list" if pa.types.is_list(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def run_duckdb_sql(query: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(conn.sql(query))


def read_data_files(folder: Path | str) -> dict[Path, bytes]:
    """Read every data file under `folder` so tests can detect which files a job rewrote."""
    return {path: path.read_bytes() for path in Path(folder).rglob("part-*")}


def _rewrite_preserving_mtime(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def unreadable(folder: Path | str) -> Iterator[None]:
    """Temporarily corrupt the data files under `folder` so that any job that opens them fails."""
    original_contents = read_data_files(folder)
    assert original_contents
    for path, content in original_contents.items():
        _rewrite_preserving_mtime(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            _rewrite_preserving_mtime(path, content)
