"""Tests for the tables behind incremental and streaming jobs, with failures injected at each write step."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callyield.sources.commits import CommitLog
from callyield.sources.merged_table import MergeOnReadTable
from callyield.sources.upsert_table import UpsertTable
from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, read_data_files

SCHEMA = "key string, day date, n bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)
INITIAL_ROWS = [("a", MONDAY, 1), ("b", MONDAY, 1), ("c", TUESDAY, 1)]
CHANGES = [("a", FRIDAY, 10), ("d", FRIDAY, 1)]
EXPECTED_ROWS = [
    ("a", MONDAY, 11),
    ("b", MONDAY, 1),
    ("c", TUESDAY, 1),
    ("d", FRIDAY, 1),
]


class SimulatedFailure(Exception):
    pass


def add(table, changes, step):
    table.upsert(
        make_df(table.spark, SCHEMA, changes),
        ["key"],
        {"n": F.sum("n")},
        {"step": step},
    )


def upsert_with_failure(table, changes, at):
    with patch.object(UpsertTable, at, side_effect=SimulatedFailure), pytest.raises(
        SimulatedFailure
    ):
        add(table, changes, step=2)


@pytest.fixture
def new_table(spark, output):
    return UpsertTable(spark, output, StructType.fromDDL(SCHEMA), "day")


@pytest.fixture
def table(new_table):
    add(new_table, INITIAL_ROWS, step=1)
    return new_table


def test_upsert_keeps_key_in_original_partition_and_skips_unaffected_partitions(table):
    tuesday_partition = Path(table.path, "rows", f"day={TUESDAY}")
    files_before = read_data_files(tuesday_partition)
    add(table, CHANGES, step=2)
    assert_rows_equal(table.read(), EXPECTED_ROWS)
    assert files_before and read_data_files(tuesday_partition) == files_before


def test_upsert_without_merge_rule_overwrites_even_with_null(table):
    table.upsert(make_df(table.spark, SCHEMA, [("a", MONDAY, None)]), ["day", "key"])
    assert_rows_equal(table.read(), [("a", MONDAY, None), *INITIAL_ROWS[1:]])
    assert table.progress() == {"step": 1}


def test_empty_batch_only_records_progress(table):
    add(table, [], step=2)
    assert_rows_equal(table.read(), INITIAL_ROWS)
    assert table.progress() == {"step": 2}


def test_failed_first_write_leaves_table_empty(new_table):
    upsert_with_failure(new_table, CHANGES, at="_commit")
    assert_rows_equal(new_table.read(), [])
    add(new_table, INITIAL_ROWS, step=1)
    assert_rows_equal(new_table.read(), INITIAL_ROWS)


def test_failure_before_or_during_commit_leaves_table_unchanged(table):
    upsert_with_failure(table, CHANGES, at="_commit")
    Path(table.path, "commits", "0.json").write_text('{"number": 2, "prog')
    assert table.progress() == {"step": 1}
    assert_rows_equal(table.read(), INITIAL_ROWS)
    add(table, CHANGES, step=2)
    assert_rows_equal(table.read(), EXPECTED_ROWS)


def test_failure_during_partition_swap_loses_no_data(table, tmp_path):
    upsert_with_failure(table, CHANGES, at="_write_rows")
    Path(table.path, "rows", f"day={MONDAY}").rename(tmp_path / "swapped out")
    assert table.progress() == {"step": 2}
    assert_rows_equal(table.read(), EXPECTED_ROWS)
    add(table, [("e", TUESDAY, 1)], step=3)
    assert_rows_equal(table.read(), [*EXPECTED_ROWS, ("e", TUESDAY, 1)])


def test_merge_on_read_table_compacts_and_ignores_uncommitted_writes(spark, output):
    def merge(df):
        return df.groupBy("key", "day").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(spark, output, StructType.fromDDL(SCHEMA), merge, fan_in=2)
    for step in range(1, 7):
        with patch.object(
            CommitLog, "add", side_effect=SimulatedFailure
        ), pytest.raises(SimulatedFailure):
            table.append(make_df(spark, SCHEMA, CHANGES))
        table.append(make_df(spark, SCHEMA, INITIAL_ROWS), {"step": step})
        assert_rows_equal(
            table.read(), [(key, day, step) for key, day, _ in INITIAL_ROWS]
        )
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == step.bit_count()
        )
    assert table.progress() == {"step": 6}
