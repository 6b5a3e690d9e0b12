"""CLI tests. Streaming commands are covered by the streaming tests."""

import json
from datetime import date

import pytest

from callyield import cli
from callyield.plans.spend_history import history_table
from callyield.queries import get_query_catalog
from callyield.queries.sql import load_expected_sql
from tests.support.builders import (
    CHANNEL_MAP,
    append_parquet_file,
    make_event,
    make_spend_row,
)
from tests.support.commands import build_cli_args
from tests.support.compare import (
    assert_rows_equal,
    read_data_files,
    collect_rows,
    run_duckdb_sql,
)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_catalog()
    )


def test_query_prints_or_saves_results(spark, odd_dir, output, capsys):
    cli.main(["query", "cost_per_booking", "--data", odd_dir], spark)
    assert "social_ads" in capsys.readouterr().out
    cli.main(
        ["query", "cost_per_booking", "--data", odd_dir, "--output", output], spark
    )
    expected = run_duckdb_sql(load_expected_sql("cost_per_booking"), odd_dir)
    assert_rows_equal(spark.read.parquet(output), collect_rows(expected))


@pytest.mark.parametrize("command", cli.BATCH_JOBS)
def test_batch_job_writes_to_output_path(spark, odd_dir, tmp_path, command):
    if command in ("reattribute", "erase"):
        cli.main(build_cli_args("attribute", odd_dir, tmp_path), spark)
    if command in ("dashboard-from-facts", "series"):
        cli.main(build_cli_args("publish", odd_dir, tmp_path / "facts"), spark)
    cli.main(build_cli_args(command, odd_dir, tmp_path), spark)
    assert read_data_files(tmp_path / "output")


def test_daily_pipeline_builds_dashboard_from_raw_files(spark, tmp_path):
    (tmp_path / "events").mkdir()
    for name in ("Ana", "Ben"):
        document = json.dumps(
            make_event(name, name, hosts=[name]), indent=2, default=str
        )
        (tmp_path / "events" / f"{name}.json").write_text(document)
    spend = [{"date": "2024-01-01", "channel": "social_ads", "spend": 12.5}]
    (tmp_path / "spend_data_2024-01-01.json").write_text(json.dumps(spend))
    append_parquet_file(tmp_path, "channel_map", CHANNEL_MAP)

    export_args = [
        "export",
        f"--store={tmp_path}",
        f"--spend-files={tmp_path}",
        f"--channel-map={tmp_path}/channel_map.parquet",
        "--run-time=2024-01-03T04:00:00Z",
        f"--output={tmp_path}/export",
    ]
    cli.main(export_args, spark)
    dashboard_dir = tmp_path / "tabs"
    dashboard_args = [
        "dashboard",
        f"--csv={tmp_path}/export",
        f"--output={dashboard_dir}",
    ]
    cli.main([*dashboard_args, "--selected-hosts=Ben"], spark)
    assert collect_rows(spark.read.parquet(f"{dashboard_dir}/cost_per_booking")) == [
        ("social_ads", 25, 2, 12.5)
    ]
    assert collect_rows(
        spark.read.parquet(f"{dashboard_dir}/host_load_kpis"), "user_name"
    ) == [("Ben",)]


def test_update_spend_backfills_missed_days(spark, tmp_path, output):
    for day in (1, 2, 3, 4):
        spend = [{"date": f"2024-01-0{day}", "channel": "social_ads", "spend": day}]
        (tmp_path / f"spend_data_2024-01-0{day}.json").write_text(json.dumps(spend))
    update_args = ["update-spend", f"--spend-files={tmp_path}", f"--output={output}"]
    cli.main([*update_args, "--run-time=2024-01-04T12:00:00Z"], spark)
    assert sorted(collect_rows(history_table(spark, output).read(), "spend")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_publish_excludes_snapshots_after_run_time_and_series_filters_by_host(
    spark, tmp_path
):
    append_parquet_file(tmp_path, "invitee_events", [make_event(hosts=["Ana", "Ben"])])
    append_parquet_file(tmp_path, "channel_map", CHANNEL_MAP)
    snapshots = [
        make_spend_row("2024-01-01", "social_ads", day, f"2024-01-0{day}")
        for day in (1, 5)
    ]
    append_parquet_file(tmp_path, "spend_snapshots", snapshots)
    cli.main(
        [
            *build_cli_args("publish", tmp_path, tmp_path),
            "--run-time=2024-01-03T12:00Z",
        ],
        spark,
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/output"), "spend") == [(1,)]

    series_args = [
        "--series-kind=host",
        "--series-name=Ben",
        f"--output={tmp_path}/series",
    ]
    cli.main(["series", f"--facts={tmp_path}/output", *series_args], spark)
    series_df = spark.read.parquet(f"{tmp_path}/series")
    assert collect_rows(series_df) == [("host", "Ben", date(2024, 1, 1), 1, 1)]


def test_missing_input_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load", "--output", "anywhere"])
    assert "--objects --store" in capsys.readouterr().err
