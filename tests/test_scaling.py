"""Tests for scalable operators, skew handling, and the query plans that rely on them."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from callyield.operators import joins, ordered
from callyield.operators.cohosts import cohost_pairs
from callyield.operators.graphs import connected_components, find_roots
from callyield.queries import get_query_catalog
from callyield.queries.sql import load_expected_sql
from callyield.session import (
    default_settings,
    materialize_table,
    new_work_folder,
    get_shared_folder,
)
from tests.support.builders import make_attributed_df, make_event, make_df
from tests.support.compare import assert_rows_equal, collect_rows, run_duckdb_sql
from tests.support.failures import simulate_executor_loss


@pytest.fixture
def cluster(spark):
    """Return a session configured to reproduce cluster-scale join and skew behavior on small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        pid for pid, _ in collect_rows(df.select(spark_partition_id(), F.hash("*")))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def create_skewed_df(session, size=60_000):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return (
        session.range(size, numPartitions=16)
        .select(xxhash64("id"), key)
        .toDF("id", "key")
    )


def test_ordered_operators_match_global_sort_order(cluster):
    rng = random.Random(3)
    data = sorted((rng.choice("aaabcd"), n, rng.randrange(-5, 9)) for n in range(500))
    df = make_df(cluster, "key string, n int, amount int", rng.sample(data, len(data)))

    totals_df = ordered.with_running_totals(df, ["key", "n"], {"total": col("amount")})
    running_totals = accumulate(amount for _, _, amount in data)
    assert_rows_equal(
        totals_df, [(*row, total) for row, total in zip(data, running_totals)]
    )
    numbered_df = ordered.with_row_number(df, [desc("key"), desc("n")])
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(reversed(data), 1)],
    )
    lead_df = ordered.with_next_row(df, ["key", "n"], ["n"])
    assert_rows_equal(
        lead_df, [(*a, b and {"n": b[1]}) for a, b in zip(data, [*data[1:], None])]
    )


@pytest.mark.parametrize(("crowd_rows", "n_crowded"), [(0, 4), (150, 1), (500, 0)])
def test_ordered_operators_reset_per_group(cluster, monkeypatch, crowd_rows, n_crowded):
    monkeypatch.setattr(ordered, "CROWD_ROWS", crowd_rows)
    rng, keys = random.Random(3), [*"aaabc", None]
    data = [(rng.choice(keys), n, rng.randrange(-5, 9)) for n in range(500)]
    df = make_df(cluster, "key string, n int, amount int", rng.sample(data, len(data)))
    groups = ordered.detect_group_skew(df, "key")
    assert len(groups.crowded_buckets) == n_crowded

    expected = []
    for key in set(keys):
        group_rows = [row for row in data if row[0] == key]
        running_totals = accumulate(amount for _, _, amount in group_rows)
        expected += [
            (*a, b and {"n": b[1]}, n)
            for a, b, n in zip(group_rows, [*group_rows[1:], None], running_totals)
        ]
    lead_df = ordered.with_next_row(df, ["n"], ["n"], groups)
    assert_rows_equal(
        ordered.with_running_totals(lead_df, ["n"], {"sum": col("amount")}, groups),
        expected,
    )


def test_grouped_running_totals_split_hot_key(cluster):
    skewed_df = create_skewed_df(cluster, 4 * ordered.CROWD_ROWS)
    groups = ordered.detect_group_skew(skewed_df, "key")
    assert (
        get_max_task_share(
            ordered.with_running_totals(skewed_df, ["id"], {"n": lit(1)}, groups)
        )
        < 0.2
    )


def test_running_totals_split_hot_key(cluster):
    totals_df = ordered.with_running_totals(
        create_skewed_df(cluster), ["key", "id"], {"n": lit(1)}
    )
    assert get_max_task_share(totals_df) < 0.2


def test_skew_join_to_unmaterialized_aggregate_splits_hot_key(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = create_skewed_df(cluster)
    counts_df = skewed_df.groupBy("key").count()
    assert get_max_task_share(skewed_df.join(counts_df, "key")) > 1 / 3
    assert get_max_task_share(joins.join_skewed(skewed_df, counts_df, "key")) < 0.1


def test_only_small_dimensions_are_broadcast(cluster, capsys):
    facts_df = cluster.range(10**9)
    small_join_df, large_join_df = (
        joins.join_dimension(facts_df, cluster.range(n), "id") for n in (10, 10**8)
    )
    assert "BroadcastHashJoin" in get_query_plan(small_join_df, capsys)
    assert "Broadcast" not in get_query_plan(large_join_df, capsys)


def test_cost_per_booking_uses_single_pruned_scan_and_no_sort_merge_join(
    cluster, sample_dir, capsys
):
    plan = get_query_plan(
        get_query_catalog()["cost_per_booking"](cluster, sample_dir), capsys
    )
    assert re.findall(r"ReadSchema: (.*payload.*)", plan) == [
        "struct<created_at:string,"
        "payload:struct<scheduled_event:struct<uri:string,event_type:string>>>"
    ]
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "booking_rollup",
        "daily_bookings",
        "event_preview",
        "filter_options",
        "host_facts",
        "host_weekly_meetings",
        "hour_histogram",
        "late_arrival_audit",
        "missing_event_audit",
        "net_cost_per_meeting",
        "report_history_backfill",
        "top_hosts_by_channel",
        "touch_attribution",
        "unmapped_event_types",
    ],
)
def test_reports_prune_form_entries_and_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, name, capsys
):
    plan = get_query_plan(get_query_catalog()[name](spark, sample_dir), capsys)
    assert not re.search(
        r"ReadSchema: .*form_entries|EvalPython|Cartesian|NestedLoop", plan
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(cluster):
    chain = [(f"c{n}", f"c{n - 1}", f"label{n}") for n in range(200)]
    cycle = [(f"r{n}", f"r{(n + 1) % 4}", None) for n in range(4)]
    unresolved = [*cycle, ("into ring", "r0", None), ("self", "self", "x")]
    schema = "id string, parent string, label string"
    nodes_df = make_df(cluster, schema, [*chain, *unresolved, ("alone", None, "y")])
    expected = [(f"c{n}", "c0", n, "label0") for n in range(200)] + [
        ("alone", "alone", 0, "y")
    ]
    assert_rows_equal(
        find_roots(nodes_df),
        expected + [(node, None, None, None) for node, _, _ in unresolved],
    )


def test_materialize_table_corrects_inflated_size_estimate(cluster):
    ids_df = cluster.range(1_000)
    joined_df = ids_df.join(ids_df, "id").join(ids_df, "id")
    assert joins.estimate_size_in_bytes(joined_df) > 100_000
    assert joins.estimate_size_in_bytes(materialize_table(joined_df)) < 100_000


def test_connected_components_of_path_star_and_pairs(cluster):
    path = [(n, n + 1) for n in range(400)]
    star = [(2_000, n) for n in range(1_000, 1_300)]
    pairs = [(n, n + 1) for n in range(3_000, 3_020, 2)]
    edges_df = make_df(cluster, "a int, b int", path + star + pairs)
    nodes_by_component = {}
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(401)), [*range(1_000, 1_300), 2_000], *map(list, pairs)]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_splitting_large_booking_into_blocks_preserves_all_cohost_pairs(spark):
    host_names = [f"{n:02d}" for n in range(30)]
    events = [make_event(booking="large", hosts=[name]) for name in host_names]
    pairs_df = cohost_pairs(make_attributed_df(spark, events), hosts_per_block=4)
    assert_rows_equal(
        pairs_df,
        [(f"user/{a}", f"user/{b}", 1, 1.0) for a, b in combinations(host_names, 2)],
    )


@pytest.mark.parametrize(
    "name", ["host_double_bookings", "reschedule_chains", "cohost_teams"]
)
def test_intermediate_results_survive_executor_loss(spark, odd_dir, name):
    result_df = get_query_catalog()[name](spark, odd_dir)
    simulate_executor_loss(spark)
    assert_rows_equal(
        result_df, collect_rows(run_duckdb_sql(load_expected_sql(name), odd_dir))
    )


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second and first.startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(cluster, monkeypatch):
    monkeypatch.setattr(cluster.conf, "get", lambda key, default: default)
    monkeypatch.setattr(cluster.sparkContext, "master", "yarn")
    monkeypatch.setattr(cluster.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster)


def test_default_settings_respect_session_config_and_reset_on_exit(cluster):
    configured_key = "spark.sql.autoBroadcastJoinThreshold"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(cluster, {configured_key: "5", unset_key: "5"}):
        assert (cluster.conf.get(configured_key), cluster.conf.get(unset_key)) == (
            "-1",
            "5",
        )
    assert cluster.conf.get(unset_key, None) is None
