"""Test line deduplication against a brute-force pairwise comparison."""

import re

import pytest

from callyield.llm import linking, queries
from callyield.llm.corpus import read_corpus_table
from callyield.llm.line_dedup import drop_duplicate_lines, line_dedup_report
from tests.llm.support import (
    make_corpus_df,
    apply_random_edits,
    generate_text,
    build_shingles,
    similar,
    brute_force_components,
    read_table_rows,
)
from tests.support.compare import assert_rows_equal, collect_rows

parametrize_backends = pytest.mark.parametrize(
    "sql_only", [False, True], ids=["numpy", "sql"]
)


def brute_force_line_dedup(documents: list[tuple]) -> list[tuple]:
    lines = {
        doc_id: [] if text is None else text.split("\n") for doc_id, text in documents
    }
    shingle_sets = {
        (doc_id, line_no): frozenset(
            map(hash, build_shingles(line.strip(" \t\v\f\r"), 8))
        )
        for doc_id in lines
        for line_no, line in enumerate(lines[doc_id])
    }
    roots = brute_force_components(shingle_sets, similar)
    expected = []
    for doc_id, text in documents:
        removed = [
            line_no
            for line_no in range(len(lines[doc_id]))
            if roots[doc_id, line_no] != (doc_id, line_no)
        ]
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines[doc_id]) if line_no not in removed
        )
        source_ids = sorted({roots[doc_id, line_no][0] for line_no in removed})
        expected.append(
            (
                doc_id,
                text and deduped_text,
                len(lines[doc_id]),
                len(removed),
                removed,
                source_ids,
            )
        )
    return expected


def test_query_matches_brute_force(spark, data_root, stored_plans):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_line_dedup(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    )
    assert any(row[3] for row in expected)
    assert_rows_equal(queries.deduplicated_lines(spark, data_dir), expected)
    assert not re.search("Cartesian|NestedLoop", "".join(stored_plans))


def test_query_uses_no_python_udfs(spark, tmp_path, stored_plans):
    line = generate_text("line", 60)
    documents = [(1, line), (2, f"Menu\n{apply_random_edits(line, 2, 1)}")]
    make_corpus_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.deduplicated_lines(spark, str(tmp_path)),
        brute_force_line_dedup(documents),
    )
    assert stored_plans and not re.search("Python|Pandas|Arrow", "".join(stored_plans))


def test_finds_all_duplicates_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(linking, "_ITEMS_PER_PROBE", 3)
    documents = [
        (n, apply_random_edits(generate_text("original", 40), n, n % 5))
        for n in range(80)
    ]
    assert_rows_equal(
        line_dedup_report(make_corpus_df(spark, documents), sql_only=True),
        brute_force_line_dedup(documents),
    )


def test_sql_backend_recall_for_short_lines_at_exact_threshold(spark):
    # The shorter line shares 16 of the 20 distinct shingles. Most bins in both signatures are empty.
    lines = [generate_text(n, 20).replace(" ", "_")[:27] for n in range(2_000)]
    documents = [(n, f"{line}\n{line[4:]}") for n, line in enumerate(lines)]
    removed_counts = collect_rows(
        line_dedup_report(make_corpus_df(spark, documents), sql_only=True), "n_removed"
    )
    assert removed_counts.count((1,)) >= 0.998 * len(documents)


def test_sql_backend_matches_brute_force_without_python_udfs(
    spark, data_root, stored_plans
):
    data_dir = str(data_root / "sf0.001")
    report_df = line_dedup_report(
        read_corpus_table(spark, data_dir, "documents"), sql_only=True
    )
    assert_rows_equal(
        report_df,
        brute_force_line_dedup(
            read_table_rows(data_dir, "documents", "doc_id", "text")
        ),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


@parametrize_backends
def test_dense_cluster_and_edge_cases_match_brute_force_with_small_tiles(
    without_broadcasts, sql_only
):
    original = generate_text("original", 40)
    long_line = generate_text("long", 20_000)
    cluster = [
        f"Menu\n{apply_random_edits(original, n, n % 5)}\n\n{generate_text(n, 8)}"
        for n in range(80)
    ]
    emoji_line = "".join(map(chr, range(0x1F600, 0x1F640)))
    edge_cases = [None, "", "\n \n", " Menu\r\nmenu\r", "a\na"]
    edge_cases += [
        long_line,
        f"{long_line} end",
        f"{emoji_line}\n{emoji_line[:-2]}",
        "-=" * 5,
        "-=" * 5_000,
    ]
    documents = list(enumerate([*cluster, *edge_cases]))
    documents_df = make_corpus_df(without_broadcasts, documents)
    report_df = line_dedup_report(documents_df, tile_shingles=4_000, sql_only=sql_only)
    assert_rows_equal(report_df, brute_force_line_dedup(documents))


def test_drop_duplicate_lines_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    documents = [
        (None, "one"),
        (1, "one\ntwo"),
        (1, "one\ntwo"),
        (2, "two\n"),
        (3, None),
        (4, " "),
    ]
    deduped_df = drop_duplicate_lines(make_corpus_df(spark, documents))
    assert deduped_df.columns == make_corpus_df(spark, []).columns
    assert_rows_equal(
        deduped_df,
        make_corpus_df(
            spark, [(None, "one"), (1, "two"), (1, "two"), (3, None), (4, " ")]
        ),
    )


@parametrize_backends
def test_empty_input_returns_no_rows(spark, sql_only):
    assert (
        collect_rows(line_dedup_report(make_corpus_df(spark, []), sql_only=sql_only))
        == []
    )


@parametrize_backends
def test_lsh_banding_recall_at_exact_threshold(spark, sql_only):
    # The shorter line shares 160 of the 200 distinct shingles.
    lines = [generate_text(n, 60)[:206] + "." for n in range(2_000)]
    documents = [
        (n, f"{line}\n{line[40:]}") for n, line in enumerate(lines) if line[40] != " "
    ]
    removed_counts = collect_rows(
        line_dedup_report(make_corpus_df(spark, documents), sql_only=sql_only),
        "n_removed",
    )
    assert removed_counts.count((1,)) >= 0.994 * len(documents)
