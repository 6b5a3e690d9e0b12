"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import corpus_pipeline
from callyield.llm.scratch import materialize_result
from tests.llm.support import make_corpus_df, generate_text, with_clashing_columns
from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.failures import simulate_executor_loss

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(
    spark, data_dir, texts: dict, labels: list, benchmark_items: list
) -> None:
    documents = [
        (doc_id, text, None, "web", len(text)) for doc_id, text in texts.items()
    ]
    tables = {
        "documents": with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, documents)),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_df(spark, "item_id bigint, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_removes_its_injected_case_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {
        n: f"{generate_text(n, 30 + n)}\n{generate_text(-n - 1, 50)}"
        for n in range(100, 140)
    }
    spam = {n: "BUY!! " * n for n in range(20, 40)}
    unique_line = generate_text("own", 50)
    benchmark_item = generate_text("item", 20)
    injected = {
        200: clean[100],
        201: clean[101].split("\n")[0] + f"\n{unique_line}",
        202: clean[102].replace("\n", " "),
        203: f"{generate_text('leak', 60)}\n{benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | spam]
    write_tables(
        spark, tmp_path, clean | spam | injected, labels, [(0, benchmark_item)]
    )

    documents_df = original_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, (set(spam), {200}, {202}, {203})
    ):
        filtered_df = stage(spark, documents_df, str(tmp_path))
        simulate_executor_loss(spark)
        texts_before = dict(collect_rows(documents_df, "doc_id", "text"))
        documents_df = materialize_result(filtered_df)
        assert documents_df.dtypes == original_df.dtypes
        assert (
            texts_before.keys()
            - dict(collect_rows(documents_df, "doc_id", "text")).keys()
            == expected_dropped_ids
        )
    expected_texts = clean | {201: unique_line}
    assert set(collect_rows(documents_df, "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(doc_id for (doc_id,) in collect_rows(pieces_df, "doc_id")) == sorted(
        expected_texts
    )


def test_all_stages_handle_null_empty_and_duplicate_rows(spark, tmp_path):
    write_tables(spark, tmp_path, {}, [], [(None, None)])
    distinct_rows = [
        (None, generate_text(1, 30)),
        (1, None),
        (2, ""),
        (3, generate_text(2, 9_000)),
        (3, generate_text(3, 30)),
    ]
    documents_df, (*filter_stages, (_, pack_stage)) = (
        make_corpus_df(spark, distinct_rows * 2),
        corpus_pipeline.STAGES,
    )
    for _, stage in filter_stages:
        documents_df = materialize_result(stage(spark, documents_df, str(tmp_path)))
    assert_rows_equal(documents_df, make_corpus_df(spark, distinct_rows))
    first_pieces_df = pack_stage(spark, documents_df, str(tmp_path)).filter("start = 0")
    assert_rows_equal(
        first_pieces_df.select("doc_id"), [(doc_id,) for doc_id, _ in distinct_rows]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, {}, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
