"""Tests for word hashing, union-find and scratch tables."""

from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.llm.union_find import union
from callyield.llm.words import TokenizedTexts, iter_chunk_slices
from tests.llm.support import tokenize_words
from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\x00\xa0😀" * 3 + " \n\x0b", max_size=60), min_size=1
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_chunks_cover_every_row_once_without_splitting_texts():
    texts = pa.array(["a" * 50, None, "b" * 500, "", "c" * 70, "d" * 70])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in iter_chunk_slices(texts, 100)
    ]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) > 2 and all(chunks)


def test_union_find_merges_paths_stars_and_incremental_edges(spark):
    path_edges = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)]
    star_edges = [(900, n) for n in range(500, 560)]
    with ScratchDirectory(spark) as scratch:
        roots_df = union(
            make_df(
                spark, "a bigint, b bigint", [*path_edges, *star_edges, (999, 999)]
            ),
            scratch,
        )
        star_nodes = [*range(501, 560), 900]
        assert_rows_equal(
            roots_df,
            [*((n, 0) for n in range(1, 101)), *((n, 500) for n in star_nodes)],
        )
        merged_df = union(
            make_df(spark, "a bigint, b bigint", [(559, 77)]), scratch, roots_df
        )
        assert_rows_equal(
            merged_df, [(n, 0) for n in (*range(1, 101), 500, *star_nodes)]
        )


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchDirectory(spark) as scratch:
        materialized_df = materialize_result(scratch.store(spark.range(3)))
    assert materialized_df.count() == 3
    assert (
        paths_before < set(checkpoint_dir.iterdir())
        and not set(checkpoint_dir.glob("scratch-*")) - paths_before
    )
