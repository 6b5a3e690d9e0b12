"""Remove exact and near-duplicate lines across the corpus.

Identical lines are deduplicated first. Each distinct line gets a MinHash signature of its character
shingles. Candidate pairs that match in an LSH band are verified by exact Jaccard similarity, and
union-find groups them into connected components. Only the first line of each component is kept.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from callyield.llm.corpus import document_key, join_texts, nest_with_document_key
from callyield.llm.line_sketches import (
    DIGEST_COLUMNS,
    INLINE_AGGREGATES_CONF,
    numpy_similarity,
    numpy_sketches,
    sql_similarity,
    sql_sketches,
    with_bitmaps,
)
from callyield.llm.linking import TILE_SHINGLES, link_similar
from callyield.llm.scratch import ScratchDirectory, materialize_result
from callyield.operators.joins import join_dimension, join_skewed
from callyield.session import default_settings

_WHITE_SPACE = " \t\v\f\r"


def _trim_line(line: Column) -> Column:
    """Trim only the few lines that need it, since trimming a character set scans the whole line."""
    padding_checks = (
        line.startswith(char) | line.endswith(char) for char in _WHITE_SPACE
    )
    return when(reduce(or_, padding_checks), btrim(line, lit(_WHITE_SPACE))).otherwise(
        line
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line, trimmed, with its position (`place`) and a 128-bit digest."""
    # Compute the key first: selecting it with posexplode would rehash the full text for each line.
    keyed = documents.select(document_key(), "text")
    exploded = keyed.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = exploded.select(
        struct("doc", "line_no").alias("place"), _trim_line(col("line")).alias("line")
    )
    digest_parts = {name: xxhash64(lit(name), "line") for name in DIGEST_COLUMNS}
    return trimmed.filter(col("line") != "").withColumns(digest_parts)


def _find_duplicate_occurrences(
    lines: DataFrame, items: DataFrame, roots: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return (place, first) for every line except the first in its connected component."""
    root_items = roots.selectExpr("root AS item", "root").distinct()
    members = scratch.store_small(roots.union(root_items), roots)
    linked = join_dimension(items.drop("sketch"), members, "item", "inner").drop("item")
    positions = scratch.store(lines.drop("line"))
    distinct = positions.groupBy(DIGEST_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    distinct = distinct.join(linked, DIGEST_COLUMNS, "left")
    duplicates = scratch.store(distinct.filter("n > 1 OR root IS NOT NULL"))
    earliest = (
        duplicates.dropna(subset="root")
        .groupBy("root")
        .agg(F.min("first").alias("earliest"))
    )
    canonical = join_skewed(duplicates, earliest, "root", "left").select(
        *DIGEST_COLUMNS, coalesce("earliest", "first").alias("first")
    )
    return join_skewed(
        positions, canonical.hint("shuffle_hash"), DIGEST_COLUMNS
    ).filter("place <> first")


def find_duplicate_lines(
    documents: DataFrame,
    percent: int = 80,
    shingle_chars: int = 8,
    bands: int = 12,
    band_rows: int = 4,
    tile_shingles: int = TILE_SHINGLES,
    sql_only: bool = False,
) -> DataFrame:
    """Return the lines to remove as (doc, line_no, kept_doc_id, kept_line_no), numbered from 0.

    Texts are split on line feeds, and lines are trimmed before comparison. Two lines are linked if
    their sets of `shingle_chars`-character shingles have a Jaccard similarity of at least `percent`
    percent; a shorter line is a single shingle. The default bands find 99.8% of pairs at exactly
    80% similarity and miss three in a million at 90%. Each connected component keeps its first
    line, ordered by `doc_id` (nulls first) and then by position. Blank lines are never removed.

    With `sql_only`, no Python runs on the executors, at the cost of more CPU time. This mode uses
    different hash functions, so the rare pairs missed by LSH differ between the two modes.
    """
    lines = _explode_lines(documents)

    def fetch_content(candidates: DataFrame) -> DataFrame:
        matched = join_texts(
            lines,
            scratch.store(candidates.select(DIGEST_COLUMNS)),
            DIGEST_COLUMNS,
            "left_semi",
        )
        texts = matched.groupBy(DIGEST_COLUMNS).agg(any_value("line").alias("content"))
        with_content = texts.join(candidates, DIGEST_COLUMNS).withColumn(
            "size", length("content")
        )
        return with_bitmaps(with_content, shingle_chars) if sql_only else with_content

    build_sketches = sql_sketches if sql_only else numpy_sketches
    similarity = (sql_similarity if sql_only else numpy_similarity)(
        percent, shingle_chars
    )
    with ScratchDirectory(documents.sparkSession) as scratch:
        with default_settings(documents.sparkSession, INLINE_AGGREGATES_CONF):
            items = scratch.store_items(
                build_sketches(lines, shingle_chars, bands, band_rows)
            )
        roots = link_similar(
            items, col("sketch"), fetch_content, similarity, scratch, tile_shingles
        )
        duplicates = _find_duplicate_occurrences(lines, items, roots, scratch)
        kept_columns = (
            "first.doc.doc_id AS kept_doc_id",
            "first.line_no AS kept_line_no",
        )
        return materialize_result(duplicates.selectExpr("place.*", *kept_columns))


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each input `row` with its deduplicated text and details of the removed lines."""
    removals = duplicates.groupBy("doc").agg(
        sort_array(collect_set("line_no")).alias("removed_lines"),
        sort_array(collect_set("kept_doc_id")).alias("repeats_doc_ids"),
    )
    joined = join_texts(
        nest_with_document_key(documents), materialize_result(removals), "doc", "left"
    ).select(
        "row",
        split("row.text", "\n").alias("lines"),
        *(coalesce(name, array()).alias(name) for name in removals.columns[1:]),
    )
    kept_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    deduped = array_join(
        transform(kept_indices, lambda line_no: col("lines")[line_no]), "\n"
    )
    text = when(array_size("removed_lines") > 0, deduped).otherwise(col("row.text"))
    return joined.withColumn("row", col("row").withField("text", text))


def line_dedup_report(documents: DataFrame, **options: int) -> DataFrame:
    """Return each input row's deduplicated `text` and removal details (see `find_duplicate_lines`).

    `repeats_doc_ids` lists the documents with the retained copies. A null text stays null and has
    no lines; a text with all lines removed becomes empty. Duplicate rows get the same result.
    """
    return _remove_lines(documents, find_duplicate_lines(documents, **options)).select(
        "row.doc_id",
        "row.text",
        zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
        array_size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        "repeats_doc_ids",
    )


def drop_duplicate_lines(documents: DataFrame, **options: int) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines`, preserving all columns of `documents`.

    Documents that become blank are dropped. Those that were already null or blank are unchanged.
    """
    deduped = _remove_lines(documents, find_duplicate_lines(documents, **options))
    non_blank = F.filter("lines", lambda line: _trim_line(line) != "")
    n_removed = array_size("removed_lines")
    return deduped.filter(
        (n_removed == 0) | (n_removed < array_size(non_blank))
    ).select("row.*")
