"""Classify URLs against allow and block rules using a Bloom filter cascade instead of a join.

A URL's lookup keys are the (host suffix, path prefix) pairs that a rule could match. One pass over
all keys in the corpus finds the false positives of a Bloom filter of the rules. Further levels
correct these, giving exact lookups for this corpus at a few bytes per rule, without shuffling the
pages. A cascade is only valid for the pages that it was built from.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from callyield.functions.text import ascii_lower
from callyield.llm.bloom import BloomFilter, BloomFilterCascade, level_hashes
from callyield.llm.scratch import materialize_result
from callyield.llm.words import list_column, sizes_to_offsets
from callyield.session import distribute_package

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_SCHEMA = (
    "struct<length: int, host_length: int, rule: string, blocks: boolean>"
)


def _digest(key: Column) -> Column:
    return array(*(xxhash64(lit(salt), key["host"], key["path"]) for salt in range(2)))


def _digests_to_numpy(digests: pa.Array) -> np.ndarray:
    return digests.flatten().to_numpy().view(np.uint64).reshape(-1, 2)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    key = ascii_lower(col("host")).alias("host"), coalesce("path", lit("")).alias(
        "path"
    )
    return valid_rules.groupBy(*key).agg(
        bool_or(col("verdict") == "block").alias("blocks")
    )


def _build_lookup_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys, one per distinct (host label count, path length) in `rules`."""
    shape = array(size(split("host", r"\.")), length("path"))
    shapes = [lit(row[0]) for row in rules.select(shape).distinct().collect()]

    def build_key(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return struct(suffix.alias("host"), left(col("path"), shape[1]).alias("path"))

    return transform(array(*shapes).cast("array<array<int>>"), build_key)


def _build_filter_cascade(
    page_digests: DataFrame, rule_digests: DataFrame, digests: np.ndarray
) -> BloomFilterCascade:
    """Build a cascade that separates `rule_digests` from all other digests in `page_digests`."""

    def find_false_positives(bloom_filter: BloomFilter) -> np.ndarray:
        broadcast_filter = page_digests.sparkSession.sparkContext.broadcast(
            bloom_filter
        )

        def filter_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    broadcast_filter.value.matches(
                        level_hashes(_digests_to_numpy(batch["digest"]), 0)
                    )
                )

        candidates = page_digests.mapInArrow(
            filter_batches, page_digests.schema
        ).distinct()
        false_positives = candidates.join(rule_digests, "digest", "left_anti").toArrow()
        return _digests_to_numpy(false_positives["digest"].combine_chunks())

    return BloomFilterCascade.build(digests, page_digests.count(), find_false_positives)


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's best match (`fit`) if a higher-priority rule in `rules` matches."""
    keyed_pages = pages.withColumn("keys", _build_lookup_keys(rules))
    key_digests = transform("keys", _digest)
    rule_digests = rules.select(
        _digest(struct("host", "path")).alias("digest"), "blocks"
    )
    table = rule_digests.toArrow()
    digests = _digests_to_numpy(table["digest"].combine_chunks())
    block_mask = table["blocks"].to_numpy()
    cascades = pages.sparkSession.sparkContext.broadcast(
        (
            _build_filter_cascade(
                keyed_pages.select(explode(key_digests).alias("digest")),
                rule_digests,
                digests,
            ),
            BloomFilterCascade.separating(digests[block_mask], digests[~block_mask]),
        )
    )

    @arrow_udf("array<boolean>")
    def lookup_block_flags(keys: pa.Array) -> pa.Array:
        is_match, is_blocked = (
            cascade.contains(_digests_to_numpy(keys.flatten()))
            for cascade in cascades.value
        )
        offsets = sizes_to_offsets(keys.value_lengths().to_numpy())
        return list_column(offsets, pa.array(is_blocked, mask=~is_match))

    def build_match(key: Column, is_blocked: Column) -> Column:
        rule = concat(key["host"], key["path"])
        rule_match = struct(length(rule), length(key["host"]), rule, is_blocked).cast(
            _RULE_MATCH_SCHEMA
        )
        return when(is_blocked.isNotNull(), rule_match)

    with_block_flags = keyed_pages.withColumn(
        "answers", lookup_block_flags(key_digests)
    )
    best_match = greatest("fit", array_max(zip_with("keys", "answers", build_match)))
    return with_block_flags.withColumn("fit", best_match).drop("keys", "answers")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each (page_id, url) row.

    The host follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and the path runs
    from there up to `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` has columns (host, path, verdict). A rule matches its host and all subdomains if its
    path is a prefix of the URL's path; a null path is treated as empty. The longest rule takes
    precedence, with ties broken by the longer host, then by `block`. Rules without a host or with
    an unknown verdict are ignored. If no rule matches, `rule` is null and the verdict is `default`.
    Duplicate pages get the same result.

    To bound a cascade's size, large rule sets are applied in passes of about `rules_per_pass`.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    distribute_package(pages.sparkSession)
    url = coalesce("url", lit(""))
    classified = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(None).cast(_RULE_MATCH_SCHEMA).alias("fit"),
    )
    rules = materialize_result(_deduplicate_rules(rules))
    n_passes = math.ceil(rules.count() / rules_per_pass)
    for pass_index in range(n_passes):
        rule_batch = rules.filter(
            pmod(xxhash64("host", "path"), lit(n_passes)) == pass_index
        )
        classified = _apply_rules(
            materialize_result(classified) if pass_index else classified, rule_batch
        )
    is_blocked = coalesce("fit.blocks", lit(default == "block"))
    verdict = when(is_blocked, "block").otherwise("allow").alias("verdict")
    return classified.select("page_id", "host", "path", "fit.rule", verdict)
