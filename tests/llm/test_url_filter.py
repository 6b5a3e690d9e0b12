"""Compare Bloom filter cascade URL matching with a brute-force reference. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest

from callyield.llm import queries
from callyield.llm.bloom import BloomFilterCascade
from callyield.llm.statements import URL_VERDICTS_SQL
from callyield.llm.url_filter import classify_urls
from tests.llm.support import lower_ascii, read_table_rows, with_clashing_columns
from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_duckdb_sql


def run_url_filter(spark, pages, rules, **options):
    pages = with_clashing_columns(make_df(spark, "page_id bigint, url string", pages))
    rules = make_df(spark, "host string, path string, verdict string", rules)
    return classify_urls(pages, rules, **options)


def brute_force_url_filter(pages, rules, default="allow"):
    expected = []
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host = lower_ascii(host_and_path.partition("/")[0])
        path = host_and_path[len(host) :]
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, default))[-2:])
        )
    return expected


def test_query_matches_reference_without_join_or_shuffle(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    pages = read_table_rows(sample_dir, "pages", "page_id", "url")
    assert_rows_equal(result_df, brute_force_url_filter(pages, queries.URL_RULES))
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_sql(URL_VERDICTS_SQL, sample_dir)
    )
    assert not re.search(
        "Join|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "x://net",
            "x://net/",
            "x://a.net?/",
            "x://.net/#",
        ),
        *(
            "HTTP://WWW.Example.NET/en/x?u=a://b.org/fr/",
            "x://example.net/EN/",
            "x://É.org/fr/é",
        ),
        *(
            "x://badexample.com/de/",
            "x://example.com:80/de/",
            "x://a.net./",
            "x://a.net/\n",
        ),
        "x://" + "a." * 50_000 + "org/fr/" + "b" * 50_000,
    ]
    pages = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    assert_rows_equal(
        run_url_filter(spark, pages, queries.URL_RULES),
        brute_force_url_filter(pages, queries.URL_RULES),
    )


@pytest.mark.parametrize("rules_per_pass", [10_000, 400])
def test_large_rule_set_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(5)

    def generate_host_and_path(n_labels: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))
        return ".".join(rng.choices("abcdefgh", k=n_labels)), path

    rules = [
        (*generate_host_and_path(rng.randint(2, 3)), rng.choice(["allow", "block"]))
        for _ in range(900)
    ]
    pages = [
        (n, "x://" + "".join(generate_host_and_path(rng.randint(1, 4))))
        for n in range(3_000)
    ]
    result_df = run_url_filter(
        spark, pages, rules, default="block", rules_per_pass=rules_per_pass
    )
    assert_rows_equal(result_df, brute_force_url_filter(pages, rules, "block"))


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("A.b", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("c", "/", "maybe"),
    ]
    pages = [(1, "x://a.b"), (2, "x://c/"), (3, None)]
    assert_rows_equal(
        run_url_filter(spark, pages, rules),
        brute_force_url_filter(pages, [("a.b", "", "block")]),
    )
    assert_rows_equal(
        run_url_filter(spark, pages, []), brute_force_url_filter(pages, [])
    )
    assert run_url_filter(spark, [], rules).isEmpty()


def test_cascade_is_exact_for_known_keys_and_uses_few_bytes_per_member():
    keys = np.random.default_rng(3).integers(2**64, size=(200_000, 2), dtype=np.uint64)
    cascade = BloomFilterCascade.separating(keys[:5_000], keys[5_000:])
    assert np.flatnonzero(cascade.contains(keys)).tolist() == list(range(5_000))
    assert len(cascade.levels) > 5
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 5_000
