"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.builders import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *("row", "doc", "item", "root", "count", "size", "score", "statistics", "kept"),
    *("line", "lines", "leaves", "sketch", "step", "entry", "order", "fit"),
    *(
        "ids",
        "start",
        "end",
        "host",
        "path",
        "rule",
        "key",
        "digest",
        "spans",
        "place",
        "a.b",
    ),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with `CLASHING_COLUMNS` added."""
    documents = make_df(spark, "doc_id bigint, text string", list(rows))
    return with_clashing_columns(documents.coalesce(3))


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_text(seed: Hashable, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        rng.choices("abcdefghilmnoprstuéß", k=rng.randint(2, 9)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def apply_random_edits(text: str, seed: Hashable, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def build_shingles(sequence: list | str, size: int) -> frozenset:
    starts = range(max(len(sequence) - size, 0) + 1) if sequence else ()
    return frozenset(tuple(sequence[start : start + size]) for start in starts)


def similar(first: frozenset, second: frozenset) -> bool:
    if not first or 100 * min(len(first), len(second)) < 80 * max(
        len(first), len(second)
    ):
        return False
    intersection_size = len(first & second)
    return 100 * intersection_size >= 80 * (
        len(first) + len(second) - intersection_size
    )


def brute_force_components(
    values: dict, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each key to the smallest key in its connected component, comparing all value pairs."""
    components = {key: {key} for key in values}
    for a, b in combinations(values, 2):
        if components[a] is not components[b] and has_edge(values[a], values[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}
