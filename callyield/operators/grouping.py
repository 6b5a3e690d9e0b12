"""Grouping by identifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def aggregate_by_id(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(*keys).agg(*aggregates)`, tuned for URI keys and string, struct or array values.

    Spark uses sort-based aggregation for these types, which is fast only when the keys differ in
    their first eight bytes. URIs share a prefix, so a hash of the keys is used as the leading key.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )
