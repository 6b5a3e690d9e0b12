"""Dashboard filters and their available options."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    explode,
    posexplode_outer,
    when,
)

from callyield.functions.memberships import host_names

Selection = Collection[str] | None


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Reports apply this only to their grouping keys."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def drop_null_computed(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive computed column, such as a parsed timestamp, is null."""
    # Predicate pushdown copies the column's expression into a plain filter, evaluating it twice
    # per row. A filter on a generator's output is not pushed down.
    return drop_missing(df.withColumn(column, explode(array(column))), column)


def filter_selected(df: DataFrame, column: str, selection: Selection) -> DataFrame:
    """Keep rows whose `column` is in `selection`.

    None matches every non-null value; an empty collection matches nothing.
    """
    if isinstance(selection, str):
        raise TypeError(
            "A selection is a collection of values; use series_slice for one value"
        )
    if selection is None:
        return drop_missing(df, column)
    return df.filter(col(column).isin(list(selection)))


def filter_series(report: DataFrame, column: str, value: str) -> DataFrame:
    """Filter a report to the series for a single channel or host."""
    return filter_selected(report, column, [value])


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return drop_missing(df, column).select(column).distinct()


def filter_options(facts: DataFrame) -> DataFrame:
    """Return (filter_name, choice) for channels with events and hosts of calls with a start time."""
    hosts = when(col("booking_timestamp").isNotNull(), host_names(col("memberships")))
    choices = array_prepend(coalesce(hosts, array()), col("channel"))
    filter_name = (
        when(col("place") == 0, "channel").otherwise("host").alias("filter_name")
    )
    exploded = facts.select(posexplode_outer(choices).alias("place", "choice"))
    return drop_missing(exploded, "choice").select(filter_name, "choice").distinct()
