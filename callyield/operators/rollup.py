"""Distinct counts by month and channel, with subtotals deduplicated at each grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from callyield.operators.enrich import label_unmapped
from callyield.operators.grouping import aggregate_by_id
from callyield.operators.selection import drop_missing, drop_null_computed

ALL_LABEL = "all"

_MEASURES = ("n_rows", "bookings", "meetings", "hosts")


def _measure_entry(measure: str, identifier: Column) -> Column:
    return struct(lit(measure).alias("measure"), identifier.alias("id"))


def _grouping_key(
    grain: str, month: Column | str = ALL_LABEL, channel: Column | str = ALL_LABEL
) -> Column:
    return struct(
        lit(grain).alias("grain"),
        lit(month).alias("start_month"),
        lit(channel).alias("channel"),
    )


def _expand_grouping_keys(cell: Column) -> Column:
    return array(
        _grouping_key("month_channel", cell["start_month"], cell["channel"]),
        _grouping_key("month", month=cell["start_month"]),
        _grouping_key("channel", channel=cell["channel"]),
        _grouping_key("total"),
    )


def booking_rollup(facts: DataFrame) -> DataFrame:
    """Count rows, bookings, meetings and hosts by start month, by channel, by both, and overall.

    A cube with three distinct counts would shuffle every row sixteen times. Instead, each ID is
    shuffled once, with the distinct (month, channel) cells it occurs in. IDs with the same cells
    are then counted together and added to every group that covers one of those cells.
    """
    month = substring_index(col("booking_date").cast("string"), "-", 2)
    enriched = facts.withColumns(
        {"start_month": month, "names": col("memberships.user_name")}
    )
    labeled = label_unmapped(drop_null_computed(enriched, "start_month"))
    entries = concat(
        array(
            _measure_entry("n_rows", concat_ws("|", "start_month", "channel")),
            _measure_entry("bookings", col("booking_id")),
            _measure_entry("meetings", col("meeting_id")),
        ),
        transform(
            coalesce("names", array()), lambda name: _measure_entry("hosts", name)
        ),
    )
    occurrences = labeled.select(
        struct("start_month", "channel").alias("cell"), inline(entries)
    )
    weight = when(col("measure") == "n_rows", count("*")).otherwise(1)
    cells_by_id = aggregate_by_id(
        drop_missing(occurrences, "id"),
        ["measure", "id"],
        sort_array(collect_set("cell")).alias("cells"),
        weight.alias("n"),
    )
    partial_counts = cells_by_id.groupBy("measure", "cells").agg(F.sum("n").alias("n"))
    grouping_keys = array_distinct(flatten(transform("cells", _expand_grouping_keys)))
    grand_total = facts.sparkSession.range(1).select(
        inline(array(_grouping_key("total")))
    )
    sums = (
        F.sum(when(col("measure") == name, col("n")).otherwise(0)).alias(name)
        for name in _MEASURES
    )
    return (
        partial_counts.select(inline(grouping_keys), "measure", "n")
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("grain", "start_month", "channel")
        .agg(*sums)
    )
