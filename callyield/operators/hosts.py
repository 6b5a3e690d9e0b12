"""Meeting load per host. Hosts are keyed by exact display name; each co-host gets full credit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    zeroifnull,
)

from callyield.functions.numbers import floor_div, ratio
from callyield.functions.times import week_label, week_start
from callyield.operators.joins import join_skewed
from callyield.operators.ordered import with_row_number
from callyield.operators.selection import (
    Selection,
    drop_missing,
    drop_null_computed,
    filter_selected,
)
from callyield.session import materialize


def _with_week_and_host_names(facts: DataFrame) -> DataFrame:
    # Extract the names before any explode, so nested column pruning can skip the account fields.
    names = col("memberships.user_name")
    return facts.withColumns({"week": week_start("booking_date"), "_names": names})


def explode_hosts(facts: DataFrame) -> DataFrame:
    """Explode to one row per fact and named host, adding `user_name`, list `place` and `week`."""
    return (
        _with_week_and_host_names(facts)
        .select("*", posexplode(array_compact("_names")).alias("place", "user_name"))
        .withColumn("place", col("place") + 1)
        .drop("_names")
    )


def explode_selected_hosts(facts: DataFrame, hosts: Selection = None) -> DataFrame:
    """Like `explode_hosts`, but only for selected hosts and dated calls, and without `place`."""
    dated = drop_null_computed(_with_week_and_host_names(facts), "week")
    exploded = dated.withColumn("user_name", explode("_names")).drop("_names")
    return filter_selected(exploded, "user_name", hosts)


def host_weekly_meetings(facts: DataFrame, hosts: Selection = None) -> DataFrame:
    """Count distinct meetings per selected host and week: (user_name, week, week_label, meetings)."""
    return (
        explode_selected_hosts(facts, hosts)
        .groupBy("user_name", "week")
        .agg(
            week_label(col("week")).alias("week_label"),
            count_distinct("meeting_id").alias("meetings"),
        )
    )


def host_load_kpis(weekly_counts: DataFrame) -> DataFrame:
    """Compute each host's total, max, min and average weekly meetings, over active weeks only."""
    return weekly_counts.groupBy("user_name").agg(
        count("*").alias("active_weeks"),
        F.sum("meetings").alias("total_meetings"),
        F.max("meetings").alias("max_meetings"),
        F.min("meetings").alias("min_meetings"),
        avg("meetings").alias("avg_meetings_per_week"),
    )


def compute_host_idle_weeks(weekly_counts: DataFrame) -> DataFrame:
    """Compute each host's idle weeks between active ones, and the weekly average including them."""
    previous_week = lag("week").over(Window.partitionBy("user_name").orderBy("week"))
    gap_weeks = zeroifnull(floor_div(datediff("week", previous_week), 7) - 1)
    return (
        weekly_counts.withColumn("idle", gap_weeks)
        .groupBy("user_name")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.sum("idle").alias("idle_weeks"),
            F.max("idle").alias("longest_idle"),
            ratio(F.sum("meetings"), count("*") + F.sum("idle")).alias(
                "avg_per_calendar_week"
            ),
        )
    )


def host_row_counts(facts: DataFrame) -> DataFrame:
    """Return (user_name, n, place), ranked by descending occurrence count, duplicates included."""
    counts = explode_hosts(facts).groupBy("user_name").agg(count("*").alias("n"))
    return with_row_number(counts, [desc("n"), "user_name"])


def top_hosts_by_channel(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` hosts by meetings per channel and week, with their share of the total."""
    # Append a null host to every row as a sentinel. It ranks first and holds the group total.
    names_and_null = array_append(coalesce("_names", array()), lit(None).cast("string"))
    meeting_counts = (
        drop_null_computed(
            _with_week_and_host_names(drop_missing(facts, "channel")), "week"
        )
        .withColumn("user_name", explode(names_and_null))
        .groupBy("channel", "week", "user_name")
        .agg(count_distinct("meeting_id").alias("meetings"))
        .filter(col("meetings") > 0)
    )
    group_window = Window.partitionBy("channel", "week")
    rank_window = group_window.orderBy(desc("meetings"), asc_nulls_first("user_name"))
    ranked = meeting_counts.withColumn("rank", row_number().over(rank_window))
    return (
        ranked.filter(col("rank") <= top_n + 1)
        .select(
            "channel",
            "week",
            (col("rank") - 1).alias("place"),
            "user_name",
            "meetings",
            ratio(col("meetings"), F.max("meetings").over(group_window)).alias("share"),
        )
        .filter(col("place") > 0)
    )


def host_name_conflicts(events: DataFrame) -> DataFrame:
    """Return (account, name) pairs where the name maps to multiple accounts, or vice versa."""
    memberships = events.select("meeting_id", "received_at", inline("memberships"))
    pairs = materialize(
        drop_missing(memberships, "user_uri", "user_name")
        .groupBy("user_uri", "user_name")
        .agg(
            count_distinct("meeting_id").alias("meetings"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    counted = pairs
    for key, name in (
        ("user_name", "accounts_of_name"),
        ("user_uri", "names_of_account"),
    ):
        counted = join_skewed(
            counted, pairs.groupBy(key).agg(count("*").alias(name)), key
        )
    return counted.filter(greatest("accounts_of_name", "names_of_account") > 1).select(
        "user_uri",
        "user_name",
        "accounts_of_name",
        "names_of_account",
        "meetings",
        "first_seen",
        "last_seen",
    )
