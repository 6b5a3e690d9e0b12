"""Identify pairs and teams of accounts that co-host bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from callyield.functions.memberships import host_accounts
from callyield.functions.numbers import ratio
from callyield.operators.graphs import connected_components
from callyield.operators.joins import join_dimension, join_skewed
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.session import materialize, materialize_table

HOSTS_PER_BLOCK = 256


def _count_shared_bookings(booking_hosts: DataFrame, hosts_per_block: int) -> DataFrame:
    """Compute (host_a, host_b, shared_bookings) from distinct (booking_id, host) rows.

    To avoid skew, the hosts of a large booking are hashed into blocks, and each pair of blocks gets
    its own join key. This spreads the self-join across tasks while still producing every host pair.
    """
    block_counts = (
        booking_hosts.groupBy("booking_id")
        .count()
        .filter(col("count") > 1)
        .select("booking_id", ceil(col("count") / hosts_per_block).alias("blocks"))
    )
    salted_hosts = join_skewed(booking_hosts, block_counts, "booking_id").select(
        "booking_id",
        "host",
        pmod(xxhash64("host"), "blocks").alias("own_block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other_block"),
    )
    left = salted_hosts.toDF("booking_id", "host_a", "block_a", "block_b")
    right = salted_hosts.toDF("booking_id", "host_b", "block_b", "block_a")
    return (
        left.join(right, ["booking_id", "block_a", "block_b"])
        .filter(col("host_a") < col("host_b"))
        .groupBy("host_a", "host_b")
        .agg(count("*").alias("shared_bookings"))
    )


def cohost_pairs(
    events: DataFrame, hosts_per_block: int = HOSTS_PER_BLOCK
) -> DataFrame:
    """Return each pair of co-hosting accounts with its shared booking count and Jaccard index."""
    booking_hosts = materialize(
        drop_missing(events, "booking_id")
        .select("booking_id", explode(host_accounts(col("memberships"))).alias("host"))
        .distinct()
    )
    booking_counts = booking_hosts.groupBy("host").count()
    pairs = _count_shared_bookings(booking_hosts, hosts_per_block)
    pairs = join_skewed(pairs, booking_counts.toDF("host_a", "bookings_a"), "host_a")
    pairs = join_skewed(pairs, booking_counts.toDF("host_b", "bookings_b"), "host_b")
    shared_count = col("shared_bookings")
    union_count = col("bookings_a") + col("bookings_b") - shared_count
    return pairs.select(
        "host_a",
        "host_b",
        shared_count,
        ratio(shared_count, union_count).alias("jaccard"),
    )


def cohost_teams(events: DataFrame) -> DataFrame:
    """Group accounts into teams, the connected components of the co-host graph.

    Returns (user_uri, team_id, team_size, team_meetings). Each account in an event is linked only
    to the event's minimum account URI. This yields the same components as linking all pairs, and
    the minimum account then serves as the join key that assigns the event to a team.
    """
    meeting_hosts = events.select(
        "meeting_id", host_accounts(col("memberships")).alias("accounts")
    )
    min_account = array_min("accounts")
    edges = materialize(
        meeting_hosts.select(min_account, explode("accounts")).toDF("a", "b").distinct()
    )
    members = materialize_table(
        edges.select(col("b").alias("id"))
        .distinct()
        .join(connected_components(edges), "id", "left")
        .select(
            col("id").alias("user_uri"), coalesce("component", "id").alias("component")
        )
    )
    keyed_meetings = drop_null_computed(
        meeting_hosts.withColumn("user_uri", min_account), "user_uri"
    )
    meeting_counts = (
        join_dimension(keyed_meetings, members, "user_uri", "inner")
        .groupBy("component")
        .agg(count_distinct("meeting_id").alias("team_meetings"))
    )
    teams = members.groupBy("component").agg(
        F.min("user_uri").alias("team_id"), count("*").alias("team_size")
    )
    return join_skewed(
        members, teams.join(meeting_counts, "component"), "component"
    ).drop("component")
