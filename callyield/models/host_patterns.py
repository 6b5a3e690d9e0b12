"""Cluster host accounts by the hourly distribution of their call start times."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from callyield.functions.times import utc_hour
from callyield.operators.selection import drop_missing, drop_null_computed
from callyield.operators.timeslots import HOURS
from callyield.session import materialize, run_concurrently

# Number of random initializations, since k-means only converges to a local optimum.
RESTARTS = 4
MAX_ITERATIONS = 500


def hour_profiles(events: DataFrame) -> DataFrame:
    """Return (user_uri, bookings, profile), where `profile` is the share of calls per UTC hour."""
    calls = drop_missing(events, "booking_id").withColumns(
        {"hour": utc_hour("booking_timestamp"), "accounts": col("memberships.user_uri")}
    )
    host_calls = drop_null_computed(calls, "hour").withColumn(
        "user_uri", explode("accounts")
    )
    hourly_counts = (
        drop_missing(host_calls, "user_uri")
        .groupBy("user_uri", "hour")
        .agg(count_distinct("booking_id").alias("n"))
    )
    hosts = hourly_counts.groupBy("user_uri").agg(
        F.sum("n").alias("bookings"),
        map_from_entries(collect_list(struct("hour", "n"))).alias("by_hour"),
    )
    shares = transform(
        sequence(lit(HOURS[0]), lit(HOURS[-1])),
        lambda hour: zeroifnull(try_element_at("by_hour", hour)) / col("bookings"),
    )
    return hosts.select("user_uri", "bookings", shares.alias("profile"))


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_nonempty_clusters, model.summary.trainingCost


def _fit_centroids(hosts: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_profiles = hosts.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return sorted(row.profile for row in distinct_profiles)
    features = hosts.select(array_to_vector("profile").alias("features"))
    params = {
        "k": num_clusters,
        "initSteps": num_clusters,
        "maxIter": MAX_ITERATIONS,
        "tol": 0.0,
    }
    fit_jobs = (
        partial(KMeans(seed=seed, **params).fit, features) for seed in range(RESTARTS)
    )
    best_model = min(
        run_concurrently(hosts.sparkSession, fit_jobs), key=_model_selection_key
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def cluster_hosts(events: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster hosts by running k-means on `hour_profiles` until convergence.

    Returns (user_uri, bookings, cluster_id, distance). Hosts are weighted equally, and `distance`
    is the Euclidean distance to the cluster centroid.
    """

    def centroid_distance(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) ** 2)
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

    hosts = materialize(hour_profiles(events).sortWithinPartitions("user_uri"))
    centroids = lit(_fit_centroids(hosts, num_clusters)).cast("array<array<double>>")
    return hosts.withColumn(
        "nearest", array_min(transform(centroids, centroid_distance))
    ).select("user_uri", "bookings", "nearest.cluster_id", "nearest.distance")
