"""Cluster cost centres by expense mix using k-means."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.money import ratio, total
from finclose.operators.journal import expense_postings
from finclose.operators.totals import aggregate_totals
from finclose.sources.workspace import materialize

_ACCOUNT_GROUP_LENGTH = 3
# Centroids that move by less than this have converged.
_CONVERGENCE_TOLERANCE = 1e-12


def cost_centre_peer_groups(gl: DataFrame, num_clusters: int) -> DataFrame:
    """Return each cost centre with expenses, its 1-based ``peer_group`` and its ``distance`` to the centroid.

    A centre's profile is the share of its expense in each account group, so clustering is independent of size.
    """
    profiles = materialize(_expense_profiles(gl).orderBy("cost_centre"))
    clustered = _assign_nearest_centroid(
        profiles, _fit_centroids(profiles, num_clusters)
    )
    return clustered.select("cost_centre", "total_expense", "peer_group", "distance")


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    distances = F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"), distance_to
    )
    min_distance = F.array_min("distances")
    assignment = {
        "peer_group": F.array_position("distances", min_distance).cast("int"),
        "distance": min_distance,
    }
    return profiles.withColumn("distances", distances).withColumns(assignment)


def _expense_profiles(gl: DataFrame) -> DataFrame:
    account_group = F.substring("gl_account", 1, _ACCOUNT_GROUP_LENGTH).alias(
        "account_group"
    )
    expenses = expense_postings(gl).filter("cost_centre IS NOT NULL")
    expense_totals = aggregate_totals(expenses, "cost_centre", account_group).filter(
        "expense > 0"
    )
    all_groups = expense_totals.agg(
        F.sort_array(F.collect_set("account_group"))
    ).scalar()
    shares = F.transform(
        "all_groups",
        lambda name: F.coalesce(ratio(F.col("mix")[name], "total_expense"), F.lit(0.0)),
    )
    return (
        expense_totals.groupBy("cost_centre")
        .agg(
            total("expense").alias("total_expense"),
            F.map_from_entries(
                F.collect_list(F.struct("account_group", "expense"))
            ).alias("mix"),
        )
        .withColumn("all_groups", all_groups)
        .select("cost_centre", "total_expense", shares.alias("profile"))
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit the cluster centroids. With at most ``num_clusters`` distinct profiles, each is its own centroid."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return sorted(row.profile for row in distinct_profiles)
    features = profiles.select(array_to_vector("profile").alias("features"))
    model = KMeans(
        k=num_clusters, seed=0, maxIter=1000, tol=_CONVERGENCE_TOLERANCE
    ).fit(features)
    return _refine_centroids(
        profiles,
        sorted(centroid.tolist() for centroid in model.clusterCenters()),
        num_clusters,
    )


def _refine_centroids(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm from the given centroids until they converge and no cluster is empty.

    An empty cluster is reseeded with the profile furthest from its centroid. Each iteration lowers the sum of
    squared distances, so the loop terminates. If k-means has already converged, it takes a single pass.
    """
    while True:
        clustered = _assign_nearest_centroid(profiles, centroids)
        mean_profile = F.array(
            *(F.avg(F.col("profile")[i]) for i in range(len(centroids[0])))
        )
        new_centroids = [
            mean
            for _, mean in sorted(
                clustered.groupBy("peer_group").agg(mean_profile).collect()
            )
        ]
        if len(new_centroids) < num_clusters:
            new_centroids.append(
                clustered.orderBy(F.desc("distance"), "cost_centre").first().profile
            )
        elif max(map(math.dist, centroids, new_centroids)) < _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = new_centroids
