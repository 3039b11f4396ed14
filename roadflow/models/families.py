"""K-means clustering of roads with similar weekday patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.scratch import checkpoint, materialize

_SEEDS = range(10)


def cluster_profiles(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign each ``profile`` a k-means ``cluster_id`` and its ``distance`` from the cluster centroid.

    The model is fitted on distinct profiles weighted by frequency, so duplicates cannot dominate centroid
    initialisation. A run that produces an empty cluster is retried with the next seed. Raises
    ``RuntimeError`` if every seed does so.
    """
    profiles = materialize(profiles)
    distinct_profiles, metrics = checkpoint(
        profiles.groupBy("profile").agg(F.count("*").alias("weight")),
        F.expr("count(*) AS profiles"),
        F.expr("max(size(profile)) AS length"),
    )
    k = min(num_clusters, metrics["profiles"])
    if k < 2:
        return profiles.selectExpr("*", "0 AS cluster_id", "0D AS distance")

    vector = array_to_vector(F.col("profile"))
    k_means = KMeans(
        k=k, maxIter=100, tol=0.01, weightCol="weight", predictionCol="cluster_id"
    )
    means = ", ".join(f"avg(profile[{i}])" for i in range(metrics["length"]))
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(
            distinct_profiles.withColumn("features", vector)
        )
        assignments = model.transform(profiles.withColumn("features", vector)).drop(
            "features"
        )
        centroids, cluster_metrics = checkpoint(
            assignments.groupBy("cluster_id").agg(F.expr(f"array({means}) AS centre")),
            F.expr("count(*) AS families"),
        )
        if cluster_metrics["families"] == k:
            break
    else:
        raise RuntimeError(
            f"{len(_SEEDS)} starts of k-means all left one of {k} families empty"
        )

    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *assignments.columns,
        f"sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x)) AS distance",
    )
