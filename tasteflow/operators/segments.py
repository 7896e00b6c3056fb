"""User segmentation by clustering latent factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.functions.vectors import distance, mean_vector
from tasteflow.model import DEFAULT_SEED


def segment_users(
    users: DataFrame, rank: int, n_segments: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster user vectors with k-means and return each user's ``segment`` and ``distance`` from its centroid."""
    points = users.withColumn("point", array_to_vector("features"))
    if points.isEmpty():
        assignments = points.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=n_segments,
            seed=seed,
            initSteps=4,
        )
        assignments = kmeans.fit(points).transform(points)
    # Recompute the centroids: k-means stops before full convergence, so its centres are not the exact segment means.
    centroids = assignments.groupBy("segment").agg(
        mean_vector("features", rank).alias("mean")
    )
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "segment", distance("features", "mean", rank).alias("distance")
    )
