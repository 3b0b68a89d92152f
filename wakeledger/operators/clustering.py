"""K-means clustering of DataFrame rows."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, get, lit, stddev_pop, when

from wakeledger.operators.scaling import with_optimization_barrier
from wakeledger.session import parallel_map

Point = Sequence[float]

# A fit converges when no centroid moves by more than this. Each iteration lowers the cost, so it
# always terminates.
CONVERGENCE_TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1


def standardize_features(df: DataFrame, features: Sequence[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance, or 0 if constant."""
    stats = df.agg(
        *(array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features)
    ).first()
    scaled = (
        (x - mean) / sd if sd else lit(0.0) for x, (mean, sd) in zip(features, stats)
    )
    return array(*scaled)


def _squared_distances(centroids: Sequence[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(get(point, {i}) - {float(coord)}D, 2)"
            for i, coord in enumerate(centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    with_distances = with_optimization_barrier(
        points.withColumn("distances", _squared_distances(centroids))
    )
    nearest = "int(array_position(distances, array_min(distances))) - 1"
    return with_distances.withColumn("group_id", expr(nearest))


def with_kmeans_clusters(points: DataFrame, k: int, restarts: int = 4) -> DataFrame:
    """Cluster the ``point`` arrays, adding a zero-based ``group_id`` and ``sq_distance``.

    ``sq_distance`` is the squared distance to the cluster mean. The lowest-cost of several
    converged k-means fits is used. There are ``k`` clusters unless there are fewer distinct
    points: an empty cluster is reseeded at the point farthest from its nearest centroid.
    """
    if points.isEmpty():
        return points.withColumns({"group_id": lit(0), "sq_distance": lit(0.0)})

    vectors = points.select(array_to_vector(col("point")).alias("features"))

    def fit(seed: int) -> tuple[float, list[Point]]:
        # The block solver fails when there are fewer distinct points than centroids.
        model = KMeans(
            k=k,
            seed=seed,
            maxIter=_UNLIMITED_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            solver="row",
        ).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    _, centroids = min(parallel_map(points.sparkSession, fit, range(restarts)))
    mean = array(*(avg(col("point")[axis]) for axis in range(len(centroids[0]))))
    while True:
        clustered = _assign_clusters(points, centroids)
        means = dict(clustered.groupBy("group_id").agg(mean).collect())
        if len(means) < len(centroids):
            centroids = [centroids[cluster_id] for cluster_id in sorted(means)]
            continue
        if len(means) == k:
            break
        farthest = clustered.agg(
            expr("max(struct(array_min(distances) AS gap, point))")
        ).first()[0]
        if farthest.gap < 1e-20:
            break
        centroids.append(farthest.point)

    sq_distances = _squared_distances(
        [means[cluster_id] for cluster_id in range(len(means))]
    )
    return clustered.drop("distances").withColumn(
        "sq_distance", get(sq_distances, "group_id")
    )
