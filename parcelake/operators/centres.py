"""Weighted k-means with explicit initial centroids for reproducible results."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    struct,
)

Point = tuple[float, float]


def run_weighted_kmeans(
    points: DataFrame, init_centroids: list[Point], max_iter: int
) -> list[Row]:
    """Run up to ``max_iter`` iterations of weighted k-means.

    ``points`` has ``lat``, ``lng`` and ``weight``, and is read once per iteration. Distances are
    Euclidean in degrees, ties go to the lowest index, and an empty cluster keeps its centroid.
    Returns each centroid's ``lat`` and ``lng`` with the ``points`` and ``weight`` last assigned.
    """
    weight = col("weight")
    aggregates = [
        (F.sum(col("lat") * weight) / F.sum(weight)).alias("lat"),
        (F.sum(col("lng") * weight) / F.sum(weight)).alias("lng"),
        count("*").alias("points"),
        F.sum(weight).alias("weight"),
    ]
    offsets = [
        (col("lat") - col("lats")[index], col("lng") - col("lngs")[index])
        for index in range(len(init_centroids))
    ]
    sq_distances = array(*(d_lat * d_lat + d_lng * d_lng for d_lat, d_lng in offsets))
    nearest = (array_position(sq_distances, array_min(sq_distances)) - 1).alias(
        "centre"
    )

    centroids = [
        Row(lat=lat, lng=lng, points=0, weight=0) for lat, lng in init_centroids
    ]
    for _ in range(max_iter if init_centroids else 0):
        # Array literals are not inlined by codegen, so the generated code is compiled only once.
        coords = {
            f"{axis}s": lit([row[axis] for row in centroids]) for axis in ("lat", "lng")
        }
        clusters = points.withColumns(coords).groupBy(nearest).agg(struct(*aggregates))
        means = dict(clusters.collect())
        new_centroids = [
            means.get(
                index, Row(lat=centroid.lat, lng=centroid.lng, points=0, weight=0)
            )
            for index, centroid in enumerate(centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids
