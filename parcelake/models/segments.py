"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from parcelake.analytics.buyers import buyer_activity
from parcelake.functions.money import cents_to_decimal
from parcelake.marketplace import Marketplace, price_cents
from parcelake.session import run_concurrently

MEASURES = ("recency_days", "order_count", "spend")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_KMEANS_RUNS = 3


def buyer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign buyers to marketing segments by k-means on recency, order count and spend on goods.

    Features are log-transformed and scaled to unit standard deviation. Segments are numbered from 1
    in descending order of spend.
    """
    activity = buyer_activity(Marketplace(spark, data_dir), price_cents())
    buyers = activity.withColumn(
        "spend", cents_to_decimal(greatest("cents", lit(0)))
    ).drop("cents")
    stddevs = buyers.agg(*(stddev_pop(log1p(measure)) for measure in MEASURES)).first()
    if not any(stddevs):
        return buyers.withColumn("segment", lit(1))

    scaled = (
        log1p(measure) / (stddev or 1) for measure, stddev in zip(MEASURES, stddevs)
    )
    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=segments, seed=seed + n, maxIter=100, tol=0.01)
        for n in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    spends = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_spend = sorted(range(len(spends)), key=spends.__getitem__, reverse=True)
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return best_model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
