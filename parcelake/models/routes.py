"""Seller-to-customer shipping distance feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, floor, struct

from parcelake.functions.geo import great_circle_km, is_valid_coordinate
from parcelake.marketplace import Marketplace, party_zip
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize


def with_distance(market: Marketplace, df: DataFrame) -> DataFrame:
    """Add the ``distance_km`` from each row's ``seller_id`` to its ``customer_zip``.

    Each zip code is located at the centroid of its densest one-degree grid cell. A plain mean would
    add noise to the feature, as one sign-flipped coordinate can shift it by hundreds of kilometres.
    """
    cells = (
        market.points()
        .filter(is_valid_coordinate())
        .groupBy("zip_code", floor("lat").alias("row"), floor("lng").alias("column"))
        .agg(
            count("*").alias("points"), avg("lat").alias("lat"), avg("lng").alias("lng")
        )
    )
    densest_cell = F.max(struct("points", "row", "column", "lat", "lng")).alias(
        "square"
    )
    zip_centroids = materialize(
        cells.groupBy("zip_code")
        .agg(densest_cell)
        .select("zip_code", "square.lat", "square.lng")
    )
    joined = lookup_join(df, market.sellers(party_zip("seller")), "seller_id")
    for party in ("seller", "customer"):
        party_coords = zip_centroids.toDF(
            f"{party}_zip", f"{party}_lat", f"{party}_lng"
        )
        joined = lookup_join(joined, party_coords, f"{party}_zip")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return joined.select(*df.columns, distance.alias("distance_km"))
