"""Reports on seller and customer locations and shipping distances.

Sellers and customers are located at their zip prefix's centroid (the mean of its geocoded points),
provided that it is a valid coordinate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    struct,
    when,
)

from parcelake.functions.delivery import delivery_delay, late_share
from parcelake.functions.geo import great_circle_km, is_valid_coordinate
from parcelake.functions.money import cents_to_decimal
from parcelake.marketplace import (
    BUYER_KEY,
    Marketplace,
    freight_cents,
    price_cents,
    party_zip,
)
from parcelake.operators.geometric_median import geometric_medians
from parcelake.operators.joins import lookup_join
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.sources.datasets import CUSTOMERS, GEOLOCATION, SELLERS

DISTANCE_BANDS_KM = (0, 100, 250, 500, 1000, 2000)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup of each zip prefix's centroid, the unweighted mean of all its points.

    Points with a null prefix are grouped into a separate row.
    """
    centroids = Marketplace(spark, data_dir).zip_centroids()
    return centroids.withColumnRenamed("zip_code", "geolocation_zip_code_prefix")


def zip_robust_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zip prefix's geometric median, an outlier-robust alternative to the centroid.

    Invalid coordinates are excluded. Points are not deduplicated.
    """
    return geometric_medians(
        Marketplace(spark, data_dir).points().filter(is_valid_coordinate()), "zip_code"
    )


def dim_customers_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer by zip prefix, falling back to city and state.

    ``located_by`` records the match level: 'zip', 'city' or 'none'.
    """
    market = Marketplace(spark, data_dir)
    customers = (
        star.customer_dimension(market.tables.read(CUSTOMERS))
        .drop(BUYER_KEY)
        .distinct()
    )
    city_centroids = star.centroids(
        market.tables.read(GEOLOCATION),
        city="geolocation_city",
        state="geolocation_state",
    ).filter(isnotnull("city") & isnotnull("state") & is_valid_coordinate())
    city_key = struct("city", "state")
    city_lookup = materialize(
        city_centroids.select(city_key, "lat", "lng").toDF(
            "town", "city_lat", "city_lng"
        )
    )
    with_zip_location = lookup_join(customers, market.zip_locations, "zip_code")
    located_by = when(isnotnull("lat"), "zip").when(isnotnull("city_lat"), "city")
    return lookup_join(
        with_zip_location.withColumn("town", city_key), city_lookup, "town"
    ).select(
        *customers.columns,
        coalesce("lat", "city_lat").alias("customer_lat"),
        coalesce("lng", "city_lng").alias("customer_lng"),
        located_by.otherwise("none").alias("located_by"),
    )


def revenue_by_seller_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by seller state and city, without normalizing their names.

    Coordinates are averaged over the city's sellers with sales. Order lines from unknown sellers
    are grouped under a null city and state.
    """
    market = Marketplace(spark, data_dir)
    amount_sums = [F.sum(name).alias(name) for name in ("price_cents", "freight_cents")]
    lines = market.lines("seller_id", price_cents(), freight_cents())
    seller_totals = lines.groupBy("seller_id").agg(
        count("*").alias("lines"), *amount_sums
    )
    sellers = star.seller_dimension(
        market.tables.read(SELLERS).distinct(), market.tables.read(GEOLOCATION)
    )
    return (
        seller_totals.join(sellers, "seller_id", "left")
        .groupBy("seller_state", "seller_city")
        .agg(
            count("seller_id").alias("seller_count"),
            F.sum("lines").alias("line_count"),
            cents_to_decimal(F.sum("price_cents")).alias("revenue"),
            cents_to_decimal(F.sum("freight_cents")).alias("freight"),
            avg("seller_lat").alias("lat"),
            avg("seller_lng").alias("lng"),
        )
    )


def with_route(
    market: Marketplace, df: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Add the seller zip, the customer zip and the ``distance_km`` between them to each row."""
    sellers = market.with_location(market.sellers(party_zip("seller")), "seller")
    orders = market.orders(*order_columns, customer=[party_zip("customer")])
    joined = lookup_join(lookup_join(df, sellers, "seller_id"), orders, "order_id")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return market.with_location(joined, "customer").withColumn("distance_km", distance)


def shipment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance in km per shipment (one order's lines from one seller).

    The distance is null if the seller or the customer has no location.
    """
    market = Marketplace(spark, data_dir)
    lines = market.lines("seller_id").filter("seller_id IS NOT NULL")
    shipments = lines.groupBy("order_id", "seller_id").agg(
        count("*").alias("line_count")
    )
    return with_route(market, shipments).select(
        *shipments.columns, "seller_zip", "customer_zip", "distance_km"
    )


def freight_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the freight cost and late share of order lines by distance band.

    ``DISTANCE_BANDS_KM`` holds each band's inclusive lower bound. Lines without a distance are
    grouped under a null band.
    """
    market = Marketplace(spark, data_dir)
    lines = with_route(
        market, market.lines("seller_id", freight_cents()), delivery_delay()
    )
    band = greatest(*(when(col("distance_km") >= km, km) for km in DISTANCE_BANDS_KM))
    return lines.groupBy(band.alias("band_from_km")).agg(
        count("*").alias("line_count"),
        cents_to_decimal(F.sum("freight_cents")).alias("freight"),
        late_share(),
    )


def demand_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 2
) -> DataFrame:
    """Aggregate orders, buyers and revenue by destination grid cell for a heat map.

    Row and column indices are ``floor(degrees * cells_per_degree)``. Orders without a location
    are grouped under a null cell.
    """
    market = Marketplace(spark, data_dir)
    orders = market.orders(customer=[BUYER_KEY, party_zip("customer")])
    geocoded_orders = market.with_location(
        market.with_order_value(orders, price_cents()), "customer"
    )
    return geocoded_orders.groupBy(
        floor(col("customer_lat") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("customer_lng") * cells_per_degree).cast("int").alias("cell_column"),
    ).agg(
        count("*").alias("order_count"),
        count_distinct(BUYER_KEY).alias("buyer_count"),
        cents_to_decimal(F.sum("value_cents")).alias("revenue"),
    )
