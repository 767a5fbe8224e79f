"""Logistics network planning: seller proximity, pickup clusters and hub placement.

Customers and sellers are located by zip prefix, so spatial searches run at the zip prefix level
and only the results are joined back to individual customers and sellers.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from parcelake.marketplace import Marketplace, party_zip
from parcelake.operators.centres import run_weighted_kmeans
from parcelake.operators.components import label_components
from parcelake.operators.joins import lookup_join
from parcelake.operators.spatial import SiteIndex
from parcelake.scratch import materialize
from parcelake.sources.datasets import CUSTOMERS

SUPPLY_RADII_KM = (25, 100)

_HUB_SCHEMA = pa.schema(
    {
        "hub_no": pa.int32(),
        "lat": pa.float64(),
        "lng": pa.float64(),
        "zip_count": pa.int64(),
        "order_count": pa.int64(),
    }
)


def _aggregate_zip_weights(
    market: Marketplace, df: DataFrame, party: str, *aggregates: Column
) -> DataFrame:
    """Group by ``<party>_zip`` into one row per geocoded ``zip_code``, weighted by row count."""
    per_zip = df.groupBy(col(f"{party}_zip").alias("zip_code"))
    weights = per_zip.agg(count("*").alias("weight"), *aggregates)
    return materialize(weights.join(market.zip_locations, "zip_code"))


def _get_seller_locations(market: Marketplace) -> DataFrame:
    """Return the geocoded zips that have sellers, each identified by its smallest seller id."""
    sellers = market.sellers(party_zip("seller"))
    return _aggregate_zip_weights(
        market, sellers, "seller", F.min("seller_id").alias("site")
    )


def nearest_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's nearest seller and the distance to that seller.

    The search radius is unbounded, and ties are broken by smallest seller id. Customers without a
    location get nulls.
    """
    market = Marketplace(spark, data_dir)
    sites = _get_seller_locations(market)
    customer_zips = market.tables.read(CUSTOMERS).select(party_zip("customer"))
    nearest = SiteIndex(sites).nearest(
        _aggregate_zip_weights(market, customer_zips, "customer"), "zip_code"
    )
    nearest_by_zip = nearest.toDF("customer_zip", "seller_id", "distance_km").join(
        sites.select("site", "zip_code").toDF("seller_id", "seller_zip"), "seller_id"
    )
    customers = lookup_join(
        market.customers(party_zip("customer")),
        materialize(nearest_by_zip),
        "customer_zip",
    )
    return customers.select("customer_id", "seller_id", "seller_zip", "distance_km")


def sellers_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zip's customers and the sellers within each radius, to guide seller recruitment.

    Returns one row per geocoded zip with customers. Seller counts are zero if none are in range.
    """
    market = Marketplace(spark, data_dir)
    zips = _aggregate_zip_weights(
        market, market.customers(party_zip("customer")), "customer"
    )
    radius_queries = zips.withColumn("radius_km", explode(lit(list(SUPPLY_RADII_KM))))
    seller_counts = (
        F.sum(when(col("radius_km") == km, col("weight"))).alias(f"sellers_{km}km")
        for km in SUPPLY_RADII_KM
    )
    matches = SiteIndex(_get_seller_locations(market)).within(
        radius_queries, "zip_code"
    )
    demand = zips.select("zip_code", col("weight").alias("customer_count"))
    return demand.join(
        matches.groupBy("zip_code").agg(*seller_counts), "zip_code", "left"
    ).fillna(0)


def seller_clusters(
    spark: SparkSession, data_dir: str, link_km: float = 15
) -> DataFrame:
    """Cluster sellers into pickup areas: connected components with edges of at most ``link_km``.

    Returns one row per seller. ``cluster_id`` is the smallest seller id in the cluster, or null if
    the seller has no location.
    """
    market = Marketplace(spark, data_dir)
    sites = _get_seller_locations(market)
    radius_queries = sites.withColumns(
        {"origin": col("site"), "radius_km": lit(link_km)}
    )
    edges = SiteIndex(sites).within(radius_queries, "origin").select("origin", "site")
    components = label_components(sites, "site", edges)
    component_sizes = components.groupBy("component").agg(
        F.sum("weight").alias("sellers")
    )
    clusters = lookup_join(components, component_sizes, "component").select(
        "zip_code", "component", "sellers"
    )
    clusters = clusters.toDF("seller_zip", "cluster_id", "cluster_size")
    return lookup_join(
        market.sellers(party_zip("seller")), clusters, "seller_zip"
    ).drop("seller_zip")


def hub_placement(
    spark: SparkSession, data_dir: str, num_hubs: int = 10, max_iterations: int = 20
) -> DataFrame:
    """Propose distribution hub locations, with the zip and order counts that each would serve.

    Runs k-means weighted by order count, initialized at the zips with the most orders.
    """
    market = Marketplace(spark, data_dir)
    zips = _aggregate_zip_weights(
        market, market.orders(customer=[party_zip("customer")]), "customer"
    )
    initial_centers = (
        zips.orderBy(desc("weight"), "zip_code").select("lat", "lng").take(num_hubs)
    )
    hub_records = [
        dict(zip(_HUB_SCHEMA.names, (hub_no, *center)))
        for hub_no, center in enumerate(
            run_weighted_kmeans(zips, initial_centers, max_iterations), start=1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(hub_records, _HUB_SCHEMA))
