"""Streaming job that maintains the seller dimension from incoming geolocation points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from parcelake.lakehouse import Lakehouse
from parcelake.operators.joins import lookup_join
from parcelake.plans import star
from parcelake.scratch import materialize
from parcelake.sources.datasets import GEOLOCATION, SELLERS
from parcelake.sources.deliveries import ParquetDelivery
from parcelake.sources.keyed_table import KeyedTable
from parcelake.streaming.job import MergingJob

_ZIP = "seller_zip_code_prefix"


class SellerDimension(MergingJob):
    """Tracks mean coordinates per zip prefix; each batch upserts only the affected sellers."""

    def __init__(
        self, spark: SparkSession, folder: str, points: DataFrame, sellers: DataFrame
    ):
        super().__init__(spark, folder)
        self._points = points
        self._sellers = star.with_country(sellers)
        self._dimension = KeyedTable(
            spark,
            f"{folder}/dimension",
            "seller_id string, seller_city string, seller_state string, "
            "seller_lat double, seller_lng double, country string, point_count bigint",
            keys=["seller_id"],
        )

    def read(self) -> DataFrame:
        return self._dimension.read()

    def _first_load(self) -> None:
        self._require_unchanged("sellers", self._sellers)
        defaults = {
            "seller_lat": lit(None),
            "seller_lng": lit(None),
            "point_count": lit(0),
        }
        self._dimension.commit(0, self._sellers.distinct().withColumns(defaults))

    def _changes(self) -> DataFrame:
        return self._points.groupBy(col("geolocation_zip_code_prefix").alias(_ZIP)).agg(
            avg("geolocation_lat").alias("seller_lat"),
            avg("geolocation_lng").alias("seller_lng"),
            count("*").alias("point_count"),
        )

    def _merge(self, batch: DataFrame, commit: int) -> None:
        updated_sellers = lookup_join(
            self._sellers, materialize(batch, self.spark), _ZIP, "inner"
        )
        self._dimension.commit(commit, updated_sellers.distinct())


def stream_dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new geolocation points and return sellers with their zip's mean coordinates."""
    source = ParquetDelivery(spark, data_dir)
    folder = Lakehouse(spark).gold.path("live_dim_sellers")
    inputs = source.stream(GEOLOCATION), source.read(SELLERS)
    return SellerDimension(spark, folder, *inputs).catch_up()
