"""Freight cost model based on parcel weight, dimensions and shipping distance."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, to_date, when

from parcelake.functions.money import is_finite
from parcelake.lakehouse import Lakehouse
from parcelake.marketplace import Marketplace, party_zip
from parcelake.models import CUTOFF_DATE
from parcelake.models.regression import LinearFit, from_log, to_log
from parcelake.models.routes import with_distance
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.sources.datasets import ORDER_ITEMS, PURCHASED
from parcelake.sources.zones import ParquetZone

# Volumetric weight divisor that carriers use to bill bulky parcels.
_CM3_PER_KG = 6000


def line_features(market: Marketplace) -> DataFrame:
    """Return ``purchase_date``, ``charged_kg``, ``distance_km`` and ``freight_value`` per line."""
    length, height, width = (
        col(f"product_{dim}_cm") for dim in ("length", "height", "width")
    )
    charged_kg = greatest(
        col("product_weight_g") / 1000, length / _CM3_PER_KG * height * width
    )
    lines = market.lines("product_id", "seller_id", "freight_value")
    parcels = lookup_join(
        lines, market.products(charged_kg.alias("charged_kg")), "product_id"
    )
    purchase_date = to_date(PURCHASED).alias("purchase_date")
    orders = market.orders(purchase_date, customer=[party_zip("customer")])
    return with_distance(market, lookup_join(parcels, orders, "order_id")).select(
        *ORDER_ITEMS.key, "purchase_date", "charged_kg", "distance_km", "freight_value"
    )


@dataclass(frozen=True)
class FreightModel:
    tariff: LinearFit

    @classmethod
    def train(cls, lines: DataFrame, zone: ParquetZone, name: str) -> "FreightModel":
        """Fit on ``line_features`` rows with finite freight and save the model as ``name``."""
        train_df = lines.filter(is_finite("freight_value"))
        tariff = LinearFit.learn(
            train_df, _freight_feature_terms(), to_log("freight_value")
        )
        zone.replace(
            name, zone.spark.range(1, numPartitions=1).select(*tariff.as_columns())
        )
        return cls(tariff)

    @classmethod
    def load(cls, zone: ParquetZone, name: str) -> "FreightModel":
        return cls(LinearFit(*zone.read(name).first()))

    def quote(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_freight`` from ``charged_kg`` and ``distance_km``, which may be null."""
        freight = from_log(self.tariff.predict(_freight_feature_terms()))
        return lines.withColumn("predicted_freight", F.round(freight, 2))


def _freight_feature_terms() -> list[Column]:
    log_kg = to_log("charged_kg")
    log_dist = to_log(col("distance_km") / 500)
    fallbacks = [when(log_dist.isNull(), log_kg), when(log_kg.isNull(), log_dist)]
    return [
        log_kg,
        log_dist,
        log_kg * log_kg,
        log_dist * log_dist,
        log_kg * log_dist,
        *fallbacks,
    ]


def freight_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return the predicted and actual freight per order line.

    Trains on lines purchased before ``cutoff``, saves the model, and scores lines from then on.
    """
    lines = materialize(line_features(Marketplace(spark, data_dir)))
    before_cutoff = col("purchase_date") < cutoff
    model = FreightModel.train(
        lines.filter(before_cutoff), Lakehouse(spark).models, "freight"
    )
    predictions = model.quote(lines.filter(~before_cutoff))
    return predictions.select(*ORDER_ITEMS.key, "freight_value", "predicted_freight")
