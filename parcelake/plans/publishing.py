"""Write-audit-publish: atomically publish the star schema once it passes a data quality check."""

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit

from parcelake.lakehouse import Lakehouse
from parcelake.plans.star import GOLD_KEYS, GOLD_TABLES, gold_tables
from parcelake.session import run_concurrently
from parcelake.sources import files
from parcelake.sources.deliveries import ParquetDelivery, PriorDelivery
from parcelake.sources.zones import ParquetZone

MAX_LOST_KEY_RATIO = Fraction(1, 10)


class TableCheck(NamedTuple):
    """Audit result. ``lost_keys`` counts published ``live_keys`` missing from the staged table."""

    table_name: str
    staged_rows: int
    live_keys: int
    lost_keys: int
    passed: bool


class GatedWarehouse:
    """Immutable releases of the five gold tables, each stored in its own directory.

    A single empty marker file publishes a release, so publishing is atomic on any file system. Old
    and rejected releases remain until a retention job expires them. Assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def live(self) -> ParquetZone | None:
        """Return the published release, if any, as a snapshot unaffected by later releases."""
        markers = self._marks()
        return self._release(markers[-1].rpartition("-")[2]) if markers else None

    def offer(
        self,
        tables: Mapping[str, DataFrame],
        max_lost_ratio: Fraction = MAX_LOST_KEY_RATIO,
    ) -> list[TableCheck]:
        """Stage the tables and publish them unless any loses over ``max_lost_ratio`` of its keys."""
        release_id, live = uuid4().hex, self.live()
        staged = self._release(release_id)

        def stage_and_check(table: str) -> TableCheck:
            row_count = staged.replace(table, tables[table])
            live_keys, lost_keys = _key_counts(table, live, staged) if live else (0, 0)
            return TableCheck(
                table,
                row_count,
                live_keys,
                lost_keys,
                lost_keys <= max_lost_ratio * live_keys,
            )

        checks = run_concurrently(self.spark, stage_and_check, GOLD_TABLES)
        if all(check.passed for check in checks):
            version = (
                int(markers[-1].rpartition("/")[2][:12]) + 1
                if (markers := self._marks())
                else 0
            )
            files.create_marker_file(
                self.spark, f"{self.folder}/published/{version:012d}-{release_id}"
            )
        return checks

    def live_rows(self) -> list[int]:
        """Return the row count of each gold table in the published release."""
        live = self.live()
        return run_concurrently(
            self.spark, lambda t: live.read(t).count() if live else 0, GOLD_TABLES
        )

    def _marks(self) -> list[str]:
        return files.glob(self.spark, f"{files.literal(self.folder)}/published/*")

    def _release(self, release_id: str) -> ParquetZone:
        return ParquetZone(self.spark, f"{self.folder}/releases/{release_id}")


def warehouse_gated_publish(
    spark: SparkSession, data_dir: str, max_lost_ratio: Fraction = MAX_LOST_KEY_RATIO
) -> DataFrame:
    """Run write-audit-publish on an empty warehouse with the prior, current, then prior exports.

    Returns one row per run and table, with the audit result, whether the run was ``published``, and
    the row count visible to readers afterwards (``live_rows``).
    """
    lake = Lakehouse.apart(spark)
    warehouse = GatedWarehouse(spark, lake.gold.root)
    report = []
    for run_no, delivery_cls in enumerate(
        (PriorDelivery, ParquetDelivery, PriorDelivery), 1
    ):
        checks = warehouse.offer(
            gold_tables(delivery_cls(spark, data_dir), lake.deduplicate), max_lost_ratio
        )
        published = all(check.passed for check in checks)
        report += [
            {
                "run_no": run_no,
                **check._asdict(),
                "published": published,
                "live_rows": row_count,
            }
            for check, row_count in zip(checks, warehouse.live_rows())
        ]
    report_df = spark.createDataFrame(pa.Table.from_pylist(report))
    return report_df.withColumn("run_no", col("run_no").cast("int"))


def _key_counts(table: str, live: ParquetZone, staged: ParquetZone) -> tuple[int, int]:
    """Count the published table's distinct keys and those missing from the staged table."""
    keys = GOLD_KEYS[table]
    live_keys, staged_keys = (
        zone.read(table).select(*keys, lit(zone is live).alias("live"))
        for zone in (live, staged)
    )
    by_key = live_keys.union(staged_keys).groupBy(*keys)
    by_key = by_key.agg(bool_or("live").alias("held"), bool_and("live").alias("lost"))
    return tuple(by_key.agg(count_if("held"), count_if("lost")).first())
