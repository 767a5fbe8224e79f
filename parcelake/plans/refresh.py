"""Full refresh of the star schema from a delivery of exports, in a single Spark session."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelake.lakehouse import Lakehouse
from parcelake.plans.steps import TABLE_STEPS, Step, StoredTable, land, land_files
from parcelake.sources.datasets import EXPORTS
from parcelake.sources.deliveries import Delivery, ParquetDelivery

log = logging.getLogger(__name__)

LANDING = "raw_ingest"
STEP_NAMES = (LANDING, *(step.name for step in TABLE_STEPS))


class StepOutcome(NamedTuple):
    """Result of a refresh step. ``status`` is 'ok', 'failed' or 'not_run'."""

    status: str
    tables: Sequence[StoredTable] = ()


class RefreshError(RuntimeError):
    """Raised when a step fails. Tables written by earlier steps remain complete and readable."""

    def __init__(self, step: str, outcomes: dict[str, StepOutcome]):
        super().__init__(f"The refresh stopped at step {step}.")
        self.step = step
        self.outcomes = outcomes


def refresh(
    lake: Lakehouse, delivery: Delivery, resume_at: str = LANDING
) -> dict[str, StepOutcome]:
    """Land the exports and run the steps in order. The first failure raises ``RefreshError``.

    Every step overwrites its tables, so a failed refresh can be rerun without cleanup.
    ``resume_at`` skips the steps before the given one, along with their exports.

    An export missing from the delivery fails the first step that depends on it. Earlier tables are
    still refreshed, and none is built from a stale delivery left in the raw zone. CSV files that
    match no export are landed unparsed.
    """
    steps = TABLE_STEPS[max(STEP_NAMES.index(resume_at) - 1, 0) :]
    tasks: dict[str, Callable[[], list[StoredTable]]] = {
        LANDING: partial(_land_step_inputs, steps, lake, delivery),
        **{
            step.name: partial(_run_if_delivered, step, lake, delivery)
            for step in steps
        },
    }
    outcomes = dict.fromkeys(STEP_NAMES, StepOutcome("not_run"))
    for name, task in tasks.items():
        try:
            outcomes[name] = StepOutcome("ok", task())
        except Exception as error:
            log.error("Step %s failed", name)
            outcomes[name] = StepOutcome("failed")
            raise RefreshError(name, outcomes) from error
    return outcomes


def _land_step_inputs(
    steps: Sequence[Step], lake: Lakehouse, delivery: Delivery
) -> list[StoredTable]:
    available = [dataset for dataset in EXPORTS if delivery.has(dataset)]
    if not available:
        raise FileNotFoundError("The delivery holds none of the exports.")
    if (unmatched_lines := delivery.other_lines()) is not None:
        land_files(lake, unmatched_lines)
    required = [
        dataset for dataset in available if any(dataset in step.needs for step in steps)
    ]
    return land(lake, delivery, required)


def _run_if_delivered(
    step: Step, lake: Lakehouse, delivery: Delivery
) -> list[StoredTable]:
    for dataset in step.needs:
        if not delivery.has(dataset):
            raise FileNotFoundError(f"The delivery lacks the {dataset.name} export.")
    return step.run(lake)


def table_sizes(spark: SparkSession, outcomes: dict[str, StepOutcome]) -> DataFrame:
    """Return one row for each table written by a refresh."""
    tables = [
        table._asdict() for outcome in outcomes.values() for table in outcome.tables
    ]
    return spark.createDataFrame(pa.Table.from_pylist(tables))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three layers from the exports and return the size of each table written."""
    return table_sizes(
        spark, refresh(Lakehouse(spark), ParquetDelivery(spark, data_dir))
    )
