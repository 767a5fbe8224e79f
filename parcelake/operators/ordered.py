"""Skew-resistant running totals, lead/lag values and run detection within groups.

A plain window processes each group in a single task. Here, rows are range-partitioned by group and
sort order into evenly sized slices, which splits a large group into chunks. Windows run within each
chunk, and values carried across chunks come from one summary row per chunk. Only a group that
starts a slice can have been split, so there are at most two summary rows per shuffle partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from parcelake.operators.joins import null_safe_join
from parcelake.scratch import materialize

_SLICE, _WHOLE_TABLE = "_slice", "_whole_table"


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    leads: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_x`` and ``total_x`` for each of ``sums``, and ``next_x`` for each of ``leads``.

    ``order_by`` sorts ascending and must be unique within a group. Running totals include the
    current row. Summed columns must not be null. If ``keys`` is empty, all rows form one group.
    """
    if not keys:
        df = df.withColumn(_WHOLE_TABLE, lit(0))
        keys = [_WHOLE_TABLE]
    scanned = _Slices.of(df, keys, order_by).scan(sums=sums, leads=leads)
    return scanned.rows.drop(_SLICE, _WHOLE_TABLE)


def runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same ``value_col`` into runs, using null-safe equality.

    Each run has a 1-based ``run_no`` and a ``row_count``. ``valid_from`` is the leading
    ``order_by`` column of its first row, and ``valid_to`` is the start of the next run, if any.
    """

    def filter_run_starts(scanned: DataFrame) -> DataFrame:
        return scanned.filter(~equal_null("state", "previous_state"))

    states = df.select(*keys, *order_by, struct(value_col).alias("state"))
    run_starts = (
        _Slices.of(states.withColumns({"rows": lit(1), "runs": lit(1)}), keys, order_by)
        .scan(sums=["rows"], lags=["state"])
        .map(filter_run_starts)
        .scan(sums=["runs"], leads=[order_by[0], "running_rows"])
    )
    end_row = coalesce("next_running_rows", col("total_rows") + 1)
    return run_starts.rows.select(
        *keys,
        col("running_runs").cast("int").alias("run_no"),
        f"state.{value_col}",
        col(order_by[0]).alias("valid_from"),
        col(f"next_{order_by[0]}").alias("valid_to"),
        (end_row - col("running_rows")).alias("row_count"),
    )


@dataclass(frozen=True)
class _Slices:
    """All ``rows`` with their slice IDs, and the ``border_rows`` of groups that may span slices."""

    keys: Sequence[str]
    order: Sequence[str]
    rows: DataFrame
    border_rows: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "_Slices":
        """Range-partition ``df`` and materialize it, since the sampled boundaries can vary."""
        partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        first_groups = sliced.groupBy(_SLICE).agg(F.min(struct(*keys)).alias("group"))
        border_groups = broadcast(first_groups.select("group.*"))
        return cls(
            keys,
            order_by,
            sliced,
            null_safe_join(sliced, border_groups, keys, "left_semi"),
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "_Slices":
        return replace(
            self, rows=transform(self.rows), border_rows=transform(self.border_rows)
        )

    def scan(
        self,
        sums: Sequence[str] = (),
        leads: Sequence[str] = (),
        lags: Sequence[str] = (),
    ) -> "_Slices":
        """Compute sums, leads and lags per chunk, combined with summaries of the other chunks."""
        chunk_keys = [_SLICE, *self.keys]
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing

        summary_cols, carry_cols, output_cols = {}, {}, {}
        for name in sums:
            chunk_sum = f"_sum_{name}"
            prior_sum = f"_before_{name}"
            total = f"_total_{name}"
            summary_cols[chunk_sum] = F.sum(name)
            carry_cols[prior_sum] = F.sum(chunk_sum).over(
                group_window.rowsBetween(first, -1)
            )
            carry_cols[total] = F.sum(chunk_sum).over(
                group_window.rowsBetween(first, last)
            )
            running_sum = F.sum(name).over(
                chunk_window.rowsBetween(first, Window.currentRow)
            )
            local_total = F.sum(name).over(chunk_window.rowsBetween(first, last))
            output_cols[f"running_{name}"] = zeroifnull(prior_sum) + running_sum
            output_cols[f"total_{name}"] = coalesce(total, local_total)
        shift_specs = [(name, f"next_{name}", min_by, lead) for name in leads]
        shift_specs += [(name, f"previous_{name}", max_by, lag) for name in lags]
        for name, output, boundary_agg, shift in shift_specs:
            # Wrapping in a struct distinguishes a null value from no adjacent row in this chunk.
            wrapped = struct(name)
            boundary = f"_edge_{output}"
            adjacent = f"_beyond_{output}"
            summary_cols[boundary] = boundary_agg(wrapped, struct(*self.order))
            carry_cols[adjacent] = shift(boundary).over(group_window)
            output_cols[output] = coalesce(shift(wrapped).over(chunk_window), adjacent)[
                name
            ]

        carry_df = broadcast(
            self.border_rows.groupBy(*chunk_keys)
            .agg(*(column.alias(name) for name, column in summary_cols.items()))
            .withColumns(carry_cols)
            .drop(*summary_cols)
        )

        def add_output_columns(df: DataFrame) -> DataFrame:
            return (
                null_safe_join(df, carry_df, chunk_keys, "left")
                .withColumns(output_cols)
                .drop(*carry_cols)
            )

        return self.map(add_output_columns)
