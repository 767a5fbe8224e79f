"""Geometric medians for groups of any size, with a guaranteed error bound.

Each group is aggregated on a polar grid around the current estimate. Rings widen with the radius,
so the grid has a fixed number of cells, each small relative to its distance from the estimate. The
sum of distances to the cell means is a lower bound on the true sum, and including the cell
variances gives an upper bound.

If the bounds are not yet within tolerance, a new grid is built around the refined estimate. Points
closer to the previous estimate stay on its grid, or the search could oscillate between two equally
good clusters.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    col,
    collect_list,
    count,
    floor,
    log,
    percentile_approx,
    struct,
    var_pop,
    when,
)

from parcelake import kernels
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize

RELATIVE_ERROR = 9e-4
ERROR_PER_POINT = 9e-7

# Cells are roughly square, which gives about 90,000 for a grid that covers the globe.
_SECTOR_ANGLE = 2 * math.pi / 160
_INNER_RADIUS = 1e-7
_MAX_PASSES = 20

_ESTIMATE_COLUMNS = ["guess_lat", "guess_lng", "previous_lat", "previous_lng"]


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return ``point_count`` and the geometric median's ``lat`` and ``lng`` for each ``key``.

    Distances are Euclidean in degrees. Their sum exceeds the optimum by at most
    ``RELATIVE_ERROR`` times the optimum plus ``ERROR_PER_POINT`` for each point.
    """
    medians = [percentile_approx(axis, 0.5, 100) for axis in ("lat", "lng")]
    estimates = materialize(
        points.groupBy(key).agg(*medians, *medians).toDF(key, *_ESTIMATE_COLUMNS)
    )
    converged = []
    for _ in range(_MAX_PASSES):
        refined = materialize(_refine_estimates(points, estimates, key))
        converged.append(
            refined.filter("proven").select(key, "point_count", "lat", "lng")
        )
        unconverged = refined.filter("NOT proven").select(
            key, "lat", "lng", *_ESTIMATE_COLUMNS[:2]
        )
        estimates = unconverged.toDF(key, *_ESTIMATE_COLUMNS)
        if estimates.isEmpty():
            return reduce(DataFrame.union, converged)
    raise ArithmeticError(
        f"Some geometric medians were not proven in {_MAX_PASSES} passes."
    )


def _offset(origin: str) -> tuple[Column, Column]:
    return col("lng") - col(f"{origin}_lng"), col("lat") - col(f"{origin}_lat")


def _grid_cell() -> list[Column]:
    (x, y), (prev_x, prev_y) = _offset("guess"), _offset("previous")
    use_prev = prev_x * prev_x + prev_y * prev_y < x * x + y * y
    x = when(use_prev, prev_x).otherwise(x)
    y = when(use_prev, prev_y).otherwise(y)
    log_radius = log(x * x + y * y + _INNER_RADIUS**2) / 2
    return [
        use_prev,
        floor(log_radius / _SECTOR_ANGLE),
        floor(atan2(y, x) / _SECTOR_ANGLE),
    ]


def _refine_estimates(points: DataFrame, estimates: DataFrame, key: str) -> DataFrame:
    x, y = _offset("guess")
    cell_stats = struct(
        avg(x).alias("x"),
        avg(y).alias("y"),
        count("*").alias("weight"),
        (var_pop(x) + var_pop(y)).alias("variance"),
    )
    grids = (
        lookup_join(points, estimates, key, "inner")
        .groupBy(key, *_ESTIMATE_COLUMNS[:2], *_grid_cell())
        .agg(cell_stats.alias("cell"))
        .groupBy(key, *_ESTIMATE_COLUMNS[:2])
        .agg(
            collect_list("cell").alias("cells"),
            F.sum("cell.weight").alias("point_count"),
        )
    )
    median_udf = arrow_udf(
        kernels.weighted_medians, "x double, y double, cost double, floor double"
    )
    max_cost = (
        col("median.floor") * (1 + RELATIVE_ERROR)
        + col("point_count") * ERROR_PER_POINT
    )
    return grids.withColumn("median", median_udf("cells")).select(
        key,
        "point_count",
        *_ESTIMATE_COLUMNS[:2],
        (col("guess_lat") + col("median.y")).alias("lat"),
        (col("guess_lng") + col("median.x")).alias("lng"),
        (col("median.cost") <= max_cost).alias("proven"),
    )
