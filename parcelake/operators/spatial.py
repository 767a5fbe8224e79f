"""Exact nearest-neighbour and radius searches without a cross join of points and sites.

Sites are aggregated into a hierarchical grid with a bounding box per cell. A search descends one
level per join: cells entirely out of range are pruned, cells entirely in range are counted as a
whole, and only the rest are expanded. This is efficient in both dense and sparse regions.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from parcelake.functions.geo import chord_length, great_circle_km, unit_vector
from parcelake.operators.joins import lookup_join
from parcelake.scratch import materialize
from parcelake.session import fixed_partitions

SITES_PER_LEAF = 64

# Top-level cells span 90 degrees. Each level subdivides them 4 by 4, down to less than a metre.
_TOP_ROWS, _TOP_COLUMNS, _TOP_DEGREES = 2, 4, 90
_BITS_PER_LEVEL = 2
_FINEST_LEVEL = 14
_ROW_STRIDE = 2**32

# Tolerance that keeps floating-point error from pruning sites tied for nearest.
_SLACK = 1e-12

_AXES = "xyz"


class SiteIndex:
    """Spatial index of ``sites``: rows with a unique ``site``, ``lat``, ``lng`` and ``weight``.

    Sites with identical coordinates are merged, keeping the smallest ID and summing the weights.
    Each search rereads ``sites``, so it should be materialized.
    """

    def __init__(self, sites: DataFrame, sites_per_leaf: int = SITES_PER_LEAF):
        locations = (
            sites.groupBy("lat", "lng")
            .agg(*_site_merge_aggregates())
            .withColumns(unit_vector())
        )
        cells = materialize(_build_grid_cells(locations))
        level = col("level")
        required_depth, self._top_cells = cells.agg(
            zeroifnull(F.max(when(col("places") > sites_per_leaf, level + 1))),
            collect_list(when(level == 0, col("cell"))),
        ).first()
        depth = min(required_depth, _FINEST_LEVEL)
        grids = [cells.filter(level == n) for n in range(1, depth + 1)]
        first_level, *deeper_levels = *grids, _as_point_cells(locations, depth)
        # Safe to broadcast: each of the eight top cells has at most 16 children or a leaf of sites.
        self._levels = [broadcast(first_level), *deeper_levels]

    def nearest(self, points: DataFrame, key: str) -> DataFrame:
        """Return each point's nearest ``site`` and ``distance_km``. Ties go to the smallest ID.

        ``points`` must have a unique ``key``, ``lat`` and ``lng``.
        """
        min_distance, max_distance, _ = _box_distances()
        upper_bound = F.min(max_distance).over(Window.partitionBy(key)) + _SLACK
        may_be_nearest = min_distance <= upper_bound
        candidates = self._start(points.select(key, "lat", "lng"), key)
        for grid in self._levels[:-1]:
            candidates = (
                lookup_join(candidates, grid, "parent", "inner")
                .withColumn("may_be_nearest", may_be_nearest)
                .filter("may_be_nearest")
                .select(key, "lat", "lng", *_AXES, col("cell").alias("parent"))
            )
        distance = great_circle_km("lat", "lng", "site_lat", "site_lng").alias(
            "distance_km"
        )
        return (
            lookup_join(candidates, self._levels[-1], "parent", "inner")
            .groupBy(key)
            .agg(F.min(struct(distance, "site")).alias("nearest"))
            .select(key, "nearest.site", "nearest.distance_km")
        )

    def within(self, points: DataFrame, key: str) -> DataFrame:
        """Return groups of sites within ``radius_km`` of each point, as ``site`` and ``weight``.

        ``points`` must have ``key``, ``lat``, ``lng`` and ``radius_km``. Every site in range is in
        exactly one group, which is identified by its smallest site and is no wider than the radius.
        """
        min_distance, max_distance, diagonal = _box_distances()
        chord_radius = chord_length(col("radius_km"))
        accept_cell = greatest(max_distance, diagonal) <= chord_radius
        group = coalesce("group", when(accept_cell, struct("site", "weight")))
        overlaps_radius = isnotnull("x_min") & (min_distance <= chord_radius)
        candidates = self._start(points.select(key, "radius_km", "lat", "lng"), key)
        candidates = candidates.withColumn("group", lit(None))
        for grid in self._levels:
            candidates = (
                lookup_join(candidates, grid, "parent")
                .filter(isnotnull("group") | overlaps_radius)
                .select(key, "radius_km", *_AXES, "cell", group.alias("group"))
                .withColumn("parent", when(isnull("group"), col("cell")))
                .drop("cell")
            )
        return candidates.select(key, "radius_km", "group.*")

    def _start(self, points: DataFrame, key: str) -> DataFrame:
        """Pair each point with the top-level cells.

        Searches are compute-heavy per row, so even small inputs are repartitioned across all cores.
        """
        num_partitions = fixed_partitions(points.sparkSession)
        partitioned = points.repartition(num_partitions, key).withColumns(unit_vector())
        return partitioned.withColumn(
            "parent", explode(lit(self._top_cells).cast("array<bigint>"))
        )


def _site_merge_aggregates() -> list[Column]:
    return [F.min("site").alias("site"), F.sum("weight").alias("weight")]


def _build_grid_cells(locations: DataFrame) -> DataFrame:
    """Return the non-empty cells at every level, each with its parent and bounding box."""
    level = col("level")
    return (
        locations.withColumn("level", explode(lit(list(range(_FINEST_LEVEL + 1)))))
        .groupBy("level", _cell(level).alias("cell"))
        .agg(
            F.min(_cell(greatest(level - 1, lit(0)))).alias("parent"),
            count("*").alias("places"),
            *_site_merge_aggregates(),
            *(F.min(axis).alias(f"{axis}_min") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_max") for axis in _AXES),
        )
    )


def _as_point_cells(locations: DataFrame, level: int) -> DataFrame:
    """Represent locations as zero-size boxes so the last search step needs no special case."""
    return locations.select(
        _cell(lit(level)).alias("parent"),
        lit(None).cast("bigint").alias("cell"),
        "site",
        "weight",
        col("lat").alias("site_lat"),
        col("lng").alias("site_lng"),
        *(
            col(axis).alias(f"{axis}_{bound}")
            for axis in _AXES
            for bound in ("min", "max")
        ),
    )


def _cell(level: Column) -> Column:
    """Return the ID of the cell that contains ``lat`` and ``lng`` at ``level``."""
    subdivisions = F.pow(lit(2), level * _BITS_PER_LEVEL)

    def axis_index(coord_col: str, num_top_cells: int) -> Column:
        offset = col(coord_col) / _TOP_DEGREES + num_top_cells / 2
        return least(offset * subdivisions, num_top_cells * subdivisions - 1).cast(
            "bigint"
        )

    return axis_index("lat", _TOP_ROWS) * _ROW_STRIDE + axis_index("lng", _TOP_COLUMNS)


def _box_distances() -> tuple[Column, Column, Column]:
    """Return the minimum and maximum distance from a point to a bounding box, and its diagonal."""

    def norm(components: Iterable[Column]) -> Column:
        return sqrt(reduce(add, (component * component for component in components)))

    axis_cols = [(col(axis), col(f"{axis}_min"), col(f"{axis}_max")) for axis in _AXES]
    return (
        norm(
            greatest(low - coord, coord - high, lit(0.0))
            for coord, low, high in axis_cols
        ),
        norm(greatest(coord - low, high - coord) for coord, low, high in axis_cols),
        norm(high - low for _, low, high in axis_cols),
    )
