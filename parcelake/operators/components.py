"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path graph converges in a logarithmic number of steps. Between iterations, each task
contracts the edges in its own partition, like a map-side combiner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from parcelake import kernels
from parcelake.operators.joins import lookup_join
from parcelake.scratch import discard, materialize


def label_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's ``component``, identified by its smallest node, and ``component_size``.

    ``edges`` has two non-null node columns and is treated as undirected.
    """
    contracted = _contract(edges.toDF("node", "root"))
    while not _has_converged(contracted):
        previous = contracted
        large_star_edges = _large_star(contracted)
        contracted = _contract(_small_star(large_star_edges).distinct())
        discard(previous, large_star_edges)
    with_roots = lookup_join(nodes, contracted.toDF(node_col, "component"), node_col)
    labelled = with_roots.withColumn("component", coalesce("component", node_col))
    sizes = (
        contracted.groupBy("root")
        .agg(count("*") + 1)
        .toDF("component", "component_size")
    )
    return lookup_join(labelled, sizes, "component").fillna({"component_size": 1})


def _contract(edges: DataFrame) -> DataFrame:
    """Contract edges per partition so that each points from a ``node`` to a smaller ``root``."""
    node_type = edges.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"
    return materialize(edges.mapInArrow(kernels.contract_edges, schema))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to, if any."""
    joined = lookup_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), "root"
    )
    return materialize(joined.select("node", coalesce("lowest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its smallest root."""
    root, min_root = col("root"), col("lowest")
    return lookup_join(edges, _min_root_per_node(edges), "node").select(
        when(root == min_root, col("node")).otherwise(root).alias("node"),
        min_root.alias("root"),
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()
