"""Union-find (connected components) over an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from parcelake.llm.tables import store
from parcelake.operators.joins import lookup_join
from parcelake.scratch import discard


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component.

    ``edges`` must have two non-null id columns. Each iteration applies both union-find operations
    to all nodes at once: the edge to a node's smallest parent is redirected to its grandparent
    (path compression), and its other parents are hooked to the smallest one (union). The table
    never grows, and each iteration halves the distance to the root.
    """
    id_columns = edges.columns
    directed = edges.select(
        greatest(*id_columns).alias("id"), least(*id_columns).alias("root")
    )
    forest = store(directed.filter("id != root"))
    changed = not forest.isEmpty()
    while changed:
        previous = forest
        forest = store(_compress_and_hook(forest.select("id", "root")))
        discard(previous)
        changed = not forest.filter("moved").isEmpty()
    return forest.select("id", "root")


def _compress_and_hook(forest: DataFrame) -> DataFrame:
    parents = forest.groupBy("id").agg(F.min("root"))
    joined = lookup_join(forest, parents.toDF("id", "parent"), "id", "inner")
    joined = lookup_join(joined, parents.toDF("root", "ahead"), "root")
    is_min_parent = col("root") == col("parent")
    src = when(is_min_parent, col("id")).otherwise(col("parent"))
    dst = coalesce("ahead", "root")
    updated_edges = joined.select(
        when(src == dst, col("id")).otherwise(greatest(src, dst)).alias("id"),
        least(src, dst).alias("root"),
        (~is_min_parent | col("ahead").isNotNull()).alias("moved"),
    )
    return updated_edges.groupBy("id", "root").agg(F.max("moved").alias("moved"))
