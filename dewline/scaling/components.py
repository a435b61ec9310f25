"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain converges in a number of iterations that is polylogarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from dewline.scaling.joins import join_lookup
from dewline.sources.workspace import materialize


def find_connected_components(edges: DataFrame, scope_col: str) -> DataFrame:
    """Set each node's ``parent`` to the minimum node of its connected component.

    Input edges are ``(scope_col, node, parent)`` rows with ``parent < node``. The minimum node itself gets no
    output row. Nodes in different scopes are never connected.
    """
    while not _has_converged(edges, scope_col):
        edges = materialize(
            _small_star(materialize(_large_star(edges, scope_col)), scope_col)
        )
    return edges


def _has_converged(edges: DataFrame, scope_col: str) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        scope_col, posexplode(array("parent", "node")).alias("upwards", "end")
    )
    degrees = endpoints.groupBy(scope_col, "end").agg(
        F.max("upwards").alias("upwards"), count("*").alias("links")
    )
    return degrees.filter((col("upwards") == 1) & (col("links") > 1)).isEmpty()


def _get_min_parents(edges: DataFrame, scope_col: str) -> DataFrame:
    return edges.groupBy(scope_col, "node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, scope_col: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _get_min_parents(edges, scope_col).withColumnRenamed(
        "node", "parent"
    )
    joined = join_lookup(edges, grandparents, [scope_col, "parent"], "left")
    return joined.select(
        scope_col, "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, scope_col: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(edges, _get_min_parents(edges, scope_col), [scope_col, "node"])
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(
        scope_col, child.alias("node"), col("least").alias("parent")
    ).distinct()
