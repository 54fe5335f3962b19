"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
uses only min aggregations and equi-joins, never collects a neighbourhood or a component in one
task, and roughly halves path lengths in each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from tillbook.operators.relational import join_lookup
from tillbook.session import checkpoint_df


def _get_min_parents(edges: DataFrame, scope_col: str) -> DataFrame:
    return edges.groupBy(scope_col, "node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, scope_col: str) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges, scope_col).withColumnRenamed(
        "node", "parent"
    )
    joined_df = join_lookup(edges, grandparents_df, [scope_col, "parent"], "left")
    return joined_df.select(
        scope_col, "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, scope_col: str) -> DataFrame:
    """Connect each node and all of its parents to its minimum parent."""
    joined_df = join_lookup(
        edges, _get_min_parents(edges, scope_col), [scope_col, "node"]
    )
    updated_edges_df = joined_df.select(
        scope_col,
        explode(array("node", "parent")).alias("node"),
        col("lowest").alias("parent"),
    )
    return updated_edges_df.filter(col("node") != col("parent")).distinct()


def _is_star_forest(edges: DataFrame, scope_col: str) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints_df = edges.select(
        scope_col, posexplode(array("node", "parent")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy(scope_col, "node").agg(
        count("*").alias("links"), (F.min("end") == 0).alias("has_parent")
    )
    return degrees_df.filter(col("has_parent") & (col("links") > 1)).isEmpty()


def find_connected_components(edges: DataFrame, scope_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots have no output row.

    `edges` has the column named by `scope_col`, plus `node` and `parent`, where `parent` < `node`.
    Nodes in different scopes are never connected.
    """
    edges = checkpoint_df(edges.distinct())
    while not _is_star_forest(edges, scope_col):
        edges = checkpoint_df(_small_star(_large_star(edges, scope_col), scope_col))
    return edges.withColumnRenamed("parent", "root")
