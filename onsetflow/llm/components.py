"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from onsetflow.llm.workspace import Workspace
from onsetflow.operators.joins import lookup_join


def connected_components(workspace: Workspace, pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is an edge list with columns ``left`` and ``right``. Roots have no output row. The
    number of iterations is logarithmic in the component size, and a node's neighbours are only
    aggregated or joined, never collected into a list.
    """
    edges = workspace.table(
        pairs.filter(col("left") != col("right"))
        .select(
            greatest("left", "right").alias("node"),
            least("left", "right").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.table(_small_star(workspace.table(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has no other edges."""
    children = edges.select("node", lit(True).alias("is_child"))
    parents = edges.select(col("root").alias("node"), lit(False).alias("is_child"))
    is_non_leaf_child = (count("*") > 1) & F.max("is_child")
    nodes = (
        children.unionByName(parents)
        .groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
    )
    return nodes.filter("tangled").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()
