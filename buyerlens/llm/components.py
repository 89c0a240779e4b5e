"""Connected components by alternating large-star and small-star steps.

Each step reconnects nodes to the minimum node in a neighbourhood. The number of iterations is
logarithmic in the component size, even for a chain (Kiveris et al., "Connected components in
MapReduce and beyond", 2014). Only minima are aggregated, so no task collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from buyerlens.llm.frames import store
from buyerlens.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes have no output row. Duplicate edges, self-loops and edges with nulls are ignored.
    """
    valid_edges = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    oriented_edges = valid_edges.select(
        greatest("one", "other"), least("one", "other")
    ).toDF("node", "root")
    edges = store(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    is_unconverged = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_edges = lookup_join(edges, min_by_root, "root", "left")
    return joined_edges.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("smallest").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
