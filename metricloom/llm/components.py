"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is an aggregation with a
map-side combine and a join that Spark can split on skew, so no task needs all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from metricloom.llm.tables import checkpoint_to_storage
from metricloom.operators.skew import lookup


def connected_components(
    input_edges: DataFrame, expected_edges: int | None = None
) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to its `root`, the smallest node in its component."""
    pairs = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint_to_storage(pairs.distinct(), "edges", expected_edges)
    while (
        inner_nodes := checkpoint_to_storage(
            _inner_nodes(edges), "inner-nodes", expected_edges
        )
    ).count():
        edges = checkpoint_to_storage(
            _small_star(_large_star(edges, inner_nodes)), "edges", expected_edges
        )
    return edges.withColumnRenamed("other", "root")


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes of degree > 1 that have a smaller neighbour, with the `smallest` one. Empty on convergence."""
    endpoints = edges.selectExpr("stack(2, node, other, other, NULL) AS (via, smaller)")
    neighbourhoods = endpoints.groupBy("via").agg(
        F.min("smaller").alias("smallest"), count("*").alias("degree")
    )
    return neighbourhoods.filter("smallest IS NOT NULL AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    joined = lookup(
        edges.withColumnRenamed("other", "via"), inner_nodes, ["via"], "left"
    )
    return joined.select("node", coalesce("smallest", "via").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbour_ranges = edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.max("other").alias("largest")
    )
    joined = lookup(
        edges,
        neighbour_ranges.filter("smallest < largest").drop("largest"),
        ["node"],
        "left",
    )
    return joined.selectExpr(
        "if(other > smallest, other, node) AS node", "least(smallest, other) AS other"
    ).distinct()
