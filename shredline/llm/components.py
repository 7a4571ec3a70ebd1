"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step uses
aggregations with map-side combining and joins that Spark can split, so there is no limit on node
degree.
"""

from pyspark.sql import DataFrame

from shredline.operators.frames import aggregate, attach, select
from shredline.sinks.folders import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    Args:
        input_edges: Undirected edges between nodes ``a`` and ``b``. Self-loops and duplicates are ignored.
        scratch: Directory where each iteration is materialised to truncate the lineage.
    """
    edges = select(input_edges, high="greatest(a, b)", low="least(a, b)")
    while True:
        edges = scratch.save(edges.where("high != low").distinct())
        nodes, metrics = scratch.save_measured(
            _summarise_neighbourhoods(edges), unsettled="count_if(unsettled)"
        )
        if not metrics["unsettled"]:
            return select(edges, node="high", component="low")
        edges = _small_star(_large_star(edges, nodes))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Find the minimum of each closed neighbourhood, and flag nodes that are not yet a star's centre or leaf."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    return aggregate(
        adjacency,
        ["node"],
        least="least(node, min(neighbour))",
        unsettled="min(neighbour) < node AND count(*) > 1",
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its closed neighbourhood."""
    return select(
        attach(edges, select(nodes, "least", low="node"), ["low"]), "high", low="least"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = attach(edges, aggregate(edges, ["high"], least="min(low)"), ["high"])
    return select(joined, high="if(low = least, high, low)", low="least")
