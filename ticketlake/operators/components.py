"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.grouping import explode_cases
from ticketlake.session import materialise

_PASSES_IN_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with the minimum of its ``component``.

    Each pass merges every node into its lowest-ranked neighbour, until no edges remain. The first
    passes rank nodes by id, which is enough for stars and other shallow graphs. Later passes each
    use a new pseudo-random order, so the graph shrinks by a constant factor regardless of shape
    and even a long chain needs only O(log n) passes. Neighbours are aggregated without building
    adjacency lists, and each pass is materialised to shared storage.
    """
    graph = materialise(_normalise_edges(edges))
    mappings = []
    while (size := graph.count()) or not mappings:
        mappings.append(
            materialise(_first_neighbours(graph, seed=len(mappings)), at_most=2 * size)
        )
        contracted = _relabel(_relabel(graph, "a", mappings[-1]), "b", mappings[-1])
        graph = materialise(_normalise_edges(contracted), at_most=size)
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = _relabel(mapping, "component", components)
    if len(mappings) <= _PASSES_IN_ORDER:
        return components
    components = materialise(components)
    min_nodes = materialise(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return _relabel(components, "component", min_nodes)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    ordered = edges.filter(a != b).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    )
    return ordered.distinct()


def _first_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    edges_by_node = graph.select(
        a, b, explode_cases([{"node": a}, {"node": b}])
    ).groupBy("node")
    if seed < _PASSES_IN_ORDER:
        return edges_by_node.agg(F.min(a).alias("component"))
    min_endpoint = F.least(
        *(F.struct(F.xxhash64(F.lit(seed), v), v.alias("name")) for v in (a, b))
    )
    return edges_by_node.agg(F.min(min_endpoint)["name"].alias("component"))


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    labelled = df.join(labels.toDF(col_name, "_label"), col_name, "left")
    return labelled.withColumn(col_name, F.coalesce("_label", col_name)).select(
        *df.columns
    )
