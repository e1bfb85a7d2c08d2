"""Edge list helpers shared by the graph algorithms.

An undirected graph is a DataFrame with one row per edge and bigint ``source`` and ``target`` columns.
Weighted algorithms also require a positive ``weight``.
"""

from pyspark.sql import DataFrame

from landreel.operators.joins import Lookup


def directed(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, one in each direction."""
    attribute_columns = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)",
        *attribute_columns
    )


def contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, using a ``node`` to ``leader`` lookup."""
    for endpoint in ("source", "target"):
        joined = leaders.renamed(endpoint, "leader").onto(edges, endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
