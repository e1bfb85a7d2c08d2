"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, xxhash64

from landreel.operators.graph.edges import directed, contract_edges
from landreel.operators.joins import Lookup, lookup_join
from landreel.runtime import bounded_scans, materialize_with_count

# Each edge expands to two directions, and each direction emits both endpoints as leader candidates.
_ROWS_PER_EDGE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge other than a self-loop.

    Each component is labelled with the id of one of its nodes. Every iteration contracts each node
    into the node with the lowest hash within two hops. This removes a constant fraction of the nodes
    regardless of topology, and collapses a star or a clique in one iteration. A giant component is
    never collected into a single partition.
    """
    edges, edge_count = materialize_with_count(
        edges.select("source", "target").filter("source != target")
    )
    with bounded_scans(edges.sparkSession, edge_count * _ROWS_PER_EDGE):
        return _find_components_recursive(edges, 0)


def _find_components_recursive(edges: DataFrame, iteration: int) -> DataFrame:
    def select_leaders(candidates: DataFrame) -> Lookup:
        min_hash_leader = min_by("leader", xxhash64("leader", lit(iteration))).alias(
            "leader"
        )
        return Lookup.of(
            candidates.groupBy(col("source").alias("node")).agg(min_hash_leader)
        )

    directed_edges = directed(edges)
    one_hop_leaders = select_leaders(
        directed_edges.selectExpr("source", "explode(array(source, target)) AS leader")
    )
    leaders = select_leaders(
        one_hop_leaders.renamed("target", "leader").onto(directed_edges, "target")
    )
    contracted_edges, edge_count = materialize_with_count(
        contract_edges(edges, leaders)
        .filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )
    if not edge_count:
        return leaders.rows.toDF("node", "component")
    leader_components = _find_components_recursive(
        contracted_edges, iteration + 1
    ).withColumnRenamed("node", "leader")
    return lookup_join(leaders.rows, leader_components, "leader", "left").selectExpr(
        "node", "coalesce(component, leader) AS component"
    )
