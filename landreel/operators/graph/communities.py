"""Modularity-based community detection within each connected component of a weighted graph.

Modularity is normalized by each component's own total weight, so components are independent and adding
unrelated data never coarsens a community. This is the Louvain method (Blondel et al., 2008) with
synchronous moves (Hamann et al., 2018). Each level runs a local moving phase and then contracts the
communities into the nodes of a coarser graph. During uncoarsening, a refinement phase lets each node
leave the community it was merged into.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landreel.operators.graph.components import connected_components
from landreel.operators.graph.edges import directed, contract_edges
from landreel.operators.joins import Lookup, lookup_join
from landreel.runtime import materialize, observed, staged

# Moves still pending after this many sweeps are deferred to the next level and the refinement phase.
SWEEPS_PER_LEVEL = 8
# Round modularity gains so that floating-point summation order does not affect the result.
GAIN_DECIMALS = 9


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``community`` of every ``node``. Both labels are node ids."""
    edges = materialize(edges.filter("source != target"))
    directed_edges = directed(edges)
    degrees = directed_edges.groupBy(expr("source AS node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = staged(degrees.join(connected_components(edges), "node"))
    totals = nodes.groupBy("component").agg(F.sum("degree").alias("total"))
    singletons = lookup_join(nodes, totals, "component").selectExpr(
        "node", "degree", "total", "node AS community"
    )
    assignments = _assign_communities(directed_edges, Lookup.of(singletons), 0)
    return assignments.onto(nodes, "node").select("node", "component", "community")


def _assign_communities(edges: DataFrame, singletons: Lookup, level: int) -> Lookup:
    """Recursively cluster ``singletons``, which holds each node's ``degree`` and its component's ``total`` degree."""
    assigned = _move_nodes(edges, singletons, level)
    if assigned is singletons:
        return singletons
    supernodes = assigned.rows.groupBy("community").agg(
        F.sum("degree").alias("degree"), F.max("total").alias("total")
    )
    coarse_edges = (
        contract_edges(
            edges, assigned.reduced(lambda df: df.select("node", "community"))
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    coarse_singletons = Lookup.of(supernodes.withColumn("node", col("community")))
    coarse_assignments = _assign_communities(
        staged(coarse_edges), coarse_singletons, level + 1
    )
    merge_map = coarse_assignments.reduced(
        lambda df: df.selectExpr("node AS community", "community AS merged")
    )
    merged = merge_map.onto(assigned.rows, "community").selectExpr(
        "node", "degree", "total", "merged AS community"
    )
    return _move_nodes(edges, Lookup.of(merged, staged), -1 - level)


def _move_nodes(edges: DataFrame, assignments: Lookup, seed: int) -> Lookup:
    """Run the local moving phase. Return the same ``assignments`` object if no move improves modularity."""
    for sweep in range(SWEEPS_PER_LEVEL):
        salt = f"{seed}, {sweep}"
        # Allow moves in only one direction between two communities, so neighbours cannot swap communities.
        # Also skip about 1 in 8 nodes per sweep, so nodes with equal edge weights do not oscillate in lockstep.
        can_move = f"xxhash64(choice, {salt}) < xxhash64(community, {salt}) AND xxhash64({salt}, node) % 8 != 0"
        best, stats = observed(
            _with_best_community(edges, assignments),
            restless=expr("count_if(choice != community)"),
        )
        updated = Lookup.of(
            best.selectExpr(
                "node",
                "degree",
                "total",
                f"if({can_move}, choice, community) AS community",
            ),
            staged,
        )
        if not updated.count or not stats.get["restless"]:
            break
        assignments = updated
    return assignments


def _with_best_community(edges: DataFrame, assignments: Lookup) -> DataFrame:
    """Add ``choice``, the community with the highest modularity gain for each node. Ties favour the current one."""
    target_communities = assignments.reduced(
        lambda df: df.selectExpr("node AS target", "community AS option")
    )
    volumes = assignments.reduced(
        lambda df: df.groupBy(expr("community AS option")).agg(
            F.sum("degree").alias("volume")
        )
    )
    candidate_weights = (
        target_communities.onto(edges, "target")
        .selectExpr("source AS node", "option", "weight")
        .union(assignments.rows.selectExpr("node", "community", "0d"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("tie"))
    )
    volume_without_node = "volume - if(option = community, degree, 0)"
    gain = f"round(tie - degree * ({volume_without_node}) / total, {GAIN_DECIMALS})"
    return (
        assignments.onto(volumes.onto(candidate_weights, "option"), "node")
        .groupBy("node", "degree", "total", "community")
        .agg(
            expr(
                f"max_by(option, struct({gain}, option = community, xxhash64(option))) AS choice"
            )
        )
    )
