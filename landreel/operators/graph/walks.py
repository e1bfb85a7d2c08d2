"""Random walks with restart (personalised PageRank) on a weighted undirected graph."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landreel.operators.graph.components import connected_components
from landreel.operators.graph.edges import directed
from landreel.operators.joins import Lookup, lookup_join
from landreel.runtime import materialize, staged


def _chebyshev_weights(damping: float, tolerance: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for combining each iterate with the one from two iterations earlier.

    The transition matrix of an undirected graph has real eigenvalues, so acceleration reaches
    ``tolerance`` in under a third of the iterations that plain power iteration needs.
    """
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    yield 1.0
    weight = 2.0
    for _ in range(math.ceil(math.log(tolerance / 2, convergence_rate))):
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def personalised_pagerank(
    edges: DataFrame, start: int, restart: float = 0.15, tolerance: float = 1e-12
) -> DataFrame:
    """Return the stationary probability, ``visit_share``, of every ``node`` reachable from ``start``.

    At each step the walk returns to ``start`` with probability ``restart``, and otherwise follows an
    edge with probability proportional to its weight. The result is empty if ``start`` has no edges.
    """
    transitions = _reachable_transitions(materialize(edges), start)
    is_start = (col("source") == start).cast("double")
    ranks = Lookup.of(
        transitions.select("source")
        .distinct()
        .withColumns({"share": is_start, "before": is_start})
    )
    for weight in _chebyshev_weights(1 - restart, tolerance) if ranks.count else ():
        contributions = ranks.onto(transitions, "source").selectExpr(
            "target AS source", "share * chance AS flow"
        )
        next_rank = (1 - restart) * F.sum("flow") + restart * is_start
        accelerated_rank = weight * next_rank + (1 - weight) * F.sum("before")
        ranks = Lookup.of(
            contributions.unionByName(ranks.rows, allowMissingColumns=True)
            .groupBy("source")
            .agg(accelerated_rank.alias("share"), F.sum("share").alias("before"))
        )
    return ranks.rows.selectExpr("source AS node", "greatest(share, 0d) AS visit_share")


def _reachable_transitions(edges: DataFrame, start: int) -> DataFrame:
    """Return the ``source`` to ``target`` transition probabilities (``chance``) within the component of ``start``."""
    components = materialize(connected_components(edges))
    start_component = (
        components.filter(col("node") == start).select("component").scalar()
    )
    reachable = components.filter(col("component") == start_component).selectExpr(
        "node AS source"
    )
    out_edges = directed(edges)
    degrees = (
        out_edges.groupBy("source")
        .agg(F.sum("weight").alias("total"))
        .join(reachable, "source")
    )
    return staged(
        lookup_join(out_edges, degrees, "source").selectExpr(
            "source", "target", "weight / total AS chance"
        )
    )
