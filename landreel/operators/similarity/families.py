"""Graph analysis of similar movie pairs: connected components (families), communities and personalized PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from landreel.operators.graph.communities import detect_communities
from landreel.operators.graph.components import connected_components
from landreel.operators.graph.edges import directed
from landreel.operators.graph.walks import personalised_pagerank
from landreel.operators.joins import Lookup, lookup_join
from landreel.operators.similarity.neighbours import DEFAULT_TARGET
from landreel.runtime import materialize


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("movie_a AS source", "movie_b AS target", "score AS weight")


def _add_group_id_and_size(
    nodes: DataFrame, group_col: str, prefix: str, *extra_aggs: Column
) -> DataFrame:
    """Add ``<prefix>_id`` (the minimum node id), ``<prefix>_size`` and ``extra_aggs`` per ``group_col``."""
    group_id = F.min("node").alias(f"{prefix}_id")
    group_size = count("*").alias(f"{prefix}_size")
    return lookup_join(
        nodes,
        nodes.groupBy(group_col).agg(group_id, group_size, *extra_aggs),
        group_col,
    )


def find_movie_components(pairs: DataFrame) -> DataFrame:
    """Return each movie's connected component (``family_id``), the component's size and the movie's degree."""
    edges = materialize(_pairs_to_edges(pairs))
    degrees = (
        directed(edges).groupBy(expr("source AS node")).agg(count("*").alias("degree"))
    )
    nodes = materialize(connected_components(edges).join(degrees, "node"))
    return _add_group_id_and_size(nodes, "component", "family").selectExpr(
        "node AS movie_id", "family_id", "family_size", "degree"
    )


def taste_communities(pairs: DataFrame) -> DataFrame:
    """Return each movie's connected component, its community within it, and its total and intra-community degree.

    A component with an edge density of at least 0.5 is already cohesive and is kept as a single community.
    """
    edges = materialize(_pairs_to_edges(pairs))
    memberships = Lookup.of(
        detect_communities(edges).select("node", "component", "community")
    )
    labelled_edges = memberships.onto(
        directed(edges).withColumnRenamed("source", "node"), "node"
    )
    degrees = (
        memberships.renamed("target", "target_component", "target_community")
        .onto(labelled_edges, "target")
        .groupBy("node", "component", "community")
        .agg(
            count("*").alias("degree"),
            expr("count_if(community = target_community) AS inner_degree"),
        )
    )
    is_dense = expr("2 * avg(degree) >= count(*) - 1 AS tight")
    assignments = _add_group_id_and_size(
        materialize(degrees), "component", "family", is_dense
    ).withColumns(
        {
            "community": expr("if(tight, component, community)"),
            "inner_degree": expr("if(tight, degree, inner_degree)"),
        }
    )
    return _add_group_id_and_size(assignments, "community", "community").selectExpr(
        "node AS movie_id",
        "family_id",
        "community_id",
        "community_size",
        "degree",
        "inner_degree",
    )


def personalized_pagerank(pairs: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Return each movie's ``visit_share`` in a random walk over the pair graph that restarts at ``target``."""
    return personalised_pagerank(_pairs_to_edges(pairs), target).withColumnRenamed(
        "node", "movie_id"
    )
