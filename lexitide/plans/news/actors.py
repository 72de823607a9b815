"""Actor graph analysis. Each event with two distinct named actors adds an edge between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.functions.events import VIOLENT_CLASSES, in_classes
from lexitide.operators.columns import symmetrize_pairs
from lexitide.operators.events import build_actor_edges
from lexitide.operators.graph.communities import communities
from lexitide.operators.graph.connectivity import core_numbers, nearest_sources
from lexitide.operators.graph.pagerank import pagerank
from lexitide.operators.joins import Lookup, with_group_totals
from lexitide.operators.ranking import top_k
from lexitide.plans.news.inputs import WatchlistArgument, load_watchlist, read_events
from lexitide.sources.scratch import materialize


def actor_top_partners(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """List each actor's top ``k`` partners by shared event count, with the number of violent events.

    Returns ``(name, partner, n, n_violent, rank)``.
    """
    edges = build_actor_edges(read_events(spark, source)).select(
        "src", "dst", in_classes(VIOLENT_CLASSES)
    )
    counts = (
        symmetrize_pairs(edges.toDF("name", "partner", "violent"), "name", "partner")
        .groupBy("name", "partner")
        .agg(F.count("*").alias("n"), F.count_if("violent").alias("n_violent"))
    )
    return top_k(counts, ["name"], [F.desc("n"), "partner"], k)


def actor_influence(
    spark: SparkSession,
    source: str,
    watchlist: WatchlistArgument = None,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on the directed actor graph to find central actors missing from the watchlist.

    Returns ``(name, score, listed)`` for all actors; the scores sum to 1.
    """
    scores = pagerank(_read_weighted_edges(spark, source), damping).toDF(
        "name", "score"
    )
    return load_watchlist(spark, source, watchlist).with_listed(
        scores, "name", "listed"
    )


def leader_distances(
    spark: SparkSession, source: str, watchlist: WatchlistArgument = None
) -> DataFrame:
    """Find each actor's nearest watchlisted leader and the shortest-path distance in hops.

    Returns ``(name, distance, leader)``; ``distance`` and ``leader`` are null if no leader is reachable.
    """
    leaders = load_watchlist(spark, source, watchlist).entries.select(
        F.col("entry").alias("node")
    )
    return nearest_sources(build_actor_edges(read_events(spark, source)), leaders).toDF(
        "name", "distance", "leader"
    )


def conflict_core_actors(spark: SparkSession, source: str) -> DataFrame:
    """Compute the k-core decomposition of the violent event graph to separate core and peripheral actors.

    Returns ``(name, n_partners, core_number)``. An actor with core number k belongs to a subgraph in which
    every actor has at least k partners.
    """
    edges = build_actor_edges(
        read_events(spark, source).filter(in_classes(VIOLENT_CLASSES))
    )
    return core_numbers(edges).toDF("name", "n_partners", "core_number")


def actor_communities(
    spark: SparkSession, source: str, min_gain: float = 0.005
) -> DataFrame:
    """Detect communities of actors that interact mostly with each other.

    Returns ``(name, community, community_size, n_events, n_inside)``. A community is named after its most
    active member; ``n_inside`` counts how many of the actor's ``n_events`` are within its community.
    Optimization stops when the modularity gain falls below ``min_gain``.
    """
    edges = materialize(_read_weighted_edges(spark, source))
    community_lookup = Lookup.of(communities(edges, min_gain))
    symmetric_edges = symmetrize_pairs(edges, "src", "dst")
    for endpoint in ("src", "dst"):
        symmetric_edges = community_lookup.named(endpoint, f"{endpoint}_bloc").join_to(
            symmetric_edges, [endpoint]
        )
    actors = symmetric_edges.groupBy(F.col("src").alias("name"), "src_bloc").agg(
        F.sum("weight").alias("n_events"),
        F.sum(
            F.when(F.col("src_bloc") == F.col("dst_bloc"), F.col("weight")).otherwise(0)
        ).alias("n_inside"),
    )
    return with_group_totals(
        materialize(actors),
        ["src_bloc"],
        community=F.min_by("name", F.struct(-F.col("n_events"), "name")),
        community_size=F.count("*"),
    ).select("name", "community", "community_size", "n_events", "n_inside")


def _read_weighted_edges(spark: SparkSession, source: str) -> DataFrame:
    return (
        build_actor_edges(read_events(spark, source))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
