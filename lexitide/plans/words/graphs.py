"""Jobs on the directed graph that links each word to its immediate successors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.graph.connectivity import connected_components
from lexitide.operators.graph.pagerank import pagerank
from lexitide.operators.joins import Lookup
from lexitide.operators.pairs import find_collocations, rank_neighbors, successor_counts
from lexitide.sources.books import read_lines


def word_centrality(
    spark: SparkSession, source: str, damping: float = 0.85
) -> DataFrame:
    """Rank the vocabulary by PageRank, with an edge from each word to its successors, weighted by count.

    Returns ``(word, score)``; the scores sum to 1.
    """
    edges_df = successor_counts(read_lines(spark, source)).toDF("src", "dst", "weight")
    return pagerank(edges_df, damping).toDF("word", "score")


def word_clusters(
    spark: SparkSession, source: str, min_count: int = 3, min_lift: int = 100
) -> DataFrame:
    """Cluster words into connected components of strong collocations, such as names and set phrases.

    Returns ``(word, cluster, cluster_size)`` for words with at least one edge; ``cluster`` is the
    component's lexicographically smallest word.
    """
    collocations_df = find_collocations(
        successor_counts(read_lines(spark, source)), min_count, min_lift
    )
    edges_df = collocations_df.filter(F.col("word") != F.col("neighbor")).toDF(
        "src", "dst"
    )
    return connected_components(edges_df).toDF("word", "cluster", "cluster_size")


def likely_phrases(spark: SparkSession, source: str, max_words: int = 10) -> DataFrame:
    """Extend each word into a phrase by greedily appending the most frequent successor.

    A phrase ends at ``max_words``, at a word with no successor, or before a word would repeat.
    Returns ``(word, phrase, n_words)``.
    """
    top_successor_df = rank_neighbors(successor_counts(read_lines(spark, source)), 1)
    walks_df = top_successor_df.select("word", F.array("neighbor").alias("tail"))
    walk_length = 1
    # Path doubling: extend each walk with the walk that starts at its last word.
    while walk_length < max_words - 1:
        walk_lookup = Lookup.of(walks_df)
        walks_df = (
            walk_lookup.named("last", "onward")
            .join_to(
                walk_lookup.table.withColumn("last", F.element_at("tail", -1)),
                ["last"],
                "left",
            )
            .select(
                "word", F.coalesce(F.concat("tail", "onward"), "tail").alias("tail")
            )
        )
        walk_length *= 2
    # A walk that revisits a word is in a cycle, so deduplicating its words gives the phrase.
    phrase = F.slice(
        F.array_distinct(F.array_prepend("tail", F.col("word"))), 1, max_words
    )
    return walks_df.select(
        "word",
        F.array_join(phrase, " ").alias("phrase"),
        F.size(phrase).alias("n_words"),
    )
