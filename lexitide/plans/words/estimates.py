"""Approximate word-pair statistics for corpora too large for the full co-occurrence table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.cooccurrence import DistinctLines
from lexitide.operators.pairs import adjacent_pairs, tokenize
from lexitide.operators.similarity import approx_nearest_neighbors
from lexitide.session import get_shuffle_partitions
from lexitide.sources.books import read_lines
from lexitide.sources.tables import read_table


def approx_neighbor_counts(
    spark: SparkSession, source: str, precision: int = 12
) -> DataFrame:
    """Estimate the number of distinct same-line neighbors per word, to size neighbor lists in advance.

    Builds one HyperLogLog sketch of ``2 ** precision`` registers per line and merges the sketches by
    word, so no pairs are generated. The default precision has a standard error of 1.6%. Returns
    ``(word, n_lines, n_neighbors)`` for words with at least one neighbor; ``n_lines`` is exact.
    """
    # Repartition by line key so that the exploded words can be regrouped without another shuffle.
    line_sketches_df = (
        tokenize(
            read_table(spark, source, "book_lines").repartition(
                get_shuffle_partitions(spark), "book_id", "line_no"
            )
        )
        .select("book_id", "line_no", F.explode_outer("tokens").alias("word"))
        .groupBy("book_id", "line_no")
        .agg(
            F.hll_sketch_agg("word", precision).alias("sketch"),
            F.sort_array(F.collect_list("word")).alias("words"),
        )
    )
    is_duplicate = F.get("words", F.col("index") - 1).eqNullSafe(F.col("word"))
    occurrences_df = line_sketches_df.select(
        "*", F.posexplode("words").alias("index", "word")
    ).select(
        "word",
        F.when(~is_duplicate, F.col("sketch")).alias("sketch"),
        F.size("words").alias("length"),
    )
    # The sketches include the word itself, which only counts as its own neighbor if repeated on a line.
    never_repeated = (F.count("sketch") == F.count("*")).cast("long")
    n_neighbors = F.greatest(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")) - never_repeated, F.lit(1)
    )
    return (
        occurrences_df.groupBy("word")
        .agg(
            F.count("sketch").alias("n_lines"),
            F.when(F.max("length") > 1, n_neighbors).alias("n_neighbors"),
        )
        .filter(F.col("n_neighbors").isNotNull())
    )


def approx_frequent_pairs(
    spark: SparkSession, source: str, one_in: int = 10_000
) -> DataFrame:
    """Find the same-line pairs that account for at least ``1 / one_in`` of the total pair count.

    A pair's count is bounded by its word's total co-occurrence count and by its neighbor's frequency.
    Regardless of corpus size, at most ``one_in`` words reach the threshold on the first bound and twice
    as many on the second, and only these heavy hitters are paired. Returns
    ``(word, neighbor, estimate)``; the pruning is lossless, so the estimates are exact.
    """
    lines_df = (
        DistinctLines.of(tokenize(read_lines(spark, source)))
        .tokens()
        .filter(F.size("tokens") > 1)
    )
    distinct_tokens = F.array_distinct("tokens")
    pairs_per_word = F.col("copies") * (F.size("tokens") - 1)
    threshold = max(
        math.ceil(
            (
                lines_df.agg(F.sum(F.size(distinct_tokens) * pairs_per_word)).first()[0]
                or 0
            )
            / one_in
        ),
        1,
    )

    def is_heavy_hitter(column_name: str, words: Column, weight: Column) -> Column:
        # Hashing keeps the IN list small; a collision only adds a false-positive candidate.
        totals_df = (
            lines_df.select(weight.alias("n"), F.explode(words))
            .groupBy(F.xxhash64("col"))
            .agg(F.sum("n").alias("n"))
        )
        hash_literals = ", ".join(
            f"{word_hash}L"
            for word_hash, _ in totals_df.filter(F.col("n") >= threshold).collect()
        )
        return F.expr(f"xxhash64({column_name}) IN ({hash_literals or 'NULL'})")

    # Neighbors are paired once per occurrence; if a neighbor equals the word, its first occurrence is a self-pair.
    is_self_pair = (F.col("word") == F.col("neighbor")) & (
        F.array_position("tokens", F.col("word")) == F.col("index") + 1
    )
    return (
        lines_df.withColumn("words", distinct_tokens)
        .select("*", F.posexplode("tokens").alias("index", "neighbor"))
        .filter(is_heavy_hitter("neighbor", F.col("tokens"), F.col("copies")))
        .withColumn("word", F.explode("words"))
        .filter(
            is_heavy_hitter("word", distinct_tokens, pairs_per_word) & ~is_self_pair
        )
        .groupBy("word", "neighbor")
        .agg(F.sum("copies").alias("estimate"))
        .filter(F.col("estimate") >= threshold)
    )


def approx_nearest_words(
    spark: SparkSession,
    source: str,
    min_similarity: float = 0.5,
    min_successors: int = 3,
) -> DataFrame:
    """Find each word's approximate nearest neighbor in the full vocabulary by comparing successor sets.

    Returns ``(word, other, similarity)`` with the exact Jaccard similarity of each match.
    """
    features_df = (
        adjacent_pairs(tokenize(read_lines(spark, source)))
        .distinct()
        .toDF("item", "feature")
    )
    return approx_nearest_neighbors(
        features_df, min_similarity, min_successors
    ).withColumnRenamed("item", "word")
