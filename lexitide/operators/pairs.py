"""Directed word pairs within a line, their counts, and each word's list of neighbours.

The pair extractors take a DataFrame with ``tokens`` and preserve its other columns, so that pairs can be
counted per book or per language. They are stateless and work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.functions.text import words
from lexitide.functions.values import decimal_product
from lexitide.operators.joins import skew_safe_join
from lexitide.operators.ranking import rank_within_groups, top_k
from lexitide.sources.scratch import materialize_with_metrics

NEIGHBOR_CHUNK_SIZE = 10_000


def tokenize(lines: DataFrame, mode: str = "punct") -> DataFrame:
    """Replace the ``line`` column with ``tokens``, an ordered array of its words."""
    return lines.withColumn("tokens", words("line", mode)).drop("line")


def extract_word_ngrams(tokens: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Return one row per word n-gram in a line, with one output column per word."""
    shifted_tokens = (
        _slice_tokens_from(offset) for offset in range(len(output_columns))
    )
    ngrams = tokens.select(
        "*", F.inline(F.arrays_zip(*shifted_tokens)).alias(*output_columns)
    )
    return ngrams.filter(F.col(output_columns[-1]).isNotNull()).drop("tokens")


def adjacent_pairs(tokens: DataFrame) -> DataFrame:
    """Return ``(word, neighbor)`` for each bigram."""
    return extract_word_ngrams(tokens, ["word", "neighbor"])


def skipgram_pairs(tokens: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return ``(distance, word, neighbor)`` for each neighbour 1 to ``max_distance`` tokens after a word."""
    if max_distance < 1:
        raise ValueError(f"max_distance must be at least 1, not {max_distance}")
    distance_limit = F.least(
        F.lit(max_distance), F.greatest(F.size("tokens") - 1, F.lit(1))
    )
    return (
        tokens.withColumn("distance", F.explode(F.sequence(F.lit(1), distance_limit)))
        .select(
            "*",
            F.inline(
                F.arrays_zip("tokens", _slice_tokens_from(F.col("distance")))
            ).alias("word", "neighbor"),
        )
        .filter(F.col("neighbor").isNotNull())
        .drop("tokens")
    )


def count_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return pair counts as ``(*by, word, neighbor, n)``, with partial aggregation before the shuffle."""
    return pairs.groupBy(*by, "word", "neighbor").agg(F.count("*").alias("n"))


def successor_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count how often each neighbour directly follows each word in raw lines."""
    return count_pairs(adjacent_pairs(tokenize(lines)), by)


def rank_neighbors(
    counts: DataFrame, k: int | None, by: Sequence[str] = ("word",)
) -> DataFrame:
    """Rank each word's neighbours by count, then code-point order. Keep the top ``k``, or all if ``None``."""
    order_by = [F.desc("n"), "neighbor"]
    return (
        rank_within_groups(counts, by, order_by)
        if k is None
        else top_k(counts, by, order_by, k)
    )


def collect_neighbor_lists(
    ranked: DataFrame, by: Sequence[str] = ("word",)
) -> DataFrame:
    """Collect ranked pairs into ``(*by, offset, neighbors)``, where ``neighbors`` is an array of ``(neighbor, n)``.

    A common word co-occurs with much of the vocabulary, so long lists are split into chunks of bounded
    size; ``offset`` is the number of items before the chunk.
    """
    offset = (
        F.floor((F.col("rank") - 1) / NEIGHBOR_CHUNK_SIZE) * NEIGHBOR_CHUNK_SIZE
    ).alias("offset")
    items = F.sort_array(
        F.collect_list(F.struct("rank", F.struct("neighbor", "n").alias("item")))
    )
    return ranked.groupBy(*by, offset).agg(items["item"].alias("neighbors"))


def flatten_neighbors(lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`collect_neighbor_lists` back into ``(word, neighbor, n, rank)`` rows."""
    items = lists.select(
        "word", "offset", F.posexplode("neighbors").alias("index", "item")
    )
    return items.select(
        "word",
        "item.neighbor",
        "item.n",
        (F.col("offset") + F.col("index") + 1).alias("rank"),
    )


def find_collocations(counts: DataFrame, min_count: int, min_lift: int) -> DataFrame:
    """Return the ``(word, neighbor)`` pairs that meet both the ``min_count`` and ``min_lift`` thresholds.

    Lift is ``n * N / (A * B)``: ``N`` sums all counts, ``A`` those of pairs that start with the
    word, and ``B`` those of pairs that end with the neighbour.
    """
    counts, metrics = materialize_with_metrics(counts, n=F.sum("n"))
    frequent_pairs = counts.filter(F.col("n") >= min_count)
    for side in ("word", "neighbor"):
        marginals = counts.groupBy(side).agg(
            F.sum("n").alias(f"{side}_n"), F.max("n").alias("peak")
        )
        frequent_pairs = skew_safe_join(
            frequent_pairs,
            marginals.filter(F.col("peak") >= min_count).drop("peak"),
            [side],
        )
    observed = decimal_product(F.col("n"), F.lit(metrics["n"]))
    threshold = decimal_product(F.col("word_n"), F.col("neighbor_n")) * min_lift
    return frequent_pairs.filter(observed >= threshold).select("word", "neighbor")


def _slice_tokens_from(offset: Column | int) -> Column:
    return F.slice("tokens", offset + 1, F.size("tokens"))
