"""Jobs that build sorted listings of each word's neighbors from a folder of books.

``source`` is a folder of UTF-8 text files or a folder with a ``book_lines`` table. ``output`` is the
destination folder, which must not already exist; it defaults to a scratch folder. ``mode`` is the
tokenization mode of :func:`lexitide.functions.text.words`. Pairs never cross line boundaries, and
ties between neighbors are broken in code-point order.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.cooccurrence import DistinctLines, cooccurrence_lists
from lexitide.operators.joins import skew_safe_join
from lexitide.operators.pairs import (
    count_pairs,
    skipgram_pairs,
    collect_neighbor_lists,
    rank_neighbors,
    successor_counts,
    tokenize,
)
from lexitide.sources.books import read_lines
from lexitide.sources.files import Folder
from lexitide.sources.listings import read_listing, write_listing
from lexitide.sources.scratch import checkpoint, materialize, output_folder
from lexitide.sources.tables import read_table, repartition_if_small

LISTINGS = (
    "word_cooccurrence",
    "top_cooccurring_words",
    "top_successors",
    "top_followers",
)


def word_cooccurrence(
    spark: SparkSession, source: str, output: str | None = None, mode: str = "punct"
) -> DataFrame:
    """For each word, list how often every neighbor occurs on the lines containing that word.

    Returns the written ``(word, neighbor, n)``. Counts are directed, and a word that is repeated on
    a line is its own neighbor.
    """
    path = _require_new_path(output_folder(spark, output))
    write_listing(cooccurrence_lists(tokenize(read_lines(spark, source), mode)), path)
    return read_listing(spark, path).drop("rank")


def top_cooccurring_words(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 3,
    mode: str = "punct",
) -> DataFrame:
    """List each word's ``k`` most frequent same-line neighbors.

    Returns the written ``(word, neighbor, n, rank)``.
    """
    path = _require_new_path(output_folder(spark, output))
    write_listing(
        cooccurrence_lists(tokenize(read_lines(spark, source), mode), k), path
    )
    return read_listing(spark, path)


def top_successors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 10,
    mode: str = "punct",
) -> DataFrame:
    """List each word's ``k`` most frequent immediate successors.

    Returns the written ``(word, neighbor, n, rank)``.
    """
    return top_followers(spark, source, output, max_distance=1, k=k, mode=mode)


def top_followers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_distance: int = 2,
    k: int = 10,
    mode: str = "punct",
) -> DataFrame:
    """List the ``k`` words that most often occur within ``max_distance`` tokens after each word.

    All distances are weighted equally. Returns the written ``(word, neighbor, n, rank)``.
    """
    path = _require_new_path(output_folder(spark, output))
    counts_df = count_pairs(
        skipgram_pairs(tokenize(read_lines(spark, source), mode), max_distance)
    )
    _write_top_k_listing(counts_df, k, path)
    return read_listing(spark, path)


def language_top_successors(
    spark: SparkSession, source: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """List each word's top successors per language in a multilingual corpus.

    The language comes from the ``books`` table and defaults to ``unknown`` if missing. Writes one
    subfolder per language and returns ``(lang, word, neighbor, n, rank)``.
    """
    path = _require_new_path(output_folder(spark, output))
    languages_df = read_table(spark, source, "books").select("book_id", "lang")
    lines_df = skew_safe_join(
        read_table(spark, source, "book_lines"),
        languages_df,
        ["book_id"],
        "left",
        stored=True,
    )
    counts_df = successor_counts(
        repartition_if_small(lines_df.select("lang", "line")).fillna(
            {"lang": "unknown"}
        ),
        ["lang"],
    )
    ranked_df = checkpoint(rank_neighbors(counts_df, k, ["lang", "word"]))
    write_listing(
        collect_neighbor_lists(ranked_df, ["lang", "word"]), path, folders_by=["lang"]
    )
    return ranked_df


def word_association_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cooccurring_k: int = 3,
    k: int = 10,
    max_distance: int = 2,
    mode: str = "punct",
) -> DataFrame:
    """Write all four word listings, each to a subfolder named after it, and return summary statistics.

    The text is tokenized once, and each aggregation is shared by two listings. Returns one row per
    listing, computed from the written files: ``(listing, n_words, n_pairs, sum_n)``.
    """
    folder = output_folder(spark, output)
    paths = [_require_new_path(folder, name) for name in LISTINGS]
    cooccurrence_path, top_cooccurring_path, successors_path, followers_path = paths
    distinct_lines = DistinctLines.of(tokenize(read_lines(spark, source), mode))

    write_listing(cooccurrence_lists(distinct_lines), cooccurrence_path)
    _write_top_k_listing(
        read_listing(spark, cooccurrence_path, cooccurring_k).drop("rank"),
        cooccurring_k,
        top_cooccurring_path,
    )

    skipgram_counts_df = materialize(
        skipgram_pairs(distinct_lines.tokens(), max_distance)
        .groupBy("word", "neighbor")
        .agg(
            F.sum("copies").alias("n"),
            F.expr("sum(if(distance = 1, copies, 0)) AS n_adjacent"),
        )
    )
    bigram_counts_df = skipgram_counts_df.filter(F.col("n_adjacent") > 0).select(
        "word", "neighbor", F.col("n_adjacent").alias("n")
    )
    _write_top_k_listing(bigram_counts_df, k, successors_path)
    _write_top_k_listing(skipgram_counts_df, k, followers_path)

    return reduce(
        DataFrame.union,
        (
            _summarize_listing(read_listing(spark, path), name)
            for name, path in zip(LISTINGS, paths)
        ),
    )


def _write_top_k_listing(counts_df: DataFrame, k: int, path: str) -> None:
    write_listing(collect_neighbor_lists(rank_neighbors(counts_df, k)), path)


def _summarize_listing(listing_df: DataFrame, name: str) -> DataFrame:
    word_stats_df = listing_df.groupBy("word").agg(
        F.count("*").alias("n_pairs"), F.sum("n").alias("sum_n")
    )
    return word_stats_df.select(
        F.lit(name).alias("listing"),
        F.count("*").alias("n_words"),
        *(
            F.coalesce(F.sum(column), F.lit(0)).alias(column)
            for column in ("n_pairs", "sum_n")
        ),
    )


def _require_new_path(folder: Folder, name: str = "") -> str:
    """Return the output path, failing fast with ``FileExistsError`` if it already exists."""
    if folder.exists(name):
        raise FileExistsError(f"the output folder {folder.path(name)} already exists")
    return folder.path(name)
