"""Exact word and word-pair statistics.

Jobs that use book ids or line numbers require a source with a ``book_lines`` table; the others also
accept a folder of text files. Ties are always broken in code-point order.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitide.functions.text import words
from lexitide.functions.values import decimal_product
from lexitide.operators.cooccurrence import (
    DistinctLines,
    cooccurrence_counts,
    cooccurrence_lists,
    top_cooccurring,
)
from lexitide.operators.joins import Lookup, skew_safe_join, with_group_totals
from lexitide.operators.pairs import (
    find_collocations,
    skipgram_pairs,
    rank_neighbors,
    successor_counts,
    adjacent_pairs,
    tokenize,
    extract_word_ngrams,
)
from lexitide.operators.ranking import top_k, with_global_row_number
from lexitide.operators.similarity import find_top_k_similar
from lexitide.session import get_shuffle_partitions, using_settings
from lexitide.sources.books import read_book_lines, read_document_lines, read_lines
from lexitide.sources.scratch import materialize
from lexitide.sources.tables import read_table

LINES_PER_BLOCK = 256
TEXT_BYTES_PER_TASK = 8 << 20


def line_words(spark: SparkSession, source: str) -> DataFrame:
    """Tokenize every line under both normalization rules, so that their output can be compared.

    Returns ``(book_id, line_no, words, letter_words, n_words)``; the words are joined by spaces.
    """
    lines = read_book_lines(spark, source).withColumn("tokens", words("line"))
    return lines.select(
        "book_id",
        "line_no",
        F.array_join("tokens", " ").alias("words"),
        F.array_join(words("line", "letters"), " ").alias("letter_words"),
        F.size("tokens").alias("n_words"),
    )


def word_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Rank the vocabulary by frequency, with the number of lines and books containing each word.

    Returns ``(word, n, n_lines, n_books, rank)``.
    """
    # Explode each line's tokens followed by its distinct tokens to count occurrences and lines in one pass.
    exploded = tokenize(read_book_lines(spark, source)).select(
        "book_id",
        F.size("tokens").alias("length"),
        F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
            "index", "word"
        ),
    )
    is_occurrence = F.col("index") < F.col("length")
    counts = (
        exploded.groupBy("word", "book_id")
        .agg(
            F.count_if(is_occurrence).alias("n"),
            F.count_if(~is_occurrence).alias("n_lines"),
        )
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_books"),
        )
    )
    return with_global_row_number(counts, [F.desc("n"), "word"], "rank")


def top_cooccurring_letters_only(
    spark: SparkSession, source: str, k: int = 10
) -> DataFrame:
    """Find each word's top same-line neighbours, keeping only the letters a-z in each token.

    Returns ``(word, neighbor, n, rank)``.
    """
    return top_cooccurring(tokenize(read_lines(spark, source), "letters"), k)


def document_top_cooccurring(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Find each word's top same-line neighbours in a ``documents`` table, whose lines are paragraphs.

    Returns ``(word, neighbor, n, rank)``.
    """
    return top_cooccurring(tokenize(read_document_lines(spark, source)), k)


def neighbor_lists(spark: SparkSession, source: str) -> DataFrame:
    """Build one row per word listing all its same-line neighbours, most frequent first.

    Returns ``(word, n_neighbors, total, neighbors)``, with ``neighbors`` formatted as ``b:2 a:1``. Each list
    is ranked and formatted in chunks; only its final concatenation runs in a single task.
    """
    chunks = cooccurrence_lists(tokenize(read_lines(spark, source))).select(
        "word",
        "offset",
        F.size("neighbors").alias("length"),
        F.aggregate("neighbors.n", F.lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "total"
        ),
        F.array_join(
            F.transform(
                "neighbors", lambda item: F.concat_ws(":", item.neighbor, item.n)
            ),
            " ",
        ).alias("text"),
    )
    return chunks.groupBy("word").agg(
        F.sum("length").alias("n_neighbors"),
        F.sum("total").alias("total"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("offset", "text"))).text, " "
        ).alias("neighbors"),
    )


def word_pair_pmi(spark: SparkSession, source: str, min_lines: int = 5) -> DataFrame:
    """Score word pairs that co-occur more often than chance, using PMI so that common words don't dominate.

    Returns ``(word_a, word_b, n_lines, pmi)`` with ``word_a < word_b``, for pairs on at least
    ``min_lines`` lines. ``pmi`` is the pointwise mutual information in bits, over lines with words.
    """
    distinct_lines = DistinctLines.of(
        read_lines(spark, source).select(
            F.array_distinct(words("line")).alias("tokens")
        )
    )
    total_lines = distinct_lines.tokens().agg(F.sum("copies")).first()[0] or 0
    occurrences = distinct_lines.tokens().select(
        F.explode("tokens").alias("word"), "copies"
    )
    lines_per_word = Lookup.of(
        occurrences.groupBy("word")
        .agg(F.sum("copies").alias("n"))
        .filter(F.col("n") >= min_lines)
    )
    pairs = (
        cooccurrence_counts(distinct_lines, min_lines)
        .toDF("word_a", "word_b", "n_lines")
        .filter("word_a < word_b")
    )
    for side in "ab":
        pairs = lines_per_word.named(f"word_{side}", f"lines_{side}").join_to(
            pairs, [f"word_{side}"]
        )
    observed = decimal_product(F.col("n_lines"), F.lit(total_lines))
    expected = decimal_product(F.col("lines_a"), F.col("lines_b"))
    pmi = F.log2(observed.cast("double") / expected.cast("double"))
    return pairs.filter(observed > expected).select(
        "word_a", "word_b", "n_lines", pmi.alias("pmi")
    )


def follower_counts_by_distance(
    spark: SparkSession, source: str, max_distance: int = 3
) -> DataFrame:
    """Count skip-gram pairs at each distance, so that the window size can be chosen downstream.

    Returns ``(word, neighbor, n1, ..., n)``: one count per distance, and their sum.
    """
    counts_by_distance = (
        F.count_if(F.col("distance") == d).alias(f"n{d}")
        for d in range(1, max_distance + 1)
    )
    pairs = skipgram_pairs(tokenize(read_lines(spark, source)), max_distance)
    return pairs.groupBy("word", "neighbor").agg(
        *counts_by_distance, F.count("*").alias("n")
    )


def successor_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unsmoothed next-word probability for every bigram.

    Returns ``(word, neighbor, n, probability)``.
    """
    counts = materialize(successor_counts(read_lines(spark, source)))
    return with_group_totals(counts, ["word"], total=F.sum("n")).select(
        "word", "neighbor", "n", (F.col("n") / F.col("total")).alias("probability")
    )


def successor_examples(spark: SparkSession, source: str, k: int = 1) -> DataFrame:
    """Find each word's top successors, with the first line containing each pair as an example.

    Returns ``(word, neighbor, n, rank, book_id, line_no)``. Lines are ordered by book id, then line number.
    """
    counts = (
        adjacent_pairs(tokenize(read_book_lines(spark, source)))
        .groupBy("word", "neighbor")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("book_id", "line_no")).alias("first"),
        )
    )
    return rank_neighbors(counts, k).select("word", "neighbor", "n", "rank", "first.*")


def top_phrase_successors(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Find the most frequent next words for each bigram.

    Returns ``(word1, word2, neighbor, n, rank)``.
    """
    trigram_cols = ["word1", "word2", "neighbor"]
    counts = (
        extract_word_ngrams(tokenize(read_lines(spark, source)), trigram_cols)
        .groupBy(*trigram_cols)
        .agg(F.count("*").alias("n"))
    )
    return rank_neighbors(counts, k, ["word1", "word2"])


def paragraph_top_successors(
    spark: SparkSession, source: str, k: int = 10
) -> DataFrame:
    """Find each word's top successors, including bigrams that span a line break within a paragraph.

    A line without words ends a paragraph. Returns ``(word, neighbor, n, n_across, rank)``, where
    ``n_across`` is the part of ``n`` that spans a line break.
    """
    tokens = materialize(tokenize(read_book_lines(spark, source)))
    boundary_words = tokens.select(
        "book_id",
        "line_no",
        F.try_element_at("tokens", F.lit(1)).alias("first_word"),
        F.try_element_at("tokens", F.lit(-1)).alias("last_word"),
    )
    # A window per book would put the longest book in one task, and line numbers have gaps. Instead, renumber
    # the lines and partition them into overlapping blocks: each block's last line is also the next one's first.
    block_ids = F.sequence(
        *(F.floor((F.col("position") + offset) / LINES_PER_BLOCK) for offset in (0, 1))
    )
    previous_word = F.lag("last_word").over(
        Window.partitionBy("book_id", "block").orderBy("position")
    )
    cross_line_pairs = (
        with_global_row_number(boundary_words, ["book_id", "line_no"], "position")
        .withColumn("block", F.explode(block_ids))
        .select(previous_word.alias("word"), F.col("first_word").alias("neighbor"))
        .dropna()
    )
    pairs = cross_line_pairs.select(
        "word", "neighbor", F.lit(True).alias("across")
    ).unionByName(
        adjacent_pairs(tokens).select("word", "neighbor", F.lit(False).alias("across"))
    )
    counts = pairs.groupBy("word", "neighbor").agg(
        F.count("*").alias("n"), F.count_if("across").alias("n_across")
    )
    return rank_neighbors(counts, k)


def book_key_phrases(
    spark: SparkSession, source: str, k: int = 10, min_count: int = 2
) -> DataFrame:
    """Find the bigrams that best distinguish each book from the rest of the corpus.

    A bigram's ``score`` is its count in the book divided by the number of books containing it. Returns
    ``(book_id, word, neighbor, n, n_books, score, rank)``.
    """
    # Each task keeps all its distinct pairs in memory, so scale the partition count with the corpus size.
    lines = read_table(spark, source, "book_lines")
    n_bytes = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_bytes / TEXT_BYTES_PER_TASK)
    )
    partitioned_lines = lines.repartition(
        n_partitions, "book_id", F.floor(F.col("line_no") / LINES_PER_BLOCK)
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        counts = materialize(successor_counts(partitioned_lines, ["book_id"]))
        books_per_pair = (
            counts.groupBy("word", "neighbor")
            .agg(F.count("*").alias("n_books"), F.max("n").alias("peak"))
            .filter(F.col("peak") >= min_count)
            .drop("peak")
        )
        frequent_pairs = skew_safe_join(
            counts.filter(F.col("n") >= min_count),
            books_per_pair,
            ["word", "neighbor"],
            stored=True,
        )
        scored = frequent_pairs.selectExpr(
            "book_id", "word", "neighbor", "n", "n_books", "n / n_books AS score"
        )
        return materialize(
            top_k(
                scored,
                ["book_id"],
                [F.desc("score"), F.desc("n"), "word", "neighbor"],
                k,
            )
        )


def similar_words(
    spark: SparkSession,
    source: str,
    k: int = 5,
    min_count: int = 2,
    min_lift: int = 10,
    min_shared: int = 2,
) -> DataFrame:
    """Find each word's most similar words by comparing their successor sets.

    A successor is included if the pair meets ``min_count`` and ``min_lift``. Returns
    ``(word, other, n_shared, similarity, rank)`` with the exact Jaccard similarity.
    """
    collocations = find_collocations(
        successor_counts(read_lines(spark, source)), min_count, min_lift
    )
    return find_top_k_similar(
        collocations.toDF("item", "feature"), k, min_shared
    ).withColumnRenamed("item", "word")
