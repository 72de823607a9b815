"""Models trained on word and word-pair counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitide.operators.count_matrix import build_tiled_matrix
from lexitide.operators.embedding import embed_rows
from lexitide.operators.joins import skew_safe_join
from lexitide.operators.pairs import (
    count_pairs,
    skipgram_pairs,
    rank_neighbors,
    successor_counts,
    tokenize,
)
from lexitide.operators.ranking import top_k
from lexitide.operators.topics import fit_topic_model
from lexitide.sources.books import read_book_lines, read_lines
from lexitide.sources.scratch import materialize, materialize_with_metrics

_WORDS_PER_TOPIC = 10


def next_word_model(
    spark: SparkSession, source: str, k: int = 10, hold_out_every: int = 10
) -> DataFrame:
    """Train a top-``k`` next-word model and evaluate it per book.

    Lines whose number is divisible by ``hold_out_every`` form the test set; the rest are training data.
    Returns ``(book_id, n_cases, n_unknown, hits_1, hits_<k>)``: the number of test bigrams, those whose
    first word has no suggestions, and the top-1 and top-``k`` hits.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    # Group training pairs under a null book_id so that one pass counts both splits.
    test_book_id = F.when(
        F.col("line_no") % hold_out_every == 0, F.col("book_id")
    ).alias("book_id")
    counts = materialize(
        successor_counts(
            read_book_lines(spark, source).select(test_book_id, "line"), ["book_id"]
        )
    )
    model = (
        rank_neighbors(counts.filter(F.col("book_id").isNull()), k)
        .groupBy("word")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "neighbor"))).neighbor.alias(
                "suggestions"
            )
        )
    )
    hit_rank = F.array_position("suggestions", F.col("neighbor"))
    outcomes = {
        "n_unknown": hit_rank.isNull(),
        "hits_1": hit_rank == 1,
        f"hits_{k}": hit_rank > 0,
    }
    return (
        skew_safe_join(
            counts.filter(F.col("book_id").isNotNull()),
            model,
            ["word"],
            "left",
            stored=True,
        )
        .groupBy("book_id")
        .agg(
            F.sum("n").alias("n_cases"),
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )


def word_embeddings(
    spark: SparkSession,
    source: str,
    dimensions: int = 64,
    max_distance: int = 2,
    iterations: int = 1,
) -> DataFrame:
    """Train word embeddings in which words with similar contexts have a large dot product.

    A context is a word within ``max_distance`` tokens, together with its direction (before or after).
    Returns ``(word, vector)`` with a unit-length vector for every word that has a neighbour.
    """
    pairs = materialize(
        count_pairs(skipgram_pairs(tokenize(read_lines(spark, source)), max_distance))
    )
    contexts_expr = "stack(2, word, xxhash64(neighbor, 'after'), neighbor, xxhash64(word, 'before')) AS (word, term)"
    counts = pairs.selectExpr(contexts_expr, "n AS count").withColumn(
        "id", F.xxhash64("word")
    )
    totals = counts.groupBy("id", "word").agg(F.sum("count").alias("total"))
    vocab, metrics = materialize_with_metrics(totals, mean=F.avg("total"))
    vectors = embed_rows(
        build_tiled_matrix(counts, whole_rows=False),
        metrics["mean"] or 1,
        dimensions,
        iterations,
    )
    return vocab.join(vectors, "id").select("word", "vector")


def book_topics(
    spark: SparkSession,
    source: str,
    n_topics: int = 20,
    max_book_share: float = 0.9,
    iterations: int = 12,
) -> DataFrame:
    """Fit a topic model and compute each book's topic distribution.

    Words found in more than ``max_book_share`` of the books, such as articles and licence boilerplate,
    are uninformative and dropped as stop words; the rest of the vocabulary is modelled. Returns
    ``(book_id, topic, share, top_words)`` for every book and topic. A book's shares sum to 1, and are
    uniform if it has no words left after stop-word removal.
    """
    counts = materialize(
        tokenize(read_book_lines(spark, source))
        .select(F.col("book_id").alias("id"), F.explode_outer("tokens").alias("word"))
        .groupBy("id", "word")
        .count()
    )
    books, corpus_metrics = materialize_with_metrics(
        counts.select("id").distinct(), size=F.count("*")
    )
    doc_freqs = counts.dropna().groupBy("word").agg(F.count("*").alias("n_books"))
    vocab, vocab_metrics = materialize_with_metrics(
        doc_freqs.withColumn("term", F.xxhash64("word")), n_books=F.min("n_books")
    )
    # Keep the rarest words even if they exceed max_book_share, so that filtering never empties the vocabulary.
    stop_words = vocab.filter(
        F.col("n_books")
        > max(max_book_share * corpus_metrics["size"], vocab_metrics["n_books"] or 0)
    )
    filtered_counts = skew_safe_join(
        counts.dropna(), stop_words.select("word"), ["word"], "left_anti", stored=True
    )
    doc_term_matrix = build_tiled_matrix(
        filtered_counts.withColumn("term", F.xxhash64("word")), whole_rows=True
    )
    model, doc_topics = fit_topic_model(doc_term_matrix, n_topics, iterations)

    term_weights = model.select("term", F.posexplode("vector").alias("topic", "n"))
    top_terms = top_k(
        term_weights, ["topic"], [F.desc("n"), "term"], _WORDS_PER_TOPIC
    ).join(vocab, "term")
    top_words = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).word, " "
    )
    shares = F.coalesce("vector", F.array_repeat(F.lit(1 / n_topics), n_topics))
    topic_shares = books.join(doc_topics, "id", "left").select(
        "id", F.posexplode(shares).alias("topic", "share")
    )
    with_top_words = skew_safe_join(
        topic_shares,
        top_terms.groupBy("topic").agg(top_words.alias("top_words")),
        ["topic"],
        "left",
    )
    return with_top_words.selectExpr(
        "id AS book_id", "topic", "share", "coalesce(top_words, '') AS top_words"
    )
