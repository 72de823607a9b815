"""Count word co-occurrences within lines.

``n(word, neighbor)`` sums the neighbour's occurrences over the lines that contain the word, minus one
per line if both are the same word. The line ``a b a`` gives (a, a, 1), (a, b, 1), (b, a, 2).

Lines are first deduplicated and weighted by frequency. The number of pairs is quadratic in line length,
so tasks pre-aggregate them rather than emit a Spark row for each (:mod:`lexitide.operators.shard_counts`).
The vocabulary is hash-partitioned into shards, and each shard's task builds its words' neighbour lists.

* Pairs are aggregated map-side, and only the partial sums are shuffled, as *stripes* of a word's
  neighbours (Lin and Dyer, 2010). A regular shard's stripes fit in one task, which sums and ranks them.
* The stripes of a *skewed* shard, typically one with frequent words, do not. Spark aggregates them by
  ``(word, neighbor)``, which spreads even the most frequent word over all tasks and can spill.
* A corpus that fits in one task is smaller than its partial sums, so its lines are replicated to each core.
* On long lines a word's top neighbours are nearly always among the most common words. Only those are counted
  at first, with an upper bound for all others. Stripes are built only for words whose top k the bound
  leaves unresolved.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.operators.pairs import (
    NEIGHBOR_CHUNK_SIZE,
    flatten_neighbors,
    collect_neighbor_lists,
    rank_neighbors,
)
from lexitide.operators.shard_counts import (
    to_neighbor_lists,
    as_stripes,
    best_common,
    chunk_by_token_count,
    count_common_neighbors,
    iter_ranked_pairs,
)
from lexitide.session import get_shuffle_partitions
from lexitide.sources.scratch import materialize_with_metrics
from lexitide.sources.tables import repartition_if_small

# A task needs a few tens of bytes of memory per token.
MAX_SHARD_TOKENS = 1 << 23
# Counting common neighbours first pays off when the token-weighted mean line length exceeds this and k is small.
_LONG_LINE_WORDS, _MAX_K_BY_COMMON = 40, 16
# A common word's index fits in one byte.
_COMMON_WORDS = 256
_MAX_BITMAP_LONGS = 1 << 21
_TOKENS_PER_SORT = 8_000_000

_NEIGHBORS_FIELD = "neighbors ARRAY<STRUCT<neighbor: STRING, n: BIGINT>>"
_LISTS_SCHEMA = f"word STRING, offset BIGINT, {_NEIGHBORS_FIELD}"
_COMMON_SUMS_SCHEMA = "word STRING, cells BINARY, bound BIGINT, load BIGINT"
_TOP_COMMON_SCHEMA = f"word STRING, {_NEIGHBORS_FIELD}, settled BOOLEAN, load BIGINT"


@dataclass(frozen=True)
class DistinctLines:
    """A corpus's distinct lines, materialized as ``(text, length, copies)``, and their total token count."""

    rows: DataFrame
    n_tokens: int

    @classmethod
    def of(cls, tokens: "DataFrame | DistinctLines") -> "DistinctLines":
        """Deduplicate and count lines, aggregating map-side before the shuffle."""
        if isinstance(tokens, cls):
            return tokens
        grouped_lines = tokens.groupBy(
            F.array_join("tokens", " ").alias("text"), F.size("tokens").alias("length")
        )
        rows, metrics = materialize_with_metrics(
            grouped_lines.agg(F.count("*").alias("copies")), tokens=F.sum("length")
        )
        return cls(rows, metrics["tokens"] or 0)

    def most_pairs(self) -> int:
        return (
            self.rows.filter("length > 1")
            .selectExpr("sum(bigint(length) * length)")
            .first()[0]
            or 0
        )

    def has_long_lines(self) -> bool:
        return self.most_pairs() > _LONG_LINE_WORDS * self.n_tokens

    def tokens(self) -> DataFrame:
        """Return ``(tokens, copies)`` for non-empty lines, for jobs that need more than pair counts."""
        return self.rows.filter("length > 0").select(
            F.split("text", " ").alias("tokens"), "copies"
        )


def cooccurrence_counts(
    tokens: DataFrame | DistinctLines, min_count: int = 1
) -> DataFrame:
    """Return ``(word, neighbor, n)`` for every pair with ``n`` of at least ``min_count``."""
    return _count_cooccurrences(
        tokens,
        None,
        min_count,
        lambda lists: lists.select("word", F.inline("neighbors")),
        lambda df: df,
    )


def top_cooccurring(tokens: DataFrame | DistinctLines, k: int) -> DataFrame:
    """Return ``(word, neighbor, n, rank)`` for each word's ``k`` most frequent neighbours."""
    corpus = DistinctLines.of(tokens)
    if (
        1 <= k <= _MAX_K_BY_COMMON
        and corpus.n_tokens > MAX_SHARD_TOKENS
        and corpus.has_long_lines()
    ):
        ranked = _top_on_long_lines(
            corpus.rows.filter("length > 1"), corpus.n_tokens, k
        )
    else:
        ranked = _count_cooccurrences(
            corpus, k, 1, flatten_neighbors, lambda counts: rank_neighbors(counts, k)
        )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def cooccurrence_lists(
    tokens: DataFrame | DistinctLines, k: int | None = None
) -> DataFrame:
    """Return each word's ranked neighbours, all or the top ``k``, in ``(word, offset, neighbors)`` chunks."""
    return _count_cooccurrences(
        tokens,
        k,
        1,
        lambda df: df,
        lambda counts: collect_neighbor_lists(rank_neighbors(counts, k)),
    )


def _count_cooccurrences(
    tokens: DataFrame | DistinctLines,
    k: int | None,
    min_count: int,
    convert_lists: Callable[[DataFrame], DataFrame],
    convert_counts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count pairs in regular and skewed shards. The callbacks convert their lists and counts to a common schema."""
    if k is not None and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    corpus = DistinctLines.of(tokens)
    lines = corpus.rows.filter("length > 1")
    n_shards = lines.sparkSession.sparkContext.defaultParallelism
    if corpus.n_tokens <= MAX_SHARD_TOKENS:
        word_shards = F.array_distinct(
            F.transform(F.split("text", " "), lambda word: _shard_id(word, n_shards))
        )
        # A line with many more words than shards reaches nearly all of them, so skip hashing and send it to all.
        target_shards = F.when(
            F.col("length") > 2 * n_shards, F.expr(f"sequence(0, {n_shards - 1})")
        ).otherwise(word_shards)
        return convert_lists(
            _build_shard_lists(
                lines.withColumn("shard", F.explode(target_shards)),
                n_shards,
                k,
                min_count,
            )
        )

    word_loads = lines.selectExpr(
        "length AS load", "explode(array_distinct(split(text, ' '))) AS word"
    )
    neighbor_lists, skewed_counts = _count_stripes(
        lines, word_loads, corpus.most_pairs(), None, k, min_count
    )
    return convert_lists(neighbor_lists).unionByName(convert_counts(skewed_counts))


def _top_on_long_lines(lines: DataFrame, n_tokens: int, k: int) -> DataFrame:
    """Count common neighbours first, then all neighbours of the words whose top ``k`` could still change."""
    occurrences = repartition_if_small(lines).select(
        F.explode(F.split("text", " ")).alias("word"), "copies"
    )
    word_counts = (
        occurrences.groupBy("word")
        .agg(F.sum("copies").alias("n"))
        .orderBy(F.desc("n"), "word")
    )
    common_words = sorted(row.word for row in word_counts.take(_COMMON_WORDS))
    max_tokens = MAX_SHARD_TOKENS // 2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_token_count(batches, max_tokens):
            yield from count_common_neighbors(chunk, common_words)

    n_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        math.ceil(n_tokens / _TOKENS_PER_SORT),
    )
    partial_sums = (
        repartition_if_small(lines)
        .mapInArrow(aggregate_partition, _COMMON_SUMS_SCHEMA)
        .repartition(n_partitions, "word")
        .sortWithinPartitions("word")
    )
    candidates = partial_sums.mapInArrow(
        partial(best_common, common_words, k), _TOP_COMMON_SCHEMA
    )
    candidates, metrics = materialize_with_metrics(
        candidates, open=F.count_if(~F.col("settled"))
    )

    # Tasks look up unresolved words in a bounded bitmap. A resolved word whose bit collides is simply recounted.
    n_longs = min(metrics["open"] + 1, _MAX_BITMAP_LONGS)
    candidates = candidates.withColumn("bit", _shard_id(F.col("word"), 64 * n_longs))
    unresolved_bits = candidates.filter("NOT settled").select("bit").distinct()
    resolved = flatten_neighbors(
        candidates.join(unresolved_bits, "bit", "anti").withColumn("offset", F.lit(0))
    )
    if not metrics["open"]:
        return resolved
    bitmap_longs = (
        unresolved_bits.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(1L << (bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(n_longs, np.int64)
    bitmap[bitmap_longs[0].to_numpy()] = bitmap_longs[1].to_numpy()
    word_loads, load_metrics = materialize_with_metrics(
        candidates.join(unresolved_bits, "bit", "semi").select("word", "load"),
        load=F.sum("load"),
    )
    neighbor_lists, skewed_counts = _count_stripes(
        lines, word_loads, load_metrics["load"], bitmap, k, 1
    )
    return resolved.unionByName(flatten_neighbors(neighbor_lists)).unionByName(
        rank_neighbors(skewed_counts, k)
    )


def _count_stripes(
    lines: DataFrame,
    loads: DataFrame,
    max_pairs: int,
    bitmap: np.ndarray | None,
    k: int | None,
    min_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Return neighbour lists for regular shards and pair counts for skewed ones, for all words or those in ``bitmap``."""
    # A shard's load (total length of its words' lines) bounds its stripe size. Target a mean of a quarter of the limit.
    n_shards = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(4 * max_pairs / MAX_SHARD_TOKENS),
    )
    shard = _shard_id(F.col("word"), n_shards).alias("shard")
    loads = loads.groupBy(shard).agg(F.sum("load").alias("load"))
    is_skewed = np.zeros(n_shards, bool)
    is_skewed[
        [row.shard for row in loads.filter(F.col("load") > MAX_SHARD_TOKENS).collect()]
    ] = True

    line_columns = F.concat_ws(" ", "word", "neighbors").alias("text"), F.col(
        "n"
    ).alias("copies")
    neighbor_lists = _build_shard_lists(
        _sum_in_place(lines, ~is_skewed, bitmap).select(shard, *line_columns),
        None,
        k,
        min_count,
    )
    skewed_counts = (
        _sum_in_place(lines, is_skewed, bitmap)
        .select("word", F.explode(F.split("neighbors", " ")).alias("neighbor"), "n")
        .groupBy("word", "neighbor")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return neighbor_lists, skewed_counts


def _shard_id(word: Column, n_shards: int) -> Column:
    return (F.crc32(word.cast("binary")) % n_shards).cast("int")


def _sum_in_place(
    lines: DataFrame, shard_mask: np.ndarray, bitmap: np.ndarray | None
) -> DataFrame:
    """Aggregate stripes map-side for words in the selected shards, over chunks of lines that fit in memory."""
    max_tokens = MAX_SHARD_TOKENS // 2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_token_count(batches, max_tokens):
            if shard_mask.any():
                yield from map(
                    as_stripes, iter_ranked_pairs(chunk, shard_mask, bitmap=bitmap)
                )

    return repartition_if_small(lines).mapInArrow(
        aggregate_partition, "word STRING, neighbors STRING, n BIGINT"
    )


def _build_shard_lists(
    sharded_df: DataFrame, n_shards: int | None, k: int | None, min_count: int
) -> DataFrame:
    """Build each shard's neighbour lists from whole lines, or from stripes if ``n_shards`` is None."""

    def count_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_mask = np.arange(n_shards) == key[0].as_py() if n_shards else None
        yield from (
            to_neighbor_lists(ranked, NEIGHBOR_CHUNK_SIZE)
            for ranked in iter_ranked_pairs(batches, shard_mask, k, min_count)
        )

    # The shards are few and of similar size, so assign them to partitions round-robin rather than by hash.
    n_partitions = get_shuffle_partitions(sharded_df.sparkSession)
    partitioned_df = sharded_df.selectExpr(
        "shard", f"shard % {n_partitions} AS task", "text", "copies"
    ).repartitionById(n_partitions, "task")
    return partitioned_df.groupBy("shard", "task").applyInArrow(
        count_shard, _LISTS_SCHEMA
    )
