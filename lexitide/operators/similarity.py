"""Nearest-neighbour search over sets using Jaccard similarity.

Sets are passed as distinct ``(item, feature)`` rows and stay in long format, so a set can be arbitrarily large.
"""

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitide.functions.values import nested_literal
from lexitide.operators.columns import with_column_no_pushdown
from lexitide.operators.joins import Lookup, Salting, skew_safe_join
from lexitide.operators.ranking import top_k, with_global_row_number
from lexitide.session import get_shuffle_partitions, using_settings
from lexitide.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_result,
    materialize_with_metrics,
)
from lexitide.sources.tables import repartition_if_small

_COMMON_FRACTION = 0.125
_ROUNDING_TOLERANCE = 1e-6

_N_HASHES = 64
# Short bands find pairs with similarity near 0.5; long bands separate more similar pairs from those.
_BAND_LENGTHS = [3] * 56 + [5] * 8
_PATH_HASHES = 12
_MEMBERS_PER_BLOCK = 1024
# Buckets up to this size are sorted within one task, which needs only a single shuffle.
_MEMBERS_PER_WINDOW = 4096
_FEATURES_PER_PARITY, _MAX_PARITY_LEVEL = 16, 16
_FEATURES_PER_TASK = 500_000


def find_top_k_similar(sets: DataFrame, k: int, min_shared: int = 1) -> DataFrame:
    """Return each item's exact top ``k`` neighbours as ``(item, other, n_shared, similarity, rank)``.

    Candidate pairs come from joining on shared features. A feature is *common* if its frequency exceeds a
    fixed fraction of the square root of the row count. This bounds both the frequency of rare features and
    the number of common ones, so each item's common features fit in an array column.
    """
    sets, metrics = checkpoint_with_metrics(sets, rows=F.count("*"))
    features = sets.groupBy("feature").agg(F.count("*").alias("holders"))
    postings = skew_safe_join(
        sets,
        features.withColumn("number", F.monotonically_increasing_id()),
        ["feature"],
        stored=True,
    )
    postings = postings.select("item", F.col("number").alias("feature"), "holders")
    is_common = F.col("holders") > max(
        _COMMON_FRACTION * math.sqrt(metrics["rows"]), k + 1
    )
    items = Lookup.of(
        postings.groupBy("item")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("holders") > 1).alias("shareable"),
            F.sort_array(
                F.collect_list(F.when(is_common, F.struct("holders", "feature")))
            ).feature.alias("common"),
        )
        .filter(F.col("shareable") >= min_shared)
        .drop("shareable")
    )
    rare_postings = items.join_to(
        postings.filter(~is_common & (F.col("holders") > 1)), ["item"]
    )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        scored = pairs.filter(F.col("n_shared") >= min_shared).select(
            "item", "other", "n_shared", _jaccard()
        )
        return _top_k_by_similarity(scored, k)

    # If both passes find a pair, the rare-feature pass has its full overlap count, so merge with max.
    rare_matches = checkpoint(select_top_k(_pairs_by_rare_features(rare_postings)))
    lower_bounds = rare_matches.filter(F.col("rank") == k).select(
        "item", F.col("similarity").alias("floor")
    )
    matches = rare_matches.union(
        select_top_k(
            _pairs_by_common_features(items.table, lower_bounds, k, min_shared)
        )
    )
    merged = matches.groupBy("item", "other").agg(
        *(F.max(name).alias(name) for name in ("n_shared", "similarity"))
    )
    return _top_k_by_similarity(merged, k)


def _pairs_by_rare_features(postings: DataFrame) -> DataFrame:
    """Return item pairs that share a rare feature, counting both rare and common overlap in ``n_shared``."""
    return (
        _join_candidates(postings, postings)
        .groupBy("item", "other", "size", "other_size")
        .agg((F.count("*") + F.max(F.size("shared_common"))).alias("n_shared"))
    )


def _pairs_by_common_features(
    items: DataFrame, lower_bounds: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return pairs that could reach the top ``k`` on common features alone, with that overlap in ``n_shared``.

    Lossless pruning avoids a full self-join on each common feature:

    * Among items with identical common features, the smallest sets are the most similar to any item they
      share no other features with. Only the ``k + 1`` smallest need to be indexed.
    * If at least two shared features are required, the join key can be a pair's two rarest features instead of one.
    * A candidate must reach the item's ``floor``, a similarity that ``k`` others are known to reach: either its
      rare-feature matches or the smallest sets with the same key. At a pair's first matching key, the set sizes
      and remaining feature counts give an upper bound on its similarity.
    """
    # Two-feature keys are quadratic in an item's feature count, so use them only if fewer than the join rows they save.
    n_keys = items.agg(F.sum(F.size("common") ** 2 / 2)).first()[0] or 0
    feature_counts = items.select(F.explode("common")).groupBy("col").count()
    n_join_rows = feature_counts.agg(F.sum(F.col("count") ** 2)).first()[0] or 0
    key_width = 2 if min_shared > 1 and n_keys < n_join_rows else 1

    indexed = checkpoint(
        _with_prefix_keys(
            top_k(items, ["common"], ["size", "item"], k + 1), key_width, min_shared
        )
    )
    probes = _with_prefix_keys(items, key_width, min_shared)
    if key_width >= min_shared:
        size_cutoffs = top_k(indexed, ["feature"], ["size", "item"], k + 1).filter(
            F.col("rank") == k + 1
        )
        guaranteed = skew_safe_join(
            probes,
            size_cutoffs.selectExpr("feature", "size AS other_size"),
            ["feature"],
            stored=True,
        )
        lower_bounds = lower_bounds.union(
            guaranteed.withColumn("n_shared", F.lit(key_width)).select(
                "item", _jaccard()
            )
        )
    probes = probes.join(
        lower_bounds.groupBy("item").agg(F.max("floor").alias("floor")), "item", "left"
    )

    def can_reach_lower_bound(remaining: Column, other_size: Column) -> Column:
        union_size = F.col("size") + other_size - key_width - remaining
        return (
            key_width + remaining
            >= F.coalesce("floor", F.lit(0)) * union_size - _ROUNDING_TOLERANCE
        )

    remaining = F.col("n_left")
    probes = probes.filter(can_reach_lower_bound(remaining, key_width + remaining))
    pairs = _join_candidates(
        probes,
        indexed,
        can_reach_lower_bound(
            F.least(remaining, F.col("other_n_left")), F.col("other_size")
        ),
    )
    # Keep each pair only at its first matching key, which deduplicates without a shuffle.
    unique_pairs = pairs.filter(
        F.slice("shared_common", 1, key_width) == F.col("feature")
    )
    return unique_pairs.withColumn("n_shared", F.size("shared_common").cast("long"))


def _with_prefix_keys(items: DataFrame, key_width: int, min_shared: int) -> DataFrame:
    """Explode each item into one row per prefix-filter key.

    A key is ``key_width`` common features that could be the rarest the item shares with another.
    ``n_left`` is the number of features remaining after the key.
    """
    keyed = items.withColumns(
        {"feature": F.slice("common", 1, 0), "n_left": F.size("common")}
    )
    for _ in range(key_width):
        suffix = F.slice(
            "common", F.size("common") - F.col("n_left") + 1, F.col("n_left")
        )
        keyed = keyed.select(
            "*", F.posexplode(suffix).alias("index", "next")
        ).selectExpr(
            "item",
            "size",
            "common",
            "array_append(feature, next) AS feature",
            "n_left - index - 1 AS n_left",
        )
    return keyed.filter(F.col("n_left") >= min_shared - key_width)


def _join_candidates(
    probes: DataFrame, indexed: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Join probes to indexed items on ``feature``, drop self-pairs and add each pair's shared common features."""
    renames = {
        name: f"other_{name}" for name in indexed.columns if name != "feature"
    } | {"item": "other"}
    pairs = skew_safe_join(
        repartition_if_small(checkpoint(probes)),
        indexed.withColumnsRenamed(renames),
        ["feature"],
    )
    pairs = pairs.filter((F.col("item") != F.col("other")) & condition)
    return with_column_no_pushdown(
        pairs, "shared_common", F.array_intersect("common", "other_common")
    )


def approx_nearest_neighbors(
    sets: DataFrame, min_similarity: float = 0.5, min_size: int = 1
) -> DataFrame:
    """Return at most one ``(item, other, similarity)`` row per item: its nearest neighbour with high probability.

    Items are bucketed by MinHash LSH bands, and each bucket is refined by successive hash values until only an
    item's closest candidates remain (LSH Forest; Bawa, Condie and Ganesan, 2005). Larger buckets are split more
    finely, so the cost is linear and recall holds as the number of items grows.
    Reported similarities are exact; the bands are tuned for similarities of 0.5 and above.
    """
    spark = sets.sparkSession
    sets, metrics = materialize_with_metrics(sets, rows=F.count("*"))
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(metrics["rows"] / _FEATURES_PER_TASK)
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        return materialize_result(
            spark, _find_nearest_neighbors, sets, min_similarity, min_size
        )


def _find_nearest_neighbors(
    sets: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    is_candidate = F.col("bound") >= min_similarity
    bound = _similarity_upper_bound(F.expr("bit_count(parity ^ other_parity)"))
    symmetric_expr = "stack(2, item, size, other, other_size, other, other_size, item, size) AS (item, size, other, other_size)"
    lsh_pairs = (
        _generate_candidate_pairs(_assign_lsh_buckets(sets, min_size))
        .withColumn("bound", bound)
        .filter(is_candidate)
    )
    pairs = materialize(
        lsh_pairs.selectExpr(symmetric_expr, "bound").filter("item < other").distinct()
    )
    candidates = materialize(
        _tighten_similarity_bound(sets, pairs).filter(is_candidate)
    ).selectExpr(symmetric_expr, "bound")
    features = Lookup.of(
        skew_safe_join(
            sets,
            candidates.select("item").distinct(),
            ["item"],
            "left_semi",
            stored=True,
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        other_features = features.named("other", "feature").join_to(pairs, ["other"])
        return (
            features.join_to(other_features, ["item", "feature"], "left_semi")
            .groupBy("item", "other", "size", "other_size")
            .agg(F.count("*").alias("n_shared"))
            .select("item", "other", _jaccard())
            .filter(F.col("similarity") >= min_similarity)
        )

    # Verify each item's highest-bound candidate first, then only candidates whose bound exceeds that exact similarity.
    baseline = checkpoint(
        verify_pairs(top_k(candidates, ["item"], [F.desc("bound"), "other"], 1))
    )
    with_baseline = skew_safe_join(
        candidates, baseline.select("item", "similarity"), ["item"], "left", stored=True
    )
    matches = baseline.union(
        verify_pairs(with_baseline.filter("bound > coalesce(similarity, 0)"))
    )
    return _top_k_by_similarity(matches, 1).drop("rank")


def _assign_lsh_buckets(sets: DataFrame, min_size: int) -> DataFrame:
    """Assign each item to one bucket per band of its checkpointed MinHash signature.

    Returns ``(bucket, path, item, size, parity)``. ``path`` packs five bits from each additional MinHash value.
    ``parity`` is an XOR bitmap in which each of the item's features toggles one bit.
    """
    minhash_exprs = [f"min(xxhash64({seed}, hashed))" for seed in range(_N_HASHES)]
    # A partial signature is as large as dozens of feature rows, so repartition before aggregating.
    salting = Salting.measure(sets, ["item"])
    signatures = checkpoint(
        salting.scatter(sets.select("item", F.xxhash64("feature").alias("hashed")))
        .repartition(get_shuffle_partitions(sets.sparkSession), *salting.keys)
        .groupBy("item")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(1L << int(hashed & 63)) AS parity"),
            F.expr(f"array({', '.join(minhash_exprs)}) AS minima"),
        )
        .filter(F.col("size") >= min_size)
    )
    rng = random.Random(0)
    max_length = max(_BAND_LENGTHS)
    samples = (
        rng.sample(range(_N_HASHES), _PATH_HASHES + length) for length in _BAND_LENGTHS
    )
    bands = nested_literal(
        [
            sample + sample[-1:] * (_PATH_HASHES + max_length - len(sample))
            for sample in samples
        ],
        "array<array<int>>",
    )
    bucket_args = ", ".join(
        f"minima[band[{_PATH_HASHES + row}]]" for row in range(max_length)
    )
    path_expr = " | ".join(
        f"((minima[band[{row}]] & 31) << {5 * row})" for row in range(_PATH_HASHES)
    )
    return signatures.withColumn("band", F.explode(bands)).selectExpr(
        f"xxhash64({bucket_args}) AS bucket",
        f"{path_expr} AS path",
        "item",
        "size",
        "parity",
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket member with its predecessor in ``path`` order and with the bucket's smallest set, as ``other``.

    Sorting makes the members with the longest common path prefix adjacent. When members share only the
    features that define the bucket, the smallest set is the best match for all of them.
    """
    member = F.struct("size", "item", "parity")
    bucket_sizes = members.groupBy("bucket").count()
    hot_buckets = Lookup.of(
        bucket_sizes.filter(F.col("count") > _MEMBERS_PER_WINDOW).select("bucket")
    )
    path_window = Window.partitionBy("bucket").orderBy("path", "size", "item")
    bucket_window = path_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unskewed = hot_buckets.join_to(
        members, ["bucket"], "anti", stored=True
    ).withColumns(
        {
            "before": F.lag(member).over(path_window),
            "smallest": F.min(member).over(bucket_window),
        }
    )

    skewed = hot_buckets.join_to(members, ["bucket"], "semi", stored=True)
    numbered = with_global_row_number(skewed, ["bucket", "path", member], "at")
    numbered = skew_safe_join(
        numbered,
        numbered.groupBy("bucket").agg(F.min(member).alias("smallest")),
        ["bucket"],
        stored=True,
    )
    # A window per bucket would send a hot bucket to a single task, so split it into blocks that overlap by one row.
    blocks = F.sequence(
        *(F.floor((F.col("at") + offset) / _MEMBERS_PER_BLOCK) for offset in (0, 1))
    )
    previous = F.lag(member).over(Window.partitionBy("bucket", "block").orderBy("at"))
    block_members = numbered.withColumn("block", F.explode(blocks)).withColumn(
        "before", previous
    )
    other_columns = F.inline(F.array("before", "smallest")).alias(
        "other_size", "other", "other_parity"
    )
    candidates = unskewed.union(block_members.select(unskewed.columns))
    return candidates.select("item", "size", "parity", other_columns).filter(
        "item != other"
    )


def _tighten_similarity_bound(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Tighten ``bound`` for materialized pairs using parity bitmaps with a few bits per feature of the larger set.

    A single 64-bit bitmap saturates for sets of more than a few dozen features, regardless of their similarity.
    """
    n_longs = F.greatest("size", "other_size") / _FEATURES_PER_PARITY
    level = F.least(
        F.ceil(F.log2(F.greatest(n_longs, F.lit(1)))).cast("int"),
        F.lit(_MAX_PARITY_LEVEL),
    )
    large_pairs = pairs.withColumn("level", level).filter("level > 0")
    item_levels = large_pairs.select(
        F.explode(F.array("item", "other")).alias("item"), "level"
    ).distinct()
    slot = F.expr("int((xxhash64(feature) >>> 6) & ((1 << level) - 1)) AS place")
    # Zero-fill every slot so the parity arrays align by position.
    all_slots = item_levels.selectExpr(
        "*", "explode(sequence(0, (1 << level) - 1)) AS place"
    )
    features = skew_safe_join(sets, item_levels, ["item"], stored=True).select(
        "item", "level", slot, "feature"
    )
    parities = checkpoint(
        features.selectExpr(
            "item", "level", "place", "1L << int(xxhash64(feature) & 63) AS bits"
        )
        .union(all_slots.withColumn("bits", F.lit(0)))
        .groupBy("item", "level", "place")
        .agg(F.bit_xor("bits").alias("bits"))
        .groupBy("item", "level")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "bits"))).bits.alias(
                "parities"
            )
        )
    )
    for side in ("item", "other"):
        large_pairs = large_pairs.join(
            parities.toDF(side, "level", f"{side}_parities"), [side, "level"]
        )
    hamming_expr = "aggregate(zip_with(item_parities, other_parities, (a, b) -> bit_count(a ^ b)), 0, (n, m) -> n + m)"
    tightened = large_pairs.withColumn(
        "bound", _similarity_upper_bound(F.expr(hamming_expr))
    )
    return pairs.filter(level == 0).union(tightened.select(pairs.columns))


def _top_k_by_similarity(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["item"], [F.desc("similarity"), "other"], k)


def _similarity_upper_bound(hamming_distance: Column) -> Column:
    """Return an upper bound on the Jaccard similarity of two sets.

    Their symmetric difference is at least their size difference and at least the Hamming distance of their parities.
    """
    min_difference = F.greatest(
        F.abs(F.col("size") - F.col("other_size")), hamming_distance
    )
    total_size = F.col("size") + F.col("other_size")
    return (total_size - min_difference) / (total_size + min_difference)


def _jaccard() -> Column:
    return (
        F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))
    ).alias("similarity")
