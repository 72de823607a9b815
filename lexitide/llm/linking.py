"""Build connected components from hash buckets without enumerating every pair in a bucket.

The near-duplicate operators share these steps, all implemented as DataFrame operations:

1. :func:`build_bucket_members` keeps buckets with more than one item and scores their members to pick a *pivot*.
2. The operator compares each member with its pivot only. This connects nearly all of a duplicate group,
   whatever its size, in a linear number of comparisons.
3. :func:`find_unresolved_buckets` finds buckets that still span multiple groups, and :func:`build_cross_group_tiles`
   partitions the remaining cross-group comparisons into tiles of bounded size, so no edge is lost to a size cap.

Each item is a graph *node*, and each group (connected component) is identified by its minimum node.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitide.operators.graph.connectivity import connected_components
from lexitide.operators.joins import skew_safe_join
from lexitide.session import release_freed_memory, using_settings
from lexitide.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize_with_metrics

_MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_FILTER_WORD = 4


@dataclass(frozen=True)
class Stored:
    """A DataFrame materialized to shared storage so that it survives executor loss, along with its row count."""

    rows: DataFrame
    n: int

    @classmethod
    def of(cls, df: DataFrame) -> "Stored":
        with using_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            materialized, metrics = materialize_with_metrics(df, n=F.count("*"))
        release_freed_memory(df.sparkSession)
        return cls(materialized, metrics["n"])

    def screen(self, large_df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``large_df`` with a Bloom filter of the stored ``key`` values to reduce a join's shuffle.

        False positives are possible, but false negatives are not. The filter is broadcast as at most 2 ** 20 64-bit words.
        """
        n_words = min(self.n // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
        word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
                for shift in (40, 46, 52)
            )
        )
        bloom_filter = self.rows.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(mask).alias("filter_bits")
        )
        might_contain = (word_index == F.col("filter_word")) & (
            mask.bitwiseAND(F.col("filter_bits")) == mask
        )
        return large_df.join(F.broadcast(bloom_filter), might_contain, "semi")


def content_hash(value: Column) -> Column:
    """Return a 128-bit hash of a string, so that exact duplicates map to the same node."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def build_bucket_members(items: DataFrame) -> DataFrame:
    """Materialize ``(bucket, count, node, sketch, reach)`` for buckets with more than one member.

    ``items`` must be materialized, with one ``(node, sketch, buckets)`` row per node. ``reach`` is the sum of
    ``count`` over a node's buckets, and a bucket's pivot is the member with the highest ``reach``. Among edited
    copies this is the original; among texts sharing a passage, it is the one with the least additional content.
    """
    entries = items.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = Stored.of(entries.groupBy("bucket").count().filter("count > 1"))
    members = (
        shared_buckets.screen(entries, "bucket")
        .join(shared_buckets.rows, "bucket")
        .join(items.select("node", "sketch"), "node")
    )
    return Stored.of(
        members.withColumn("reach", F.sum("count").over(Window.partitionBy("node")))
    ).rows


def get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one ``(node, text)`` row per member, prefiltering to avoid shuffling the texts of other nodes."""
    member_nodes = Stored.of(members.select("node").distinct())
    return (
        member_nodes.screen(texts, "node")
        .dropDuplicates(["node"])
        .join(member_nodes.rows, "node")
    )


def build_pivot_pairs(
    members: DataFrame, plausible: Column, texts: DataFrame
) -> DataFrame:
    """Return ``(src, dst, src_text, dst_text)`` for each pivot-member pair that satisfies ``plausible``.

    The predicate may reference ``sketch`` and ``pivot.sketch``. ``texts`` holds the members' ``(node, text)`` rows.
    """
    return with_pair_texts(pivot_candidates(members, plausible), texts)


def pivot_candidates(members: DataFrame, plausible: Column) -> DataFrame:
    """Return the ``(src, dst)`` pairs of :func:`build_pivot_pairs` without their texts."""
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node", "sketch")).alias("pivot")
    )
    pairs = skew_safe_join(members, pivots, ["bucket"], stored=True).filter(
        (F.col("node") != F.col("pivot.node")) & plausible
    )
    return pairs.selectExpr("pivot.node AS src", "node AS dst").distinct()


def with_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``src_text`` and ``dst_text`` to ``(src, dst)`` pairs by joining with ``(node, text)`` rows."""
    # A member has few pivots, but a pivot can have any number of members; AQE splits the skewed final join on src.
    for endpoint in ("dst", "src"):
        pairs = pairs.join(
            texts.selectExpr(f"node AS {endpoint}", f"text AS {endpoint}_text"),
            endpoint,
        )
    return pairs


def find_connected_groups(edges: DataFrame) -> DataFrame:
    """Return the connected components of the ``(src, dst)`` edges as ``(node, group)`` rows."""
    stored_edges = Stored.of(edges.select("src", "dst"))
    if not stored_edges.n:
        return stored_edges.rows.toDF("node", "group")
    return Stored.of(
        connected_components(stored_edges.rows).selectExpr("node", "component AS group")
    ).rows


def with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each ``node``. An isolated node forms its own group."""
    return df.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``(src, dst)`` edges and return the updated ``(node, group)`` rows."""
    merged = find_connected_groups(edges)
    if merged.isEmpty():
        return groups
    reassigned = with_group(
        groups.selectExpr("node AS member", "group AS node").filter("member != node"),
        merged,
    )
    roots = (
        groups.filter("node = group").union(merged).groupBy("node").agg(F.min("group"))
    )
    return reassigned.selectExpr("member AS node", "group").union(roots)


def find_unresolved_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(bucket, family, node, group, sketch)`` for members of buckets with cross-group pairs left to compare.

    Buckets whose pivots are in the same group share a ``family``. When they overlap heavily, comparing the
    family's members once is cheaper than comparing them bucket by bucket.
    """
    member_groups = Stored.of(with_group(members.filter("count > 2"), groups)).rows
    families = member_groups.groupBy("bucket").agg(
        F.xxhash64(F.max(F.struct("reach", "node", "group")).group).alias("family"),
        (F.min("group") != F.max("group")).alias("mixed"),
    )
    unresolved = skew_safe_join(
        member_groups, families.filter("mixed"), ["bucket"], stored=True
    )
    return unresolved.select("bucket", "family", "node", "group", "sketch")


def build_cross_group_tiles(
    materialized_df: DataFrame, key: str, row_weight: Column
) -> DataFrame:
    """Build tiles that pair the rows outside the largest group of each ``key`` with all rows of that key.

    ``row_weight`` is the fraction of one side of a tile that a row occupies. Adds ``stray``, which is true outside
    the largest group, and the columns of :func:`tiles`. Two ``stray`` rows are paired twice, once in each order.
    """
    group_weights = materialized_df.groupBy(key, "group").agg(
        F.sum(row_weight).alias("load")
    )
    key_stats = group_weights.groupBy(key).agg(
        F.max(F.struct("load", "group")).alias("largest"),
        F.sum("load").alias("total"),
        F.count("*").alias("n_groups"),
    )
    with_stats = skew_safe_join(
        materialized_df, key_stats.filter("n_groups > 1"), [key], stored=True
    )
    with_stats = with_stats.withColumn("stray", F.expr("group != largest.group"))
    tiled = tiles(
        with_stats,
        key,
        F.col("stray"),
        F.expr("total - largest.load"),
        F.lit(True),
        F.col("total"),
    )
    return tiled.drop("largest", "total", "n_groups")


def tiles(
    df: DataFrame,
    key: str,
    left_filter: Column,
    left_weight: Column,
    right_filter: Column,
    right_weight: Column,
) -> DataFrame:
    """Replicate rows so that every left-right pair with the same ``key`` appears in exactly one ``tile``.

    Each side of a key is hash-partitioned by ``node`` into as many blocks as its weight, rounded up. A tile pairs
    one left block with one right block. ``is_left`` indicates which side a replicated row belongs to.
    """
    n_left, n_right = (
        F.greatest(F.ceil(weight), F.lit(1)) for weight in (left_weight, right_weight)
    )
    left_block, right_block = (
        F.pmod(F.xxhash64("node"), n_blocks) for n_blocks in (n_left, n_right)
    )
    sides = F.array_compact(
        F.array(F.when(left_filter, True), F.when(right_filter, False))
    )
    is_left = F.col("is_left")
    opposite_block = F.col("opposite")
    tile_id = F.when(is_left, F.xxhash64(key, left_block, opposite_block)).otherwise(
        F.xxhash64(key, opposite_block, right_block)
    )
    return (
        df.withColumn("is_left", F.explode(sides))
        .withColumn(
            "opposite",
            F.explode(
                F.sequence(F.lit(0), F.when(is_left, n_right).otherwise(n_left) - 1)
            ),
        )
        .withColumn("tile", tile_id)
        .drop("opposite")
    )
