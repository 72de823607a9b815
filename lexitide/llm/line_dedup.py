"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Each distinct line is normalised and fingerprinted with a SimHash of its distinct words. The fingerprint is split
into blocks: two fingerprints whose Hamming distance is less than the number of blocks must match on at least one
block (Manku, Jain and Das Sarma, 2007). This finds lines with nearly the same words. Similar lines can still differ
in many or all of their words, so each line also gets LSH bands over its character n-grams. Lines that share a block
or a band are linked if their edit similarity meets the threshold, and one occurrence is kept per connected component.

The fingerprint is much longer than the usual 64 bits so that a single block is selective: with 16-bit blocks,
every line would collide with a fixed fraction of the corpus.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.llm import linking
from lexitide.llm.documents import restore_columns_with_text, alias_passthrough_columns
from lexitide.llm.edit_distance import within_distance
from lexitide.llm.gram_bands import (
    N_BANDS,
    count_matching_minhashes,
    band_value,
    compute_ngram_minhash,
)
from lexitide.llm.linking import Stored
from lexitide.llm.shared_keys import shared_buckets
from lexitide.llm.simhash import BITS_PER_LONG, simhash
from lexitide.operators.columns import symmetrize_pairs, with_column_no_pushdown
from lexitide.operators.joins import skew_safe_join, with_group_totals
from lexitide.operators.ranking import top_k
from lexitide.session import using_settings
from lexitide.sources.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize_result,
    materialize_with_metrics,
)

_WORD_CHARACTER = r"[\p{L}\p{N}\p{M}]"
_TILE_LINES, _TILE_CHARS = 1000, 100_000
# Up to this size, enumerating all pairs in a bucket is cheaper than pivot and tile comparisons.
_SMALL_BUCKET_LINES = 32
# Up to this size, a single task can compare all sketches in a bucket in about a second.
_ONE_TASK_BUCKET_LINES = 4000
# The keys of all LSH tables combined are larger than the text, so large corpora shuffle them in several passes.
_LINES_PER_PASS, _MAX_PASSES = 50_000, 6
# A line's sketch is replicated per large bucket and per candidate pair, so those are also processed in passes.
_MEMBERS_PER_PASS, _PAIRS_PER_LINE = 5_000_000, 4
_LENGTH_BITS, _CLASSES_PER_LOG = 10, 64
_MAX_TASK_ROWS = 1 << 33
# Keep files small: a task holds the keys of every sketch it reads, and cannot read less than one row group.
_SMALL_FILES_CONF = {"spark.sql.files.maxRecordsPerFile": "50000"}
# Skip ANSI overflow checks: sketch arithmetic cannot overflow and runs dozens of operations per character.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
# Edit distance checks are CPU-heavy for their input size, so coalescing partitions by size would leave cores idle.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class FuzzyDedupConfig:
    """Fuzzy line matching settings. Lines are normalised to lowercase words joined by single spaces."""

    min_percent: int = 90
    """Minimum edit similarity, in percent: one minus the Levenshtein distance over the longer normalised length."""
    fingerprint_bits: int = 240
    block_bits: int = 30
    """Shorter blocks improve recall, but a block should have more possible values than the corpus has lines."""
    min_agreeing_minima: int = 30
    """Minimum matching MinHash values out of 128. Expect about 10 for unrelated lines and 48 if every tenth character differs."""

    def __post_init__(self):
        if self.fingerprint_bits % BITS_PER_LONG or BITS_PER_LONG % self.block_bits:
            raise ValueError(
                f"{BITS_PER_LONG} must divide fingerprint_bits, and be a multiple of block_bits"
            )

    @property
    def n_longs(self) -> int:
        return self.fingerprint_bits // BITS_PER_LONG

    @property
    def n_tables(self) -> int:
        return N_BANDS + self.fingerprint_bits // self.block_bits

    def blocks(self, fingerprint: Column) -> list[Column]:
        offsets = range(0, BITS_PER_LONG, self.block_bits)
        mask = (1 << self.block_bits) - 1
        return [
            F.shiftright(fingerprint[f"bits{n}"], offset).bitwiseAND(mask)
            for n in range(self.n_longs)
            for offset in offsets
        ]

    def could_link(self, a: Column, b: Column) -> Column:
        """Return whether two n-gram sketches are similar enough to justify fetching and comparing their lines."""
        return self.alike_in_length(a.length, b.length) & (
            count_matching_minhashes(a, b) >= self.min_agreeing_minima
        )

    def alike_in_length(self, a: Column, b: Column) -> Column:
        return 100 * F.least(a, b).cast("long") >= self.min_percent * F.greatest(
            a, b
        ).cast("long")

    def links(self, a: Column, b: Column) -> Column:
        """Return whether two normalised lines meet the edit similarity threshold."""
        max_length = F.greatest(F.length(a), F.length(b))
        max_distance = F.floor(max_length * float(100 - self.min_percent) / 100).cast(
            "int"
        )
        return F.when(~self.alike_in_length(F.length(a), F.length(b)), False).otherwise(
            within_distance(a, b, max_distance)
        )


def dedup_lines(
    docs: DataFrame, fuzzy: FuzzyDedupConfig = FuzzyDedupConfig()
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed)`` for every row, with duplicate lines removed from the text.

    Text is split on line feeds. Each group of duplicates keeps its first occurrence, ordered by id (nulls first)
    and then by position. Rows with the same id are ordered by a hash of their text; rows with the same id and
    text count as one document and get identical results. Lines without a letter or digit are always kept.
    Null text stays null and has zero lines, while empty text has one. Other columns are ignored, and empty
    input produces empty output.
    """
    rewritten = _rewrite_documents(docs.select("doc_id", "text"), fuzzy)
    return rewritten.selectExpr("doc_id", "new_text AS text", "n_lines", "n_removed")


def drop_duplicate_lines(
    docs: DataFrame, fuzzy: FuzzyDedupConfig = FuzzyDedupConfig()
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, keeping all columns and dropping rows that lose all their words."""
    rewritten = _rewrite_documents(alias_passthrough_columns(docs), fuzzy)
    remaining = rewritten.filter(
        (F.col("n_removed") == 0) | F.col("new_text").rlike(_WORD_CHARACTER)
    )
    return restore_columns_with_text(remaining, F.col("new_text"), docs.columns)


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(f"{_WORD_CHARACTER}+"), 0)


def _normalize_line(line: Column) -> Column:
    return F.array_join(_words(line), " ")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document")


def _rewrite_documents(docs: DataFrame, fuzzy: FuzzyDedupConfig) -> DataFrame:
    duplicate_positions = materialize_result(
        docs.sparkSession, _find_duplicate_positions, docs, fuzzy
    )
    rows = docs.select("*", _document_key()).join(
        duplicate_positions, "document", "left"
    )
    rows = with_column_no_pushdown(rows, "lines", F.split("text", "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    rows = with_column_no_pushdown(
        rows,
        "new_text",
        F.when(F.col("positions").isNull(), F.col("text")).otherwise(deduped_text),
    )
    count_sources = {"n_lines": "lines", "n_removed": "positions"}
    return rows.withColumns(
        {
            name: F.coalesce(F.array_size(source), F.lit(0)).cast("long")
            for name, source in count_sources.items()
        }
    )


def _find_duplicate_positions(docs: DataFrame, fuzzy: FuzzyDedupConfig) -> DataFrame:
    """Return ``(document, positions)`` of the lines to remove. Identical lines share one node, keyed by a 64-bit hash."""
    lines = with_column_no_pushdown(
        docs.select("doc_id", "text"), "document", _document_key()
    )
    lines = lines.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines = lines.select(
        F.struct("document", "position").alias("place"),
        F.xxhash64("line").alias("node"),
        "line",
    )
    lines_with_words = lines.filter(F.col("line").rlike(_WORD_CHARACTER))
    occurrences = Stored.of(
        lines_with_words.select(
            "place", "node", F.octet_length("line").alias("n_bytes")
        )
    ).rows
    groups = _cluster_similar_lines(
        lines.select("node", "line"),
        (occurrences.agg(F.max("n_bytes")).first()[0] or 0) // 2 + 1,
        fuzzy,
    )

    nodes = occurrences.groupBy("node").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicate_nodes = nodes.join(groups, "node", "left").filter(
        "n > 1 OR group IS NOT NULL"
    )
    duplicate_nodes = Stored.of(
        duplicate_nodes.selectExpr("node", "first", "coalesce(group, node) AS group")
    ).rows
    first_occurrences = Stored.of(
        with_group_totals(duplicate_nodes, ["group"], keeper=F.min("first")).select(
            "node", "keeper"
        )
    )
    duplicates = (
        first_occurrences.screen(occurrences, "node")
        .join(first_occurrences.rows, "node")
        .filter("place != keeper")
    )
    return duplicates.groupBy("place.document").agg(
        F.collect_set("place.position").alias("positions")
    )


def _cluster_similar_lines(
    lines: DataFrame, max_words: int, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return ``(node, group)`` for lines that have a near-duplicate.

    Each line is first compared with its two nearest candidates and its pivots, which connects most of each group.
    The remaining candidate pairs can only affect the result if they still span two groups.
    """
    spark = lines.sparkSession
    candidates = materialize_result(spark, _find_candidates, lines, max_words, fuzzy)
    pairs = candidates.filter("other IS NOT NULL").selectExpr(
        "node AS src", "other AS dst", "agreeing"
    )
    batches = _split_into_passes(
        candidates.filter("other IS NULL").select(
            "node", "sketch", "reach", F.inline("buckets")
        ),
        fuzzy,
    )

    is_near_pivot = fuzzy.could_link(F.col("sketch"), F.col("pivot.sketch"))
    pivot_pairs = [
        materialize_result(spark, linking.pivot_candidates, members, is_near_pivot)
        for members in batches
    ]
    nearest_pairs = top_k(
        symmetrize_pairs(pairs, "src", "dst"), ["src"], [F.desc("agreeing"), "dst"], 2
    ).select("src", "dst")
    initial_pairs = Stored.of(_union_undirected_pairs(nearest_pairs, *pivot_pairs)).rows
    groups = linking.find_connected_groups(
        materialize_result(spark, _confirm, initial_pairs, lines, fuzzy)
    )

    remaining_pairs = _union_undirected_pairs(pairs.drop("agreeing")).join(
        initial_pairs, ["src", "dst"], "anti"
    )
    for endpoint in ("src", "dst"):
        remaining_pairs = linking.with_group(
            remaining_pairs.withColumnRenamed(endpoint, "node"), groups
        )
        remaining_pairs = remaining_pairs.withColumnsRenamed(
            {"node": endpoint, "group": f"{endpoint}_group"}
        )
    cross_group_pairs = Stored.of(remaining_pairs.filter("src_group != dst_group"))
    edges = []
    if cross_group_pairs.n:
        edges.append(
            _confirm(cross_group_pairs.rows, lines, fuzzy).selectExpr(
                "src_group AS src", "dst_group AS dst"
            )
        )
    if batches:
        pools = [
            materialize_result(spark, _build_candidate_pools, members, groups, fuzzy)
            for members in batches
        ]
        edges.append(
            materialize_result(
                spark,
                _find_links_in_pools,
                reduce(DataFrame.union, pools),
                lines,
                fuzzy,
            )
        )
    return (
        linking.merge_groups(groups, reduce(DataFrame.union, edges))
        if edges
        else groups
    )


def _split_into_passes(members: DataFrame, fuzzy: FuzzyDedupConfig) -> list[DataFrame]:
    """Split materialized large-bucket members into one batch of whole buckets per pass. Empty input gives no batches."""
    n_passes = min(math.ceil(members.count() / _MEMBERS_PER_PASS), fuzzy.n_tables)
    return [
        members.filter(F.pmod("bucket", F.lit(n_passes)) == i) for i in range(n_passes)
    ]


def _union_undirected_pairs(*pairs: DataFrame) -> DataFrame:
    return (
        reduce(DataFrame.union, pairs)
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _compute_signatures(
    lines: DataFrame, max_words: int, fuzzy: FuzzyDedupConfig
) -> tuple[Stored, int]:
    """Return the sketches of the distinct lines, each with a compact id (``number``), and the bit width of those ids."""
    normalized = with_column_no_pushdown(
        lines, "text", _normalize_line(F.col("line"))
    ).filter("text != ''")
    distinct_lines = normalized.select("node", "text").dropDuplicates(["node"])
    with using_settings(lines.sparkSession, _ANSI_DISABLED_CONF):
        fingerprints = simhash(
            with_column_no_pushdown(distinct_lines, "words", F.split("text", " ")),
            max_words,
            fuzzy.n_longs,
        )
        sketches = compute_ngram_minhash(distinct_lines).join(
            fingerprints.withColumnRenamed("sketch", "fingerprint"), "node"
        )
    id_columns = {
        "task": F.spark_partition_id(),
        "row": F.monotonically_increasing_id() % _MAX_TASK_ROWS,
    }
    metric_exprs = {
        "n": F.count("*"),
        "tasks": F.max("task") + 1,
        "rows": F.max("row") + 1,
    }
    with using_settings(
        lines.sparkSession, SHUFFLE_CLEANUP_SETTINGS | _SMALL_FILES_CONF
    ):
        materialized, metrics = materialize_with_metrics(
            sketches.withColumns(id_columns), **metric_exprs
        )
    n_tasks = metrics["tasks"] or 1
    max_task_rows = metrics["rows"] or 1
    indexed = materialized.withColumn("number", F.col("row") * n_tasks + F.col("task"))
    return Stored(indexed, metrics["n"]), (n_tasks * max_task_rows).bit_length()


def _find_candidates(
    lines: DataFrame, max_words: int, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return ``(node, other, agreeing)`` candidates for small buckets and ``(node, sketch, reach, buckets)`` for large ones.

    The sketches are larger than the text, and this is the only part of them that later steps need. Most members
    of large buckets are chance collisions and are pruned here.
    """
    spark = lines.sparkSession
    collisions = materialize_result(
        spark, _find_collisions_in_passes, lines, max_words, fuzzy
    )
    n_lines, n_pairs = collisions.agg(F.count("node"), F.count("other")).first()
    sketches = collisions.filter("node IS NOT NULL").select("number", "node", "sketch")
    pairs = collisions.filter("other IS NOT NULL").select("number", "other")
    n_passes = n_pairs // max(n_lines * _PAIRS_PER_LINE, _MEMBERS_PER_PASS) + 1
    batches = (
        pairs.filter(F.pmod(F.xxhash64("number"), F.lit(n_passes)) == i)
        for i in range(n_passes)
    )
    candidate_pairs = reduce(
        DataFrame.union,
        [
            materialize_result(spark, _filter_candidate_pairs, batch, sketches, fuzzy)
            for batch in batches
        ],
    )

    large_buckets = collisions.filter("bucket IS NOT NULL").select(
        "number", "bucket", "count"
    )
    if batches := _split_into_passes(large_buckets, fuzzy):
        large_buckets = reduce(
            DataFrame.union,
            [
                materialize_result(spark, _prune_bucket_members, batch, sketches, fuzzy)
                for batch in batches
            ],
        )
    buckets = F.collect_list(F.struct("bucket", "count")).alias("buckets")
    members = Stored.of(
        large_buckets.groupBy("number").agg(F.sum("count").alias("reach"), buckets)
    )
    member_sketches = (
        members.screen(sketches, "number").join(members.rows, "number").drop("number")
    )
    return candidate_pairs.unionByName(member_sketches, allowMissingColumns=True)


def _find_collisions_in_passes(
    lines: DataFrame, max_words: int, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return the distinct :func:`_find_bucket_collisions` rows of all tables, plus ``(number, node, sketch)`` per line."""
    (sketches, id_bits), tables = _compute_signatures(lines, max_words, fuzzy), range(
        fuzzy.n_tables
    )
    n_passes = min(sketches.n // _LINES_PER_PASS + 1, _MAX_PASSES)
    table_batches = (
        tables[n * len(tables) // n_passes : (n + 1) * len(tables) // n_passes]
        for n in range(n_passes)
    )
    collisions = reduce(
        DataFrame.union,
        [
            _find_bucket_collisions(sketches, id_bits, batch, fuzzy)
            for batch in table_batches
        ],
    )
    return collisions.distinct().unionByName(
        sketches.rows.select("number", "node", "sketch"), allowMissingColumns=True
    )


def _find_bucket_collisions(
    sketches: Stored, id_bits: int, tables: range, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Materialize similar-length ``(number, other)`` pairs for small buckets and ``(number, bucket, count)`` for large ones.

    Most collisions happen by chance, increasingly so as the corpus grows, so sketches are not shuffled here.
    Each member is packed into a long, with the length bin in the high bits and the line id in the low bits.
    """
    member = F.shiftleft(_length_bin(F.col("sketch.length")), id_bits) + F.col("number")
    entries = _build_lsh_entries(
        sketches.rows.withColumn("member", member), tables, fuzzy
    )
    a = F.col("a")
    b = F.col("b")
    is_small = F.size("members") <= _SMALL_BUCKET_LINES
    is_similar_length = F.shiftright(b, id_bits) - F.shiftright(
        a, id_bits
    ) <= _max_length_bin_gap(fuzzy)
    with shared_buckets(
        entries, sketches.n * len(tables), id_bits + _LENGTH_BITS
    ) as buckets:
        bucket_info = F.struct(
            F.xxhash64("bucket", F.lit(tables[0])).alias("bucket"),
            F.size("members").alias("count"),
        )
        bucket_columns = {
            "crowd": F.when(~is_small, bucket_info),
            "partners": F.when(is_small, F.col("members")),
        }
        collisions = buckets.withColumns(bucket_columns).select(
            "crowd", "partners", F.explode("members").alias("a")
        )
        collisions = collisions.select(
            "crowd", "a", F.explode_outer("partners").alias("b")
        ).filter(b.isNull() | (a < b) & is_similar_length)
        line_id, other_id = (packed.bitwiseAND((1 << id_bits) - 1) for packed in (a, b))
        return Stored.of(
            collisions.select(
                line_id.alias("number"), other_id.alias("other"), "crowd.*"
            ).distinct()
        ).rows


def _length_bin(length: Column) -> Column:
    return F.least(
        F.floor(F.log(length) * _CLASSES_PER_LOG), F.lit((1 << _LENGTH_BITS) - 1)
    )


def _max_length_bin_gap(fuzzy: FuzzyDedupConfig) -> int:
    """Return the largest gap between length bins at which two lines can still meet the similarity threshold."""
    if fuzzy.min_percent <= 0:
        return 1 << _LENGTH_BITS
    return math.ceil(math.log(100 / fuzzy.min_percent) * _CLASSES_PER_LOG)


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return ``(node, other, agreeing)`` for the line id pairs whose sketches are similar enough."""
    joined = pairs.join(sketches.toDF("number", "node", "a"), "number").join(
        sketches.toDF("other", "twin", "b"), "other"
    )
    a, b = F.col("a"), F.col("b")
    # Duplicating this expression through pushdown would make the join's generated code too large to JIT-compile.
    joined = with_column_no_pushdown(
        joined.filter(fuzzy.alike_in_length(a.length, b.length)),
        "agreeing",
        count_matching_minhashes(a, b),
    )
    return joined.filter(F.col("agreeing") >= fuzzy.min_agreeing_minima).selectExpr(
        "node", "twin AS other", "agreeing"
    )


def _prune_bucket_members(
    members: DataFrame, sketches: DataFrame, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Drop lines with no candidate match in their bucket from the materialized ``(number, bucket, count)`` rows.

    Buckets too large for a single task are not pruned.
    """
    fits_one_task = F.col("count") <= _ONE_TASK_BUCKET_LINES
    # Spark prunes struct fields differently on each side of a self-join. Flattening lets both sides reuse one shuffle.
    flattened = sketches.select("number", "sketch.*")
    member_sketches = (
        members.filter(fits_one_task)
        .join(flattened, "number")
        .repartition("bucket", "count")
    )
    member_sketches = member_sketches.select(
        *members.columns, F.struct(flattened.columns[1:]).alias("sketch")
    )
    matched = _filter_rows_with_candidate(
        member_sketches, member_sketches, ["bucket", "count"], "number", fuzzy
    )
    return matched.select(members.columns).union(members.filter(~fits_one_task))


def _filter_rows_with_candidate(
    rows: DataFrame,
    others: DataFrame,
    join_keys: list[str],
    unequal_column: str,
    fuzzy: FuzzyDedupConfig,
) -> DataFrame:
    """Keep rows whose ``sketch`` has a candidate match in ``others``. The semi join stops at each row's first match."""
    others = others.toDF(*(f"other_{name}" for name in others.columns))
    conditions = [F.col(name) == F.col(f"other_{name}") for name in join_keys] + [
        F.col(unequal_column) != F.col(f"other_{unequal_column}")
    ]
    return rows.join(
        others,
        [*conditions, fuzzy.could_link(F.col("sketch"), F.col("other_sketch"))],
        "semi",
    )


def _build_candidate_pools(
    members: DataFrame, groups: DataFrame, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return ``(pool, node, group, sketch)`` for lines that share a large bucket with a candidate from another group.

    Near-duplicates of one line fill many buckets. Such a bucket family is merged into one pool when that reduces
    the number of comparisons.
    """
    unresolved = Stored.of(linking.find_unresolved_buckets(members, groups))
    if not unresolved.n:
        return unresolved.rows.selectExpr("bucket AS pool", "node", "group", "sketch")
    bucket_sizes = unresolved.rows.groupBy("family", "bucket").count()
    unpooled_costs = bucket_sizes.groupBy("family").agg(
        F.sum(F.pow("count", 2)).alias("apart")
    )
    pooled_costs = unresolved.rows.groupBy("family").agg(
        F.pow(F.count_distinct("node"), 2).alias("together")
    )
    pools = (
        unpooled_costs.join(pooled_costs, "family")
        .filter("together < apart")
        .selectExpr("family", "family AS pool")
    )
    pooled = skew_safe_join(unresolved.rows, pools, ["family"], "left", stored=True)
    pooled = Stored.of(
        pooled.selectExpr(
            "coalesce(pool, bucket) AS pool", "node", "group", "sketch"
        ).distinct()
    )
    tiled = linking.build_cross_group_tiles(pooled.rows, "pool", F.lit(1 / _TILE_LINES))
    left_rows = tiled.filter("is_left")
    right_rows = tiled.filter("NOT is_left")
    join_sides = (left_rows, right_rows), (right_rows.filter("NOT stray"), left_rows)
    candidates = [
        _filter_rows_with_candidate(rows, others, ["tile"], "group", fuzzy)
        for rows, others in join_sides
    ]
    return reduce(DataFrame.union, candidates).select(pooled.rows.columns).distinct()


def _find_links_in_pools(
    pools: DataFrame, lines: DataFrame, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return ``(src, dst)`` edges between groups that have similar lines in the same materialized pool.

    Lines just below the threshold require pairwise comparison. This runs within tiles of bounded text size, so
    only matches produce rows. Each pair is compared in the first pool it shares, and within a tile a line skips
    a group's remaining members after the first match.
    """
    line_pools = Stored.of(
        pools.groupBy("node", "group", "sketch").agg(
            F.sort_array(F.collect_set("pool")).alias("own")
        )
    )
    if not line_pools.n:
        return line_pools.rows.selectExpr("group AS src", "group AS dst")
    with_texts = Stored.of(
        line_pools.rows.join(_lookup_normalized_texts(line_pools.rows, lines), "node")
    ).rows
    members = with_texts.select("*", F.posexplode("own").alias("at", "pool"))
    members = members.withColumn("earlier", F.slice("own", 1, "at")).drop("own", "at")
    row_weight = F.least(
        F.greatest(F.col("sketch.length") / _TILE_CHARS, F.lit(1 / _TILE_LINES)),
        F.lit(1),
    )
    line = F.struct("node", "group", "sketch", "text", "earlier", "stray")
    is_left = F.col("is_left")
    side_aggs = (
        F.collect_list(F.when(condition, line)).alias(name)
        for name, condition in (("strays", is_left), ("all", ~is_left))
    )
    tiles = (
        linking.build_cross_group_tiles(members, "pool", row_weight)
        .repartition("tile")
        .groupBy("tile")
        .agg(*side_aggs)
    )
    a = F.col("a")

    def append_matching_group(acc: Column, b: Column) -> Column:
        is_new = (~b.stray | (a.node < b.node)) & ~F.array_contains(acc, b.group)
        should_compare = (
            is_new
            & ~F.arrays_overlap(a.earlier, b.earlier)
            & fuzzy.could_link(a.sketch, b.sketch)
        )
        return F.when(
            should_compare & fuzzy.links(a.text, b.text), F.array_append(acc, b.group)
        ).otherwise(acc)

    matched_group = F.explode(
        F.aggregate("all", F.array(a.group), append_matching_group)
    )
    edges = tiles.select(F.explode("strays").alias("a"), "all").select(
        a.group.alias("src"), matched_group.alias("dst")
    )
    with using_settings(pools.sparkSession, _NO_COALESCE_CONF):
        return Stored.of(edges.filter("src != dst").distinct()).rows


def _build_lsh_entries(
    sketches: DataFrame, tables: range, fuzzy: FuzzyDedupConfig
) -> DataFrame:
    """Return ``(key, member)`` per line and LSH table. Tables are numbered with MinHash bands first, then SimHash blocks."""
    bands = [table for table in tables if table < N_BANDS]
    key = band_value("table", bands) if bands else F.lit(None)
    for table, block in enumerate(fuzzy.blocks(F.col("fingerprint")), N_BANDS):
        if table in tables:
            key = F.when(F.col("table") == table, block).otherwise(key)
    entries = sketches.withColumn(
        "table", F.explode(F.sequence(F.lit(tables[0]), F.lit(tables[-1])))
    )
    return entries.select(F.xxhash64("table", key).alias("key"), "member")


def _lookup_normalized_texts(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(node, text)`` with the normalised line for each requested ``node``."""
    return linking.get_member_texts(nodes, lines).select(
        "node", _normalize_line(F.col("line")).alias("text")
    )


def _confirm(pairs: DataFrame, lines: DataFrame, fuzzy: FuzzyDedupConfig) -> DataFrame:
    """Keep the materialized ``(src, dst)`` pairs that meet the edit similarity threshold, shuffling only the texts needed."""
    endpoints = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    texts = Stored.of(_lookup_normalized_texts(endpoints, lines))
    verified_pairs = linking.with_pair_texts(pairs, texts.rows).filter(
        fuzzy.links(F.col("src_text"), F.col("dst_text"))
    )
    with using_settings(pairs.sparkSession, _NO_COALESCE_CONF):
        return Stored.of(verified_pairs.select(pairs.columns)).rows
