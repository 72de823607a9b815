"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

LSH bands over the full MinHash values generate candidates. A signature keeps only the low bits of each value,
packed into a few longs, so it is cheap to shuffle with every candidate; a popcount over two signatures estimates
their Jaccard similarity. Texts are fetched only for candidates that pass, and matches are verified on the full
shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.llm import linking
from lexitide.llm.arrays import (
    Words,
    to_list_array,
    bounded_slices,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    matrix_to_list_array,
    run_start_mask,
    segment_sums,
    window_hashes,
)
from lexitide.llm.documents import SLICE_BYTES, map_texts, text_or_empty
from lexitide.llm.linking import Stored
from lexitide.llm.tile_tasks import union_sets, map_tiles
from lexitide.operators.joins import with_group_totals

_LINKS_SCHEMA = "src binary, dst binary"
_MARGIN_STDDEVS = 5
_TILE_DOCUMENTS, _TILE_SHINGLES = 1000, 500_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about two in a million for a pair exactly at the threshold,
    and far lower for more similar pairs. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "a minimum keeps 1, 2, 4 or 8 bits, and a signature fills whole longs"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, as a ragged array."""
        words = Words.split(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        # Zero-pad texts with too few words so that they produce one shingle.
        padded_offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, self.shingle_words), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
            words.distinct
        )[words.codes]
        shingles, offsets = window_hashes(padded, padded_offsets, self.shingle_words)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][word_counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))

    def sketch(self, texts: pa.Array) -> list:
        """Return the shingle count, packed signature and LSH band keys of each text."""
        shingles, offsets = self.shingle_sets(texts)
        has_shingles = np.diff(offsets) > 0
        hash_halves = mix64(shingles).view(np.uint32).reshape(-1, 2).T.copy()
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            1 << 32, size=(2, self.permutations), dtype=np.uint32
        )
        minhashes = np.zeros((len(texts), self.permutations), np.uint64)
        permuted = np.empty(len(shingles), np.uint32)
        for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
            np.multiply(hash_halves[i % 2], multiplier, out=permuted)
            permuted += increment
            minhashes[has_shingles, i] = np.minimum.reduceat(
                permuted, offsets[:-1][has_shingles]
            )
        # The low bits of a product depend on only a few bits of the shingle, so rehash to make them uniform.
        minhashes = mix64(
            minhashes | np.arange(self.permutations, dtype=np.uint64) << np.uint64(32)
        )

        low_bits = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )
        banded = minhashes[:, : self.permutations - self.permutations % self.band_rows]
        band_keys = banded.reshape(len(texts), -1, self.band_rows).sum(axis=2)
        return [
            np.diff(offsets),
            matrix_to_list_array(signatures.view(np.int64)),
            matrix_to_list_array(band_keys.view(np.int64)),
        ]

    def estimate(self, n_mismatches):
        """Estimate Jaccard similarity from the number of mismatched MinHash values, correcting for low-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (1 - n_mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def could_link(self, n_mismatches, size_a, size_b):
        """Return whether two sets are a candidate pair, based on their signatures and sizes. Accepts columns or arrays."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        is_similar_size = (100 * size_a >= self.min_percent * size_b) & (
            100 * size_b >= self.min_percent * size_a
        )
        return is_similar_size & (
            self.estimate(n_mismatches) >= threshold - _MARGIN_STDDEVS * stddev
        )

    def links(
        self, n_shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        return 100 * n_shared >= self.min_percent * (size_a + size_b - n_shared)

    def differing_in_columns(self, a: Column, b: Column) -> Column:
        """Count mismatched MinHash values: XOR the signatures, OR each value's bits into its lowest bit, then popcount."""

        def count_mismatches(word: Column) -> Column:
            folded = reduce(
                lambda acc, x: acc.bitwiseOR(x),
                (F.shiftright(word, shift) for shift in range(self.bits)),
            )
            return F.bit_count(folded.bitwiseAND(self._lowest_bits))

        return sum(
            count_mismatches(a[index].bitwiseXOR(b[index]))
            for index in range(self.permutations * self.bits // 64)
        )

    def differing_in_arrays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        folded = reduce(np.bitwise_or, ((a ^ b) >> shift for shift in range(self.bits)))
        return np.bitwise_count((folded & self._lowest_bits).view(np.uint64)).sum(
            axis=-1
        )

    @property
    def _lowest_bits(self) -> int:
        return (
            -1
            if self.bits == 1
            else sum(1 << shift for shift in range(0, 64, self.bits))
        )


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Each text is lowercased (A-Z only), split on ASCII whitespace and reduced to its set of word shingles. A text
    shorter than the shingle size yields one shingle. ``component_id`` is the minimum id in the row's connected
    component, and ``kept`` is true when it equals the row's own id.

    Null, empty or blank text has no shingles and matches nothing. Rows with the same id are compared like any
    others, so duplicate rows get identical results. ``component_id`` is null only if the component has no
    non-null id. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, minhash).drop("node", "group")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`cluster_near_duplicates`.

    The row with the minimum id is kept. Ties are broken by content hash, and identical rows are reduced to one.
    """
    min_id_rows = _assign_clusters(docs, minhash).filter("kept")
    representatives = min_id_rows.groupBy("group", "doc_id").agg(
        F.min("node").alias("node"), F.count("*").alias("rivals")
    )
    representatives = Stored.of(
        representatives.select(F.struct("node", "doc_id").alias("key"), "rivals")
    ).rows
    rows = docs.select(
        F.struct("*").alias("row"), F.struct(_node_id(), "doc_id").alias("key")
    )
    deduped = rows.join(representatives.filter("rivals = 1"), "key", "semi").select(
        "row"
    )
    if (ties := Stored.of(representatives.filter("rivals > 1"))).n:
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped = deduped.union(
            ties.screen(rows, "key")
            .groupBy("key")
            .agg(min_hash_row)
            .join(ties.rows, "key")
            .select("row")
        )
    return deduped.select("row.*")


def _node_id() -> Column:
    return linking.content_hash(text_or_empty()).alias("node")


def _assign_clusters(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    sketch_schema = "n_shingles long, signature array<long>, buckets array<long>"
    sketches = Stored.of(
        map_texts(docs, lambda: minhash.sketch, sketch_schema, ["doc_id", _node_id()])
    ).rows
    items = sketches.filter("n_shingles > 0").selectExpr(
        "node", "(n_shingles, signature) AS sketch", "buckets"
    )
    groups = _cluster_similar_texts(
        Stored.of(items.distinct()).rows,
        docs.select(_node_id(), text_or_empty().alias("text")),
        minhash,
    )

    doc_groups = Stored.of(
        linking.with_group(sketches.select("node", "doc_id", "n_shingles"), groups)
    ).rows
    with_min_id = with_group_totals(doc_groups, ["group"], least=F.min("doc_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(
        F.col("doc_id")
    )
    is_representative = F.col("doc_id").eqNullSafe(component_id)
    return with_min_id.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
        "node",
        "group",
    )


def _cluster_similar_texts(
    items: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    members = linking.build_bucket_members(items)
    member_texts = Stored.of(linking.get_member_texts(members, texts)).rows

    sketch = F.col("sketch")
    pivot_sketch = F.col("pivot.sketch")
    n_mismatches = minhash.differing_in_columns(
        sketch.signature, pivot_sketch.signature
    )
    pairs = linking.build_pivot_pairs(
        members,
        minhash.could_link(n_mismatches, sketch.n_shingles, pivot_sketch.n_shingles),
        member_texts,
    )
    groups = linking.find_connected_groups(
        pairs.mapInArrow(partial(_verify_pairs, minhash), _LINKS_SCHEMA)
    )

    families = Stored.of(
        linking.find_unresolved_buckets(members, groups).drop("bucket").distinct()
    )
    if not families.n:
        return groups
    unresolved_texts = member_texts.join(families.rows, "node", "semi")
    candidates = Stored.of(
        families.rows.join(
            _filter_by_shared_shingles(unresolved_texts, minhash), "node"
        )
    )
    row_weight = F.greatest(
        F.lit(1 / _TILE_DOCUMENTS), sketch.n_shingles / _TILE_SHINGLES
    )
    tiled = linking.build_cross_group_tiles(candidates.rows, "family", row_weight)
    tiled = tiled.select("tile", "is_left", "group", "sketch.signature", "text")
    return linking.merge_groups(
        groups, map_tiles(tiled, partial(_verify_tiles, minhash), _LINKS_SCHEMA)
    )


def _filter_by_shared_shingles(
    member_texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Drop texts that cannot meet the similarity threshold because too many of their shingles appear in no other text.

    Pages that share only a template or a passage inflate buckets; this filter removes them at linear cost.
    """
    indexed = Stored.of(
        member_texts.withColumn("number", F.monotonically_increasing_id())
    ).rows

    def extract_shingles(texts: pa.Array) -> list:
        hashes, offsets = minhash.shingle_sets(texts)
        return [np.diff(offsets), to_list_array(hashes.view(np.int64), offsets)]

    shingle_sets = map_texts(
        indexed, lambda: extract_shingles, "size long, shingles array<long>", ["number"]
    )
    shingles = shingle_sets.select(
        "number", "size", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*"), F.min("number"), F.min("size")
    )
    unique_counts = (
        doc_frequencies.toDF("shingle", "n", "number", "size")
        .filter("n = 1")
        .groupBy("number", "size")
        .count()
    )
    below_threshold = unique_counts.filter(
        100 * F.col("count") > (100 - minhash.min_percent) * F.col("size")
    )
    return indexed.join(below_threshold, "number", "anti").drop("number")


def _verify_pairs(
    minhash: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_bytes = pc.add(
            pc.binary_length(batch["src_text"]), pc.binary_length(batch["dst_text"])
        )
        for row_slice in bounded_slices(pair_bytes.to_numpy(), SLICE_BYTES):
            pairs = batch[row_slice]
            texts = (
                pa.concat_arrays([pairs["src_text"], pairs["dst_text"]])
                .cast(pa.string())
                .dictionary_encode()
            )
            shingles, offsets = minhash.shingle_sets(texts.dictionary)
            shingle_sets, (src, dst) = np.split(
                shingles, offsets[1:-1]
            ), texts.indices.to_numpy().reshape(2, -1)
            n_shared = np.array(
                [
                    len(
                        np.intersect1d(
                            shingle_sets[a], shingle_sets[b], assume_unique=True
                        )
                    )
                    for a, b in zip(src, dst)
                ]
            )
            is_match = minhash.links(
                n_shared, np.diff(offsets)[src], np.diff(offsets)[dst]
            )
            yield pairs.select(["src", "dst"]).filter(is_match)


def _verify_tiles(
    minhash: MinHashConfig, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    tile_starts = np.flatnonzero(run_start_mask(rows["tile"].to_numpy())).tolist()
    for start, end in zip(tile_starts, [*tile_starts[1:], len(rows)]):
        yield _verify_tile(minhash, rows[start:end])


def _verify_tile(minhash: MinHashConfig, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return edges between matching groups in one tile, using union-find to skip groups that are already merged."""
    shingles, offsets = minhash.shingle_sets(tile["text"].cast(pa.string()))
    sizes = np.diff(offsets)
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)
    encoded_groups = tile["group"].dictionary_encode()
    groups = encoded_groups.indices.to_numpy()
    roots = np.arange(len(encoded_groups.dictionary))
    in_left_set = np.zeros(len(shingle_ids), bool)
    right_rows = np.flatnonzero(~is_left)
    for left_row in np.flatnonzero(is_left):
        candidates = right_rows[roots[groups[right_rows]] != roots[groups[left_row]]]
        n_mismatches = minhash.differing_in_arrays(
            signatures[left_row], signatures[candidates]
        )
        candidates = candidates[
            minhash.could_link(n_mismatches, sizes[left_row], sizes[candidates])
        ]
        in_left_set[shingle_ids[offsets[left_row] : offsets[left_row + 1]]] = True
        n_shared = segment_sums(
            in_left_set[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        in_left_set[shingle_ids[offsets[left_row] : offsets[left_row + 1]]] = False
        matched_groups = groups[
            candidates[minhash.links(n_shared, sizes[left_row], sizes[candidates])]
        ]
        union_sets(
            roots, np.full_like(matched_groups, groups[left_row]), matched_groups
        )
    edges = pa.record_batch(
        {"src": encoded_groups.dictionary, "dst": encoded_groups.dictionary.take(roots)}
    )
    return edges.filter(roots != np.arange(len(roots)))
