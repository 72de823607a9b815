"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates the vector with three fast Hadamard transforms with random sign flips, and returns the
nearest signed axis. A hash table combines several such hashes. In each table a vector is indexed in one primary
bucket and also probes the next most likely ones. Probes are first shuffled with a 128-bit SimHash signature;
the full vector is only sent to buckets where an indexed vector has a similar signature.

Candidate pairs are never materialized as rows. They are verified inside tiles of bounded size, and each task
emits only the link count per vector and enough links to preserve the connected components.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.llm import linking
from lexitide.llm.arrays import (
    bounded_slices,
    from_raw_bytes,
    list_offsets,
    concat_ranges,
    raw_bytes,
    matrix_to_list_array,
    run_start_mask,
    segment_sums,
)
from lexitide.llm.linking import Stored
from lexitide.llm.tile_tasks import union_sets, map_tiles
from lexitide.operators.joins import skew_safe_join, with_group_totals

_TRANSFORMS = 3
_SIGNATURE_BITS = 128
_MARGIN_STDDEVS = 5
_TILE_VECTORS = 512
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeConfig:
    """Cosine similarity threshold and LSH search parameters.

    Each table has ``(2 * dimensions) ** hashes`` buckets per label. Increase ``hashes``, along with ``tables``
    and ``probes``, when a label has many times more vectors than buckets.
    """

    min_cosine: float = 0.93
    tables: int = 8
    hashes: int = 2
    probes: int = 6
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys as ``[vector, table, probe]``, primary first, padded with -1 if probes exceed buckets."""
        rotated = self.rotate(vectors)
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., : self.probes]
        nearest = np.take_along_axis(rotated, axes, -1)
        vertices = 2 * axes + (nearest < 0)
        costs = (np.abs(nearest[..., :1]) - np.abs(nearest)) ** 2

        keys = vertices[:, :, 0]
        total_cost = costs[:, :, 0]
        for hash_idx in range(1, self.hashes):
            keys = (
                keys[..., None] * 2 * rotated.shape[-1] + vertices[:, :, hash_idx, None]
            ).reshape(*keys.shape[:2], -1)
            total_cost = (total_cost[..., None] + costs[:, :, hash_idx, None]).reshape(
                keys.shape
            )
            best = np.argsort(total_cost, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, -1)
            total_cost = np.take_along_axis(total_cost, best, -1)
        return np.pad(
            keys, [(0, 0), (0, 0), (0, self.probes - keys.shape[2])], constant_values=-1
        )

    def sketches(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's SimHash signature, with one bit per random hyperplane.

        Two vectors differ in a given bit with probability ``angle / pi``.
        """
        planes = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], _SIGNATURE_BITS)
        )
        offsets = np.arange(len(vectors) + 1) * _SIGNATURE_BITS // 8
        return from_raw_bytes(pa.binary(), np.packbits(vectors @ planes > 0), offsets)

    @property
    def max_differing_bits(self) -> int:
        """Hamming distance cutoff for signatures. A pair at ``min_cosine`` exceeds it with probability about 1e-6."""
        p_diff = math.acos(self.min_cosine) / math.pi
        return math.ceil(
            _SIGNATURE_BITS * p_diff
            + _MARGIN_STDDEVS * math.sqrt(_SIGNATURE_BITS * p_diff * (1 - p_diff))
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad vectors to a power-of-two length and return their rotations as ``[vector, table, hash, axis]``."""
        padded_dim = 1 << (vectors.shape[1] - 1).bit_length()
        signs = np.random.default_rng(self.seed).choice(
            [-1.0, 1.0], (_TRANSFORMS, padded_dim, self.tables, self.hashes, 1)
        )
        rotated = np.zeros(
            (padded_dim, self.tables, self.hashes, len(vectors)), np.float32
        )
        rotated[: vectors.shape[1]] = vectors.T[:, None, None]
        for sign_flips in (signs * padded_dim**-0.5).astype(np.float32):
            rotated *= sign_flips
            for level in range(padded_dim.bit_length() - 1):
                low, high = rotated.reshape(1 << level, 2, -1).swapaxes(0, 1)
                low[:], high[:] = low + high, low - high
        return np.ascontiguousarray(rotated.swapaxes(0, 3))


def cluster_embeddings(
    embeddings: DataFrame, search: CrossPolytopeConfig = CrossPolytopeConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding, label)`` row.
    Rows with the same label and dimension are linked if LSH finds the pair and their cosine similarity, in double
    precision, is at least ``min_cosine``; identical vectors are always linked. ``component_id`` is the minimum id
    in the connected component, and ``kept`` is true when it equals the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or
    non-finite value. Rows with null or duplicate ids still count as separate vectors; ``component_id`` is null
    only if the component has no non-null id. Other columns are ignored. Empty input produces empty output.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    node = F.when(
        is_valid, linking.content_hash(F.to_json(F.struct("label", "embedding")))
    )
    blocking_key = F.xxhash64("label", F.size(vector))
    rows = Stored.of(
        embeddings.select(
            "vec_id", node.alias("node"), blocking_key.alias("space"), "embedding"
        )
    ).rows

    nodes = (
        rows.filter("node IS NOT NULL")
        .groupBy("node", "space", "embedding")
        .agg(F.count("*").alias("copies"))
    )
    hashed_schema = f"{nodes.schema.toDDL()}, keys array<long>, sketch binary"
    nodes = Stored.of(
        nodes.mapInArrow(partial(_add_buckets, search), hashed_schema)
    ).rows
    links = Stored.of(_find_links(nodes, search)).rows
    components = linking.find_connected_groups(
        links.filter("node != root").selectExpr("node AS src", "root AS dst")
    )

    link_counts = links.select("node", "n_links").union(
        nodes.selectExpr("node", "copies - 1")
    )
    node_stats = linking.with_group(
        link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")), components
    )
    joined = Stored.of(
        skew_safe_join(rows.select("vec_id", "node"), node_stats, ["node"], stored=True)
    ).rows
    clustered = with_group_totals(joined, ["group"], component_id=F.min("vec_id"))
    invalid_rows = rows.filter("node IS NULL").selectExpr("vec_id", "0L", "vec_id")
    assignments = clustered.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    return assignments.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _find_links(nodes: DataFrame, search: CrossPolytopeConfig) -> DataFrame:
    """Find similar nodes and return partial ``(node, root, n_links)`` results, with multiple rows per node."""
    probes = nodes.select(
        "node", "space", "sketch", F.posexplode("keys").alias("slot", "key")
    ).filter("key != -1")
    table = F.expr(f"int(slot DIV {search.probes})")
    is_primary = F.col("slot") % search.probes == 0
    bucketed = probes.withColumns(
        {"table": table, "bucket": F.xxhash64("space", table, "key")}
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        F.count("*").alias("visitors"), F.count_if(is_primary).alias("residents")
    )
    bucketed = skew_safe_join(
        bucketed,
        bucket_sizes.filter(F.col("visitors") > _TILE_VECTORS),
        ["bucket"],
        "left",
        stored=True,
    )
    probe_splits, index_splits = (
        F.coalesce(side, F.lit(1)) / _TILE_VECTORS for side in ("visitors", "residents")
    )
    tiled = linking.tiles(
        bucketed, "bucket", F.lit(True), probe_splits, is_primary, index_splits
    )

    candidate_schema = "tile long, is_left boolean, table int, node binary"
    candidates = map_tiles(
        tiled.select("tile", "is_left", "table", "node", "sketch"),
        partial(_filter_candidates, search),
        candidate_schema,
    )
    with_vectors = candidates.join(nodes.drop("space", "sketch"), "node")
    return map_tiles(
        with_vectors,
        partial(_verify_candidates, search),
        "node binary, root binary, n_links long",
    )


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ``(rows, vectors)`` per embedding length, scaling vectors by a power of two so squares cannot overflow."""
    dims = np.diff(list_offsets(rows["embedding"]))
    for dim in np.unique(dims):
        group = rows.filter(dims == dim)
        vectors = (
            group["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        yield group, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _add_buckets(
    search: CrossPolytopeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            np.diff(list_offsets(batch["embedding"])) * search.tables * search.hashes
        )
        for chunk in bounded_slices(sizes, _VALUES_PER_BATCH):
            for rows, vectors in _group_by_dimension(batch[chunk]):
                keys = matrix_to_list_array(
                    search.buckets(vectors).reshape(len(rows), -1)
                )
                yield rows.append_column("keys", keys).append_column(
                    "sketch", search.sketches(vectors)
                )


def _filter_candidates(
    search: CrossPolytopeConfig, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Keep rows paired with a different node whose signature is within the Hamming distance cutoff."""
    signatures = (
        raw_bytes(tiles["sketch"].cast(pa.binary()))[0]
        .view(np.uint64)
        .reshape(len(tiles), -1)
    )
    nodes = tiles["node"].dictionary_encode().indices.to_numpy()
    is_candidate = np.zeros(len(tiles), bool)
    for a, b in _iter_candidate_pairs(tiles, _VALUES_PER_BATCH):
        hamming_distance = sum(
            np.bitwise_count(word[a] ^ word[b]) for word in signatures.T
        )
        is_close = (hamming_distance <= search.max_differing_bits) & (
            nodes[a] != nodes[b]
        )
        is_candidate[a[is_close]] = is_candidate[b[is_close]] = True
    yield tiles.drop_columns("sketch").filter(is_candidate)


def _verify_candidates(
    search: CrossPolytopeConfig, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in _group_by_dimension(tiles):
        node_ids, nodes = np.unique(
            rows["node"].to_numpy(zero_copy_only=False), return_inverse=True
        )
        norms = np.linalg.norm(vectors, axis=1)
        copies = rows["copies"].to_numpy()
        roots = np.arange(len(node_ids))
        n_links = np.zeros(len(node_ids), np.int64)
        for a, b in _iter_unique_candidate_pairs(
            rows, nodes, search, _VALUES_PER_BATCH // vectors.shape[1] + 1
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= search.min_cosine
            )
            a, b = a[is_match], b[is_match]
            np.add.at(n_links, nodes[a], copies[b])
            np.add.at(n_links, nodes[b], copies[a])
            union_sets(roots, nodes[a], nodes[b])
        yield pa.record_batch(
            {"node": node_ids, "root": node_ids[roots], "n_links": n_links}
        ).filter(n_links > 0)


def _iter_candidate_pairs(
    rows: pa.RecordBatch, pairs_per_batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all (probe, indexed vector) pairs within each tile, in bounded batches."""
    is_left = rows["is_left"].to_numpy(zero_copy_only=False)
    is_tile_start = run_start_mask(rows["tile"].to_numpy())
    tile_starts = np.flatnonzero(is_tile_start)
    probe_rows = np.flatnonzero(is_left)
    tile_idx = (is_tile_start.cumsum() - 1)[probe_rows]
    n_indexed = segment_sums(~is_left, np.append(tile_starts, len(rows)))[tile_idx]
    for chunk in bounded_slices(n_indexed, pairs_per_batch):
        yield np.repeat(probe_rows[chunk], n_indexed[chunk]), concat_ranges(
            tile_starts[tile_idx[chunk]], n_indexed[chunk]
        )


def _iter_unique_candidate_pairs(
    rows: pa.RecordBatch,
    nodes: np.ndarray,
    search: CrossPolytopeConfig,
    pairs_per_batch: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs, deduplicated across tables and tiles.

    Two vectors can collide in every table, in the primary bucket of either one. Each row carries all its bucket
    keys, so a tile can decide locally whether to emit a pair: only in the first table where the pair collides,
    and, if each probes the other's primary bucket there, only with the smaller node on the probe side.
    """
    keys = (
        rows["keys"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), search.tables, search.probes)
    )
    table = rows["table"].to_numpy()

    def probes_primary(
        a: np.ndarray, b: np.ndarray, table_idx: np.ndarray | int
    ) -> np.ndarray:
        return (keys[a, table_idx] == keys[b, table_idx, :1]).any(axis=1)

    for a, b in _iter_candidate_pairs(rows, pairs_per_batch):
        for prior_table in range(search.tables - 1):
            is_unseen = (table[a] <= prior_table) | ~(
                probes_primary(a, b, prior_table) | probes_primary(b, a, prior_table)
            )
            a, b = a[is_unseen], b[is_unseen]
        is_canonical = (nodes[a] < nodes[b]) | ~probes_primary(b, a, table[a])
        yield a[is_canonical], b[is_canonical]
