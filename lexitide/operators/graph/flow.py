"""Vectorized score propagation along weighted edges, using packed arrays instead of one row per edge.

Nodes are numbered from 0 and assigned to blocks round-robin. A *tile* holds the edges from one block to another,
so the edges of a high-degree node are spread over a whole row or column of tiles. Tiles are packed once and stay
in their partitions; each step shuffles one array of scores to each tile and one array of partial sums back.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.operators.placement import (
    materialize_by_partition_id,
    group_by_partition_id,
)

TILE_EDGES = 3_000_000
_MIN_BLOCKS = 2

_BLOCKS_SCHEMA = "block INT, scores BINARY"


@dataclass(frozen=True)
class Flow:
    """A graph's transition matrix, materialized as tiles."""

    tiles: DataFrame
    n_nodes: int
    n_blocks: int

    @classmethod
    def of(cls, transitions: DataFrame, n_nodes: int, n_edges: int) -> "Flow":
        """Build tiles from ``(src, dst, share)`` rows; ``share`` is the fraction of the score sent along the edge."""
        n_blocks = max(math.ceil(math.sqrt(n_edges / TILE_EDGES)), _MIN_BLOCKS)

        def pack_tile(edges: pa.Table) -> pa.Table:
            order = np.argsort(
                edges["dst"].to_numpy().astype(np.int64) << 32 | edges["src"].to_numpy()
            )
            packed = {
                name: [edges[name].to_numpy()[order].tobytes()]
                for name in ("src", "dst", "share")
            }
            return pa.table({"tile": edges["tile"][:1], **packed})

        tile_expr = f"int(src % {n_blocks} * {n_blocks} + dst % {n_blocks}) AS tile"
        offset_exprs = (
            f"int({endpoint} DIV {n_blocks}) AS {endpoint}"
            for endpoint in ("src", "dst")
        )
        edges = group_by_partition_id(
            transitions.selectExpr(
                tile_expr, *offset_exprs, "coalesce(double(share), 0d) AS share"
            ),
            "tile",
            n_blocks**2,
        )
        tiles = edges.applyInArrow(
            pack_tile, "tile INT, src BINARY, dst BINARY, share BINARY"
        )
        return cls(
            materialize_by_partition_id(tiles, "tile", n_blocks**2), n_nodes, n_blocks
        )

    def advance(self, scores: DataFrame, n_steps: int) -> DataFrame:
        """Return ``(node, score)`` for all nodes after ``n_steps`` of ``score = 1 + sum(incoming contributions)``."""
        n_blocks = self.n_blocks
        block_size = math.ceil(self.n_nodes / self.n_blocks)

        def serialize_block(block_id: int, values: np.ndarray) -> pa.Table:
            return pa.table(
                {
                    "block": pa.array([block_id], pa.int32()),
                    "scores": [values.tobytes()],
                }
            )

        def pack_scores(nodes: pa.Table) -> pa.Table:
            values = np.zeros(block_size)
            values[nodes["node"].to_numpy() // n_blocks] = nodes["score"].to_numpy()
            return serialize_block(nodes["block"][0].as_py(), values)

        def propagate_scores(
            key: tuple[pa.Scalar, ...], tile: pa.Table, src_scores: pa.Table
        ) -> pa.Table:
            if not len(tile):
                return serialize_block(key[0].as_py() % n_blocks, np.zeros(block_size))
            src, dst = (
                np.frombuffer(tile[endpoint][0].as_buffer(), np.int32)
                for endpoint in ("src", "dst")
            )
            contributions = np.frombuffer(src_scores["scores"][0].as_buffer())[
                src
            ] * np.frombuffer(tile["share"][0].as_buffer())
            return serialize_block(
                key[0].as_py() % n_blocks, np.bincount(dst, contributions, block_size)
            )

        def compute_scores(partial_sums: pa.Table) -> np.ndarray:
            return 1 + sum(
                np.frombuffer(partial_sum.as_buffer())
                for partial_sum in partial_sums["scores"]
            )

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            return serialize_block(
                partial_sums["block"][0].as_py(), compute_scores(partial_sums)
            )

        def unpack_scores(partial_sums: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "node": np.arange(block_size) * n_blocks
                    + partial_sums["block"][0].as_py(),
                    "score": compute_scores(partial_sums),
                }
            )

        outgoing_tiles = F.expr(
            f"explode(sequence(block * {n_blocks}, (block + 1) * {n_blocks} - 1)) AS tile"
        )
        scores_by_block = group_by_partition_id(
            scores.withColumn("block", (F.col("node") % n_blocks).cast("int")),
            "block",
            n_blocks,
        )
        for step in range(n_steps):
            blocks = scores_by_block.applyInArrow(
                merge_partial_sums if step else pack_scores, _BLOCKS_SCHEMA
            )
            scores_by_tile = group_by_partition_id(
                blocks.select(outgoing_tiles, "scores"), "tile", n_blocks**2
            )
            # Re-alias the columns so Spark can disambiguate repeated uses of the tiles in one plan.
            tiles = self.tiles.toDF(*self.tiles.columns).groupBy("tile")
            scores_by_block = group_by_partition_id(
                tiles.cogroup(scores_by_tile).applyInArrow(
                    propagate_scores, _BLOCKS_SCHEMA
                ),
                "block",
                n_blocks,
            )
        return scores_by_block.applyInArrow(
            unpack_scores, "node BIGINT, score DOUBLE"
        ).filter(F.col("node") < self.n_nodes)
