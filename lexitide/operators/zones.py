"""Spatial clustering of geographic points by distance threshold."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitide.functions.values import nested_literal
from lexitide.operators.graph.connectivity import connected_components
from lexitide.operators.joins import skew_safe_join
from lexitide.sources.scratch import materialize

EARTH_RADIUS_KM = 6371
_AXES = "xyz"
# Offsets to grid cells up to two steps away. Adjacency is symmetric, so only half are needed.
_NEIGHBOR_OFFSETS = [
    dict(zip(_AXES, offset))
    for offset in product(range(-2, 3), repeat=3)
    if offset > (0, 0, 0)
]
_ROUNDING_TOLERANCE = 1e-9


def with_zone(sites: DataFrame, by: str, max_km: float) -> DataFrame:
    """Add a ``zone`` ID by single-linkage clustering of ``(latitude, longitude)`` rows within each ``by`` group.

    Sites share a zone if they are connected by a path whose edges are each at most ``max_km`` long.
    Points are bucketed into a 3D grid whose cell diagonal is that threshold, so the poles and the date line
    need no special handling. Sites in the same cell are connected without pairwise comparison, however dense
    the cell. A site is compared with another cell's sites only if it is within the threshold of their
    bounding box, and the semi join stops at the first match.
    """
    max_chord = 2 * math.sin(max_km / EARTH_RADIUS_KM / 2)
    cell_size = max_chord / math.sqrt(3) * (1 - _ROUNDING_TOLERANCE)
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    point = _to_xyz_struct(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cell = _to_xyz_struct(
        *(F.floor(point[axis] / cell_size) for axis in _AXES)
    ).withField(by, F.col(by))
    indexed_sites = materialize(sites.withColumns({"point": point, "cube": cell}))

    bound_aggs = {"low": F.min, "high": F.max}
    bounding_boxes = indexed_sites.groupBy(F.col("cube").alias("other")).agg(
        *(
            _to_xyz_struct(*(agg_fn(f"point.{axis}") for axis in _AXES)).alias(name)
            for name, agg_fn in bound_aggs.items()
        )
    )
    exploded = indexed_sites.select(
        "cube",
        "point",
        F.inline(
            nested_literal(_NEIGHBOR_OFFSETS, "array<struct<x: int, y: int, z: int>>")
        ),
    )
    neighbor_cell = _to_xyz_struct(
        *(F.col(f"cube.{axis}") + F.col(axis) for axis in _AXES)
    ).withField(by, F.col("cube")[by])
    nearest_box_point = _to_xyz_struct(
        *(
            F.greatest(f"low.{axis}", F.least(f"high.{axis}", f"point.{axis}"))
            for axis in _AXES
        )
    )
    candidates = skew_safe_join(
        exploded.select("cube", "point", neighbor_cell.alias("other")),
        bounding_boxes,
        ["other"],
        stored=True,
    )
    candidates = candidates.filter(
        _euclidean_distance(F.col("point"), nearest_box_point)
        <= max_chord * (1 + _ROUNDING_TOLERANCE)
    )

    neighbors = indexed_sites.selectExpr("cube AS partner_cube", "point AS partner")
    join_condition = (F.col("other") == F.col("partner_cube")) & (
        _euclidean_distance(F.col("point"), F.col("partner")) <= max_chord
    )
    edges = candidates.join(neighbors, join_condition, "semi").selectExpr(
        "cube AS src", "other AS dst"
    )
    components = connected_components(edges).selectExpr("node AS cube", "component")
    labeled_sites = skew_safe_join(
        indexed_sites, components, ["cube"], "left", stored=True
    )
    return labeled_sites.select(
        *sites.columns, F.coalesce("component", "cube").alias("zone")
    )


def _to_xyz_struct(*values: Column) -> Column:
    return F.struct(*(value.alias(axis) for value, axis in zip(values, _AXES)))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(sum((a[axis] - b[axis]) ** 2 for axis in _AXES))
