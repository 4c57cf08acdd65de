"""Cluster geographic locations by distance (single-linkage clustering).

Locations are converted to 3D Cartesian points, which avoids special cases at the poles and the
date line, and bucketed into cubic grid cells small enough that all points in a cell are
neighbours. Two steps follow, neither of which enumerates the point pairs in a dense area:

* Find edges between cells. Bounding boxes decide most pairs; otherwise the boxes are subdivided
  until the pair is resolved.
* Find connected components. Edges are resolved within tiles, and the few that cross a boundary
  within progressively larger tiles. Geometry bounds the data per tile regardless of input size.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    radians,
    sin,
)

from fluebook.functions.kernels import find_component_roots
from fluebook.operators.combining import union_by_name
from fluebook.sources.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000.0

_AXES = "xyz"
# A cell ID packs three grid coordinates of this many bits, which supports radii down to 11 metres.
_AXIS_BITS = 21
_CELLS_PER_BLOCK = 8
_SMALL_BOX_POINTS = 16
_FIRST_TILE_BITS, _TILE_GROWTH_BITS = 9, 4


def group_nearby(locations: DataFrame, key: str, radius_metres: float) -> DataFrame:
    """Return ``key`` and a ``group`` ID for each location with valid ``latitude``/``longitude``.

    Two locations share a group if they are connected by a path of locations in which each hop has
    a great-circle distance of at most ``radius_metres``.
    """
    max_chord = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    cell_size = 0.999 * max_chord / math.sqrt(len(_AXES))
    if cell_size * 2**_AXIS_BITS <= 2 * EARTH_RADIUS_METRES:
        raise ValueError("the radius must be at least 11 metres")

    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    grid_coords = [
        f"floor(({axis} + {EARTH_RADIUS_METRES}D) / {cell_size}D)" for axis in _AXES
    ]
    points = materialize(
        locations.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .select(
            key,
            *(
                (EARTH_RADIUS_METRES * coord).alias(a)
                for a, coord in unit_vector.items()
            ),
        )
        .withColumn("cell", _pack_coordinates(grid_coords))
    )
    roots = _find_connected_components(_find_linked_cells(points, max_chord, cell_size))
    return _replace_with_roots(
        points.select(key, col("cell").alias("group")), "group", roots
    )


def _find_linked_cells(
    points: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Return the cell pairs (``first``, ``second``) with a pair of points within ``max_chord``."""
    edge_cols = ["first", "second"]
    points = points.select(*_AXES, "cell", array("cell").alias("box"))
    pairs = _prune_box_pairs(
        _find_nearby_cells(_compute_bounding_boxes(points), max_chord, cell_size),
        max_chord,
    )
    edges = []
    while True:
        edges.append(pairs.filter("certain").select(*edge_cols).distinct())
        unresolved = pairs.filter("NOT certain").join(edges[-1], edge_cols, "left_anti")
        if unresolved.isEmpty():
            return union_by_name(edges)
        boxes_to_split = (
            unresolved.select(explode(array("a", "b"))).distinct().select("col.*")
        )
        points = _split_boxes(points, boxes_to_split)
        child_boxes = _compute_bounding_boxes(points).selectExpr(
            "slice(box, 1, size(box) - 1)", "struct(*)"
        )
        child_pairs = (
            unresolved.selectExpr("a.box AS whole_a", "b.box AS whole_b")
            .join(child_boxes.toDF("whole_a", "a"), "whole_a")
            .join(child_boxes.toDF("whole_b", "b"), "whole_b")
        )
        pairs = _prune_box_pairs(child_pairs, max_chord)


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Compute each box's point count and bounds. A box ID is its cell plus its subdivision path."""
    bounds = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    )
    return points.groupBy("cell", "box").agg(count("*").alias("size"), *bounds)


def _find_nearby_cells(
    boxes: DataFrame, max_chord: float, cell_size: float
) -> DataFrame:
    """Pair each cell ``a`` with the higher-ID cells ``b`` in range of its 8 x 8 x 8 cell block."""

    def block_index_sql(coord: str) -> str:
        return f"floor(({coord}) / {cell_size * _CELLS_PER_BLOCK}D)"

    left = boxes.selectExpr(
        "struct(*) AS a", *(f"{block_index_sql(f'min_{a}')} AS {a}" for a in _AXES)
    )
    right = boxes.selectExpr("struct(*) AS b")
    for axis in _AXES:
        lower = f"b.min_{axis} - {max_chord + cell_size}D"
        upper = f"b.max_{axis} + {max_chord}D"
        blocks = expr(f"sequence({block_index_sql(lower)}, {block_index_sql(upper)})")
        right = right.withColumn(axis, explode(blocks))
    return left.join(right, list(_AXES)).filter("a.cell < b.cell")


def _prune_box_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Drop box pairs more than ``max_chord`` apart and flag those fully in range as ``certain``."""
    min_dist_sq = " + ".join(
        f"pow(greatest(a.min_{a} - b.max_{a}, b.min_{a} - a.max_{a}, 0D), 2)"
        for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(a.max_{a} - b.min_{a}, b.max_{a} - a.min_{a}), 2)" for a in _AXES
    )
    candidates = pairs.filter(f"{min_dist_sq} <= {max_chord**2}D")
    flagged = candidates.withColumn(
        "certain", expr(f"{max_dist_sq} <= {max_chord**2}D")
    )
    unresolved_box_exprs = (f"if(certain, NULL, {box}) AS {box}" for box in "ab")
    return materialize(
        flagged.selectExpr(
            "a.cell AS first", "b.cell AS second", "certain", *unresolved_box_exprs
        )
    )


def _split_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign the points in ``boxes`` to child boxes: four per axis, or one per point if few."""
    num_splits = f"if(size <= {_SMALL_BOX_POINTS}, {2**_AXIS_BITS}, 4)"
    child_coords = [
        f"least(floor(coalesce(try_divide({a} - min_{a}, max_{a} - min_{a}), 0) * {num_splits}), "
        f"{num_splits} - 1)"
        for a in _AXES
    ]
    box_points = points.join(boxes, ["cell", "box"])
    child_box = array_append("box", _pack_coordinates(child_coords)).alias("box")
    return materialize(box_points.select(*_AXES, "cell", child_box))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``cell`` to its ``root``, the smallest cell ID in its connected component."""

    def find_tile_roots(tile: pa.Table) -> pa.Table:
        cell, root = find_component_roots(
            tile["first"].to_numpy(), tile["second"].to_numpy()
        )
        return pa.table({"cell": cell, "root": root}).filter(cell != root)

    roots = None
    for bits in range(_FIRST_TILE_BITS, _AXIS_BITS + 1, _TILE_GROWTH_BITS):
        tile_mask = sum(
            (2**_AXIS_BITS - 2**bits) << (i * _AXIS_BITS) for i in range(len(_AXES))
        )
        same_tile = expr(f"first & {tile_mask} = second & {tile_mask}")
        tile_edges = edges.filter(same_tile).withColumn(
            "tile", expr(f"first & {tile_mask}")
        )
        tile_roots = materialize(
            tile_edges.groupBy("tile").applyInArrow(
                find_tile_roots, "cell long, root long"
            )
        )
        roots = (
            tile_roots
            if roots is None
            else _replace_with_roots(roots, "root", tile_roots).unionByName(tile_roots)
        )
        cross_edges = edges.filter(~same_tile)
        if cross_edges.isEmpty():
            break
        edges = materialize(
            _replace_with_roots(
                _replace_with_roots(cross_edges, "first", tile_roots),
                "second",
                tile_roots,
            ).distinct()
        )
    return roots


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each cell ID in ``column`` with its component root, if it has one."""
    joined = df.join(roots.select("cell", "root").toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _pack_coordinates(coordinates: list[str]) -> Column:
    shifted = (
        f"shiftleft({coord}, {i * _AXIS_BITS})" for i, coord in enumerate(coordinates)
    )
    return expr(" + ".join(shifted))
