"""Line layers cut into the tiles of the web map pyramid.

At zoom z the web Mercator square has 2^z by 2^z tiles, counted from its north-west corner.
Each line is cut where it crosses a tile edge, in its own row and without a shuffle; the only
shuffle brings the features of a tile together, and one tile is all that a task holds at once.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.functions import geometry as G
from calmzone.functions.crs import SPHERE_RADIUS
from calmzone.operators import grid
from calmzone.sources import vectortile

WORLD = 2 * math.pi * SPHERE_RADIUS
#: Parts of a tile's width below which a place counts as on the edge, and a stretch as a point.
TOUCH = 1e-9
TILE = ["zoom", "tile_x", "tile_y"]


def _in_tiles(parts: Column, zoom: Column) -> Column:
    """Web Mercator vertices as places in the pyramid: column and row, with the way across as fraction."""
    n = F.pow(F.lit(2.0), zoom)
    onto_edge = lambda v: F.when(F.abs(v - F.rint(v)) < TOUCH, F.rint(v)).otherwise(v)
    scaled = G.map_points(parts, lambda p: F.struct(((0.5 + p["x"] / WORLD) * n).alias("x"), ((0.5 - p["y"] / WORLD) * n).alias("y")))
    return G.map_points(scaled, lambda p: F.struct(onto_edge(p["x"]).alias("x"), onto_edge(p["y"]).alias("y")))


def cut_by_tile(lines: DataFrame, zooms: list[int]) -> DataFrame:
    """Each line (``geom`` in EPSG:3857) once per tile that holds some length of it.

    ``geom`` becomes ``zoom, tile_x, tile_y`` and ``stretches``, the straight stretches inside in
    order, in parts of the tile's width from its north-west corner. A stretch along an edge
    belongs to the tile east or south of it; what only touches a tile is not in it.
    """
    other = [c for c in lines.columns if c != "geom"]
    zoomed = lines.select("*", F.explode(F.array(*map(F.lit, zooms))).alias("zoom"))
    edges = F.flatten(F.transform(_in_tiles(F.col("geom.parts"), F.col("zoom")), G.part_edges))
    cut = F.flatten(F.transform(edges, lambda e: grid.cut_at_cells(e["x1"], e["y1"], e["x2"], e["y2"], 1.0)))
    placed = F.filter(cut, lambda p: F.hypot(p["x2"] - p["x1"], p["y2"] - p["y1"]) > TOUCH)
    rows = zoomed.select(*other, "zoom", placed.alias("placed"))
    tiles = F.array_distinct(F.transform("placed", lambda p: F.struct(p["cx"].cast("int").alias("x"), p["cy"].cast("int").alias("y"))))
    rows = rows.select("*", F.explode(tiles).alias("tile"))
    inside = F.filter("placed", lambda p: (p["cx"] == F.col("tile.x")) & (p["cy"] == F.col("tile.y")))
    local = F.transform(inside, lambda p: F.struct(*((p[c] - F.col("tile")[c[0]]).alias(c) for c in ("x1", "y1", "x2", "y2"))))
    on_map = (F.least("tile.x", "tile.y") >= 0) & (F.greatest("tile.x", "tile.y") < F.pow(F.lit(2.0), "zoom"))
    return rows.filter(on_map).select(
        *other, "zoom", F.col("tile.x").alias("tile_x"), F.col("tile.y").alias("tile_y"), local.alias("stretches")
    )


def vector_tiles(layers: dict[str, DataFrame], zooms: list[int]) -> DataFrame:
    """One vector tile per zoom and place where some line has length, with each layer's count of lines.

    Each line (``geom`` in EPSG:3857) is a feature whose attributes are its other columns where
    not null. Columns: ``zoom, tile_x, tile_y``, ``n_<layer>`` for each layer, ``tile``.
    """
    names = list(layers)
    cut = [
        cut_by_tile(df.select(F.struct(*(c for c in df.columns if c != "geom")).alias(name), "geom"), zooms).withColumn("layer", F.lit(name))
        for name, df in layers.items()
    ]
    features = cut[0]
    for df in cut[1:]:
        features = features.unionByName(df, allowMissingColumns=True)

    def encode(tile: pa.Table) -> pa.Table:
        found = {name: [] for name in names}
        for batch in tile.to_batches(max_chunksize=1000):
            for row in batch.to_pylist():
                found[row["layer"]].append((row[row["layer"]], vectortile.snapped_lines(row["stretches"])))
        out = {c: [tile[c][0].as_py()] for c in TILE}
        out |= {f"n_{name}": [len(rows)] for name, rows in found.items()}
        out["tile"] = [vectortile.encode_tile(found)]
        types = [pa.int32()] * len(TILE) + [pa.int64()] * len(names) + [pa.binary()]
        return pa.table({c: pa.array(v, t) for (c, v), t in zip(out.items(), types)})

    counts = ", ".join(f"n_{name} long" for name in names)
    return features.groupBy(*TILE).applyInArrow(encode, f"zoom int, tile_x int, tile_y int, {counts}, tile binary")
