"""Clusters of road pieces whose grown zones touch.

Two pieces are linked when they come within ``link`` metres of each other
(twice the zone radius, so their zones meet); a cluster is a connected set
of pieces. Emitting every linked pair of pieces would be quadratic in dense
places, so the links go through grid cells of side ``link / 3``:

* any two points in the same or in neighbouring cells are less than
  ``link`` apart, so all pieces in those cells are linked without a test;
* cells two to four apart are linked when the road geometry inside them
  (the union of all pieces per road, so overlapping pieces count once)
  comes within ``link``: a cell-pair equi-join and exact segment distances;
* a piece links all the cells it passes through.

Connected components of that cell graph give the clusters; a piece takes
the component of its cells. Every step is a join or window keyed by cell
or piece, so nothing is gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calmzone.functions import planar as P
from calmzone.operators.components import connected_components
from calmzone.operators.grid import cut_at_cells
from calmzone.session import materialize


def _cell() -> F.Column:
    return F.struct(F.col("cx"), F.col("cy"))


def _cut(df: DataFrame, keys: list[str], size: float) -> DataFrame:
    cut = F.explode(cut_at_cells(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), size))
    return df.select(*keys, cut.alias("c")).select(*keys, "c.*")


def _offsets(lo: int, hi: int) -> list[tuple[int, int]]:
    """Cell offsets with Chebyshev distance in [lo, hi], one of each +/- pair."""
    out = []
    for dx in range(0, hi + 1):
        for dy in range(-hi, hi + 1):
            if dx == 0 and dy <= 0:
                continue
            if lo <= max(abs(dx), abs(dy)) <= hi:
                out.append((dx, dy))
    return out


def _shifted(cells: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    return cells.select("*", F.explode(arr).alias("o")).select(
        *cells.columns,
        (F.col("cx") + F.col("o.dx")).alias("ncx"),
        (F.col("cy") + F.col("o.dy")).alias("ncy"),
    )


def piece_clusters(
    piece_segments: DataFrame,
    union_segments: DataFrame,
    keys: list[str],
    link: float = 300.0,
) -> DataFrame:
    """``keys, cluster`` for every piece.

    ``piece_segments``: ``keys, x1, y1, x2, y2`` (sub-segments of each
    piece; a zero-length piece is one degenerate segment).
    ``union_segments``: ``x1, y1, x2, y2`` covering the same points as all
    pieces together (for example the pieces merged per road).
    """
    size = link / 3.0
    reach = int(math.floor(link / size)) + 1
    members = _cut(piece_segments, keys, size)
    members = materialize(members.select(*keys, "cx", "cy", "x1", "y1", "x2", "y2"))
    points = members.filter((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2")))
    geometry = (
        _cut(union_segments, [], size)
        .unionByName(points.select("cx", "cy", "x1", "y1", "x2", "y2"))
        .distinct()
    )
    geometry = materialize(geometry)
    cells = geometry.groupBy("cx", "cy").agg(
        F.least(F.min("x1"), F.min("x2")).alias("gx0"),
        F.least(F.min("y1"), F.min("y2")).alias("gy0"),
        F.greatest(F.max("x1"), F.max("x2")).alias("gx1"),
        F.greatest(F.max("y1"), F.max("y2")).alias("gy1"),
    )
    cells = materialize(cells)
    other = cells.select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
        F.col("gx0").alias("hx0"), F.col("gy0").alias("hy0"), F.col("gx1").alias("hx1"), F.col("gy1").alias("hy1"),
    )
    # neighbouring cells: linked whenever both hold geometry
    near = _shifted(cells.select("cx", "cy"), _offsets(1, 1)).join(other.select("ncx", "ncy"), ["ncx", "ncy"])
    near = near.select(_cell().alias("src"), F.struct(F.col("ncx").alias("cx"), F.col("ncy").alias("cy")).alias("dst"))
    # cells further apart: boxes first, then exact distances
    gap_x = F.greatest(F.lit(0.0), F.col("hx0") - F.col("gx1"), F.col("gx0") - F.col("hx1"))
    gap_y = F.greatest(F.lit(0.0), F.col("hy0") - F.col("gy1"), F.col("gy0") - F.col("hy1"))
    cand = _shifted(cells, _offsets(2, reach)).join(other, ["ncx", "ncy"]).filter(F.hypot(gap_x, gap_y) <= link)
    cand = cand.select("cx", "cy", "ncx", "ncy")
    a = geometry.select("cx", "cy", F.col("x1").alias("ax1"), F.col("y1").alias("ay1"), F.col("x2").alias("ax2"), F.col("y2").alias("ay2"))
    b = geometry.select(
        F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
        F.col("x1").alias("bx1"), F.col("y1").alias("by1"), F.col("x2").alias("bx2"), F.col("y2").alias("by2"),
    )
    seg_pairs = cand.join(a, ["cx", "cy"]).join(b, ["ncx", "ncy"])
    c = F.col
    seg_pairs = P.distance_columns(seg_pairs, c("ax1"), c("ay1"), c("ax2"), c("ay2"), c("bx1"), c("by1"), c("bx2"), c("by2"), "d")
    far = seg_pairs.filter(F.col("d") <= link).select("cx", "cy", "ncx", "ncy").distinct()
    far = far.select(_cell().alias("src"), F.struct(F.col("ncx").alias("cx"), F.col("ncy").alias("cy")).alias("dst"))
    # a piece joins all its cells; every cell is a node even without links
    piece_cells = members.select(*keys, _cell().alias("cell")).distinct()
    first = piece_cells.groupBy(*keys).agg(F.min("cell").alias("first"))
    star = piece_cells.join(first, keys).select(F.col("cell").alias("src"), F.col("first").alias("dst"))
    graph = near.unionByName(far).unionByName(star)
    comp = connected_components(graph, nodes=cells.select(_cell().alias("node")))
    labelled = piece_cells.join(comp.withColumnRenamed("node", "cell"), "cell")
    return labelled.groupBy(*keys).agg(F.min("component").alias("cluster"))
