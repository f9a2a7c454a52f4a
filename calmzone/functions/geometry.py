"""The geometry struct and column expressions over it.

A geometry is ``struct<kind:string, srid:int, parts:array<array<struct<x,y>>>>``.
A part is one point, one line string or one closed ring; polygon interior
follows the even-odd rule over all rings, which covers holes and
multipolygons. Whole-geometry functions use higher-order array functions and
need no shuffle; the joins work on flat edge rows produced by
:func:`explode_edges`, where arithmetic is compiled by whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calmzone.functions import crs

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(POINT_TYPE))),
    ]
)


def make_geom(kind: Column | str, srid: Column | int, parts: Column) -> Column:
    kind_c = F.lit(kind) if isinstance(kind, str) else kind
    srid_c = F.lit(srid).cast("int") if isinstance(srid, int) else srid
    return F.struct(kind_c.alias("kind"), srid_c.alias("srid"), parts.alias("parts"))


def map_points(parts: Column, stage) -> Column:
    return F.transform(parts, lambda part: F.transform(part, stage))


def transform_geom(geom: Column, dst_srid: int, src_srid: int | None = None) -> Column:
    """Reproject every vertex of a geometry column to ``dst_srid``.

    ``src_srid`` defaults to the srid stored in the struct; it must be a known
    constant for the whole column, as it is for every layer in this library.
    """
    if src_srid is None:
        raise ValueError("src_srid is required: layers carry one srid per column")
    parts = geom["parts"]
    for stage in crs.stages_between(src_srid, dst_srid):
        parts = map_points(parts, stage)
    return make_geom(geom["kind"], dst_srid, parts)


def all_points(geom: Column) -> Column:
    return F.flatten(geom["parts"])


def bbox(geom: Column) -> Column:
    """struct(xmin, ymin, xmax, ymax) over all vertices."""
    pts = all_points(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def part_edges(part: Column) -> Column:
    """Array of struct(x1, y1, x2, y2) for consecutive vertices of one part.

    A one-vertex part gives one zero-length edge, so points behave as
    degenerate segments everywhere.
    """
    n = F.size(part)
    zipped = F.zip_with(
        F.slice(part, 1, n - 1),
        F.slice(part, 2, n - 1),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )
    single = F.array(
        F.struct(
            part[0]["x"].alias("x1"),
            part[0]["y"].alias("y1"),
            part[0]["x"].alias("x2"),
            part[0]["y"].alias("y2"),
        )
    )
    return F.when(n == 1, single).otherwise(zipped)


def geom_edges(geom: Column) -> Column:
    return F.flatten(F.transform(geom["parts"], part_edges))


def geom_length(geom: Column) -> Column:
    """Planar length: sum of edge lengths over all parts (rings included)."""
    lens = F.transform(
        geom_edges(geom), lambda e: F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
    )
    return F.aggregate(lens, F.lit(0.0), lambda acc, v: acc + v)


def n_vertices(geom: Column) -> Column:
    return F.aggregate(
        F.transform(geom["parts"], lambda p: F.size(p).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b
    )


def first_point(geom: Column) -> Column:
    return geom["parts"][0][0]


def explode_edges(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """One row per edge: ``part``, ``seq`` (0-based within the part) and
    ``x1, y1, x2, y2``; all other columns are carried. Points give one
    zero-length edge."""
    other = [c for c in df.columns if c != geom_col]
    parts = df.select(*other, F.posexplode(F.col(geom_col)["parts"]).alias("part", "_pts"))
    edges = parts.select(
        *other, "part", F.posexplode(part_edges(F.col("_pts"))).alias("seq", "_e")
    )
    return edges.select(
        *other,
        F.col("part").cast("int").alias("part"),
        F.col("seq").cast("int").alias("seq"),
        F.col("_e.x1").alias("x1"),
        F.col("_e.y1").alias("y1"),
        F.col("_e.x2").alias("x2"),
        F.col("_e.y2").alias("y2"),
    )


def explode_points(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """One row per vertex with ``part``, ``pos``, ``x``, ``y``."""
    other = [c for c in df.columns if c != geom_col]
    parts = df.select(*other, F.posexplode(F.col(geom_col)["parts"]).alias("part", "_pts"))
    pts = parts.select(*other, "part", F.posexplode("_pts").alias("pos", "_p"))
    return pts.select(*other, "part", "pos", F.col("_p.x").alias("x"), F.col("_p.y").alias("y"))


def point_in_rings(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd point-in-polygon test against an array of ring edges."""
    crossings = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            ((e["y1"] > py) != (e["y2"] > py))
            & (px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]),
            1,
        ).otherwise(0),
    )
    return (crossings % 2) == 1
