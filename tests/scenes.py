"""Build small layers from metric coordinates for hand-computed scenes.

Scene coordinates are metres in EPSG:25832 relative to (480000, 5880000);
the layers are stored in EPSG:3857 like real importer output, so the jobs
run their full projection path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calmzone.functions import geometry as G
from calmzone.sources.tables import LAYER_SCHEMA

ORIGIN = (480000.0, 5880000.0)


def _feature(fid, kind, parts, name=None, highway=None, amenity=None, leisure=None, building=None, tags=None, osm_id=None):
    pts = [[{"x": float(x), "y": float(y)} for x, y in part] for part in parts]
    return {
        "fid": fid,
        "osm_id": osm_id if osm_id is not None else fid,
        "name": name,
        "highway": highway,
        "amenity": amenity,
        "leisure": leisure,
        "building": building,
        "tags": tags or {},
        "geom": {"kind": kind, "srid": 25832, "parts": pts},
    }


def road(fid, coords, highway="primary", name="A", maxspeed=None, osm_id=None):
    tags = {"maxspeed": maxspeed} if maxspeed is not None else {}
    return _feature(fid, "LineString", [coords], name=name, highway=highway, tags=tags, osm_id=osm_id)


def school_point(fid, x, y):
    return _feature(fid, "Point", [[(x, y)]], amenity="school")


def rect(fid, x0, y0, x1, y1, **attrs):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return _feature(fid, "Polygon", [ring], **attrs)


def house(fid=900):
    return rect(fid, 990, 3, 1010, 13, building="house")


def shifted(feature: dict, dx: float, dy: float = 0.0, fid_offset: int = 0) -> dict:
    """A copy of a feature moved by (dx, dy) with its ids offset."""
    out = dict(feature)
    out["fid"] = feature["fid"] + fid_offset
    out["osm_id"] = feature["osm_id"] + fid_offset
    g = feature["geom"]
    out["geom"] = {
        "kind": g["kind"],
        "srid": g["srid"],
        "parts": [[{"x": p["x"] + dx, "y": p["y"] + dy} for p in part] for part in g["parts"]],
    }
    return out


def to_layer(spark: SparkSession, rows: list[dict]) -> DataFrame:
    placed = [shifted(r, ORIGIN[0], ORIGIN[1]) for r in rows]
    df = spark.createDataFrame(placed, LAYER_SCHEMA) if placed else spark.createDataFrame([], LAYER_SCHEMA)
    return df.withColumn("geom", G.transform_geom(F.col("geom"), 3857, 25832))


def layers(spark: SparkSession, points=(), lines=(), polygons=()):
    return to_layer(spark, list(points)), to_layer(spark, list(lines)), to_layer(spark, list(polygons))
