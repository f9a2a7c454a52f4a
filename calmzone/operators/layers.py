"""Layer-level operators: eligibility, reprojection, trigger selection, boxes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calmzone.functions import crs
from calmzone.functions import geometry as G
from calmzone.functions import rules as R
from calmzone.functions.rules import DEFAULT_RULES, ZoningRules

STORAGE_SRID = 3857


def reproject(layer: DataFrame, srid: int, src_srid: int = STORAGE_SRID, geom_col: str = "geom") -> DataFrame:
    """Convert a layer's geometry column between 4326, 3857 and 25832."""
    return layer.withColumn(geom_col, G.transform_geom(F.col(geom_col), srid, src_srid))


def filter_road_class(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    return lines.filter(R.is_road_class(F.col("highway"), rules))


def exclude_low_speed(roads: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    return roads.filter(~R.is_low_speed(R.tag("tags", "maxspeed"), rules))


def relevant_roads(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    """Eligible roads in metres: road class, not already slow, EPSG:25832.

    Columns: fid, osm_id, highway, name, length_m, geom. Rows split from one
    source way stay separate rows.
    """
    roads = exclude_low_speed(filter_road_class(lines, rules), rules)
    roads = roads.select(
        "fid",
        "osm_id",
        "highway",
        "name",
        G.transform_geom(F.col("geom"), rules.metric_srid, STORAGE_SRID).alias("geom"),
    )
    return roads.select(
        "fid", "osm_id", "highway", "name", G.geom_length(F.col("geom")).alias("length_m"), "geom"
    )


def road_eligibility(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    """Truth table of the eligibility rule, one row per line."""
    maxspeed = R.tag("tags", "maxspeed")
    class_ok = R.is_road_class(F.col("highway"), rules)
    low = R.is_low_speed(maxspeed, rules)
    return lines.select(
        "fid",
        "highway",
        maxspeed.alias("maxspeed"),
        class_ok.alias("class_ok"),
        low.alias("low_speed"),
        (class_ok & ~low).alias("eligible"),
    )


def trigger_objects(
    points: DataFrame, lines: DataFrame, polygons: DataFrame, rules: ZoningRules = DEFAULT_RULES
) -> DataFrame:
    """Features that start zones, one row per layer, feature and matching rule.

    Columns: layer, fid, osm_id, rule ('facility', 'zebra', 'dwelling'),
    type ('social_facilities' or 'noise_protection'), radius_m, geom (3857).
    """
    branches = []

    def branch(df: DataFrame, layer: str, rule: str, cond, typ: str, radius: float):
        return df.filter(cond).select(
            F.lit(layer).alias("layer"),
            "fid",
            "osm_id",
            F.lit(rule).alias("rule"),
            F.lit(typ).alias("type"),
            F.lit(int(radius)).alias("radius_m"),
            "geom",
        )

    facility = R.is_facility(F.col("amenity"), F.col("leisure"), F.col("tags"), rules)
    zebra = R.is_zebra(F.col("highway"), F.col("tags"), rules)
    dwelling = R.is_dwelling(F.col("building"), rules)
    for layer, df in (("points", points), ("polygons", polygons)):
        branches.append(branch(df, layer, "facility", facility, R.SOCIAL, rules.social_radius))
    for layer, df in (("points", points), ("lines", lines)):
        branches.append(branch(df, layer, "zebra", zebra, R.SOCIAL, rules.social_radius))
    for layer, df in (("points", points), ("polygons", polygons)):
        branches.append(branch(df, layer, "dwelling", dwelling, R.NOISE, rules.noise_radius))
    return reduce(DataFrame.unionByName, branches)


def layer_union(points: DataFrame, lines: DataFrame, polygons: DataFrame, cols: list[str]) -> DataFrame:
    """The three layers stacked with a ``layer`` column."""
    parts = [
        df.select(F.lit(name).alias("layer"), *cols)
        for name, df in (("points", points), ("lines", lines), ("polygons", polygons))
    ]
    return reduce(DataFrame.unionByName, parts)


def with_boxes(layer: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    """Add metric and lon/lat box columns of each feature (3857 input)."""
    metric = G.transform_geom(F.col("geom"), rules.metric_srid, STORAGE_SRID)
    mb = G.bbox(metric)
    sb = G.bbox(F.col("geom"))
    return layer.withColumn("_mb", mb).withColumn("_sb", sb).select(
        *layer.columns,
        F.col("_mb.xmin").alias("xmin"),
        F.col("_mb.ymin").alias("ymin"),
        F.col("_mb.xmax").alias("xmax"),
        F.col("_mb.ymax").alias("ymax"),
        crs.merc_lon(F.col("_sb.xmin")).alias("lon_min"),
        crs.merc_lat(F.col("_sb.ymin")).alias("lat_min"),
        crs.merc_lon(F.col("_sb.xmax")).alias("lon_max"),
        crs.merc_lat(F.col("_sb.ymax")).alias("lat_max"),
    )
