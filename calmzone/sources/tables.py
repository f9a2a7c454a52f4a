"""Readers for the input tables: raw map entities and feature layers.

Every reader takes the folder holding ``<name>.parquet`` datasets. Declared
schemas are used for the entity tables so a job never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from calmzone.functions.geometry import GEOM_TYPE

TAGS_TYPE = T.MapType(T.StringType(), T.StringType())

_META = [
    T.StructField("id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("ts", T.TimestampType()),
]

NODE_SCHEMA = T.StructType(
    _META
    + [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", TAGS_TYPE),
    ]
)
WAY_SCHEMA = T.StructType(
    _META + [T.StructField("refs", T.ArrayType(T.LongType())), T.StructField("tags", TAGS_TYPE)]
)
MEMBER_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)
RELATION_SCHEMA = T.StructType(
    _META + [T.StructField("members", T.ArrayType(MEMBER_TYPE)), T.StructField("tags", TAGS_TYPE)]
)
LAYER_SCHEMA = T.StructType(
    [
        T.StructField("fid", T.LongType()),
        T.StructField("osm_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("highway", T.StringType()),
        T.StructField("amenity", T.StringType()),
        T.StructField("leisure", T.StringType()),
        T.StructField("building", T.StringType()),
        T.StructField("tags", TAGS_TYPE),
        T.StructField("geom", GEOM_TYPE),
    ]
)
PICK_SCHEMA = T.StructType(
    [
        T.StructField("pick_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("clicked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("zoom", T.DoubleType()),
    ]
)
VIEWPORT_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("lon_min", T.DoubleType()),
        T.StructField("lat_min", T.DoubleType()),
        T.StructField("lon_max", T.DoubleType()),
        T.StructField("lat_max", T.DoubleType()),
    ]
)

SCHEMAS = {
    "osm_nodes": NODE_SCHEMA,
    "osm_ways": WAY_SCHEMA,
    "osm_relations": RELATION_SCHEMA,
    "osm_points": LAYER_SCHEMA,
    "osm_lines": LAYER_SCHEMA,
    "osm_polygons": LAYER_SCHEMA,
    "map_picks": PICK_SCHEMA,
    "viewports": VIEWPORT_SCHEMA,
}

LAYER_TABLES = {"points": "osm_points", "lines": "osm_lines", "polygons": "osm_polygons"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_layers(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The point, line and polygon layers (EPSG:3857)."""
    return (
        read_table(spark, base, "osm_points"),
        read_table(spark, base, "osm_lines"),
        read_table(spark, base, "osm_polygons"),
    )


def read_entities(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw node, way and relation tables."""
    return (
        read_table(spark, base, "osm_nodes"),
        read_table(spark, base, "osm_ways"),
        read_table(spark, base, "osm_relations"),
    )
