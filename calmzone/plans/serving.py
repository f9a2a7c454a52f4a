"""What the map viewer asks for: windows of stored layers, and map tiles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calmzone.functions import geometry as G
from calmzone.operators.maptiles import TILE, vector_tiles
from calmzone.plans.layer_reports import valid_windows
from calmzone.plans.publish import ROAD_COLUMNS
from calmzone.plans.zoning import ZoningRun
from calmzone.session import job_folder
from calmzone.sources.layers import read_windows, write_tiles
from calmzone.sources.tables import read_layers, read_table

SERVED = ["fid", "osm_id", "name", "highway", "justification", "geom"]
#: Zooms at which the viewer shows single roads.
TILE_ZOOMS = [12, 13, 14, 15]


def store_published(run: ZoningRun, out: str) -> None:
    """Store both published layers under ``out`` in tiles that windows can read."""
    roads = run.relevant_roads.select(*ROAD_COLUMNS).withColumn("justification", F.lit(None).cast("string"))
    write_tiles(roads.select(*SERVED), f"{out}/relevant_roads", src_srid=run.rules.metric_srid)
    write_tiles(run.result.select(*SERVED), f"{out}/speed_zones", src_srid=3857)


def features_for_windows(spark: SparkSession, stored: str, windows: DataFrame) -> DataFrame:
    """Whole features of both stored layers whose box meets each window."""
    asked = valid_windows(windows)
    found = [
        read_windows(spark, f"{stored}/{layer}", asked).select("view_id", F.lit(layer).alias("layer"), *SERVED)
        for layer in ("relevant_roads", "speed_zones")
    ]
    return found[0].unionByName(found[1])


def serve_windows(spark: SparkSession, base: str) -> DataFrame:
    """Both published layers stored, then read back for each saved map window."""
    stored = job_folder(spark, "window-layers", uuid.uuid4().hex)
    store_published(ZoningRun(*read_layers(spark, base)), stored)
    return features_for_windows(spark, stored, read_table(spark, base, "viewports"))


def map_tiles_of(run: ZoningRun) -> DataFrame:
    """Vector tiles of both published layers, with the number of roads and zones in each."""
    length = G.geom_length(G.transform_geom(F.col("geom"), run.rules.metric_srid, 3857))
    # the roads as stored, so that no vertex moves by going to metres and back
    roads = run.eligible_lines.select("fid", "osm_id", "highway", "name", length.alias("length_m"), "geom")
    tiles = vector_tiles({"relevant_roads": roads, "speed_zones": run.result}, TILE_ZOOMS)
    return tiles.withColumnsRenamed({"n_relevant_roads": "n_roads", "n_speed_zones": "n_zones"})


def write_map_tiles(tiles: DataFrame, path: str) -> None:
    """Store map tiles ordered by place, a folder per zoom, so that one is found without a scan."""
    n = max(tiles.sparkSession.sparkContext.defaultParallelism, 1)
    ordered = tiles.repartitionByRange(n, *TILE).sortWithinPartitions(*TILE)
    ordered.write.partitionBy("zoom").parquet(path)


def read_map_tiles(spark: SparkSession, path: str) -> DataFrame:
    """Stored map tiles; filters on ``zoom, tile_x, tile_y`` reach the files."""
    stored = spark.read.parquet(path)
    return stored.select(*TILE, *(c for c in stored.columns if c not in TILE))


def map_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Both published layers cut into the viewer's map tiles, stored and read back."""
    path = job_folder(spark, "map-tiles", uuid.uuid4().hex)
    write_map_tiles(map_tiles_of(ZoningRun(*read_layers(spark, base))), path)
    return read_map_tiles(spark, path)
