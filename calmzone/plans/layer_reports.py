"""Reports and derived layers over the point, line and polygon layers.

Each public function takes ``(spark, base)``, where ``base`` is the folder
holding the input tables, and returns a DataFrame. The ``*_of`` variants take
DataFrames, so other jobs and tests can feed their own rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calmzone.functions import crs
from calmzone.functions import geometry as G
from calmzone.functions import rules as R
from calmzone.functions.rules import DEFAULT_RULES, ZoningRules
from calmzone.operators import grid, layers
from calmzone.sources.tables import read_layers, read_table

LAYER_NAMES = ("points", "lines", "polygons")


def _stack(points: DataFrame, lines: DataFrame, polygons: DataFrame) -> DataFrame:
    return layers.layer_union(points, lines, polygons, list(points.columns))


# ---------------------------------------------------------------- rules

def road_eligibility(spark: SparkSession, base: str) -> DataFrame:
    """Per line: class test, written limit, low-speed test and eligibility."""
    return layers.road_eligibility(read_table(spark, base, "osm_lines"))


def maxspeed_value_counts_of(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    roads = layers.filter_road_class(lines, rules)
    ms = R.tag("tags", "maxspeed")
    return (
        roads.select("highway", ms.alias("maxspeed"))
        .groupBy("highway", "maxspeed")
        .agg(F.count(F.lit(1)).alias("n_roads"))
        .withColumn("low_speed", R.is_low_speed(F.col("maxspeed"), rules))
    )


def maxspeed_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """How limits are written on the eligible classes and which are low."""
    return maxspeed_value_counts_of(read_table(spark, base, "osm_lines"))


RULE_FIELDS = ("highway", "amenity", "leisure", "building")
RULE_TAGS = ("maxspeed", "social_facility:for", "crossing", "crossing_ref")


def rule_tag_values_of(points: DataFrame, lines: DataFrame, polygons: DataFrame) -> DataFrame:
    stacked = _stack(points, lines, polygons)
    pairs = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in RULE_FIELDS]
    pairs += [F.struct(F.lit(k).alias("field"), R.tag("tags", k).alias("value")) for k in RULE_TAGS]
    exploded = stacked.select("layer", F.inline(F.array(*pairs)))
    return (
        exploded.filter(F.col("value").isNotNull())
        .groupBy("layer", "field", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rule_tag_values(spark: SparkSession, base: str) -> DataFrame:
    """Inventory of raw values the zoning rules read, per layer and field."""
    return rule_tag_values_of(*read_layers(spark, base))


def trigger_objects(spark: SparkSession, base: str) -> DataFrame:
    """Trigger features, one row per layer, feature and matching rule."""
    t = layers.trigger_objects(*read_layers(spark, base))
    return t.select("layer", "fid", "osm_id", "rule", "type", "radius_m")


# ---------------------------------------------------------------- geometry

def relevant_roads(spark: SparkSession, base: str) -> DataFrame:
    """The eligible-road layer in EPSG:25832 with its length."""
    return layers.relevant_roads(read_table(spark, base, "osm_lines"))


def reproject_layers(spark: SparkSession, base: str, srid: int = 25832) -> DataFrame:
    """Every feature of the three layers in the metric system."""
    stacked = _stack(*read_layers(spark, base))
    return stacked.select("layer", "fid", G.transform_geom(F.col("geom"), srid, 3857).alias("geom"))


def layer_extent_of(points: DataFrame, lines: DataFrame, polygons: DataFrame) -> DataFrame:
    stacked = _stack(points, lines, polygons)
    box = G.bbox(F.col("geom"))
    rows = stacked.select("layer", box.alias("b"), G.n_vertices(F.col("geom")).alias("nv"))
    # one row that counts for nothing keeps the row of an empty layer
    names = points.sparkSession.createDataFrame([("points",), ("lines",), ("polygons",)], "layer string")
    agg = rows.unionByName(names, allowMissingColumns=True).groupBy("layer").agg(
        F.count("b").alias("n_features"),
        F.coalesce(F.sum("nv"), F.lit(0)).alias("n_vertices"),
        F.min("b.xmin").alias("xmin"),
        F.min("b.ymin").alias("ymin"),
        F.max("b.xmax").alias("xmax"),
        F.max("b.ymax").alias("ymax"),
    )
    return agg.select(
        "layer",
        "n_features",
        "n_vertices",
        crs.merc_lon(F.col("xmin")).alias("lon_min"),
        crs.merc_lat(F.col("ymin")).alias("lat_min"),
        crs.merc_lon(F.col("xmax")).alias("lon_max"),
        crs.merc_lat(F.col("ymax")).alias("lat_max"),
    )


def layer_extent(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box in lon/lat of all vertices of each layer."""
    return layer_extent_of(*read_layers(spark, base))


def layer_boxes_of(points: DataFrame, lines: DataFrame, polygons: DataFrame) -> DataFrame:
    stacked = _stack(points, lines, polygons).select("layer", "fid", "geom")
    boxed = layers.with_boxes(stacked)
    return boxed.drop("geom")


def layer_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: metric and lon/lat bounding boxes."""
    return layer_boxes_of(*read_layers(spark, base))


def valid_windows(viewports: DataFrame) -> DataFrame:
    """Windows with all four bounds present and minimum not above maximum."""
    ok = (
        F.col("lon_min").isNotNull()
        & F.col("lat_min").isNotNull()
        & F.col("lon_max").isNotNull()
        & F.col("lat_max").isNotNull()
        & (F.col("lon_min") <= F.col("lon_max"))
        & (F.col("lat_min") <= F.col("lat_max"))
    )
    return viewports.filter(ok)


# cell size, in degrees, of the lon/lat window join
WINDOW_CELL_DEGREES = 0.1


def window_join(features: DataFrame, viewports: DataFrame, cell: float = WINDOW_CELL_DEGREES) -> DataFrame:
    """Features (with lon/lat box columns) x windows whose boxes overlap.

    Closed intervals, so touching counts. A cell join: windows replicate to
    the cells they cover, features to the cells of their own box.
    """
    w = valid_windows(viewports).select(
        "view_id",
        F.col("lon_min").alias("w_xmin"),
        F.col("lat_min").alias("w_ymin"),
        F.col("lon_max").alias("w_xmax"),
        F.col("lat_max").alias("w_ymax"),
    )
    f = features.select(
        *[c for c in features.columns if c not in ("lon_min", "lat_min", "lon_max", "lat_max")],
        F.col("lon_min").alias("f_xmin"),
        F.col("lat_min").alias("f_ymin"),
        F.col("lon_max").alias("f_xmax"),
        F.col("lat_max").alias("f_ymax"),
    )
    return grid.box_join(f, w, cell, "f_", "w_")


def features_in_viewport_of(viewports: DataFrame, points: DataFrame, lines: DataFrame, polygons: DataFrame) -> DataFrame:
    boxes = layer_boxes_of(points, lines, polygons).select("layer", "fid", "lon_min", "lat_min", "lon_max", "lat_max")
    return window_join(boxes, viewports).select("view_id", "layer", "fid")


def features_in_viewport(spark: SparkSession, base: str) -> DataFrame:
    """Per saved window, the layer features whose box overlaps it."""
    return features_in_viewport_of(read_table(spark, base, "viewports"), *read_layers(spark, base))


def _road_boxes(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    roads = layers.relevant_roads(lines, rules)
    b = G.bbox(F.col("geom"))
    return roads.select("fid", "osm_id", "name", b.alias("b")).select(
        "fid", "osm_id", "name", F.col("b.xmin").alias("xmin"), F.col("b.ymin").alias("ymin"),
        F.col("b.xmax").alias("xmax"), F.col("b.ymax").alias("ymax"),
    )


def _prefixed(df: DataFrame, prefix: str, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def road_box_overlaps_of(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    boxes = _road_boxes(lines, rules).select("fid", "xmin", "ymin", "xmax", "ymax")
    a = _prefixed(boxes, "a_")
    b = _prefixed(boxes, "b_")
    pairs = grid.box_join(a, b, rules.cell_size, "a_", "b_")
    return pairs.filter(F.col("a_fid") < F.col("b_fid")).select(
        F.col("a_fid").alias("fid_a"), F.col("b_fid").alias("fid_b")
    )


def road_box_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Unordered pairs of eligible roads with overlapping metric boxes."""
    return road_box_overlaps_of(read_table(spark, base, "osm_lines"))


def same_name_box_pairs_of(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    boxes = _road_boxes(lines, rules).filter(F.col("name").isNotNull())
    boxes = boxes.select("fid", "name", "xmin", "ymin", "xmax", "ymax")
    a = _prefixed(boxes, "a_", ["name"])
    b = _prefixed(boxes, "b_", ["name"])
    pairs = grid.box_join(a, b, rules.cell_size, "a_", "b_", extra_keys=["name"])
    return pairs.filter(F.col("a_fid") < F.col("b_fid")).select(
        F.col("a_fid").alias("fid_a"), F.col("b_fid").alias("fid_b"), "name"
    )


def same_name_box_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Eligible roads with equal names and overlapping boxes."""
    return same_name_box_pairs_of(read_table(spark, base, "osm_lines"))


# ---------------------------------------------------------------- split lines

def _chain_groups(pdf):
    """Whether a source way's rows chain end to end (an Euler trail over
    rows as directed edges from first to last vertex)."""
    import pandas as pd

    out = []
    for osm_id, g in pdf.groupby("osm_id"):
        starts = list(zip(g["sx"], g["sy"]))
        ends = list(zip(g["ex"], g["ey"]))
        out.append((osm_id, _is_euler_trail(starts, ends)))
    return pd.DataFrame(out, columns=["osm_id", "chained"])


def _is_euler_trail(starts: list, ends: list) -> bool:
    out_deg: dict = {}
    in_deg: dict = {}
    parent: dict = {}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for s, e in zip(starts, ends):
        out_deg[s] = out_deg.get(s, 0) + 1
        in_deg[e] = in_deg.get(e, 0) + 1
        for v in (s, e):
            parent.setdefault(v, v)
        parent[find(s)] = find(e)
    nodes = set(parent)
    if len({find(v) for v in nodes}) != 1:
        return False
    plus = minus = 0
    for v in nodes:
        d = out_deg.get(v, 0) - in_deg.get(v, 0)
        if d == 1:
            plus += 1
        elif d == -1:
            minus += 1
        elif d != 0:
            return False
    return (plus, minus) in ((0, 0), (1, 1))


def split_line_groups_of(lines: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    metric = G.transform_geom(F.col("geom"), rules.metric_srid, 3857)
    rows = lines.select(
        "osm_id",
        "highway",
        G.geom_length(metric).alias("len"),
        G.first_point(F.col("geom")).alias("s"),
        F.element_at(F.element_at(F.col("geom.parts"), -1), -1).alias("e"),
    )
    multi = rows.groupBy("osm_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    rows = rows.join(multi, "osm_id")
    agg = rows.groupBy("osm_id").agg(
        F.first("n_rows").alias("n_rows"),
        F.sum("len").alias("total_length_m"),
        F.array_sort(F.collect_set("highway")).alias("highways"),
    )
    ends = rows.select(
        "osm_id", F.col("s.x").alias("sx"), F.col("s.y").alias("sy"), F.col("e.x").alias("ex"), F.col("e.y").alias("ey")
    )
    chained = ends.groupBy("osm_id").applyInPandas(_chain_groups, "osm_id long, chained boolean")
    return agg.join(chained, "osm_id").select("osm_id", "n_rows", "total_length_m", "chained", "highways")


def split_line_groups(spark: SparkSession, base: str) -> DataFrame:
    """Source ways split into several line rows, regrouped and measured."""
    return split_line_groups_of(read_table(spark, base, "osm_lines"))


# ---------------------------------------------------------------- triggers

def trigger_density_per_cell_of(points: DataFrame, lines: DataFrame, polygons: DataFrame, cell: float = 1000.0,
                                rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    t = layers.trigger_objects(points, lines, polygons, rules).select("layer", "fid", "type", "geom")
    first = G.first_point(F.col("geom"))
    stages = crs.stages_between(3857, rules.metric_srid)
    p = crs.apply_stages(F.struct(first["x"].alias("x"), first["y"].alias("y")), stages)
    t = t.dropDuplicates(["layer", "fid", "type"]).withColumn("_p", p)
    t = t.select(
        "type",
        F.floor(F.col("_p.x") / cell).cast("long").alias("cell_x"),
        F.floor(F.col("_p.y") / cell).cast("long").alias("cell_y"),
    )
    return t.groupBy("cell_x", "cell_y").agg(
        F.sum(F.when(F.col("type") == R.SOCIAL, 1).otherwise(0)).cast("long").alias("n_social"),
        F.sum(F.when(F.col("type") == R.NOISE, 1).otherwise(0)).cast("long").alias("n_noise"),
    )


def trigger_density_per_cell(spark: SparkSession, base: str) -> DataFrame:
    """Social and noise trigger features per 1 km cell."""
    return trigger_density_per_cell_of(*read_layers(spark, base))


# ---------------------------------------------------------------- keys

KEYED_TABLES = (
    ("osm_points", "fid", None),
    ("osm_lines", "fid", None),
    ("osm_polygons", "fid", None),
    ("osm_nodes", "id", "version"),
    ("osm_ways", "id", "version"),
    ("osm_relations", "id", "version"),
    ("map_picks", "pick_id", None),
    ("viewports", "view_id", None),
)


def key_violations_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, key, version in KEYED_TABLES:
        df = tables[name]
        v = F.col(version).cast("int") if version else F.lit(None).cast("int")
        keyed = df.select(F.col(key).cast("long").alias("key_id"), v.alias("key_version"))
        counts = keyed.groupBy("key_id", "key_version").agg(F.count(F.lit(1)).alias("n_rows"))
        null_key = F.col("key_id").isNull()
        if version:
            null_key = null_key | F.col("key_version").isNull()
        bad = counts.filter(null_key | (F.col("n_rows") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_id", "key_version", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Null or repeated identifying keys of every input table."""
    tables = {name: read_table(spark, base, name) for name, _, _ in KEYED_TABLES}
    return key_violations_of(tables)
