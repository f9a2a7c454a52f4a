"""Queries over the zoning stages: pairs, pieces, candidates and the result.

Every public function takes ``(spark, base)`` and builds one
:class:`~calmzone.plans.zoning.ZoningRun` over the three layers; the
``*_of`` variants take a run, so several reports can share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calmzone.functions import crs
from calmzone.functions import geometry as G
from calmzone.functions import planar as P
from calmzone.functions import rules as R
from calmzone.functions.rules import REFERENCE_RULES, ZoningRules
from calmzone.functions.timeutil import utc_date
from calmzone.operators import areas, clusters, grid, proximity, regions
from calmzone.operators.intervals import merge_intervals
from calmzone.operators.proximity import PAIR_KEY
from calmzone.plans.layer_reports import valid_windows, window_join
from calmzone.plans.zoning import ZoningRun
from calmzone.session import materialize
from calmzone.sources.tables import read_layers, read_table


def run_for(spark: SparkSession, base: str) -> ZoningRun:
    return ZoningRun(*read_layers(spark, base))


# ---------------------------------------------------------------- pairs

def road_trigger_pairs_of(run: ZoningRun) -> DataFrame:
    return run.pairs.select(*PAIR_KEY, "distance_m")


def road_trigger_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Eligible road x trigger feature pairs within reach, with distance."""
    return road_trigger_pairs_of(run_for(spark, base))


def road_pieces_of(run: ZoningRun) -> DataFrame:
    return run.piece_parts.groupBy(*PAIR_KEY).agg(
        F.sum(F.col("me") - F.col("ms")).alias("piece_m"),
        F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.min("ms").alias("first_m"),
        F.max("me").alias("last_m"),
    )


def road_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Per road-trigger pair: the stretch of road within reach."""
    return road_pieces_of(run_for(spark, base))


def zone_clusters_of(run: ZoningRun, link: float | None = None) -> DataFrame:
    """Clusters of pieces whose zones touch (pieces within twice the zone
    radius), one row per cluster with its smallest member key."""
    link = link if link is not None else 2.0 * run.rules.zone_grow
    segs = run.piece_segments.select(
        *PAIR_KEY, F.col("sx1").alias("x1"), F.col("sy1").alias("y1"), F.col("sx2").alias("x2"), F.col("sy2").alias("y2")
    )
    union = run.seeds.filter(F.col("src") == "piece").select("x1", "y1", "x2", "y2")
    labels = clusters.piece_clusters(segs, union, PAIR_KEY, link)
    pieces = road_pieces_of(run).join(labels, PAIR_KEY)
    out = pieces.groupBy("cluster").agg(
        F.min(F.struct(*PAIR_KEY)).alias("first"),
        F.count(F.lit(1)).alias("n_pieces"),
        F.countDistinct("road_fid").alias("n_roads"),
        F.sum("piece_m").alias("piece_m"),
    )
    return out.select(
        F.col("first.road_fid").alias("first_road_fid"),
        F.col("first.trig_layer").alias("first_trig_layer"),
        F.col("first.trig_fid").alias("first_trig_fid"),
        F.col("first.type").alias("first_type"),
        "n_pieces",
        "n_roads",
        "piece_m",
    )


def zone_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Separate zone areas before gap closing: clusters of road pieces."""
    return zone_clusters_of(run_for(spark, base))


def buffer_triggers_of(run: ZoningRun) -> DataFrame:
    """Trigger features grown by their radius, as the capsules roads are
    tested against: one row per feature and type with its edges in metres,
    the radius, whether the interior counts (polygons) and the box of the
    grown area."""
    t = run.trigger_features
    r = F.col("radius")
    return t.select(
        "trig_layer", "trig_fid", "trig_osm_id", "type", "rules", "radius", "is_area",
        F.size("tedges").alias("n_edges"),
        F.transform("tedges", lambda e: F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"))).alias("capsules"),
        (F.col("t_xmin") - r).alias("xmin"), (F.col("t_ymin") - r).alias("ymin"),
        (F.col("t_xmax") + r).alias("xmax"), (F.col("t_ymax") + r).alias("ymax"),
    )


def buffer_triggers(spark: SparkSession, base: str) -> DataFrame:
    """Trigger features grown by 50 m (social) or 5 m (dwellings)."""
    return buffer_triggers_of(run_for(spark, base))


def dissolve_zones_of(run: ZoningRun) -> DataFrame:
    """The union of all zones grown by the closing radius, as its boundary:
    segments in metres, each on the union's edge or within half a metre
    outside it, running with the region on their left. The grid cell of each
    segment's start allows window reads."""
    b = run.boundary
    size = run.rules.cell_size
    return b.select(
        F.col("bx1").alias("x1"), F.col("by1").alias("y1"), F.col("bx2").alias("x2"), F.col("by2").alias("y2"),
        F.hypot(F.col("bx2") - F.col("bx1"), F.col("by2") - F.col("by1")).alias("length_m"),
        grid.cell_index(F.col("bx1"), size).alias("cx"),
        grid.cell_index(F.col("by1"), size).alias("cy"),
    )


def dissolve_zones(spark: SparkSession, base: str) -> DataFrame:
    """Union of all grown zones, with no grouping key, as boundary segments."""
    return dissolve_zones_of(run_for(spark, base))


def erode_region_of(run: ZoningRun, spacing: float = 10.0, cell: float = 200.0) -> DataFrame:
    """The dissolved region shrunk by the closing radius, as strips: every
    interval of a scanline ``x`` inside it, ``spacing`` metres wide."""
    iv = regions.scan_intervals(run.seeds, run.boundary, run.rules, spacing, cell, with_zones=False, cells=run.union_cells)
    return iv.select(
        "x", F.col("y0").alias("y_from"), F.col("y1").alias("y_to"),
        F.lit(float(spacing)).alias("width_m"),
        ((F.col("y1") - F.col("y0")) * spacing).alias("area_m2"),
    )


def erode_region(spark: SparkSession, base: str) -> DataFrame:
    """Dissolved zones shrunk by 250 m, the second half of the closing."""
    return erode_region_of(run_for(spark, base))


def close_gaps_of(run: ZoningRun, spacing: float = 10.0, cell: float = 200.0) -> DataFrame:
    """Size of the gap-closing mask: zones, connected parts and area.

    The mask is measured on vertical scanlines ``spacing`` metres apart
    (area = summed interval length x spacing); parts are the connected
    components of the scanline intervals and the bare residential roads.
    """
    res = run.edges.filter(F.col("highway") == run.rules.residential_class)
    n_pieces = run.piece_parts.select(*PAIR_KEY).distinct().count()
    n_roads = res.select("fid").distinct().count()
    intervals = materialize(regions.scan_intervals(run.seeds, run.boundary, run.rules, spacing, cell, cells=run.union_cells))
    area = intervals.agg(F.coalesce(F.sum(F.col("y1") - F.col("y0")), F.lit(0.0)).alias("len")).first()["len"]
    parts = regions.mask_parts(intervals, res, spacing, cell)
    n_parts = parts.select("component").distinct().count()
    spark = run.lines.sparkSession
    return spark.createDataFrame(
        [(int(n_pieces + n_roads), int(n_parts), float(area) * spacing)],
        "n_zones bigint, n_components bigint, area_m2 double",
    )


def close_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Morphological closing of all zones: its zone count, parts and area."""
    return close_gaps_of(run_for(spark, base))


def zone_areas_of(run: ZoningRun, spacing: float = 5.0, cell: float = 200.0) -> DataFrame:
    """The gap-closing mask as one polygon with holes per separate area.

    Scanlines ``spacing`` metres apart put every edge within half of that of the mask's.
    """
    intervals = materialize(regions.scan_intervals(run.seeds, run.boundary, run.rules, spacing, cell, cells=run.union_cells))
    strips = materialize(areas.supported_strips(intervals))
    return areas.polygons_of_strips(strips, spacing, srid=run.rules.metric_srid)


def zone_areas(spark: SparkSession, base: str) -> DataFrame:
    """Closed polygons of the gap-closing mask, one per separate zone area."""
    return zone_areas_of(run_for(spark, base))


def near_trigger_flags_of(run: ZoningRun) -> DataFrame:
    counts = run.pairs.groupBy(F.col("road_fid").alias("fid")).agg(
        F.sum(F.when(F.col("type") == R.SOCIAL, 1).otherwise(0)).cast("long").alias("n_social"),
        F.sum(F.when(F.col("type") == R.NOISE, 1).otherwise(0)).cast("long").alias("n_noise"),
    )
    roads = run.eligible_lines.select("fid")
    out = roads.join(counts, "fid", "left").select(
        "fid",
        F.coalesce("n_social", F.lit(0)).cast("long").alias("n_social"),
        F.coalesce("n_noise", F.lit(0)).cast("long").alias("n_noise"),
    )
    return out.withColumn("near_social", F.col("n_social") > 0).withColumn("near_noise", F.col("n_noise") > 0)


def near_trigger_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per eligible road: social triggers within 50 m, dwellings within 5 m."""
    return near_trigger_flags_of(run_for(spark, base))


def _near_features(run: ZoningRun, feats: DataFrame) -> DataFrame:
    """Per road within reach of any of ``feats``: feature count and the
    length of the union of its pieces."""
    rows = proximity.edge_feature_pairs(run.edges, feats, run.rules.cell_size)
    parts = proximity.pieces_from_edge_rows(rows)
    n = parts.select("road_fid", "trig_layer", "trig_fid").distinct().groupBy("road_fid").agg(
        F.count(F.lit(1)).alias("n_features")
    )
    union = merge_intervals(parts.select("road_fid", "ms", "me"), ["road_fid"])
    near = union.groupBy("road_fid").agg(F.sum(F.col("me") - F.col("ms")).alias("near_m"))
    return n.join(near, "road_fid")


def roads_near_schools_of(run: ZoningRun) -> DataFrame:
    school = F.coalesce(F.col("amenity") == "school", F.lit(False))
    feats = proximity.select_features(
        [("points", run.points), ("polygons", run.polygons)], school, "school", run.rules.social_radius, "school"
    )
    near = _near_features(run, feats)
    attrs = run.eligible_lines.select(F.col("fid").alias("road_fid"), "osm_id", "name")
    lengths = run.road_lengths.withColumnRenamed("fid", "road_fid")
    return near.join(attrs, "road_fid").join(lengths, "road_fid").select(
        F.col("road_fid").alias("fid"), "osm_id", "name", F.col("n_features").alias("n_schools"), "near_m", "road_m"
    )


def roads_near_schools(spark: SparkSession, base: str) -> DataFrame:
    """Metres of each eligible road within 50 m of a school."""
    return roads_near_schools_of(run_for(spark, base))


def noise_exposure_primary_of(run: ZoningRun) -> DataFrame:
    noise = run.piece_parts.filter(F.col("type") == R.NOISE)
    n = noise.select("road_fid", "trig_layer", "trig_fid").distinct().groupBy("road_fid").agg(
        F.count(F.lit(1)).alias("n_dwellings")
    )
    union = merge_intervals(noise.select("road_fid", "ms", "me"), ["road_fid"])
    exposed = union.groupBy("road_fid").agg(F.sum(F.col("me") - F.col("ms")).alias("exposed_m"))
    attrs = run.eligible_lines.select(F.col("fid").alias("road_fid"), "osm_id", "name")
    lengths = run.road_lengths.withColumnRenamed("fid", "road_fid")
    return n.join(exposed, "road_fid").join(attrs, "road_fid").join(lengths, "road_fid").select(
        F.col("road_fid").alias("fid"), "osm_id", "name", "n_dwellings", "exposed_m", F.col("road_m")
    )


def noise_exposure_primary(spark: SparkSession, base: str) -> DataFrame:
    """Per primary road: dwellings within 5 m and the metres they affect."""
    return noise_exposure_primary_of(run_for(spark, base))


def social_metres_per_facility_of(run: ZoningRun) -> DataFrame:
    pieces = road_pieces_of(run).filter(F.col("type") == R.SOCIAL)
    per = pieces.groupBy("trig_layer", "trig_fid").agg(
        F.countDistinct("road_fid").alias("n_roads"), F.sum("piece_m").alias("piece_m")
    )
    rules = run.trigger_features.filter(F.col("type") == R.SOCIAL).select("trig_layer", "trig_fid", F.col("rules").alias("rule"))
    return per.join(rules, ["trig_layer", "trig_fid"]).select("trig_layer", "trig_fid", "rule", "n_roads", "piece_m")


def social_metres_per_facility(spark: SparkSession, base: str) -> DataFrame:
    """Per social trigger: roads and metres of road within its reach."""
    return social_metres_per_facility_of(run_for(spark, base))


def facilities_without_candidate_of(run: ZoningRun) -> DataFrame:
    social = run.trigger_features.filter(F.col("type") == R.SOCIAL).select("trig_layer", "trig_fid", F.col("rules").alias("rule"))
    paired = run.pairs.filter(F.col("type") == R.SOCIAL).select("trig_layer", "trig_fid").distinct()
    lonely = social.join(paired, ["trig_layer", "trig_fid"], "left_anti")
    attrs = None
    for layer, df in (("points", run.points), ("lines", run.lines), ("polygons", run.polygons)):
        a = df.select(F.lit(layer).alias("trig_layer"), F.col("fid").alias("trig_fid"), "osm_id", "name", "amenity", "leisure", "highway")
        attrs = a if attrs is None else attrs.unionByName(a)
    out = lonely.join(attrs, ["trig_layer", "trig_fid"])
    return out.select(
        F.col("trig_layer").alias("layer"), F.col("trig_fid").alias("fid"), "osm_id", "name", "amenity", "leisure", "highway", "rule"
    )


def facilities_without_candidate(spark: SparkSession, base: str) -> DataFrame:
    """Social triggers with no eligible road within 50 m."""
    return facilities_without_candidate_of(run_for(spark, base))


# ---------------------------------------------------------------- mask and result

def zone_candidates_of(run: ZoningRun) -> DataFrame:
    columns = ["fid", "osm_id", "highway", "inside_m", "road_m", F.col("n_parts").cast("int").alias("n_parts")]
    # a residential road is in the mask even if all its vertices are one point
    streets = run.edges.filter(F.col("highway") == run.rules.residential_class)
    points = streets.groupBy("fid", "osm_id", "highway").agg(F.max("m1").alias("road_m")).filter("road_m = 0")
    points = points.withColumns({"inside_m": F.lit(0.0), "n_parts": F.lit(0)})
    return run.candidates.select(*columns).unionByName(points.select(*columns))


def zone_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Eligible roads clipped to the closing mask: metres inside."""
    return zone_candidates_of(run_for(spark, base))


def speed_zones(spark: SparkSession, base: str) -> DataFrame:
    """The labelled 30 km/h candidate stretches (the result layer)."""
    return run_for(spark, base).result


def speed_zones_reference_mode(spark: SparkSession, base: str) -> DataFrame:
    """The result as the original database job computes it: residential
    roads clipped by a mask that is only the closing of the zones, and box
    tests on single-precision boxes (buffers stay exact circles)."""
    return ZoningRun(*read_layers(spark, base), rules=REFERENCE_RULES).result


def parallel_road_drops_of(run: ZoningRun) -> DataFrame:
    dropped = run.labelled.filter(~F.col("keep"))
    return dropped.select("fid", "osm_id", "name", "highway")


def parallel_road_drops(spark: SparkSession, base: str) -> DataFrame:
    """Candidates removed by the parallel-road rule."""
    return parallel_road_drops_of(run_for(spark, base))


def gap_label_sources_of(run: ZoningRun) -> DataFrame:
    gap = run.result.filter(F.col("justification") == R.GAP).select("fid")
    m = run.name_matches.join(gap, "fid")
    return m.select("fid", "name", "road_fid", "trig_layer", "trig_fid", "type")


def gap_label_sources(spark: SparkSession, base: str) -> DataFrame:
    """For gap-filling rows: the same-name road pieces that earned it."""
    return gap_label_sources_of(run_for(spark, base))


def display_attributes(result: DataFrame) -> DataFrame:
    """Colour, long category and viewer fallbacks per result row."""
    name = F.col("name")
    reason = F.when(F.col("justification").isNull() | (F.col("justification") == ""), F.lit(R.UNKNOWN_REASON)).otherwise(
        F.col("justification")
    )
    colors = F.create_map(*[x for k, (c, _) in R.DISPLAY_STYLES.items() for x in (F.lit(k), F.lit(c))])
    cats = F.create_map(*[x for k, (_, t) in R.DISPLAY_STYLES.items() for x in (F.lit(k), F.lit(t))])
    return result.select(
        "fid",
        "id",
        F.when(name.isNull() | (name == ""), F.lit(R.UNNAMED_ROAD)).otherwise(name).alias("display_name"),
        reason.alias("reason"),
        F.coalesce(F.try_element_at(colors, F.col("justification")), F.lit(R.UNKNOWN_COLOR)).alias("color"),
        F.coalesce(F.try_element_at(cats, F.col("justification")), reason).alias("category"),
    )


def zone_display(spark: SparkSession, base: str) -> DataFrame:
    """Map styling of the result rows."""
    return display_attributes(run_for(spark, base).result)


def zone_length_by_label_of(run: ZoningRun) -> DataFrame:
    return run.result.groupBy("justification", "highway").agg(
        F.count(F.lit(1)).alias("n_roads"), (F.sum("length_m") / 1000.0).alias("km")
    )


def zone_length_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Kilometres of result road per label and road class."""
    return zone_length_by_label_of(run_for(spark, base))


def kept_segments(run: ZoningRun) -> DataFrame:
    """Metric and storage sub-segments of the result rows, with labels."""
    kept = run.result.select("fid", "id", "name", "justification")
    return run.candidate_segments.join(kept, "fid")


def zone_km_per_cell_of(run: ZoningRun, cell: float = 1000.0) -> DataFrame:
    segs = kept_segments(run)
    pieces = segs.select(
        "justification",
        F.inline(grid.cut_at_cells(F.col("sx1"), F.col("sy1"), F.col("sx2"), F.col("sy2"), cell)),
    )
    out = pieces.groupBy(F.col("cx").alias("cell_x"), F.col("cy").alias("cell_y"), "justification").agg(
        (F.sum(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))) / 1000.0).alias("km")
    )
    return out.filter(F.col("km") > 0)


def zone_km_per_cell(spark: SparkSession, base: str) -> DataFrame:
    """Kilometres of result road per 1 km cell and label."""
    return zone_km_per_cell_of(run_for(spark, base))


def zone_share_by_class_of(run: ZoningRun) -> DataFrame:
    elig = run.relevant_roads.groupBy("highway").agg(
        F.count(F.lit(1)).alias("n_eligible"), (F.sum("length_m") / 1000.0).alias("eligible_km")
    )
    zone = run.result.groupBy("highway").agg(F.count(F.lit(1)).alias("n_zone"), (F.sum("length_m") / 1000.0).alias("zone_km"))
    out = elig.join(zone, "highway", "left").select(
        "highway",
        "n_eligible",
        F.coalesce("n_zone", F.lit(0)).cast("long").alias("n_zone"),
        "eligible_km",
        F.coalesce("zone_km", F.lit(0.0)).alias("zone_km"),
    )
    return out.withColumn("share", F.try_divide(F.col("zone_km"), F.col("eligible_km")))


def zone_share_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Per road class: eligible against resulting kilometres."""
    return zone_share_by_class_of(run_for(spark, base))


def _result_lonlat_boxes(result: DataFrame) -> DataFrame:
    b = G.bbox(F.col("geom"))
    return result.select("fid", "id", "justification", b.alias("b")).select(
        "fid",
        "id",
        "justification",
        crs.merc_lon(F.col("b.xmin")).alias("lon_min"),
        crs.merc_lat(F.col("b.ymin")).alias("lat_min"),
        crs.merc_lon(F.col("b.xmax")).alias("lon_max"),
        crs.merc_lat(F.col("b.ymax")).alias("lat_max"),
    )


def zones_in_viewport_of(run: ZoningRun, viewports: DataFrame) -> DataFrame:
    boxes = _result_lonlat_boxes(run.result)
    return window_join(boxes, viewports).select("view_id", "fid", "id", "justification")


def zones_in_viewport(spark: SparkSession, base: str) -> DataFrame:
    """Per saved window, the result rows whose box overlaps it."""
    return zones_in_viewport_of(run_for(spark, base), read_table(spark, base, "viewports"))


def _clip_params(x1: Column, y1: Column, x2: Column, y2: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column):
    """Liang-Barsky: parameters [t0, t1] of a segment inside a rectangle."""
    dx = x2 - x1
    dy = y2 - y1
    t0 = F.lit(0.0)
    t1 = F.lit(1.0)
    for p, q in ((-dx, x1 - xmin), (dx, xmax - x1), (-dy, y1 - ymin), (dy, ymax - y1)):
        r = q / p
        t0 = F.when(p < 0, F.greatest(t0, r)).otherwise(t0)
        t1 = F.when(p > 0, F.least(t1, r)).otherwise(t1)
        t0 = F.when((p == 0) & (q < 0), F.lit(2.0)).otherwise(t0)
    return t0, t1


def zone_summary_per_viewport_of(run: ZoningRun, viewports: DataFrame) -> DataFrame:
    w = valid_windows(viewports)
    lo = crs.lonlat_to_merc(F.col("lon_min"), F.col("lat_min"))
    hi = crs.lonlat_to_merc(F.col("lon_max"), F.col("lat_max"))
    w = w.select(
        "view_id",
        lo["x"].alias("w_xmin"),
        lo["y"].alias("w_ymin"),
        hi["x"].alias("w_xmax"),
        hi["y"].alias("w_ymax"),
    )
    segs = kept_segments(run).select(
        "fid", "justification", "msx1", "msy1", "msx2", "msy2",
        F.hypot(F.col("sx2") - F.col("sx1"), F.col("sy2") - F.col("sy1")).alias("mlen"),
        F.least("msx1", "msx2").alias("s_xmin"), F.least("msy1", "msy2").alias("s_ymin"),
        F.greatest("msx1", "msx2").alias("s_xmax"), F.greatest("msy1", "msy2").alias("s_ymax"),
    )
    # a window may reach over the whole map; only its part with roads is cut into cells
    ends = segs.agg(F.min("s_xmin"), F.min("s_ymin"), F.max("s_xmax"), F.max("s_ymax")).first()
    if ends[0] is not None:
        for name, limit, end in zip(("xmin", "ymin", "xmax", "ymax"), [F.greatest] * 2 + [F.least] * 2, ends):
            w = w.withColumn(f"w_{name}", limit(f"w_{name}", F.lit(end)))
        w = w.filter("w_xmin <= w_xmax and w_ymin <= w_ymax")
    j = grid.box_join(segs, w, 2000.0, "s_", "w_")
    t0, t1 = _clip_params(F.col("msx1"), F.col("msy1"), F.col("msx2"), F.col("msy2"),
                          F.col("w_xmin"), F.col("w_ymin"), F.col("w_xmax"), F.col("w_ymax"))
    j = j.withColumn("clip", F.greatest(t1 - t0, F.lit(0.0)) * F.col("mlen"))
    per_row = j.groupBy("view_id", "justification", "fid").agg(F.sum("clip").alias("m")).filter(F.col("m") > 0)
    return per_row.groupBy("view_id", "justification").agg(
        F.count(F.lit(1)).alias("n_roads"), (F.sum("m") / 1000.0).alias("km")
    )


def zone_summary_per_viewport(spark: SparkSession, base: str) -> DataFrame:
    """Per saved window: kilometres of result road per label inside it."""
    return zone_summary_per_viewport_of(run_for(spark, base), read_table(spark, base, "viewports"))


# ---------------------------------------------------------------- picks

def valid_picks(picks: DataFrame) -> DataFrame:
    ok = (
        F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & (F.col("lat") >= -90) & (F.col("lat") <= 90)
        & (F.col("lon") >= -180) & (F.col("lon") <= 180)
    )
    return picks.filter(ok).dropDuplicates(["pick_id"])


def pick_segments(run: ZoningRun) -> DataFrame:
    """Sub-segments of the result rows with their boxes, as picks are looked up in them."""
    return kept_segments(run).select(
        "fid", "id", "name", "justification", "sx1", "sy1", "sx2", "sy2",
        F.least("sx1", "sx2").alias("s_xmin"), F.least("sy1", "sy2").alias("s_ymin"),
        F.greatest("sx1", "sx2").alias("s_xmax"), F.greatest("sy1", "sy2").alias("s_ymax"),
    )


def pick_lookup_of(run: ZoningRun, picks: DataFrame, reach: float = 10.0) -> DataFrame:
    """Nearest result row within ``reach`` of each valid pick."""
    return look_up_picks(pick_segments(run), picks, run.rules, reach)


def look_up_picks(segs: DataFrame, picks: DataFrame, rules: ZoningRules, reach: float = 10.0) -> DataFrame:
    """:func:`pick_lookup_of` with the :func:`pick_segments` of a result that is at hand."""
    stages = crs.stages_between(4326, rules.metric_srid)
    p = crs.apply_stages(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")), stages)
    pts = valid_picks(picks).select("pick_id", p.alias("u")).select(
        "pick_id", F.col("u.x").alias("px"), F.col("u.y").alias("py")
    )
    pts = pts.select("*", F.col("px").alias("q_xmin"), F.col("py").alias("q_ymin"), F.col("px").alias("q_xmax"), F.col("py").alias("q_ymax"))
    j = grid.box_join(pts, segs, rules.cell_size, "q_", "s_", widen_right=reach)
    d = P.point_seg_dist(F.col("px"), F.col("py"), F.col("sx1"), F.col("sy1"), F.col("sx2"), F.col("sy2"))
    j = j.withColumn("d", d).filter(F.col("d") <= reach)
    best = j.groupBy("pick_id").agg(
        F.min(F.struct("d", "id", "fid", "name", "justification")).alias("b")
    )
    out = pts.select("pick_id").join(best, "pick_id", "left")
    return out.select(
        "pick_id",
        F.col("b.fid").alias("fid"),
        F.col("b.id").alias("id"),
        F.col("b.name").alias("name"),
        F.col("b.justification").alias("justification"),
        F.col("b.d").alias("distance_m"),
    )


def pick_lookup(spark: SparkSession, base: str) -> DataFrame:
    """For each valid map click: the result road under it, if any."""
    return pick_lookup_of(run_for(spark, base), read_table(spark, base, "map_picks"))


def pick_hits_by_label_of(run: ZoningRun, picks: DataFrame) -> DataFrame:
    hits = pick_lookup_of(run, picks)
    days = picks.select("pick_id", utc_date(F.col("clicked_at")).alias("day")).dropDuplicates(["pick_id"])
    j = hits.join(days, "pick_id").withColumn("label", F.coalesce(F.col("justification"), F.lit("none")))
    return j.groupBy("day", "label").agg(F.countDistinct("pick_id").alias("n_picks"))


def pick_hits_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of clicks per hit label (or 'none')."""
    return pick_hits_by_label_of(run_for(spark, base), read_table(spark, base, "map_picks"))
