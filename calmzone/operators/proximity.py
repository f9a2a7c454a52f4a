"""Road-to-feature proximity: which stretches of road lie within reach.

The road side is flattened to edge rows carrying their distance along the
road (``m0``, ``m1``); the feature side keeps its whole edge array, so one
road-edge x feature pair computes, in closed form:

* the parts of the edge within the radius of every feature edge (capsules),
* for polygons, the parts of the edge inside the polygon (even-odd rule),
* the shortest distance between the edge and the feature.

Pairs come from the grid-cell join; intervals are then merged per road and
feature along the road, giving the road pieces the zoning job grows zones
from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calmzone.functions import crs
from calmzone.functions import geometry as G
from calmzone.functions import planar as P
from calmzone.functions import rules as R
from calmzone.functions.rules import DEFAULT_RULES, ZoningRules
from calmzone.operators import grid
from calmzone.operators.intervals import merge_intervals

PAIR_KEY = ["road_fid", "trig_layer", "trig_fid", "type"]


def road_edges(roads: DataFrame, carry: list[str] | None = None, merc_geom: str | None = None) -> DataFrame:
    """Edge rows of metric road lines with distance along the road.

    ``roads`` has ``fid`` and a metric ``geom``; ``carry`` columns are kept.
    Returns ``fid, *carry, part, seq, x1, y1, x2, y2, len, m0, m1`` plus the
    edge box ``e_xmin .. e_ymax``. ``m`` counts from the first vertex of the
    first part; the window groups one road's edges, which a road's own
    length bounds.
    """
    carry = carry or []
    base = roads.select("fid", *carry, "geom")
    edges = G.explode_edges(base, "geom")
    edges = edges.withColumn("len", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    w = Window.partitionBy("fid").orderBy("part", "seq")
    m1 = F.sum("len").over(w.rowsBetween(Window.unboundedPreceding, 0))
    edges = edges.withColumn("m1", m1)
    edges = edges.withColumn("m0", F.coalesce(F.lag("m1").over(w), F.lit(0.0)))
    return edges.select(
        "fid",
        *carry,
        "part",
        "seq",
        "x1",
        "y1",
        "x2",
        "y2",
        "len",
        "m0",
        "m1",
        F.least("x1", "x2").alias("e_xmin"),
        F.least("y1", "y2").alias("e_ymin"),
        F.greatest("x1", "x2").alias("e_xmax"),
        F.greatest("y1", "y2").alias("e_ymax"),
    )


def road_edges_from_layer(lines: DataFrame, carry: list[str], metric_srid: int = 25832) -> DataFrame:
    """Edge rows from a web-Mercator line layer, with both coordinate sets.

    Metric coordinates ``x1 .. y2`` come from projecting each end point;
    ``mx1 .. my2`` keep the stored 3857 coordinates so clipped lines can be
    rebuilt exactly in the storage system.
    """
    base = lines.select("fid", *carry, "geom")
    edges = G.explode_edges(base, "geom").select(
        "fid",
        *carry,
        "part",
        "seq",
        F.col("x1").alias("mx1"),
        F.col("y1").alias("my1"),
        F.col("x2").alias("mx2"),
        F.col("y2").alias("my2"),
    )
    stages = crs.stages_between(3857, metric_srid)
    a = crs.apply_stages(F.struct(F.col("mx1").alias("x"), F.col("my1").alias("y")), stages)
    b = crs.apply_stages(F.struct(F.col("mx2").alias("x"), F.col("my2").alias("y")), stages)
    edges = edges.withColumn("_a", a).withColumn("_b", b)
    edges = edges.select(
        *[c for c in edges.columns if c not in ("_a", "_b")],
        F.col("_a.x").alias("x1"),
        F.col("_a.y").alias("y1"),
        F.col("_b.x").alias("x2"),
        F.col("_b.y").alias("y2"),
    )
    edges = edges.withColumn("len", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    w = Window.partitionBy("fid").orderBy("part", "seq")
    edges = edges.withColumn("m1", F.sum("len").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    edges = edges.withColumn("m0", F.coalesce(F.lag("m1").over(w), F.lit(0.0)))
    return edges.select(
        *edges.columns,
        F.least("x1", "x2").alias("e_xmin"),
        F.least("y1", "y2").alias("e_ymin"),
        F.greatest("x1", "x2").alias("e_xmax"),
        F.greatest("y1", "y2").alias("e_ymax"),
    )


def trigger_features(
    points: DataFrame, lines: DataFrame, polygons: DataFrame, rules: ZoningRules = DEFAULT_RULES
) -> DataFrame:
    """One row per (layer, fid, type) of trigger features in metres.

    A feature matching two social rules appears once. Columns: trig_layer,
    trig_fid, trig_osm_id, type, radius, is_area, tedges (edge array),
    t_xmin .. t_ymax (unwidened box), rules (comma list of matched rules).
    """
    facility = R.is_facility(F.col("amenity"), F.col("leisure"), F.col("tags"), rules)
    zebra = R.is_zebra(F.col("highway"), F.col("tags"), rules)
    dwelling = R.is_dwelling(F.col("building"), rules)
    none = F.lit(False)

    def select(df: DataFrame, layer: str, fac: Column, zeb: Column, dwe: Column) -> DataFrame:
        social = df.filter(fac | zeb).select(
            F.lit(layer).alias("trig_layer"),
            F.col("fid").alias("trig_fid"),
            F.col("osm_id").alias("trig_osm_id"),
            F.lit(R.SOCIAL).alias("type"),
            F.lit(float(rules.social_radius)).alias("radius"),
            F.concat_ws(
                ",", F.when(fac, F.lit("facility")), F.when(zeb, F.lit("zebra"))
            ).alias("rules"),
            "geom",
        )
        noise = df.filter(dwe).select(
            F.lit(layer).alias("trig_layer"),
            F.col("fid").alias("trig_fid"),
            F.col("osm_id").alias("trig_osm_id"),
            F.lit(R.NOISE).alias("type"),
            F.lit(float(rules.noise_radius)).alias("radius"),
            F.lit("dwelling").alias("rules"),
            "geom",
        )
        return social.unionByName(noise)

    feats = (
        select(points, "points", facility, zebra, dwelling)
        .unionByName(select(lines, "lines", none, zebra, none))
        .unionByName(select(polygons, "polygons", facility, none, dwelling))
    )
    return metric_features(feats, rules.metric_srid)


def metric_features(feats: DataFrame, metric_srid: int = 25832) -> DataFrame:
    """Shape selected features for the proximity join.

    ``feats`` has trig_layer, trig_fid, trig_osm_id, type, radius, rules and a
    web-Mercator ``geom``; polygons (layer 'polygons') count their interior.
    """
    metric = G.transform_geom(F.col("geom"), metric_srid, 3857)
    feats = feats.withColumn("mgeom", metric)
    feats = feats.withColumn("_b", G.bbox(F.col("mgeom")))
    return feats.select(
        "trig_layer",
        "trig_fid",
        "trig_osm_id",
        "type",
        "radius",
        "rules",
        (F.col("trig_layer") == "polygons").alias("is_area"),
        G.geom_edges(F.col("mgeom")).alias("tedges"),
        F.col("_b.xmin").alias("t_xmin"),
        F.col("_b.ymin").alias("t_ymin"),
        F.col("_b.xmax").alias("t_xmax"),
        F.col("_b.ymax").alias("t_ymax"),
    )


def select_features(frames: list[tuple[str, DataFrame]], cond: Column, type_label: str, radius: float, rule: str) -> DataFrame:
    """Features of several layers matching ``cond``, shaped for the join."""
    parts = [
        df.filter(cond).select(
            F.lit(layer).alias("trig_layer"),
            F.col("fid").alias("trig_fid"),
            F.col("osm_id").alias("trig_osm_id"),
            F.lit(type_label).alias("type"),
            F.lit(float(radius)).alias("radius"),
            F.lit(rule).alias("rules"),
            "geom",
        )
        for layer, df in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return metric_features(out)


def _feature_program(r: Column) -> Column:
    """Per feature edge: capsule interval, distance and crossing on the road
    edge (columns x1..y2 against the feature's ``tedges``)."""
    ax, ay, bx, by = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    return P.run_on_array(
        F.col("tedges"),
        lambda e: P.relative_inputs(ax, ay, bx, by, e["x1"], e["y1"], e["x2"], e["y2"], r),
        P.CAPSULE_DISTANCE_CROSSING,
        ["t0", "t1", "dist", "tc"],
    )


def _edge_feature_terms(res: Column) -> dict[str, Column]:
    """Interval array and distance of a road edge x feature row from the
    per-edge program results ``res``; polygons add their interior."""
    ax, ay, bx, by = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    tedges = F.col("tedges")
    caps = F.transform(
        F.filter(res, lambda v: v["t0"] <= v["t1"]),
        lambda v: F.struct(v["t0"].alias("t0"), v["t1"].alias("t1")),
    )
    inside_a = G.point_in_rings(ax, ay, tedges)
    inside_b = G.point_in_rings(bx, by, tedges)
    dist = F.when(F.col("is_area") & (inside_a | inside_b), F.lit(0.0)).otherwise(
        F.array_min(F.transform(res, lambda v: v["dist"]))
    )
    # inside parts of a polygon: split the edge at its boundary crossings and
    # test the middle of every stretch
    crossings = F.filter(F.transform(res, lambda v: v["tc"]), lambda t: t.isNotNull())
    bps = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), crossings))
    stretches = F.transform(
        F.sequence(F.lit(0), F.size(bps) - 2),
        lambda k: F.struct(bps[k].alias("t0"), bps[k + 1].alias("t1")),
    )
    dx = bx - ax
    dy = by - ay
    inside = F.filter(
        stretches,
        lambda s: G.point_in_rings(
            ax + (s["t0"] + s["t1"]) * 0.5 * dx, ay + (s["t0"] + s["t1"]) * 0.5 * dy, tedges
        ),
    )
    ivs = F.when(F.col("is_area"), F.concat(caps, inside)).otherwise(caps)
    return {"ivs": ivs, "dist": dist}


def edge_feature_pairs(
    edges: DataFrame,
    feats: DataFrame,
    cell_size: float,
    pair_filter: Column | None = None,
) -> DataFrame:
    """Road edges x features within the feature's ``radius``.

    Returns one row per (road edge, feature) whose shortest distance is at
    most the radius, with ``dist`` and ``ivs`` (array of parameter intervals
    on the edge within reach).
    """
    pairs = grid.box_join(edges, feats, cell_size, "e_", "t_", widen_right=F.col("radius"))
    if pair_filter is not None:
        pairs = pairs.filter(pair_filter)
    base = pairs.columns
    pairs = pairs.withColumn("_res", _feature_program(F.col("radius")))
    terms = _edge_feature_terms(F.col("_res"))
    # filter inside the generator so the predicate is not pushed below the
    # projection (which would compute the programme twice)
    packed = F.filter(
        F.array(F.struct(terms["dist"].alias("dist"), terms["ivs"].alias("ivs"))),
        lambda o: o["dist"] <= F.col("radius"),
    )
    return pairs.select(*base, F.inline(packed))


def road_trigger_edge_rows(
    roads: DataFrame,
    points: DataFrame,
    lines: DataFrame,
    polygons: DataFrame,
    rules: ZoningRules = DEFAULT_RULES,
    feats: DataFrame | None = None,
) -> DataFrame:
    """Per road edge and trigger feature: distance and parts within reach.

    Noise triggers pair only with roads whose class is the noise class.
    """
    edges = road_edges(roads, carry=["highway", "name"])
    feats = feats if feats is not None else trigger_features(points, lines, polygons, rules)
    cond = (F.col("type") != R.NOISE) | (F.col("highway") == rules.noise_road_class)
    return edge_feature_pairs(edges, feats, rules.cell_size, cond)


def pieces_from_edge_rows(rows: DataFrame) -> DataFrame:
    """Merge per-edge intervals into maximal parts along each road.

    Returns ``road_fid, trig_layer, trig_fid, type, ms, me`` per part.
    """
    ivs = rows.select(
        F.col("fid").alias("road_fid"),
        "trig_layer",
        "trig_fid",
        "type",
        "m0",
        "len",
        F.explode("ivs").alias("iv"),
    )
    ivs = ivs.select(
        *PAIR_KEY,
        (F.col("m0") + F.col("iv.t0") * F.col("len")).alias("ms"),
        (F.col("m0") + F.col("iv.t1") * F.col("len")).alias("me"),
    )
    return merge_intervals(ivs, PAIR_KEY)


def pair_distances(rows: DataFrame) -> DataFrame:
    """Shortest distance per road and trigger feature."""
    return rows.groupBy(F.col("fid").alias("road_fid"), "trig_layer", "trig_fid", "type").agg(
        F.min("dist").alias("distance_m")
    )


def lerp(a: str, b: str, t: Column) -> Column:
    """Point at parameter t between columns a and b; the end points are
    returned exactly, so neighbouring sub-segments share vertices."""
    return F.when(t <= 0, F.col(a)).when(t >= 1, F.col(b)).otherwise(F.col(a) + (F.col(b) - F.col(a)) * t)


def part_segments(parts: DataFrame, edges: DataFrame, keys: list[str], fid_col: str = "road_fid") -> DataFrame:
    """Coordinates of parts: one sub-segment per road edge a part covers.

    ``parts`` has ``keys`` (including ``fid_col``), ``ms``, ``me``;
    ``edges`` are :func:`road_edges` rows. A zero-length part yields one
    degenerate sub-segment. Returns keys, ms, me, seq, sx1, sy1, sx2, sy2 and
    the sub-segment parameters ta, tb on its edge.
    """
    e = edges.select(
        F.col("fid").alias(fid_col), "part", "seq", "x1", "y1", "x2", "y2", "len", "m0", "m1",
        *[c for c in ("mx1", "my1", "mx2", "my2") if c in edges.columns],
    )
    j = parts.join(e, fid_col).filter((F.col("m0") <= F.col("me")) & (F.col("m1") >= F.col("ms")))
    ta = F.when(F.col("len") > 0, (F.greatest(F.col("ms"), F.col("m0")) - F.col("m0")) / F.col("len")).otherwise(0.0)
    tb = F.when(F.col("len") > 0, (F.least(F.col("me"), F.col("m1")) - F.col("m0")) / F.col("len")).otherwise(0.0)
    j = j.withColumn("ta", ta).withColumn("tb", tb)
    zero_part = F.col("me") - F.col("ms") <= 0
    # keep stretches of positive length; a zero-length part keeps one row
    w = Window.partitionBy(*keys, "ms").orderBy("part", "seq")
    j = j.withColumn("_rk", F.row_number().over(w))
    j = j.filter((F.col("tb") > F.col("ta")) | (zero_part & (F.col("_rk") == 1)))
    out = [
        *keys, "ms", "me", "part", "seq", "ta", "tb",
        lerp("x1", "x2", F.col("ta")).alias("sx1"),
        lerp("y1", "y2", F.col("ta")).alias("sy1"),
        lerp("x1", "x2", F.col("tb")).alias("sx2"),
        lerp("y1", "y2", F.col("tb")).alias("sy2"),
    ]
    if "mx1" in e.columns:
        out += [
            lerp("mx1", "mx2", F.col("ta")).alias("msx1"),
            lerp("my1", "my2", F.col("ta")).alias("msy1"),
            lerp("mx1", "mx2", F.col("tb")).alias("msx2"),
            lerp("my1", "my2", F.col("tb")).alias("msy2"),
        ]
    return j.select(*out)
