"""The zoning analysis: eligible roads to labelled 30 km/h candidates.

:class:`ZoningRun` builds the stages lazily and keeps the ones several later
stages read (road edges, pieces, the union boundary), so a report that needs
only pieces never computes the closing.

Stages, with the Spark work they do:

* eligible road edges: filter, flat projection, window along each road;
* trigger pairs and pieces: cell join of road edges with trigger features,
  closed-form distances and intervals, interval merge per pair;
* seeds and the union boundary: cell self-join of outline edges against
  capsules, interval merge and complement per outline edge;
* candidates: cell joins of road edges with seeds and boundary, a sweep per
  road; residential roads are kept whole;
* parallel-road rule and labels: cell join of candidate and piece
  sub-segments, a name-keyed box join, one aggregate per candidate;
* numbering by (osm_id, fid) without a single-partition window.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calmzone.functions import geometry as G
from calmzone.functions import planar as P
from calmzone.functions import rules as R
from calmzone.functions.rules import DEFAULT_RULES, ZoningRules
from calmzone.operators import grid, layers, proximity, regions
from calmzone.operators.ids import assign_ids
from calmzone.operators.proximity import PAIR_KEY
from calmzone.session import materialize

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fid", T.LongType()),
        T.StructField("osm_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("highway", T.StringType()),
        T.StructField("justification", T.StringType()),
        T.StructField("length_m", T.DoubleType()),
        T.StructField("geom", G.GEOM_TYPE),
    ]
)


class ZoningRun:
    """All stages of one zoning analysis over three web-Mercator layers."""

    def __init__(
        self,
        points: DataFrame,
        lines: DataFrame,
        polygons: DataFrame,
        rules: ZoningRules = DEFAULT_RULES,
    ):
        self.points = points
        self.lines = lines
        self.polygons = polygons
        self.rules = rules

    # ------------------------------------------------------------ roads
    @cached_property
    def eligible_lines(self) -> DataFrame:
        lines = layers.filter_road_class(self.lines, self.rules)
        return layers.exclude_low_speed(lines, self.rules)

    @cached_property
    def relevant_roads(self) -> DataFrame:
        return layers.relevant_roads(self.lines, self.rules)

    @cached_property
    def edges(self) -> DataFrame:
        """Eligible road edges in both systems, with distance along the road."""
        e = proximity.road_edges_from_layer(
            self.eligible_lines, ["osm_id", "highway", "name"], self.rules.metric_srid
        )
        return materialize(e)

    @cached_property
    def road_lengths(self) -> DataFrame:
        return self.edges.groupBy("fid").agg(F.max("m1").alias("road_m"))

    # ------------------------------------------------------------ triggers
    @cached_property
    def trigger_features(self) -> DataFrame:
        return proximity.trigger_features(self.points, self.lines, self.polygons, self.rules)

    @cached_property
    def edge_rows(self) -> DataFrame:
        cond = (F.col("type") != R.NOISE) | (F.col("highway") == self.rules.noise_road_class)
        rows = proximity.edge_feature_pairs(self.edges, self.trigger_features, self.rules.cell_size, cond)
        return materialize(rows.select("fid", "m0", "len", "trig_layer", "trig_fid", "type", "dist", "ivs"))

    @cached_property
    def pairs(self) -> DataFrame:
        """road_fid, trig_layer, trig_fid, type, distance_m."""
        return proximity.pair_distances(self.edge_rows)

    @cached_property
    def piece_parts(self) -> DataFrame:
        """Maximal parts of each road-trigger piece: PAIR_KEY, ms, me."""
        return materialize(proximity.pieces_from_edge_rows(self.edge_rows))

    @cached_property
    def piece_segments(self) -> DataFrame:
        """Sub-segments of every piece with the piece road's name."""
        segs = proximity.part_segments(self.piece_parts, self.edges, PAIR_KEY)
        names = self.edges.select(F.col("fid").alias("road_fid"), F.col("name").alias("road_name")).distinct()
        return materialize(segs.join(names, "road_fid"))

    # ------------------------------------------------------------ closing
    @cached_property
    def seeds(self) -> DataFrame:
        return materialize(regions.zone_seeds(self.piece_parts, self.edges, self.rules))

    @cached_property
    def union_cells(self) -> DataFrame:
        """Grid cells whose middle lies in the union of the dilated zones."""
        return materialize(regions.union_cells(self.seeds))

    @cached_property
    def boundary(self) -> DataFrame:
        return materialize(regions.union_boundary(self.seeds, self.rules, cells=self.union_cells))

    def _clipped(self, edges: DataFrame) -> DataFrame:
        zones = self.rules.mask_includes_zones
        return regions.clip_to_mask(edges, self.seeds, self.boundary, self.rules, with_zones=zones, cells=self.union_cells)

    @cached_property
    def candidate_parts(self) -> DataFrame:
        """fid, ms, me: parts of eligible roads inside the mask."""
        r = self.rules
        res = r.residential_class
        if not r.keep_residential_whole:
            return materialize(self._clipped(self.edges))
        other = self.edges.filter(F.col("highway") != res)
        clipped = self._clipped(other)
        whole = (
            self.edges.filter(F.col("highway") == res)
            .groupBy("fid")
            .agg(F.lit(0.0).alias("ms"), F.max("m1").alias("me"))
            .filter("me > 0")
        )
        return materialize(clipped.unionByName(whole))

    @cached_property
    def candidate_segments(self) -> DataFrame:
        segs = proximity.part_segments(self.candidate_parts.withColumnRenamed("fid", "road_fid"), self.edges, ["road_fid"])
        return materialize(segs.withColumnRenamed("road_fid", "fid"))

    @cached_property
    def candidates(self) -> DataFrame:
        """fid, osm_id, highway, name, inside_m, road_m, n_parts, boxes."""
        parts = self.candidate_parts.groupBy("fid").agg(
            F.sum(F.col("me") - F.col("ms")).alias("inside_m"), F.count(F.lit(1)).alias("n_parts")
        )
        boxes = self.candidate_segments.groupBy("fid").agg(
            F.least(F.min("sx1"), F.min("sx2")).alias("c_xmin"),
            F.least(F.min("sy1"), F.min("sy2")).alias("c_ymin"),
            F.greatest(F.max("sx1"), F.max("sx2")).alias("c_xmax"),
            F.greatest(F.max("sy1"), F.max("sy2")).alias("c_ymax"),
        )
        if self.rules.single_precision_boxes:
            boxes = grid.single_precision_box(boxes, "c_")
        attrs = self.edges.select("fid", "osm_id", "highway", "name").distinct()
        return parts.join(attrs, "fid").join(self.road_lengths, "fid").join(boxes, "fid")

    # ------------------------------------------------------------ labels
    @cached_property
    def piece_boxes(self) -> DataFrame:
        boxes = self._piece_boxes()
        return grid.single_precision_box(boxes, "p_") if self.rules.single_precision_boxes else boxes

    def _piece_boxes(self) -> DataFrame:
        return self.piece_segments.groupBy(*PAIR_KEY, "road_name").agg(
            F.least(F.min("sx1"), F.min("sx2")).alias("p_xmin"),
            F.least(F.min("sy1"), F.min("sy2")).alias("p_ymin"),
            F.greatest(F.max("sx1"), F.max("sx2")).alias("p_xmax"),
            F.greatest(F.max("sy1"), F.max("sy2")).alias("p_ymax"),
        )

    @cached_property
    def judged(self) -> DataFrame:
        """Candidates whose label depends on pieces: all but residential roads."""
        return self.candidates.filter(F.col("highway") != self.rules.residential_class)

    @cached_property
    def near_pieces(self) -> DataFrame:
        """fid, near_piece, near_social, near_noise of the judged candidates that come
        within a label distance of a piece whose box meets theirs.

        Both boxes travel with the segments, so a segment pair decides alone and the flags
        are combined before the shuffle: no row per candidate and piece is kept.
        """
        r = self.rules
        social = F.col("type") == R.SOCIAL
        reach = F.when(social, max(r.social_label_distance, r.parallel_distance)).otherwise(
            max(r.noise_label_distance, r.parallel_distance)
        )
        cs = self.candidate_segments.join(self.judged.select("fid", "c_xmin", "c_ymin", "c_xmax", "c_ymax"), "fid").select(
            "fid", "c_xmin", "c_ymin", "c_xmax", "c_ymax",
            F.col("sx1").alias("cx1"), F.col("sy1").alias("cy1"),
            F.col("sx2").alias("cx2"), F.col("sy2").alias("cy2"),
            F.least("sx1", "sx2").alias("a_xmin"), F.least("sy1", "sy2").alias("a_ymin"),
            F.greatest("sx1", "sx2").alias("a_xmax"), F.greatest("sy1", "sy2").alias("a_ymax"),
        )
        ps = self.piece_segments.join(self.piece_boxes.drop("road_name"), PAIR_KEY).select(
            "type", reach.alias("reach"), "p_xmin", "p_ymin", "p_xmax", "p_ymax",
            F.col("sx1").alias("px1"), F.col("sy1").alias("py1"),
            F.col("sx2").alias("px2"), F.col("sy2").alias("py2"),
            F.least("sx1", "sx2").alias("b_xmin"), F.least("sy1", "sy2").alias("b_ymin"),
            F.greatest("sx1", "sx2").alias("b_xmax"), F.greatest("sy1", "sy2").alias("b_ymax"),
        )
        j = grid.box_join(cs, ps, r.cell_size, "a_", "b_", widen_right=F.col("reach"))
        j = j.filter(grid.boxes_overlap("c_", "p_"))
        c = F.col
        j = P.distance_columns(j, c("cx1"), c("cy1"), c("cx2"), c("cy2"), c("px1"), c("py1"), c("px2"), c("py2"), "d")
        return j.groupBy("fid").agg(
            F.max(F.col("d") <= r.parallel_distance).alias("near_piece"),
            F.max(social & (F.col("d") <= r.social_label_distance)).alias("near_social"),
            F.max(~social & (F.col("d") <= r.noise_label_distance)).alias("near_noise"),
        )

    @cached_property
    def name_matches(self) -> DataFrame:
        """Judged candidates and pieces with meeting boxes and the same non-null name."""
        c = self.judged.filter(F.col("name").isNotNull()).select("fid", "name", "c_xmin", "c_ymin", "c_xmax", "c_ymax")
        p = self.piece_boxes.filter(F.col("road_name").isNotNull()).select(
            *PAIR_KEY, F.col("road_name").alias("name"), "p_xmin", "p_ymin", "p_xmax", "p_ymax"
        )
        return grid.box_join(c, p, self.rules.cell_size, "c_", "p_", extra_keys=["name"])

    @cached_property
    def flags(self) -> DataFrame:
        """fid, near_piece, near_social, near_noise, name_match; all false for residential roads."""
        n = self.name_matches.select("fid").distinct().withColumn("name_match", F.lit(True))
        out = self.candidates.select("fid").join(self.near_pieces, "fid", "left").join(n, "fid", "left")
        return out.select("fid", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("near_piece", "near_social", "near_noise", "name_match")])

    @cached_property
    def labelled(self) -> DataFrame:
        """Candidates with flags, the keep decision and the justification."""
        res = F.col("highway") == self.rules.residential_class
        c = self.candidates.join(self.flags, "fid")
        c = c.withColumn("keep", res | F.col("near_piece") | F.col("name_match"))
        return c.withColumn("justification", R.justification(res, F.col("near_social"), F.col("near_noise")))

    # ------------------------------------------------------------ result
    @cached_property
    def result_geometry(self) -> DataFrame:
        """fid, geom: kept parts as MultiLineString in EPSG:3857."""
        segs = self.candidate_segments.select(
            "fid", "ms", "part", "seq", "msx1", "msy1", "msx2", "msy2"
        )
        per_part = segs.groupBy("fid", "ms").agg(
            F.array_sort(F.collect_list(F.struct("part", "seq", "msx1", "msy1", "msx2", "msy2"))).alias("subs")
        )
        pts = F.concat(
            F.array(F.struct(F.col("subs")[0]["msx1"].alias("x"), F.col("subs")[0]["msy1"].alias("y"))),
            F.transform(F.col("subs"), lambda s: F.struct(s["msx2"].alias("x"), s["msy2"].alias("y"))),
        )
        per_part = per_part.select("fid", "ms", pts.alias("pts"))
        per_road = per_part.groupBy("fid").agg(F.array_sort(F.collect_list(F.struct("ms", "pts"))).alias("ps"))
        return per_road.select(
            "fid",
            G.make_geom("MultiLineString", 3857, F.transform(F.col("ps"), lambda p: p["pts"])).alias("geom"),
        )

    @cached_property
    def result(self) -> DataFrame:
        """The published result layer (unnumbered rows are numbered here)."""
        kept = self.labelled.filter(F.col("keep")).select(
            "fid", "osm_id", "name", "highway", "justification", F.col("inside_m").alias("length_m")
        )
        rows = kept.join(self.result_geometry, "fid")
        numbered = assign_ids(rows, ["osm_id", "fid"])
        return numbered.select(*[f.name for f in RESULT_SCHEMA.fields])


def speed_zones(points: DataFrame, lines: DataFrame, polygons: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    """Road stretches that are candidates for a 30 km/h limit, labelled."""
    return ZoningRun(points, lines, polygons, rules).result
