"""Zones, their union and morphological closing, without a global union.

Zones are road pieces grown by 150 m plus the bare residential roads. The
closing mask is (zones grown by 250 m, then shrunk by 250 m) united with the
zones. Growing a piece by 150 + 250 m, or a residential road by 250 m, gives
a union ``D`` of *capsules* (segment + radius), so everything is expressed on
seed segments:

1. **Seeds**: the union of all pieces of a road, cut at its edges (radius
   400 m) and the edges of residential roads (radius 250 m).
2. **Boundary of the union**: each capsule is outlined by a circumscribed
   polygon (a full circle per distinct seed end point and the two sides of
   every seed). Grid cells wholly inside one capsule hold no boundary, so
   edges there are dropped first; the parts of the others strictly inside
   some exact capsule are removed by a cell join. What remains lies on or just
   outside ``D`` and traces its boundary to well under a metre.
3. **Shrink**: a road point belongs to the closing when it lies in ``D`` and
   no remaining boundary edge is within 250 m of it. Grid cells that no
   boundary edge enters lie wholly in ``D`` or wholly outside.

The mask at a point only depends on pieces within 650 m, so every step is a
join within grid cells; no task ever sees the whole region.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calmzone.functions import planar as P
from calmzone.functions.rules import DEFAULT_RULES, ZoningRules
from calmzone.operators import grid
from calmzone.operators.components import connected_components
from calmzone.operators.intervals import EPS, interval_events, merge_intervals, sweep
from calmzone.operators.proximity import part_segments
from calmzone.session import materialize, stored

STRICT = 1e-6  # metres: "strictly inside" margin of a capsule
COVER_CELL = 100.0  # metres: cells small enough for many to lie inside one capsule
ZONE_CELL = 50.0  # metres: the same for the smaller zones of single pieces


def _box(x1: str, y1: str, x2: str, y2: str, prefix: str) -> list[Column]:
    return [
        F.least(x1, x2).alias(f"{prefix}xmin"),
        F.least(y1, y2).alias(f"{prefix}ymin"),
        F.greatest(x1, x2).alias(f"{prefix}xmax"),
        F.greatest(y1, y2).alias(f"{prefix}ymax"),
    ]


def zone_seeds(pieces: DataFrame, edges: DataFrame, rules: ZoningRules = DEFAULT_RULES) -> DataFrame:
    """Seed segments of the dilated zones.

    ``pieces``: road_fid, ms, me (any number of parts per road, overlapping
    allowed); ``edges``: road edge rows with ``highway``. Returns
    ``src`` ('piece' or 'road'), ``x1, y1, x2, y2``, ``reach`` (radius of the
    dilated zone) and ``grow`` (radius of the zone itself; 0 for roads).
    """
    merged = merge_intervals(pieces.select("road_fid", "ms", "me"), ["road_fid"])
    segs = part_segments(merged, edges, ["road_fid"])
    piece_seeds = segs.select(
        F.lit("piece").alias("src"),
        F.col("sx1").alias("x1"),
        F.col("sy1").alias("y1"),
        F.col("sx2").alias("x2"),
        F.col("sy2").alias("y2"),
        F.lit(rules.zone_grow + rules.closing_radius).alias("reach"),
        F.lit(rules.zone_grow).alias("grow"),
    )
    road_seeds = edges.filter(F.col("highway") == rules.residential_class).select(
        F.lit("road").alias("src"),
        "x1",
        "y1",
        "x2",
        "y2",
        F.lit(rules.closing_radius).alias("reach"),
        F.lit(0.0).alias("grow"),
    )
    return piece_seeds.unionByName(road_seeds)


def union_cells(seeds: DataFrame, size: float = COVER_CELL) -> DataFrame:
    """``cx, cy, covered`` of the grid cells whose middle lies in the union of all capsules.

    ``covered`` marks cells strictly inside one capsule: its edge is farther from the cell's
    middle than the cell's corners are. The rows grow with the area of the union, not with the
    number of capsules that lie over it.
    """
    boxed = seeds.select("x1", "y1", "x2", "y2", "reach", *_box("x1", "y1", "x2", "y2", "s_")).distinct()
    cells = grid.with_cells(boxed, size, "s_", F.col("reach"))
    middle = ((F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size)
    away = P.point_seg_dist(*middle, F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    depth = cells.groupBy("cx", "cy").agg(F.max(F.col("reach") - away).alias("depth")).filter("depth > 0")
    return depth.select("cx", "cy", (F.col("depth") > size * math.sqrt(0.5) + STRICT).alias("covered"))


def _outside_cover(edges: DataFrame, cover: DataFrame, size: float = COVER_CELL) -> DataFrame:
    """Outline edges that reach into a cell not in ``cover``; the others lie inside the union.

    The cover is kept as one bit per cell in squares of 8 x 8 cells. That table is small enough
    to be sent to the edges, which are many more and mostly dropped.
    """
    square = lambda c: F.struct(F.shiftright(c["cx"], 3).alias("tx"), F.shiftright(c["cy"], 3).alias("ty"))
    bit = lambda c: (c["cx"].bitwiseAND(F.lit(7)) * 8 + c["cy"].bitwiseAND(F.lit(7))).cast("int")
    cell = F.struct("cx", "cy")
    held = cover.select(square(cell).alias("t"), F.call_function("shiftleft", F.lit(1).cast("long"), bit(cell)).alias("bit"))
    squares, _ = stored(held.groupBy("t.tx", "t.ty").agg(F.bit_or("bit").alias("held")), "cover")
    boxed = edges.select("*", *_box("bx1", "by1", "bx2", "by2", "b_"))
    cells = grid.cells_of_box(F.col("b_xmin"), F.col("b_ymin"), F.col("b_xmax"), F.col("b_ymax"), size)
    placed = boxed.select("*", F.explode(F.array_distinct(F.transform(cells, square))).alias("t")).select(*boxed.columns, "t.tx", "t.ty")
    is_open = lambda c: (square(c) == F.struct("tx", "ty")) & (
        F.call_function("shiftright", F.coalesce("held", F.lit(0).cast("long")), bit(c)).bitwiseAND(F.lit(1)) == 0
    )
    return placed.join(squares, ["tx", "ty"], "left").filter(F.exists(cells, is_open)).select(*edges.columns).distinct()


def _uncovered(cuts: Column) -> Column:
    """Gaps ``t0, t1`` that the sorted intervals ``cuts`` leave between 0 and 1."""
    gap = lambda a, b: F.when(b - a > EPS, F.array(F.struct(a.alias("t0"), b.alias("t1")))).otherwise(none)
    none = F.array().cast("array<struct<t0:double,t1:double>>")
    start = F.struct(F.lit(0.0).alias("end"), none.alias("gaps"))
    passed = lambda at, cut: F.struct(
        F.greatest(at["end"], cut["t1"]).alias("end"), F.concat(at["gaps"], gap(at["end"], cut["t0"])).alias("gaps")
    )
    return F.aggregate(cuts, start, passed, lambda at: F.concat(at["gaps"], gap(at["end"], F.lit(1.0))))


def _at_open_cells(ends: DataFrame, cover: DataFrame, scale: float, size: float = COVER_CELL, step: float = 200.0) -> DataFrame:
    """Circles ``vx, vy, reach`` that may leave the cells of ``cover``; the others lie deep inside.

    A circle starts in a covered cell if it is larger than one, so it leaves the cover only
    where a covered cell has an open neighbour: a few cells along the union's edge.
    """
    around = F.explode(F.array(*[F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    rim = cover.select(around.alias("c")).groupBy("c.cx", "c.cy").agg(F.count(F.lit(1)).alias("n")).filter("n < 9")
    rim = rim.select(*[(F.col(c) * size + d).alias(n) for c, d, n in (("cx", 0, "xmin"), ("cy", 0, "ymin"), ("cx", size, "xmax"), ("cy", size, "ymax"))])
    rim = rim.crossJoin(F.broadcast(ends.select("reach").distinct()))
    near = grid.with_cells(rim, step, widen=F.col("reach") * scale + STRICT).select("reach", "cx", "cy").distinct()
    large = F.col("reach") > size * math.sqrt(2.0)
    placed = ends.filter(large).withColumns({"cx": grid.cell_index(F.col("vx"), step), "cy": grid.cell_index(F.col("vy"), step)})
    return placed.join(near, ["reach", "cx", "cy"], "left_semi").select(*ends.columns).unionByName(ends.filter(~large))


def _hidden_chords(ends: DataFrame, incident: DataFrame, n: int, scale: float) -> DataFrame:
    """Circles ``vx, vy, reach`` with ``hidden``: a bit for each of their ``n`` chords that lies
    strictly inside the capsule of a seed ending at the centre.

    The points of a circle inside such a capsule are those within some angle of the seed's
    direction, so each seed hides a run of chords and the runs are combined before the shuffle.
    Circles of more than 64 chords hide none here; the join with all capsules drops them later.
    """
    if n > 64:
        return ends.withColumn("hidden", F.lit(0).cast("long"))
    rc, inner = F.col("reach") * scale, F.col("s_reach") - STRICT
    dx, dy = F.col("ox") - F.col("vx"), F.col("oy") - F.col("vy")
    length = F.hypot(dx, dy)
    beyond = (rc * rc + length * length - inner * inner) / (2.0 * rc * length)
    angle = (
        F.when(rc < inner, 2.0 * math.pi)
        .when(length <= 0, 0.0)
        .when(rc * rc - length * length >= inner * inner, F.acos(F.least(beyond, F.lit(1.0))))
        .otherwise(F.asin(inner / rc))
    )
    step = 2.0 * math.pi / n
    runs = ends.join(incident, ["vx", "vy"]).select("vx", "vy", "reach", F.atan2(dy, dx).alias("towards"), angle.alias("angle"))
    first = F.ceil((F.col("towards") - F.col("angle")) / step)
    count = F.floor((F.col("towards") + F.col("angle")) / step) - first
    runs = runs.select("vx", "vy", "reach", F.pmod(first, F.lit(n)).cast("int").alias("first"), count.cast("int").alias("count"))
    runs = runs.withColumn("run", F.expr("CASE WHEN count >= 64 THEN -1L WHEN count <= 0 THEN 0L ELSE shiftleft(1L, count) - 1L END"))
    turned = F.expr(f"shiftleft(run, first) | CASE WHEN first = 0 THEN 0L ELSE shiftrightunsigned(run, {n} - first) END")
    return runs.groupBy("vx", "vy", "reach").agg(F.bit_or(turned).alias("hidden"))


def outline_edges(seeds: DataFrame, cover: DataFrame, quarter_segments: int = 16) -> DataFrame:
    """Edges of circumscribed polygons around every seed capsule.

    One full circle per distinct end point and radius, with vertices at
    fixed angles (so circles of neighbouring seeds coincide exactly), plus
    the two straight sides of every seed of positive length. Every edge lies
    on or outside its own capsule. Edges within the cells of ``cover`` are
    left out, so in a dense town only those near the union's boundary remain.
    Chords wholly inside a capsule of a seed ending at the same centre are
    never made: see :func:`_hidden_chords`. Returns ``bx1, by1, bx2, by2``.
    """
    n = 4 * quarter_segments
    step = 2.0 * math.pi / n
    scale = 1.0 / math.cos(step / 2.0)
    starts = [F.col(c).alias(n) for c, n in (("x1", "vx"), ("y1", "vy"), ("x2", "ox"), ("y2", "oy"), ("reach", "s_reach"))]
    finals = [F.col(c).alias(n) for c, n in (("x2", "vx"), ("y2", "vy"), ("x1", "ox"), ("y1", "oy"), ("reach", "s_reach"))]
    incident = seeds.select(*starts).unionByName(seeds.select(*finals))
    ends = materialize(incident.select("vx", "vy", F.col("s_reach").alias("reach")).distinct())
    ends = _hidden_chords(_at_open_cells(ends, cover, scale), incident, n, scale)
    k = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    chords = ends.select("vx", "vy", "reach", "hidden", k.alias("k")).filter("shiftright(hidden, k) & 1 = 0")
    rc = F.col("reach") * scale
    a0 = F.col("k") * step
    a1 = (F.col("k") + 1) * step
    chords = chords.select(
        (F.col("vx") + rc * F.cos(a0)).alias("bx1"),
        (F.col("vy") + rc * F.sin(a0)).alias("by1"),
        (F.col("vx") + rc * F.cos(a1)).alias("bx2"),
        (F.col("vy") + rc * F.sin(a1)).alias("by2"),
    )
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    long_seeds = seeds.filter(length > 0).select(
        "x1", "y1", "x2", "y2", "reach",
        (-(F.col("y2") - F.col("y1")) / length).alias("nx"),
        ((F.col("x2") - F.col("x1")) / length).alias("ny"),
    )
    # every outline edge runs with its capsule on the left (circles counter-
    # clockwise, the left side backwards), so the boundary keeps the region
    # on its left
    sides = []
    for sign in (1.0, -1.0):
        off_x = F.col("nx") * F.col("reach") * sign
        off_y = F.col("ny") * F.col("reach") * sign
        a, b = ("2", "1") if sign > 0 else ("1", "2")
        sides.append(
            long_seeds.select(
                (F.col("x" + a) + off_x).alias("bx1"),
                (F.col("y" + a) + off_y).alias("by1"),
                (F.col("x" + b) + off_x).alias("bx2"),
                (F.col("y" + b) + off_y).alias("by2"),
            )
        )
    return _outside_cover(chords.unionByName(sides[0]).unionByName(sides[1]), cover)


def _near_outline(capsules: DataFrame, outline: DataFrame, widest: float, step: float = 500.0, span: float = 400.0) -> DataFrame:
    """Capsules that an outline edge may come near, each tested by one cell; those longer than
    ``span`` or wider than ``widest`` are all kept."""
    cells = grid.with_cells(outline, step, "b_", widest + span / 2.0 + STRICT).select("cx", "cy").distinct()
    usual = (F.hypot(F.col("rx2") - F.col("rx1"), F.col("ry2") - F.col("ry1")) <= span) & (F.col("r_reach") <= widest)
    middle = {c: grid.cell_index((F.col(f"r{a}1") + F.col(f"r{a}2")) / 2, step) for c, a in (("cx", "x"), ("cy", "y"))}
    near = capsules.filter(usual).withColumns(middle).join(cells, ["cx", "cy"], "left_semi").select(*capsules.columns)
    return near.unionByName(capsules.filter(~usual))


def union_boundary(
    seeds: DataFrame,
    rules: ZoningRules = DEFAULT_RULES,
    cell_size: float = 250.0,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Segments tracing the boundary of the union of all seed capsules.

    Parts of outline edges strictly inside any capsule are cut away; the
    remaining segments ``bx1, by1, bx2, by2`` lie within a fraction of a
    metre outside the exact boundary (circumscribed outlines). ``cells`` may
    pass the seeds' :func:`union_cells`.
    """
    cells = materialize(union_cells(seeds)) if cells is None else cells
    bkey = ["bx1", "by1", "bx2", "by2"]
    outline = outline_edges(seeds, cells.filter("covered").select("cx", "cy"), rules.quarter_segments)
    outline = materialize(outline.select(*bkey, *_box("bx1", "by1", "bx2", "by2", "b_")))
    removers = seeds.select(
        F.col("x1").alias("rx1"),
        F.col("y1").alias("ry1"),
        F.col("x2").alias("rx2"),
        F.col("y2").alias("ry2"),
        F.col("reach").alias("r_reach"),
        *_box("x1", "y1", "x2", "y2", "r_"),
    )
    removers = _near_outline(removers, outline, rules.zone_grow + rules.closing_radius)
    pairs = grid.box_join(outline, removers, cell_size, "b_", "r_", widen_right=F.col("r_reach"))
    c = F.col
    cut = P.capsule_columns(
        pairs, c("bx1"), c("by1"), c("bx2"), c("by2"), c("rx1"), c("ry1"), c("rx2"), c("ry2"),
        c("r_reach") - STRICT, strict=True,
    )
    # one shuffle by outline edge: edges that no capsule cuts come along with an empty cut
    uncut = outline.select(*bkey, F.lit(0.0).alias("t0"), F.lit(0.0).alias("t1"))
    whole = (F.col("t0") <= 0) & (F.col("t1") >= 1)
    per_edge = cut.select(*bkey, "t0", "t1").unionByName(uncut).groupBy(*bkey).agg(
        F.max(whole).alias("dead"), F.collect_set(F.when(~whole, F.struct("t0", "t1"))).alias("cuts")
    )
    gaps = per_edge.filter("not dead").select(*bkey, F.inline(_uncovered(F.array_sort("cuts"))))
    dx = F.col("bx2") - F.col("bx1")
    dy = F.col("by2") - F.col("by1")
    return gaps.select(
        (F.col("bx1") + dx * F.col("t0")).alias("bx1"),
        (F.col("by1") + dy * F.col("t0")).alias("by1"),
        (F.col("bx1") + dx * F.col("t1")).alias("bx2"),
        (F.col("by1") + dy * F.col("t1")).alias("by2"),
    )


def _parts_inside(edges: DataFrame, cells: DataFrame, boundary: DataFrame, size: float = COVER_CELL) -> DataFrame:
    """``fid, m0, ms, me``: parts of edges in grid cells that lie wholly inside the union.

    A cell that no boundary segment enters lies wholly inside the union or wholly outside it,
    as its middle does.
    """
    ends = [F.col(c) for c in ("bx1", "by1", "bx2", "by2")]
    crossed = boundary.select(F.inline(grid.cut_at_cells(*ends, size))).select("cx", "cy").distinct()
    inner = cells.select("cx", "cy").join(crossed, ["cx", "cy"], "left_anti")
    start = [F.col("x1"), F.col("y1")]
    cut = edges.select("fid", "m0", *start, F.explode(grid.cut_at_cells(*start, F.col("x2"), F.col("y2"), size)).alias("p"))

    def along(end: str) -> Column:
        return F.col("m0") + F.hypot(F.col(f"p.x{end}") - F.col("x1"), F.col(f"p.y{end}") - F.col("y1"))

    cut = cut.select("fid", "m0", along("1").alias("ms"), along("2").alias("me"), "p.cx", "p.cy")
    return cut.join(inner, ["cx", "cy"], "left_semi").drop("cx", "cy")


def _cut_by_zones(edges: DataFrame, zones: DataFrame, size: float = ZONE_CELL) -> DataFrame:
    """Edges cut at grid cells: ``ms, me`` and box ``p_xmin .. p_ymax`` of each part, and whether
    its cell lies strictly ``inside`` one zone.

    Where many zones lie over each other nearly all parts are inside one, and only the rest
    need to meet each zone around them.
    """
    half = size * math.sqrt(0.5) + STRICT
    cells = grid.with_cells(zones.distinct(), size, "s_", F.greatest(F.col("s_grow") - half, F.lit(0.0)))
    middle = ((F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size)
    away = P.point_seg_dist(*middle, F.col("sx1"), F.col("sy1"), F.col("sx2"), F.col("sy2"))
    cover = cells.filter(F.col("s_grow") - away > half).select("cx", "cy").distinct().withColumn("inside", F.lit(True))
    ends = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    parts = edges.select("fid", "x1", "y1", "x2", "y2", "len", "m0", F.explode(grid.cut_at_cells(*ends, size)).alias("p"))

    def along(end: str) -> Column:
        return F.col("m0") + F.hypot(F.col(f"p.x{end}") - F.col("x1"), F.col(f"p.y{end}") - F.col("y1"))

    parts = parts.select(
        *[c for c in parts.columns if c != "p"], along("1").alias("ms"), along("2").alias("me"), "p.cx", "p.cy",
        *_box("p.x1", "p.y1", "p.x2", "p.y2", "p_"),
    )
    return parts.join(cover, ["cx", "cy"], "left").withColumn("inside", F.col("inside").isNotNull()).drop("cx", "cy")


def clip_to_mask(
    edges: DataFrame,
    seeds: DataFrame,
    boundary: DataFrame,
    rules: ZoningRules = DEFAULT_RULES,
    cell_size: float | None = None,
    with_zones: bool = True,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Parts of road edges inside the closing mask, merged along each road.

    A road point is in the mask when it is within a zone (150 m of a piece),
    or inside the dilated union and farther than the closing radius from its
    boundary. With ``with_zones`` false only the second test applies (the
    dilated union shrunk again, without the zones). Returns ``fid, ms, me``
    of parts with positive length.

    Whether a point lies in the union is read from small grid cells: those that
    the boundary enters are smaller than the closing radius, so nothing in them
    can pass the second test. Only edges with a part in the other cells meet the
    boundary, and only parts of edges in cells that no single zone covers meet the
    zones of pieces. ``cells`` may pass the seeds' :func:`union_cells`.
    """
    cell_size = cell_size or rules.cell_size
    if rules.closing_radius <= COVER_CELL * math.sqrt(2.0):
        raise ValueError("the closing radius must exceed the diagonal of a cover cell")
    cells = materialize(union_cells(seeds)) if cells is None else cells
    e = edges.select("fid", "x1", "y1", "x2", "y2", "len", "m0", "e_xmin", "e_ymin", "e_xmax", "e_ymax")
    inside = materialize(_parts_inside(e, cells, boundary))
    c = F.col
    b = boundary.select("bx1", "by1", "bx2", "by2", *_box("bx1", "by1", "bx2", "by2", "b_"))
    open_edges = e.join(inside.select("fid", "m0").distinct(), ["fid", "m0"], "left_semi")
    bs = grid.box_join(open_edges, b, cell_size, "e_", "b_", widen_right=rules.closing_radius)
    b_rows = P.capsule_columns(
        bs, c("x1"), c("y1"), c("x2"), c("y2"), c("bx1"), c("by1"), c("bx2"), c("by2"),
        F.lit(rules.closing_radius), "t0", "t1",
    ).select("fid", "len", "m0", "t0", "t1")

    def to_m(df: DataFrame) -> DataFrame:
        return df.select(
            "fid",
            (F.col("m0") + F.col("t0") * F.col("len")).alias("ms"),
            (F.col("m0") + F.col("t1") * F.col("len")).alias("me"),
        )

    counters = ["d", "b", "z"]
    events = interval_events(inside.select("fid", "ms", "me"), ["fid"], "d", counters).unionByName(
        interval_events(to_m(b_rows), ["fid"], "b", counters)
    )
    keep = (F.col("d") > 0) & (F.col("b") <= 0)
    if with_zones:
        s = seeds.filter(F.col("grow") > 0).select(
            F.col("x1").alias("sx1"),
            F.col("y1").alias("sy1"),
            F.col("x2").alias("sx2"),
            F.col("y2").alias("sy2"),
            F.col("grow").alias("s_grow"),
            *_box("x1", "y1", "x2", "y2", "s_"),
        )
        cut = materialize(_cut_by_zones(e, s))
        events = events.unionByName(interval_events(cut.filter("inside").select("fid", "ms", "me"), ["fid"], "z", counters))
        zs = grid.box_join(cut.filter("not inside").drop("ms", "me"), s, cell_size, "p_", "s_", widen_right=F.col("s_grow"))
        z_rows = P.capsule_columns(
            zs, c("x1"), c("y1"), c("x2"), c("y2"), c("sx1"), c("sy1"), c("sx2"), c("sy2"), c("s_grow"), "t0", "t1"
        ).select("fid", "len", "m0", "t0", "t1")
        events = events.unionByName(interval_events(to_m(z_rows), ["fid"], "z", counters))
        keep = keep | (F.col("z") > 0)
    stretches = sweep(events, ["fid"], keep, counters)
    parts = merge_intervals(stretches, ["fid"])
    return parts.filter(F.col("me") - F.col("ms") > 1e-9)


def _scan_id(i: Column, cy: Column) -> Column:
    return i * F.lit(1 << 32) + (cy + F.lit(1 << 31))


def scan_segments(seeds: DataFrame, spacing: float = 10.0, cell: float = 200.0) -> DataFrame:
    """Vertical scan segments over the footprint of the dilated zones.

    Scanlines run at ``x = (i + 0.5) * spacing``; each is cut into segments
    of one grid row of ``cell`` (a multiple of ``spacing``), for every grid
    cell a seed capsule's box reaches. Columns are shaped like road edges
    (``fid, x1 .. y2, len, m0`` and the box), with ``m`` equal to ``y``, so
    :func:`clip_to_mask` measures the mask along them; ``i, cy`` name the
    scanline and the grid row.
    """
    return _scanlines(_scan_cells(seeds, cell), spacing, cell)


def _scan_cells(seeds: DataFrame, cell: float) -> DataFrame:
    """``cx, cy`` of the grid cells that a seed capsule's box reaches."""
    boxed = seeds.select(*_box("x1", "y1", "x2", "y2", "s_"), F.col("reach").alias("reach"))
    return grid.with_cells(boxed, cell, "s_", F.col("reach")).select("cx", "cy").distinct()


def _scanlines(cells: DataFrame, spacing: float, cell: float) -> DataFrame:
    """The scan segments of grid cells ``cx, cy``.

    The few cells are dealt over all tasks first, as each gives many segments.
    """
    per_cell = int(round(cell / spacing))
    if per_cell < 1 or abs(per_cell * spacing - cell) > 1e-9:
        raise ValueError("cell must be a multiple of spacing")
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cells.repartition(tasks)
    lines = dealt.select("cx", "cy", F.explode(F.sequence(F.lit(0), F.lit(per_cell - 1))).alias("j"))
    i = F.col("cx") * per_cell + F.col("j")
    x = (i.cast("double") + 0.5) * spacing
    y0 = F.col("cy") * cell
    return lines.select(
        _scan_id(i, F.col("cy")).alias("fid"),
        i.alias("i"),
        "cy",
        x.alias("x1"),
        y0.alias("y1"),
        x.alias("x2"),
        (y0 + cell).alias("y2"),
        F.lit(float(cell)).alias("len"),
        y0.alias("m0"),
        x.alias("e_xmin"),
        y0.alias("e_ymin"),
        x.alias("e_xmax"),
        (y0 + cell).alias("e_ymax"),
    )


def _far_from_boundary(seeds: DataFrame, boundary: DataFrame, union: DataFrame, radius: float, cell: float) -> DataFrame:
    """``cx, cy, inside`` of the scan cells that no boundary segment comes within ``radius`` of.

    Such a cell lies wholly inside the union or wholly outside it. So does the middle of the
    small cell of ``union`` around its centre, which is nearer than any boundary.
    """
    boxes = boundary.select(*_box("bx1", "by1", "bx2", "by2", "b_"))
    near = grid.with_cells(boxes, cell, "b_", radius + STRICT).select("cx", "cy").distinct()
    far = _scan_cells(seeds, cell).join(near, ["cx", "cy"], "left_anti")
    at = [grid.cell_index((F.col(c) + 0.5) * cell, COVER_CELL).alias(f"u{c}") for c in ("cx", "cy")]
    inner = union.select(F.col("cx").alias("ucx"), F.col("cy").alias("ucy"), F.lit(True).alias("inside"))
    return far.select("cx", "cy", *at).join(inner, ["ucx", "ucy"], "left").select("cx", "cy", F.col("inside").isNotNull().alias("inside"))


def scan_intervals(
    seeds: DataFrame,
    boundary: DataFrame,
    rules: ZoningRules = DEFAULT_RULES,
    spacing: float = 10.0,
    cell: float = 200.0,
    with_zones: bool = True,
    cells: DataFrame | None = None,
) -> DataFrame:
    """The closing mask (or, without zones, the shrunk union) cut by
    scanlines: ``i, cy, x, y0, y1`` per maximal interval in one grid row.

    Grid cells farther from the union's boundary than the closing radius are
    settled as a whole; only scanlines in the others are clipped."""
    union = materialize(union_cells(seeds)) if cells is None else cells
    settled = materialize(_far_from_boundary(seeds, boundary, union, rules.closing_radius, cell))
    whole = _scanlines(settled.filter("inside").select("cx", "cy"), spacing, cell)
    scans = materialize(_scanlines(_scan_cells(seeds, cell).join(settled, ["cx", "cy"], "left_anti"), spacing, cell))
    parts = clip_to_mask(scans, seeds, boundary, rules, with_zones=with_zones, cells=union)
    names = scans.select("fid", "i", "cy", F.col("x1").alias("x"))
    clipped = parts.join(names, "fid").select("i", "cy", "x", F.col("ms").alias("y0"), F.col("me").alias("y1"))
    return clipped.unionByName(whole.select("i", "cy", F.col("x1").alias("x"), F.col("y1").alias("y0"), F.col("y2").alias("y1")))


def _scan_runs(intervals: DataFrame, per_cell: int, eps: float) -> DataFrame:
    """``i, cy, y0, y1, node, run``: intervals with the first node of their run.

    A run is a row of neighbouring scanlines in one grid cell that hold one interval each,
    every one overlapping the next: surely connected, and most of a region's inside.
    """
    node = F.struct(F.lit(0).alias("k"), _scan_id(F.col("i"), F.col("cy")).alias("a"), F.col("y0").alias("b"))
    w = Window.partitionBy(F.floor(F.col("i") / per_cell), "cy").orderBy("i", "y0")
    before, last, after = F.lag("i", 2).over(w), F.lag("i").over(w), F.lead("i").over(w)
    overlap = F.greatest(F.col("y0"), F.lag("y0").over(w)) <= F.least(F.col("y1"), F.lag("y1").over(w)) + eps
    alone = (F.coalesce(before, last - 1) < last) & (F.coalesce(after, F.col("i") + 1) > F.col("i"))
    joined = F.coalesce((last == F.col("i") - 1) & alone & overlap, F.lit(False))
    rows = intervals.select("i", "cy", "y0", "y1", node.alias("node"), joined.alias("joined"))
    run = F.last(F.when(~F.col("joined"), F.col("node")), ignorenulls=True).over(w)
    return rows.withColumn("run", run).drop("joined")


def mask_parts(
    intervals: DataFrame,
    bare_lines: DataFrame,
    spacing: float = 10.0,
    cell: float = 200.0,
    touch: float = 0.01,
    eps: float = 1e-6,
) -> DataFrame:
    """``node, component`` for the connected parts of a region given by
    scanline intervals plus bare lines (parts of no area).

    Interval nodes are ``(0, scanline id, y0)``, line nodes ``(1, fid, 0)``.
    Links: intervals continuing across a grid row; intervals on neighbouring
    scanlines whose ``y`` ranges overlap; lines within ``touch`` of each
    other; a line and the interval it crosses on a scanline (a line between
    two scanlines tests its vertices against the nearest scanline). Runs of
    intervals are linked as one node, so the graph grows with the number of
    grid cells and not with that of scanlines.
    """
    iv = materialize(_scan_runs(intervals, int(round(cell / spacing)), eps))
    other = iv.select(F.col("i").alias("oi"), F.col("cy").alias("ocy"), F.col("y0").alias("oy0"), F.col("y1").alias("oy1"), F.col("run").alias("orun"))
    top = (F.col("cy") + 1) * cell
    up = (
        iv.filter(F.col("y1") >= top - eps)
        .select("run", F.col("i").alias("oi"), (F.col("cy") + 1).alias("ocy"), top.alias("top"))
        .join(other, ["oi", "ocy"])
        .filter(F.col("oy0") <= F.col("top") + eps)
    )
    side = (
        iv.select("run", "y0", "y1", (F.col("i") + 1).alias("oi"), F.col("cy").alias("ocy"))
        .join(other, ["oi", "ocy"])
        .filter(F.greatest("y0", "oy0") <= F.least("y1", "oy1") + eps)
    )
    links = up.select(F.col("run").alias("src"), F.col("orun").alias("dst")).unionByName(
        side.select(F.col("run").alias("src"), F.col("orun").alias("dst")).filter(F.col("src") != F.col("dst"))
    )

    def line_node(fid: Column) -> Column:
        return F.struct(F.lit(1).alias("k"), fid.alias("a"), F.lit(0.0).alias("b"))

    e = bare_lines.select("fid", "x1", "y1", "x2", "y2", "e_xmin", "e_ymin", "e_xmax", "e_ymax")
    e = materialize(e)
    # line x line within touching distance
    left = e.select(F.col("fid").alias("lf"), *[F.col(c).alias("l" + c) for c in ("x1", "y1", "x2", "y2")],
                    *[F.col("e_" + c).alias("l_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    right = e.select(F.col("fid").alias("rf"), *[F.col(c).alias("r" + c) for c in ("x1", "y1", "x2", "y2")],
                     *[F.col("e_" + c).alias("r_" + c) for c in ("xmin", "ymin", "xmax", "ymax")])
    pairs = grid.box_join(left, right, max(cell, 4 * touch), "l_", "r_", widen_right=touch).filter(F.col("lf") < F.col("rf"))
    c = F.col
    pairs = P.distance_columns(pairs, c("lx1"), c("ly1"), c("lx2"), c("ly2"), c("rx1"), c("ry1"), c("rx2"), c("ry2"), "d")
    ll = pairs.filter(F.col("d") <= touch).select(line_node(F.col("lf")).alias("src"), line_node(F.col("rf")).alias("dst"))
    links = links.unionByName(ll)
    # line x interval where the line crosses a scanline
    k0 = F.ceil(F.col("e_xmin") / spacing - 0.5).cast("long")
    k1 = F.floor(F.col("e_xmax") / spacing - 0.5).cast("long")
    slanted = e.filter((F.col("x1") != F.col("x2")) & (k0 <= k1))
    cross = slanted.select("fid", "x1", "y1", "x2", "y2", F.explode(F.sequence(k0, k1)).alias("i"))
    cx = (F.col("i").cast("double") + 0.5) * spacing
    cross = cross.select("fid", "i", (F.col("y1") + (cx - F.col("x1")) / (F.col("x2") - F.col("x1")) * (F.col("y2") - F.col("y1"))).alias("y"))
    crossed = cross.select("fid").distinct()
    ends = e.join(crossed, "fid", "left_anti")
    ends = ends.select("fid", F.col("x1").alias("x"), F.col("y1").alias("y")).unionByName(
        ends.select("fid", F.col("x2").alias("x"), F.col("y2").alias("y"))
    ).select("fid", F.floor(F.col("x") / spacing).cast("long").alias("i"), "y")
    at = cross.unionByName(ends).withColumn("cy", F.floor(F.col("y") / cell).cast("long"))
    li = at.join(iv, ["i", "cy"]).filter((F.col("y") >= F.col("y0") - eps) & (F.col("y") <= F.col("y1") + eps))
    links = links.unionByName(li.select(line_node(F.col("fid")).alias("src"), F.col("run").alias("dst")))
    members = iv.select("node", "run").unionByName(e.select(line_node(F.col("fid")).alias("node")).distinct().withColumn("run", F.col("node")))
    parts = connected_components(links, nodes=members.select(F.col("run").alias("node")))
    return members.join(parts.withColumnRenamed("node", "run"), "run").select("node", "component")
