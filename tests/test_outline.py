"""Outlines of zones: chords hidden by a neighbouring capsule."""

import math

from pyspark.sql import functions as F

from calmzone.operators import regions


def test_chords_inside_a_neighbouring_capsule_are_never_made(spark):
    """Each hidden chord is inside the capsule of the seed at its centre, each other one is not."""
    seeds = [(0.0, 0.0, 900.0, 300.0, 400.0), (0.0, 0.0, -70.0, 20.0, 400.0), (0.0, 0.0, 0.0, -500.0, 250.0)]
    incident = spark.createDataFrame(seeds, "vx double, vy double, ox double, oy double, s_reach double")
    ends = spark.createDataFrame([(0.0, 0.0, 400.0), (0.0, 0.0, 250.0)], "vx double, vy double, reach double")
    scale = 1.0 / math.cos(math.pi / 64)

    def inside(x, y, seed):
        _, _, ox, oy, reach = seed
        t = min(max((x * ox + y * oy) / (ox * ox + oy * oy), 0.0), 1.0)
        return math.hypot(x - t * ox, y - t * oy) < reach - regions.STRICT

    for only in (seeds[:1], seeds[1:2], seeds[2:], seeds):
        part = incident.filter(F.col("ox").isin([s[2] for s in only]))
        for r in regions._hidden_chords(ends, part, 64, scale).collect():
            at = [(r["reach"] * scale * math.cos(k * math.pi / 32), r["reach"] * scale * math.sin(k * math.pi / 32)) for k in range(65)]
            hidden = [any(inside(*at[k], s) and inside(*at[k + 1], s) for s in only) for k in range(64)]
            assert [bool(r["hidden"] >> k & 1) for k in range(64)] == hidden


def test_only_edges_in_covered_cells_are_left_out(spark):
    cover = spark.createDataFrame([(cx, cy) for cx in range(-9, 1) for cy in (-1, 0)], "cx long, cy long")
    edges = [(-850.0, -50.0, -750.0, 50.0), (-50.0, 10.0, 50.0, 20.0), (50.0, 50.0, 150.0, 50.0), (-870.0, 90.0, -860.0, 110.0), (5000.0, 0.0, 5001.0, 1.0)]
    outline = spark.createDataFrame(edges, "bx1 double, by1 double, bx2 double, by2 double")
    assert sorted(map(tuple, regions._outside_cover(outline, cover).collect())) == sorted(edges[2:])


def test_gaps_between_cuts(spark):
    cuts = F.expr("array(struct(0.0D t0, 0.0D t1), struct(0.2D t0, 0.6D t1), struct(0.3D t0, 0.4D t1), struct(0.7D t0, 1.0D t1))")
    found = spark.range(1).select(F.inline(regions._uncovered(cuts))).collect()
    assert [tuple(r) for r in found] == [(0.0, 0.2), (0.6, 0.7)]
