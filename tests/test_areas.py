"""Polygons of strips against hand-drawn regions and a brute-force point test."""

import numpy as np
import pytest
from calmzone.plans import zoning_reports
from calmzone.plans.zoning import ZoningRun
from tests import scenes as S

WIDTH = 5.0


def _inside(parts, x, y):
    """Even-odd rule over all rings."""
    odd = False
    for ring in parts:
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > y) != (b["y"] > y) and x < a["x"] + (y - a["y"]) / (b["y"] - a["y"]) * (b["x"] - a["x"]):
                odd = not odd
    return odd


DRAWN = [
    "######....##",
    "#....#....##",
    "#.##.#..##..",
    "#.##.#..##..",
    "#....#......",
    "######.#####",
    "#......#.#.#",
    "########.###",
]


def test_zone_areas_leave_out_bare_roads_and_keep_far_zones_apart(spark):
    # two zones 900 m apart, a straight residential road without area, and one with a right
    # angle, whose inner corner no disc of 250 m reaches
    pts, lns, pls = S.layers(
        spark,
        points=[S.school_point(500, 500, 30), S.school_point(501, 1480, 30)],
        lines=[
            S.road(1, [(0, 0), (3000, 0)]),
            S.road(2, [(0, 2000), (300, 2020)], highway="residential", name="R"),
            S.road(3, [(1500, 3000), (2000, 3000), (2000, 3500)], highway="residential", name="L"),
        ],
    )
    found = sorted(zoning_reports.zone_areas_of(ZoningRun(pts, lns, pls)).collect(), key=lambda p: p["area_m2"])
    corner = 250.0**2 * (1 - np.pi / 4)
    one = 2 * 150.0 * 80.0 + np.pi * 150.0**2  # capsule of an 80 m piece
    assert [p["n_holes"] for p in found] == [0, 0, 0]
    assert [p["area_m2"] for p in found] == pytest.approx([corner, one, one], rel=0.03)
    for p in found[1:]:
        centre = 500 if min(q["x"] for q in p["geom"]["parts"][0]) < S.ORIGIN[0] + 900 else 1480
        for q in p["geom"]["parts"][0]:
            x, y = q["x"] - S.ORIGIN[0] - centre, q["y"] - S.ORIGIN[1]
            assert abs(np.hypot(max(abs(x) - 40, 0), y) - 150) < 3
