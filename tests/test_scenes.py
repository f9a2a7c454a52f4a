"""Hand-computed zoning scenes: pieces, gap closing, labels, parallel roads.

All scenes run together in one analysis, 10 km apart: the mask at a point
depends only on pieces within 650 m, so the scenes must not influence each
other, and running them side by side checks that locality as well.
"""

import math

import pytest
from pyspark.sql import functions as F

from calmzone.plans.zoning import ZoningRun
from tests import scenes as S

MAIN = [(0, 0), (2000, 0)]
CLOSE = 3.0  # metres allowed per end set by closing
EXACT = 0.01
SPACING = 10000.0
ID_STEP = 1000


def _house():
    return S.house(900)


SCENES = {
    "school": dict(points=[S.school_point(500, 1000, 30)], lines=[S.road(1, MAIN)]),
    "gap_300": dict(points=[S.school_point(500, 500, 0), S.school_point(501, 1200, 0)], lines=[S.road(1, MAIN)]),
    "gap_400": dict(points=[S.school_point(500, 500, 0), S.school_point(501, 1300, 0)], lines=[S.road(1, MAIN)]),
    "gap_600": dict(points=[S.school_point(500, 500, 0), S.school_point(501, 1500, 0)], lines=[S.road(1, MAIN)]),
    "noise": dict(lines=[S.road(1, MAIN)], polygons=[_house()]),
    "noise_secondary": dict(lines=[S.road(1, MAIN, highway="secondary")], polygons=[_house()]),
    "noise_cross": dict(
        lines=[S.road(1, MAIN), S.road(2, [(1012, -500), (1012, 500)], highway="secondary", name="B")],
        polygons=[_house()],
    ),
    "both": dict(points=[S.school_point(500, 300, 0)], lines=[S.road(1, MAIN)], polygons=[_house()]),
    "parallel": dict(
        points=[S.school_point(500, 1000, 30)],
        lines=[S.road(1, MAIN), S.road(2, [(0, 100), (2000, 100)], highway="secondary", name="A")],
    ),
    "twin_A": dict(
        points=[S.school_point(500, 500, 500)],
        lines=[S.road(1, [(0, 0), (1000, 1000)]), S.road(2, [(0, 90), (1000, 1090)], highway="secondary", name="A")],
    ),
    "twin_B": dict(
        points=[S.school_point(500, 500, 500)],
        lines=[S.road(1, [(0, 0), (1000, 1000)]), S.road(2, [(0, 90), (1000, 1090)], highway="secondary", name="B")],
    ),
    "twin_null": dict(
        points=[S.school_point(500, 500, 500)],
        lines=[S.road(1, [(0, 0), (1000, 1000)]), S.road(2, [(0, 90), (1000, 1090)], highway="secondary", name=None)],
    ),
    "split_way": dict(
        points=[S.school_point(500, 1000, 30)],
        lines=[S.road(1, [(0, 0), (1100, 0)], osm_id=7), S.road(2, [(1100, 0), (2000, 0)], osm_id=7)],
    ),
    "short": dict(points=[S.school_point(500, 1000, 30)], lines=[S.road(1, [(950, 0), (1050, 0)])]),
    "inside": dict(
        lines=[S.road(1, [(0, 0), (100, 0)], highway="tertiary")],
        polygons=[S.rect(800, -500, -500, 500, 500, amenity="school")],
    ),
    "res_isolated": dict(lines=[S.road(1, [(0, 0), (400, 0)], highway="residential")]),
    "res_corner": dict(lines=[S.road(1, [(0, 0), (600, 0), (600, 600)], highway="residential")]),
    "res_school": dict(points=[S.school_point(500, 1000, 30)], lines=[S.road(1, MAIN, highway="residential")]),
    "res_between": dict(
        lines=[
            S.road(1, [(0, 0), (1000, 0)], highway="residential", name="R1"),
            S.road(2, [(0, 400), (1000, 400)], highway="residential", name="R2"),
            S.road(3, [(0, 200), (1000, 200)], highway="secondary", name="S"),
        ]
    ),
    "wavy": dict(
        points=[S.school_point(500 + i, 300 + 450 * i, 20 * math.sin(i)) for i in range(4)],
        lines=[S.road(1, MAIN)],
    ),
}
ORDER = list(SCENES)


def _offset(name):
    return ORDER.index(name) * SPACING, (ORDER.index(name) + 1) * ID_STEP * 10


@pytest.fixture(scope="module")
def combined(spark):
    layers = {"points": [], "lines": [], "polygons": []}
    for name, scene in SCENES.items():
        dx, off = _offset(name)
        for layer in layers:
            layers[layer] += [S.shifted(f, dx, 0.0, off) for f in scene.get(layer, [])]
    run = ZoningRun(*S.layers(spark, layers["points"], layers["lines"], layers["polygons"]))
    result = {r["fid"]: r.asDict() for r in run.result.collect()}
    parts = {}
    for r in run.candidate_parts.collect():
        parts.setdefault(r["fid"], []).append((r["ms"], r["me"]))
    for v in parts.values():
        v.sort()
    pieces = {}
    for r in run.piece_parts.collect():
        pieces.setdefault(r["road_fid"], []).append((r["ms"], r["me"]))
    dropped = {r["fid"] for r in run.labelled.filter(~F.col("keep")).collect()}
    return {"run": run, "result": result, "parts": parts, "pieces": pieces, "dropped": dropped}


class Scene:
    def __init__(self, combined, name):
        self.c = combined
        self.off = _offset(name)[1]

    def result(self, fid):
        return self.c["result"].get(fid + self.off)

    def parts(self, fid):
        return self.c["parts"].get(fid + self.off, [])

    def pieces(self, fid):
        return sorted(self.c["pieces"].get(fid + self.off, []))

    def dropped(self, fid):
        return fid + self.off in self.c["dropped"]


def assert_parts(got, want, tol_start, tol_end=None):
    tol_end = tol_start if tol_end is None else tol_end
    assert len(got) == len(want), (got, want)
    for (a, b), (c, d) in zip(got, want):
        assert abs(a - c) <= tol_start and abs(b - d) <= tol_end, (got, want)


def test_school(combined):
    s = Scene(combined, "school")
    assert_parts(s.pieces(1), [(960, 1040)], EXACT)
    assert s.result(1)["justification"] == "social_facilities"
    assert_parts(s.parts(1), [(810, 1190)], CLOSE)
    assert s.result(1)["geom"]["kind"] == "MultiLineString"


def test_gap_300_is_filled(combined):
    s = Scene(combined, "gap_300")
    assert_parts(s.parts(1), [(300, 1400)], CLOSE)


def test_gap_400_only_shrinks(combined):
    s = Scene(combined, "gap_400")
    assert_parts(s.parts(1), [(300, 741.9), (1058.1, 1500)], CLOSE)
    assert len(s.result(1)["geom"]["parts"]) == 2


def test_gap_600_stays_open(combined):
    s = Scene(combined, "gap_600")
    assert_parts(s.parts(1), [(300, 700), (1300, 1700)], CLOSE)


def test_noise(combined):
    s = Scene(combined, "noise")
    assert_parts(s.pieces(1), [(986, 1014)], EXACT)
    assert s.result(1)["justification"] == "noise_protection"
    assert_parts(s.parts(1), [(836, 1164)], CLOSE)


def test_noise_needs_primary(combined):
    s = Scene(combined, "noise_secondary")
    assert s.result(1) is None and s.pieces(1) == []


def test_noise_cross(combined):
    s = Scene(combined, "noise_cross")
    assert s.result(2)["justification"] == "noise_protection"
    assert_parts(s.parts(2), [(350, 650)], CLOSE)


def test_both_labels_social(combined):
    s = Scene(combined, "both")
    assert s.result(1)["justification"] == "social_facilities"
    assert_parts(s.parts(1), [(100, 607.8), (728.2, 1164)], CLOSE)


def test_parallel_road_dropped(combined):
    s = Scene(combined, "parallel")
    assert s.result(1) is not None and s.result(2) is None
    assert s.dropped(2)


@pytest.mark.parametrize("name,kept", [("twin_A", True), ("twin_B", False), ("twin_null", False)])
def test_twin_roads(combined, name, kept):
    s = Scene(combined, name)
    assert s.result(1)["justification"] == "social_facilities"
    assert abs(s.result(1)["length_m"] - 400) < 2 * CLOSE
    if kept:
        assert s.result(2)["justification"] == "Gap filling / Zone expansion"
        assert abs(s.result(2)["length_m"] - 371.7) < 2 * CLOSE
    else:
        assert s.result(2) is None


def test_split_way(combined):
    s = Scene(combined, "split_way")
    assert_parts(s.parts(1), [(810, 1100)], CLOSE, EXACT)
    assert s.result(2) is None


def test_short_road(combined):
    s = Scene(combined, "short")
    assert_parts(s.parts(1), [(0, 100)], EXACT)
    assert s.result(1)["justification"] == "social_facilities"


def test_road_inside_school_grounds(combined):
    s = Scene(combined, "inside")
    assert_parts(s.pieces(1), [(0, 100)], EXACT)
    assert s.result(1)["justification"] == "social_facilities"


@pytest.mark.parametrize("name,length", [("res_isolated", 400.0), ("res_corner", 1200.0), ("res_school", 2000.0)])
def test_residential_kept_whole(combined, name, length):
    s = Scene(combined, name)
    assert s.result(1)["justification"] == "residential"
    assert abs(s.result(1)["length_m"] - length) < EXACT


def test_residential_between(combined):
    s = Scene(combined, "res_between")
    assert s.result(1) is not None and s.result(2) is not None
    assert s.parts(3) and s.dropped(3) and s.result(3) is None


def test_closing_contains_zones(combined):
    s = Scene(combined, "wavy")
    for a, b in s.pieces(1):
        a, b = max(a - 150, 0), min(b + 150, 2000)
        assert any(p <= a + 1e-6 and q >= b - 1e-6 for p, q in s.parts(1)), (a, b, s.parts(1))


def test_ids_number_rows_by_osm_id(combined):
    rows = sorted(combined["result"].values(), key=lambda r: (r["osm_id"], r["fid"]))
    assert [r["id"] for r in rows] == list(range(1, len(rows) + 1))


def test_empty_result_keeps_schema(spark):
    run = ZoningRun(*S.layers(spark, lines=[S.road(1, MAIN, highway="secondary")]))
    df = run.result
    assert df.count() == 0
    assert df.columns == ["id", "fid", "osm_id", "name", "highway", "justification", "length_m", "geom"]
