"""Gap-closing mask size against a brute-force raster.

The raster marks every 4 m pixel by its exact distance to the seed capsules,
shrinks the dilated union with an FFT disc convolution and labels pixel
components by flooding; residential roads join the component whose pixels
they pass through, or count alone. The scanline job must agree on the area
to 1% and on the number of parts.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from calmzone.plans import zoning_reports
from calmzone.plans.zoning import ZoningRun
from calmzone.sources.tables import read_layers
from tests import scenes as S
from tests.brute import _seg_dist

PIXEL = 4.0


def _dist_to_segments(px, py, segs):
    best = np.full(px.shape, np.inf)
    for x1, y1, x2, y2 in segs:
        ex, ey = x2 - x1, y2 - y1
        l2 = ex * ex + ey * ey
        t = np.clip(((px - x1) * ex + (py - y1) * ey) / l2, 0, 1) if l2 > 0 else 0.0
        best = np.minimum(best, np.hypot(px - (x1 + t * ex), py - (y1 + t * ey)))
    return best


def _label(mask):
    """4-connected component labels of a boolean raster (-1 outside)."""
    lab = np.where(mask, np.arange(mask.size).reshape(mask.shape), -1)
    big = mask.size + 1
    while True:
        cur = np.where(mask, lab, big)
        nb = cur.copy()
        nb[1:, :] = np.minimum(nb[1:, :], cur[:-1, :])
        nb[:-1, :] = np.minimum(nb[:-1, :], cur[1:, :])
        nb[:, 1:] = np.minimum(nb[:, 1:], cur[:, :-1])
        nb[:, :-1] = np.minimum(nb[:, :-1], cur[:, 1:])
        nb = np.where(mask, nb, big)
        # pointer jumping: follow labels to their own labels
        flat = nb.ravel()
        inside = flat < big
        flat[inside] = np.minimum(flat[inside], flat[flat[inside]])
        nb = flat.reshape(mask.shape)
        if np.array_equal(nb, cur):
            return np.where(mask, nb, -1)
        lab = nb


def _brute(run):
    rows = run.seeds.collect()
    piece = np.array([(r["x1"], r["y1"], r["x2"], r["y2"]) for r in rows if r["src"] == "piece"]).reshape(-1, 4)
    road = np.array([(r["x1"], r["y1"], r["x2"], r["y2"]) for r in rows if r["src"] == "road"]).reshape(-1, 4)
    allsegs = np.vstack([piece, road])
    x0, y0 = allsegs[:, [0, 2]].min() - 700, allsegs[:, [1, 3]].min() - 700
    x1, y1 = allsegs[:, [0, 2]].max() + 700, allsegs[:, [1, 3]].max() + 700
    xs = np.arange(x0, x1, PIXEL) + PIXEL / 2
    ys = np.arange(y0, y1, PIXEL) + PIXEL / 2
    px, py = np.meshgrid(xs, ys)
    dp = _dist_to_segments(px, py, piece)
    dr = _dist_to_segments(px, py, road)
    dilated = (dp <= 400.0) | (dr <= 250.0)
    zones = dp <= 150.0
    r = int(np.ceil(250.0 / PIXEL))
    k = np.arange(-r, r + 1) * PIXEL
    disc = (np.hypot(*np.meshgrid(k, k)) <= 250.0).astype(float)
    shape = (px.shape[0] + disc.shape[0], px.shape[1] + disc.shape[1])
    conv = np.fft.irfft2(np.fft.rfft2((~dilated).astype(float), shape) * np.fft.rfft2(disc, shape), shape)
    near_outside = conv[r : r + px.shape[0], r : r + px.shape[1]] > 0.5
    # holes of the union can be thinner than a pixel: points within 250 m of
    # a boundary edge are near the outside too, once every edge is checked
    # to lie on the union's edge
    bnd = np.array([(r["bx1"], r["by1"], r["bx2"], r["by2"]) for r in run.boundary.collect()]).reshape(-1, 4)
    for bx1, by1, bx2, by2 in bnd:
        n = max(2, int(np.hypot(bx2 - bx1, by2 - by1) / 1.0) + 1)
        t = np.linspace(0, 1, n)
        qx, qy = bx1 + t * (bx2 - bx1), by1 + t * (by2 - by1)
        slack = np.minimum(_dist_to_segments(qx, qy, piece) - 400.0, _dist_to_segments(qx, qy, road) - 250.0)
        assert slack.min() > -1e-5 and slack.max() < 0.5
    cand = dilated & ~near_outside
    near_outside[cand] = _dist_to_segments(px[cand], py[cand], bnd) <= 250.0
    mask = zones | (dilated & ~near_outside)
    area = mask.sum() * PIXEL * PIXEL
    labels = _label(mask)
    # residential roads: one node per road, linked to the pixels they cross
    # and to roads they touch
    res = run.edges.filter(F.col("highway") == "residential").select("fid", "x1", "y1", "x2", "y2").collect()
    by_road = {}
    for e in res:
        by_road.setdefault(e["fid"], []).append((e["x1"], e["y1"], e["x2"], e["y2"]))
    parent = {}

    def find(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    for lab in np.unique(labels[labels >= 0]):
        find(("area", int(lab)))
    fids = sorted(by_road)
    segs = {f: np.array(by_road[f], dtype=float) for f in fids}
    for f in fids:
        find(("road", f))
        for sx1, sy1, sx2, sy2 in segs[f]:
            n = max(2, int(np.hypot(sx2 - sx1, sy2 - sy1) / 1.0) + 1)
            t = np.linspace(0, 1, n)
            ix = ((sx1 + t * (sx2 - sx1) - x0) / PIXEL).astype(int)
            iy = ((sy1 + t * (sy2 - sy1) - y0) / PIXEL).astype(int)
            for lab in np.unique(labels[iy, ix]):
                if lab >= 0:
                    union(("road", f), ("area", int(lab)))
    for i, a in enumerate(fids):
        for b in fids[i + 1 :]:
            if _seg_dist(segs[a], segs[b]).min() <= 0.01:
                union(("road", a), ("road", b))
    n_parts = len({find(n) for n in list(parent)})
    return area, n_parts


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_close_gaps_matches_raster(spark, data_dir, sf):
    run = ZoningRun(*read_layers(spark, os.path.join(data_dir, sf)))
    got = zoning_reports.close_gaps_of(run, spacing=5.0).first()
    area, n_parts = _brute(run)
    assert got["area_m2"] == pytest.approx(area, rel=0.01)
    assert got["n_components"] == n_parts
    n_pieces = zoning_reports.road_pieces_of(run).count()
    n_res = run.edges.filter(F.col("highway") == "residential").select("fid").distinct().count()
    assert got["n_zones"] == n_pieces + n_res


def test_close_gaps_empty(spark, data_dir):
    pts, lns, pls = read_layers(spark, os.path.join(data_dir, "sf0.001"))
    run = ZoningRun(pts, lns.limit(0), pls)
    got = zoning_reports.close_gaps_of(run).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0.0)]


ZONE_AREA = 2 * 150.0 * 80.0 + np.pi * 150.0**2  # capsule of an 80 m piece


def test_closing_of_one_zone_is_the_zone(spark):
    # a school 30 m beside a straight primary road: an 80 m piece, whose
    # zone is convex and so its own closing
    pts, lns, pls = S.layers(spark, points=[S.school_point(500, 500, 30)], lines=[S.road(1, [(0, 0), (2000, 0)])])
    got = zoning_reports.close_gaps_of(ZoningRun(pts, lns, pls)).first()
    assert (got["n_zones"], got["n_components"]) == (1, 1)
    assert got["area_m2"] == pytest.approx(ZONE_AREA, rel=0.005)


def test_closing_keeps_far_zones_and_bare_roads_apart(spark):
    # two pieces 900 m apart stay two parts; a residential road 2 km away
    # is a third part of (almost) no area
    pts, lns, pls = S.layers(
        spark,
        points=[S.school_point(500, 500, 30), S.school_point(501, 1480, 30)],
        lines=[S.road(1, [(0, 0), (3000, 0)]), S.road(2, [(0, 2000), (300, 2000)], highway="residential", name="R")],
    )
    got = zoning_reports.close_gaps_of(ZoningRun(pts, lns, pls)).first()
    assert (got["n_zones"], got["n_components"]) == (3, 3)
    assert got["area_m2"] == pytest.approx(2 * ZONE_AREA, rel=0.005)


def _one_school(spark):
    pts, lns, pls = S.layers(spark, points=[S.school_point(500, 500, 30)], lines=[S.road(1, [(0, 0), (2000, 0)])])
    return ZoningRun(pts, lns, pls)


def test_dissolved_area_and_eroded_area(spark):
    run = _one_school(spark)
    # grown by 150 + 250 m the zone is a capsule of radius 400 around the
    # piece; every boundary segment lies on its edge or just outside
    piece = zoning_reports.road_pieces_of(run).first()
    assert piece["piece_m"] == pytest.approx(80.0, abs=1e-6)
    edges = zoning_reports.dissolve_zones_of(run).collect()
    seed = np.array([(r["x1"], r["y1"], r["x2"], r["y2"]) for r in run.seeds.collect()])
    for e in edges:
        t = np.linspace(0, 1, 5)
        qx, qy = e["x1"] + t * (e["x2"] - e["x1"]), e["y1"] + t * (e["y2"] - e["y1"])
        slack = _dist_to_segments(qx, qy, seed) - 400.0
        assert slack.min() > -1e-5 and slack.max() < 0.5
    assert sum(e["length_m"] for e in edges) >= 2 * 80.0 + 2 * np.pi * 400.0 - 1e-6
    # shrunk by 250 m it is the zone again
    eroded = zoning_reports.erode_region_of(run).agg(F.sum("area_m2")).first()[0]
    assert eroded == pytest.approx(ZONE_AREA, rel=0.005)


def test_buffer_triggers_widen_boxes_by_radius(spark):
    run = _one_school(spark)
    rows = zoning_reports.buffer_triggers_of(run).collect()
    assert [(r["type"], r["radius"], r["n_edges"]) for r in rows] == [("social_facilities", 50.0, 1)]
    r = rows[0]
    assert r["xmax"] - r["xmin"] == pytest.approx(100.0, abs=1e-6)
    assert r["ymax"] - r["ymin"] == pytest.approx(100.0, abs=1e-6)
