"""Road-trigger distances and pieces against a brute-force NumPy check.

The brute force measures every eligible road against every trigger feature
(no grid, no intervals), so it catches cells that miss pairs, duplicate
pairs and mistakes in the closed-form distances.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from calmzone.functions import geometry as G
from calmzone.operators import layers
from calmzone.plans import zoning_reports
from calmzone.sources.tables import read_layers
from tests.brute import _seg_dist, _segments


def _inside(px, py, s):
    ys = (s[:, 1] > py) != (s[:, 3] > py)
    with np.errstate(invalid="ignore", divide="ignore"):
        xs = (s[:, 2] - s[:, 0]) * (py - s[:, 1]) / (s[:, 3] - s[:, 1]) + s[:, 0]
    return bool(np.sum(ys & (px < xs)) % 2)


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_pairs_match_brute_force(spark, base):
    pts, lns, pls = read_layers(spark, base)
    roads = [(r["fid"], r["highway"], _segments(r["geom"]["parts"])) for r in layers.relevant_roads(lns).collect()]
    trig = layers.trigger_objects(pts, lns, pls).dropDuplicates(["layer", "fid", "type"])
    trig = trig.withColumn("geom", G.transform_geom(F.col("geom"), 25832, 3857)).collect()
    want = {}
    for t in trig:
        tseg = _segments(t["geom"]["parts"])
        tb = (tseg[:, [0, 2]].min() - 50, tseg[:, [1, 3]].min() - 50, tseg[:, [0, 2]].max() + 50, tseg[:, [1, 3]].max() + 50)
        for fid, hw, rseg in roads:
            if t["type"] == "noise_protection" and hw != "primary":
                continue
            if rseg[:, [0, 2]].max() < tb[0] or rseg[:, [0, 2]].min() > tb[2]:
                continue
            if rseg[:, [1, 3]].max() < tb[1] or rseg[:, [1, 3]].min() > tb[3]:
                continue
            d = _seg_dist(rseg, tseg).min()
            if t["layer"] == "polygons" and _inside(rseg[0, 0], rseg[0, 1], tseg):
                d = 0.0
            if d <= t["radius_m"]:
                want[(fid, t["layer"], t["fid"], t["type"])] = d
    got = {
        (r["road_fid"], r["trig_layer"], r["trig_fid"], r["type"]): r["distance_m"]
        for r in zoning_reports.road_trigger_pairs(spark, base).collect()
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6, k


def test_pieces_lie_on_their_road(spark, base):
    pieces = zoning_reports.road_pieces(spark, base)
    roads = layers.relevant_roads(read_layers(spark, base)[1]).select(F.col("fid").alias("road_fid"), "length_m")
    bad = pieces.join(roads, "road_fid").filter(
        (F.col("first_m") < -1e-9) | (F.col("last_m") > F.col("length_m") + 1e-6) | (F.col("piece_m") > F.col("last_m") - F.col("first_m") + 1e-6)
    )
    assert bad.count() == 0
