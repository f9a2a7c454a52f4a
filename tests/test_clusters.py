"""Connected components and zone clusters against brute-force union-find.

The brute force measures every pair of road pieces (no cells), links those
within 300 m and merges them with a plain union-find, so it catches missed
cell links, wrong neighbour offsets and components that stop too early.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from calmzone.operators.components import connected_components
from calmzone.plans import zoning_reports
from calmzone.plans.zoning import ZoningRun
from calmzone.sources.tables import read_layers
from tests.brute import _seg_dist


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    # a long chain, a star, two separate pairs given in both directions,
    # isolated nodes as self loops and repeated edges
    links = [(i, i + 1) for i in range(100, 160)]
    links += [(500, k) for k in range(501, 540)]
    links += [(7, 3), (3, 7), (9, 8), (8, 9), (8, 9), (42, 42), (60, 60), (160, 100)]
    df = spark.createDataFrame(links, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    nodes = {n for ab in links for n in ab}
    assert got == _union_find(nodes, links)


def test_components_of_struct_nodes(spark):
    links = [((0, 1), (0, 2)), ((0, 2), (-1, 5)), ((3, 3), (3, 3)), ((2, -2), (0, 1))]
    df = spark.createDataFrame(
        [({"cx": a[0], "cy": a[1]}, {"cx": b[0], "cy": b[1]}) for a, b in links],
        "src struct<cx:long,cy:long>, dst struct<cx:long,cy:long>",
    )
    got = {(r["node"]["cx"], r["node"]["cy"]): (r["component"]["cx"], r["component"]["cy"]) for r in connected_components(df).collect()}
    assert got == {(0, 1): (-1, 5), (0, 2): (-1, 5), (-1, 5): (-1, 5), (2, -2): (-1, 5), (3, 3): (3, 3)}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_zone_clusters_match_brute_force(spark, data_dir, sf):
    base = os.path.join(data_dir, sf)
    run = ZoningRun(*read_layers(spark, base))
    key = ["road_fid", "trig_layer", "trig_fid", "type"]
    segs = {}
    for r in run.piece_segments.select(*key, "sx1", "sy1", "sx2", "sy2").collect():
        segs.setdefault(tuple(r[k] for k in key), []).append((r["sx1"], r["sy1"], r["sx2"], r["sy2"]))
    pieces = sorted(segs)
    arrays = [np.array(segs[p], dtype=float) for p in pieces]
    boxes = [(a[:, [0, 2]].min(), a[:, [1, 3]].min(), a[:, [0, 2]].max(), a[:, [1, 3]].max()) for a in arrays]
    links = []
    for i in range(len(pieces)):
        for j in range(i + 1, len(pieces)):
            bi, bj = boxes[i], boxes[j]
            gap = np.hypot(max(0.0, bj[0] - bi[2], bi[0] - bj[2]), max(0.0, bj[1] - bi[3], bi[1] - bj[3]))
            if gap <= 300.0 and _seg_dist(arrays[i], arrays[j]).min() <= 300.0:
                links.append((pieces[i], pieces[j]))
    root = _union_find(set(pieces), links)
    metres = {tuple(r[k] for k in key): r["piece_m"] for r in zoning_reports.road_pieces_of(run).collect()}
    want = {}
    for p in pieces:
        w = want.setdefault(root[p], [0, set(), 0.0])
        w[0] += 1
        w[1].add(p[0])
        w[2] += metres[p]
    got = zoning_reports.zone_clusters_of(run).collect()
    assert len(got) == len(want)
    for r in got:
        first = (r["first_road_fid"], r["first_trig_layer"], r["first_trig_fid"], r["first_type"])
        n, roads, m = want[first]
        assert (r["n_pieces"], r["n_roads"]) == (n, len(roads)), first
        assert r["piece_m"] == pytest.approx(m, abs=1e-6)


def test_zone_clusters_schema(spark, data_dir):
    df = zoning_reports.zone_clusters(spark, os.path.join(data_dir, "sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("first_road_fid", "bigint"), ("first_trig_layer", "string"), ("first_trig_fid", "bigint"),
        ("first_type", "string"), ("n_pieces", "bigint"), ("n_roads", "bigint"), ("piece_m", "double"),
    ]
    assert df.filter(F.col("n_pieces") < F.col("n_roads")).count() == 0
