"""Reports over layers and entities, with every expected row written out.

The layers are a small scene in metres, the entities a few made-up rows; both are stored
as tables, so the jobs read them as they read an extract.
"""

import math
from datetime import datetime, timezone

import pytest

from calmzone.plans import entity_jobs, layer_reports
from calmzone.sources.tables import SCHEMAS
from tests import scenes
from tests.scenes import ORIGIN, house, road, school_point

POINTS = [school_point(1, 100, 100), school_point(2, 1500, 100), {**school_point(3, 200, 100), "amenity": " School"}]
LINES = [
    road(10, [(0, 0), (100, 0)], "residential"),
    road(11, [(100, 0), (200, 0)], "residential", osm_id=10),
    road(12, [(50, -10), (50, 10)], "primary", name="A ", maxspeed="50"),
    road(13, [(0, 5), (100, -5)], "secondary", maxspeed="030"),
    road(14, [(1000, 1000), (1003, 1004)], "tertiary", name=None),
    road(15, [(2000, 0), (2100, 0)], "secondary", name=None, osm_id=14),
    road(16, [(0, 0), (10, 0)], "footway", maxspeed=""),
]
POLYGONS = [house(20)]
LAYERS = {"points": POINTS, "lines": LINES, "polygons": POLYGONS}


def _at(day):
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def _meta(id, version, uid=1, ts=_at(1)):
    return {"id": id, "version": version, "changeset": 7, "uid": uid, "user": "u", "ts": ts, "tags": {}}


#: Node 1 has an old version and a repeated row, node 4 is at zero, node 9 is missing.
NODES = [
    {**_meta(1, 1), "lon": 1.0, "lat": 1.0},
    *[{**_meta(1, 2, ts=_at(2)), "lon": 9.0, "lat": 52.0}] * 2,
    {**_meta(2, 1, uid=None), "lon": 9.0, "lat": 52.001},
    {**_meta(3, 1, ts=datetime(2022, 12, 31, 23, tzinfo=timezone.utc)), "lon": 9.001, "lat": 52.001},
    {**_meta(4, 1), "lon": 0.0, "lat": 0.0},
]
#: A closed way, one with missing nodes, one with a single node left, and an old version.
WAYS = [
    {**_meta(50, 1), "refs": [1, 2, 3, 1]},
    {**_meta(51, 1), "refs": [1, 2]},
    {**_meta(51, 3), "refs": [9, 1, 2, 9, 8]},
    {**_meta(52, 1), "refs": [9, 1, 1]},
    {**_meta(53, 1), "refs": [2, 1]},
]
RELATIONS = [
    {**_meta(70, 1), "members": [{"type": "way", "ref": 50, "role": ""}, {"type": "node", "ref": 50, "role": ""}]},
    {**_meta(71, 1), "members": [{"type": "relation", "ref": 70, "role": ""}]},
]
#: Windows without a bound or with crossed bounds select nothing.
WINDOWS = [(1, -180.0, -85.0, 180.0, 85.0), (2, None, -85.0, 180.0, 85.0), (3, 180.0, -85.0, -180.0, 85.0)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extract"))
    tables = {f"osm_{name}": scenes.to_layer(spark, rows) for name, rows in LAYERS.items()}
    for name, rows in (("osm_nodes", NODES), ("osm_ways", WAYS), ("osm_relations", RELATIONS)):
        tables[name] = spark.createDataFrame(rows, SCHEMAS[name])
    tables["map_picks"] = spark.createDataFrame([{"pick_id": i} for i in (1, 2, 2, None)], SCHEMAS["map_picks"])
    school = tables["osm_points"].filter("fid = 1").first()["geom"]["parts"][0][0]
    lon, lat = _lonlat(school)
    around = [(4, lon, lat - 1e-9, lon + 1e-4, lat + 1e-4), (5, lon + 1e-6, lat, lon + 1e-4, lat + 1e-4)]
    views = [(i, "view", *box) for i, *box in WINDOWS + around]
    tables["viewports"] = spark.createDataFrame(views, SCHEMAS["viewports"])
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _lonlat(p):
    """Degrees of a web Mercator position."""
    radius = 6378137.0
    return math.degrees(p["x"] / radius), math.degrees(2 * math.atan(math.exp(p["y"] / radius)) - math.pi / 2)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _placed(feature):
    return [[(ORIGIN[0] + p["x"], ORIGIN[1] + p["y"]) for p in part] for part in feature["geom"]["parts"]]


def _near(got, want):
    assert [len(part) for part in got] == [len(part) for part in want]
    for a, b in zip(got, want):
        for p, q in zip(a, b):
            assert (p["x"], p["y"]) == pytest.approx(q, abs=1e-3)


def test_relevant_roads(spark, base):
    found = {r.fid: r for r in layer_reports.relevant_roads(spark, base).collect()}
    lengths = {10: 100, 11: 100, 12: 20, 14: 5, 15: 100}
    assert {fid: r.length_m for fid, r in found.items()} == pytest.approx(lengths, abs=1e-3)
    for feature in LINES:
        if r := found.get(feature["fid"]):
            assert (r.osm_id, r.highway, r.name) == tuple(feature[c] for c in ("osm_id", "highway", "name"))
            assert (r.geom.kind, r.geom.srid) == ("LineString", 25832)
            _near(r.geom.parts, _placed(feature))


def test_all_layers_are_reprojected(spark, base):
    found = {(r.layer, r.fid): r.geom for r in layer_reports.reproject_layers(spark, base).collect()}
    assert len(found) == 11
    for layer, features in LAYERS.items():
        for f in features:
            geom = found[layer, f["fid"]]
            assert (geom.kind, geom.srid) == (f["geom"]["kind"], 25832)
            _near(geom.parts, _placed(f))


def test_boxes_in_metres_and_degrees(spark, base):
    found = {(r.layer, r.fid): r for r in layer_reports.layer_boxes(spark, base).collect()}
    assert len(found) == 11
    for layer, features in LAYERS.items():
        stored = {r.fid: r.geom for r in spark.read.parquet(f"{base}/osm_{layer}.parquet").collect()}
        for f in features:
            r = found[layer, f["fid"]]
            x, y = zip(*(p for part in _placed(f) for p in part))
            assert (r.xmin, r.ymin, r.xmax, r.ymax) == pytest.approx((min(x), min(y), max(x), max(y)), abs=1e-3)
            lon, lat = zip(*(_lonlat(p) for part in stored[f["fid"]].parts for p in part))
            box = (r.lon_min, r.lat_min, r.lon_max, r.lat_max)
            assert box == pytest.approx((min(lon), min(lat), max(lon), max(lat)), abs=1e-10)


def test_features_in_saved_windows(spark, base):
    found = _rows(layer_reports.features_in_viewport(spark, base))
    everything = [(1, layer, f["fid"]) for layer, features in LAYERS.items() for f in features]
    assert found == sorted([*everything, (4, "points", 1)], key=repr)


def test_overlapping_road_boxes(spark, base):
    # roads 10 and 11 only touch; 13 is slow and 16 isn't a road class
    assert _rows(layer_reports.road_box_overlaps(spark, base)) == [(10, 11), (10, 12)]
    assert _rows(layer_reports.same_name_box_pairs(spark, base)) == [(10, 11, "A")]


def test_split_lines_are_regrouped(spark, base):
    found = {r.osm_id: r for r in layer_reports.split_line_groups(spark, base).collect()}
    assert {i: r.total_length_m for i, r in found.items()} == pytest.approx({10: 200, 14: 105}, abs=1e-3)
    assert tuple(found[10])[3:] == (True, ["residential"]) and found[10].n_rows == 2
    assert tuple(found[14])[3:] == (False, ["secondary", "tertiary"])


def test_rule_tag_values(spark, base):
    want = [
        ("points", "amenity", "school", 2),
        ("points", "amenity", " School", 1),
        ("polygons", "building", "house", 1),
        *[("lines", "maxspeed", v, 1) for v in ("", "030", "50")],
        *[("lines", "highway", v, n) for v, n in [("residential", 2), ("primary", 1), ("secondary", 2), ("tertiary", 1), ("footway", 1)]],
    ]
    assert _rows(layer_reports.rule_tag_values(spark, base)) == sorted(want, key=repr)


def test_triggers_per_cell(spark, base):
    assert _rows(layer_reports.trigger_density_per_cell(spark, base)) == [(480, 5880, 1, 1), (481, 5880, 1, 0)]


def test_null_and_repeated_keys(spark, base):
    want = [("map_picks", 2, None, 2), ("map_picks", None, None, 1), ("osm_nodes", 1, 2, 2)]
    assert _rows(layer_reports.key_violations(spark, base)) == sorted(want, key=repr)


def test_extract_freshness(spark, base):
    found = {(r.kind, r.year): tuple(r)[2:4] for r in entity_jobs.extract_freshness(spark, base).collect()}
    assert found == {("node", 2022): (1, 0), ("node", 2024): (3, 1), ("way", 2024): (4, 0), ("relation", 2024): (2, 0)}
    newest = entity_jobs.extract_freshness(spark, base).filter("kind = 'node' and year = 2024")
    assert newest.selectExpr("unix_seconds(newest_ts)").first()[0] == int(_at(2).timestamp())


def test_entity_quality(spark, base):
    counts = {
        "node": {"repeated": 1, "stale": 1, "hidden_editor": 1, "zero_position": 1},
        "way": {"repeated": 0, "stale": 1, "hidden_editor": 0, "missing_node": 2},
        "relation": {"repeated": 0, "stale": 0, "hidden_editor": 0, "missing_member": 1},
    }
    want = [(kind, check, n) for kind, checks in counts.items() for check, n in checks.items()]
    assert _rows(entity_jobs.entity_quality_report(spark, base)) == sorted(want, key=repr)


def test_ways_with_missing_nodes(spark, base):
    want = [(51, 3, 5, 2, [9, 9, 8], True), (52, 1, 3, 2, [9], False)]
    assert _rows(entity_jobs.quarantine_broken_ways(spark, base)) == want


def test_ways_get_coordinates(spark, base):
    found = {r.way_id: r for r in entity_jobs.assemble_ways(spark, base).collect()}
    a, b, c = (9.0, 52.0), (9.0, 52.001), (9.001, 52.001)
    assert {i: [tuple(p) for p in r.coords] for i, r in found.items()} == {50: [a, b, c, a], 51: [a, b], 53: [b, a]}
    assert {i: (r.version, r.n_points, r.closed) for i, r in found.items()} == {
        50: (1, 4, True), 51: (3, 2, False), 53: (1, 2, False),
    }
    # a thousandth of a degree along the central meridian, whose scale is 0.9996
    arc = 6378137.0 * (1 - 0.00669438) / (1 - 0.00669438 * math.sin(math.radians(52.0005)) ** 2) ** 1.5
    assert found[53].length_m == pytest.approx(0.9996 * arc * math.radians(0.001), abs=1e-3)
    assert found[51].length_m == pytest.approx(found[53].length_m)
