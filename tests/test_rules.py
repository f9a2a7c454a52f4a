"""Truth tables of the eligibility and trigger rules."""

import pytest
from pyspark.sql import functions as F

from calmzone.functions import rules as R
from calmzone.operators import layers
from tests import scenes as S

LOW = ["0", "10", "30", "030", "walk", "DE:zone:10", "DE:zone:20", "DE:zone:30"]
NOT_LOW = [None, "", "31", "50", "20 mph", "30.0", "30;50", "+30", " 30", "30\n", "none", "DE:urban", "DE:zone30",
           "99999999999", "9" * 40, "３０"]


def _low(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms string")
    return [r[0] for r in df.select(R.is_low_speed(F.col("ms"))).collect()]


def test_low_speed_values(spark):
    assert _low(spark, LOW) == [True] * len(LOW)


def test_not_low_speed_values(spark):
    assert _low(spark, NOT_LOW) == [False] * len(NOT_LOW)


@pytest.mark.parametrize(
    "highway,eligible",
    [("residential", True), ("primary", True), ("secondary", True), ("tertiary", True), ("living_street", False),
     ("primary_link", False), ("trunk", False), ("service", False), ("Primary", False), ("residential ", False),
     (None, False)],
)
def test_road_classes(spark, highway, eligible):
    lines = S.to_layer(spark, [S.road(1, [(0, 0), (10, 0)], highway=highway, maxspeed="50")])
    got = layers.road_eligibility(lines).collect()[0]
    assert got["class_ok"] is eligible and got["eligible"] is eligible


def _trigger_rules(spark, feature, layer):
    frames = {"points": [], "lines": [], "polygons": []}
    frames[layer] = [feature]
    pts, lns, pls = S.layers(spark, frames["points"], frames["lines"], frames["polygons"])
    return sorted((r["rule"], r["type"]) for r in layers.trigger_objects(pts, lns, pls).collect())


def _point(**attrs):
    tags = attrs.pop("tags", {})
    return S._feature(1, "Point", [[(0, 0)]], tags=tags, **attrs)


@pytest.mark.parametrize(
    "attrs,expected",
    [
        (dict(amenity="school"), [("facility", "social_facilities")]),
        (dict(amenity="hospital"), [("facility", "social_facilities")]),
        (dict(amenity="social_facility", tags={"social_facility:for": "senior"}), [("facility", "social_facilities")]),
        (dict(amenity="social_facility", tags={"social_facility:for": "senior;disabled"}), []),
        (dict(amenity="social_facility"), []),
        (dict(leisure="playground"), [("facility", "social_facilities")]),
        (dict(highway="crossing", tags={"crossing": "zebra"}), [("zebra", "social_facilities")]),
        (dict(highway="crossing", tags={"crossing_ref": "zebra"}), [("zebra", "social_facilities")]),
        (dict(highway="footway", tags={"crossing": "zebra"}), []),
        (dict(building="house"), [("dwelling", "noise_protection")]),
        (dict(building="yes"), []),
        (dict(building="detached"), []),
        (dict(amenity="School"), []),
        (dict(amenity="school", building="house"), [("dwelling", "noise_protection"), ("facility", "social_facilities")]),
    ],
)
def test_point_triggers(spark, attrs, expected):
    assert _trigger_rules(spark, _point(**attrs), "points") == expected


def test_zebra_line_triggers_but_polygon_facility_only(spark):
    line = S._feature(1, "LineString", [[(0, 0), (0, 16)]], highway="crossing", tags={"crossing": "zebra"})
    assert _trigger_rules(spark, line, "lines") == [("zebra", "social_facilities")]
    school_line = S._feature(2, "LineString", [[(0, 0), (0, 16)]], amenity="school")
    assert _trigger_rules(spark, school_line, "lines") == []


def test_justification_order(spark):
    df = spark.createDataFrame(
        [(True, True, True), (False, True, True), (False, False, True), (False, False, False)],
        "r boolean, s boolean, n boolean",
    )
    got = [x[0] for x in df.select(R.justification(F.col("r"), F.col("s"), F.col("n"))).collect()]
    assert got == ["residential", "social_facilities", "noise_protection", "Gap filling / Zone expansion"]
