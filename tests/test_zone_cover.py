"""Where many zones lie over each other, work is left only near their edges."""

import pytest

from calmzone.functions.rules import DEFAULT_RULES
from calmzone.operators import regions


@pytest.fixture(scope="module")
def stacked(spark):
    """Forty pieces of 1 km, a few centimetres apart: invented for the test."""
    made = [("piece", 0.0, 0.02 * k, 1000.0, 0.02 * k, 400.0, 150.0) for k in range(40)]
    return spark.createDataFrame(made, "src string, x1 double, y1 double, x2 double, y2 double, reach double, grow double")


@pytest.fixture(scope="module")
def road(spark):
    """One straight edge of 2 km along the pieces, 500 m longer at both ends."""
    columns = "fid long, x1 double, y1 double, x2 double, y2 double, len double, m0 double"
    boxes = ", e_xmin double, e_ymin double, e_xmax double, e_ymax double"
    return spark.createDataFrame([(1, -500.0, 10.0, 1500.0, 10.0, 2000.0, 0.0, -500.0, 10.0, 1500.0, 10.0)], columns + boxes)


def test_parts_inside_one_zone_meet_no_others(stacked, road):
    zones = stacked.selectExpr(
        "x1 sx1", "y1 sy1", "x2 sx2", "y2 sy2", "grow s_grow", "x1 s_xmin", "y1 s_ymin", "x2 s_xmax", "y2 s_ymax"
    )
    parts = regions._cut_by_zones(road, zones).collect()
    assert sum(p.me - p.ms for p in parts) == pytest.approx(2000.0)
    inside = [p for p in parts if p.inside]
    assert sum(p.me - p.ms for p in inside) >= 1100.0
    assert all(p.ms >= 350.0 and p.me <= 1650.0 for p in inside)


def test_clipped_road_has_no_gaps_between_covered_and_tested_parts(stacked, road):
    parts = regions.clip_to_mask(road, stacked, regions.union_boundary(stacked), DEFAULT_RULES).collect()
    assert len(parts) == 1
    assert (parts[0].ms, parts[0].me) == (pytest.approx(350.0, abs=1.0), pytest.approx(1650.0, abs=1.0))


def test_only_capsules_near_the_outline_are_compared_with_it(spark):
    capsules = spark.createDataFrame(
        [(0.0, 0.0, 100.0, 0.0, 400.0), (5000.0, 0.0, 5100.0, 0.0, 400.0), (3000.0, 0.0, 5000.0, 0.0, 400.0)],
        "rx1 double, ry1 double, rx2 double, ry2 double, r_reach double",
    )
    outline = spark.createDataFrame([(-400.0, 0.0, -400.0, 40.0)], "b_xmin double, b_ymin double, b_xmax double, b_ymax double")
    found = {r.rx1 for r in regions._near_outline(capsules, outline, 400.0).collect()}
    assert found == {0.0, 3000.0}


def test_circles_deep_inside_the_union_give_no_outline(spark):
    cover = spark.range(-20, 20).selectExpr("id cx").crossJoin(spark.range(-20, 20).selectExpr("id cy"))
    ends = spark.createDataFrame([(0.0, 0.0, 400.0), (1700.0, 0.0, 400.0), (0.0, 0.0, 90.0)], "vx double, vy double, reach double")
    found = {(r.vx, r.reach) for r in regions._at_open_cells(ends, cover, 1.01).collect()}
    assert found == {(1700.0, 400.0), (0.0, 90.0)}
