"""The closing mask measured on scanlines: cells settled as a whole give the same intervals."""

import pytest
from pyspark.sql import functions as F

from calmzone.functions.rules import DEFAULT_RULES
from calmzone.operators import regions

SEED = "src string, x1 double, y1 double, x2 double, y2 double, reach double, grow double"


@pytest.fixture(scope="module")
def town(spark):
    """Streets 150 m apart, wide enough for cells far from the town's edge."""
    rows = [("piece", 0.0, 150.0 * k, 1500.0, 150.0 * k + 20.0, 400.0, 150.0) for k in range(11)]
    return spark.createDataFrame(rows, SEED).persist()


def test_only_cells_near_the_boundary_are_clipped(spark, town):
    boundary = regions.union_boundary(town).persist()
    plain = regions.clip_to_mask(regions.scan_segments(town, 50.0), town, boundary, DEFAULT_RULES)
    expected = {(r["fid"], round(r["ms"], 6), round(r["me"], 6)) for r in plain.collect()}
    found = regions.scan_intervals(town, boundary, spacing=50.0)
    found = found.select(regions._scan_id(F.col("i"), F.col("cy")).alias("fid"), "y0", "y1").collect()
    assert {(r["fid"], round(r["y0"], 6), round(r["y1"], 6)) for r in found} == expected
    assert len(found) == len(expected)
    settled = regions._far_from_boundary(town, boundary, regions.union_cells(town), DEFAULT_RULES.closing_radius, 200.0)
    assert settled.filter("inside").count() > 20


def test_parts_link_runs_of_scanlines(spark):
    """A U open to the top, a bar beside it, and a bar above that touches neither."""
    u = [(i, 0, 0.0, 30.0) for i in range(0, 10)] + [(i, 0, 60.0, 90.0) for i in range(0, 10)] + [(10, 0, 0.0, 90.0), (11, 0, 20.0, 90.0)]
    bar = [(i, 0, 0.0, 200.0) for i in range(13, 45)]
    above = [(i, 1, 210.0, 400.0) for i in range(13, 45)]
    intervals = spark.createDataFrame(u + bar + above, "i long, cy long, y0 double, y1 double")
    no_lines = spark.createDataFrame([], "fid long, x1 double, y1 double, x2 double, y2 double, e_xmin double, e_ymin double, e_xmax double, e_ymax double")
    parts = regions.mask_parts(intervals, no_lines).collect()
    assert len(parts) == len(u + bar + above)
    assert len({r["component"] for r in parts}) == 3
    runs = regions._scan_runs(intervals, 20, 1e-6)
    assert runs.filter("i >= 13").select("run").distinct().count() == 6
