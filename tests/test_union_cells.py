"""Grid cells of the dilated union, which tell where the closing mask can lie."""

from pyspark.sql import functions as F

from calmzone.operators import regions


def test_only_parts_in_cells_off_the_boundary_are_inside(spark):
    # one zone point with a reach of 400 m, and a road straight through it
    seeds = spark.createDataFrame([(50.0, 50.0, 50.0, 50.0, 400.0, 150.0)], "x1 double, y1 double, x2 double, y2 double, reach double, grow double")
    cells = regions.union_cells(seeds)
    found = {(r.cx, r.cy): r.covered for r in cells.collect()}
    assert found[(0, 0)] and found[(2, 0)] and not found[(3, 2)]
    assert (4, 0) not in found and (-4, 0) not in found
    boundary = regions.union_boundary(seeds, cells=cells)
    road = spark.createDataFrame([(1, 0.0, -950.0, 50.0, 1050.0, 50.0)], "fid long, m0 double, x1 double, y1 double, x2 double, y2 double")
    inside = regions._parts_inside(road, cells, boundary)
    assert inside.agg(F.min("ms"), F.max("me")).first() == (650.0, 1350.0)
