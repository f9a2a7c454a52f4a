"""Connected components of graphs that need many rounds, and roads without length."""

import time

from pyspark.sql import functions as F

from calmzone.operators import components
from calmzone.plans import zoning_reports
from calmzone.plans.zoning import ZoningRun
from tests import scenes as S


def test_late_rounds_on_a_grid_are_no_slower_than_early_ones(spark, monkeypatch):
    side = 120
    cells = spark.range(side * side).withColumn("x", F.col("id") % side)
    # hashed names, so that neighbours have unrelated ids and the rounds have work to do
    link = lambda step: (F.xxhash64("id").alias("src"), F.xxhash64(F.col("id") + step).alias("dst"))
    right = cells.filter(F.col("x") < side - 1).select(*link(1))
    edges = right.unionByName(cells.filter(F.col("id") < side * (side - 1)).select(*link(side)))
    ends = []
    signature = components._signature

    def timed(found):
        out = signature(found)
        ends.append(time.monotonic())
        return out

    monkeypatch.setattr(components, "_signature", timed)
    found = components.connected_components(edges)
    assert found.select("component").distinct().count() == 1 and found.count() == side * side
    rounds = [b - a for a, b in zip(ends, ends[1:])]
    assert len(rounds) >= 6 and max(rounds[-3:]) < 5 * max(rounds[:3])


def test_a_residential_road_of_one_point_is_a_candidate_without_parts(spark):
    lines = [S.road(1, [(0, 0), (0, 0)], highway="residential"), S.road(2, [(0, 50), (90, 50)], highway="residential")]
    run = ZoningRun(*S.layers(spark, lines=lines))
    found = {r.fid: (round(r.inside_m), round(r.road_m), r.n_parts) for r in zoning_reports.zone_candidates_of(run).collect()}
    assert found == {1: (0, 0, 0), 2: (90, 90, 1)}
