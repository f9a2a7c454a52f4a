"""The original database job's behaviour next to the default rules.

An isolated residential road has no zone area, so a mask that is only the
closing of the zones drops it, while the default keeps it whole; next to a
school it is cut to the mask. Single-precision boxes round outwards.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from calmzone.functions.rules import REFERENCE_RULES
from calmzone.operators import grid
from calmzone.plans.zoning import ZoningRun
from tests import scenes as S


def _lengths(run):
    return {r["fid"]: r["length_m"] for r in run.result.collect()}


def test_isolated_residential_road(spark):
    pts, lns, pls = S.layers(spark, lines=[S.road(1, [(0, 0), (800, 0)], highway="residential", name="R")])
    assert _lengths(ZoningRun(pts, lns, pls)) == {1: pytest.approx(800.0, abs=1e-6)}
    assert _lengths(ZoningRun(pts, lns, pls, rules=REFERENCE_RULES)) == {}


def test_residential_road_cut_to_the_mask(spark):
    # a school beside the middle of a 3 km residential road: the road's
    # 250 m band and the piece's 400 m grown zone together hold a 250 m disc
    # around road points up to sqrt(400^2 - 250^2) = 312.25 m past each end of
    # the 80 m piece, so 80 + 2 x 312.25 m of road stay in the mask
    pts, lns, pls = S.layers(
        spark,
        points=[S.school_point(500, 1500, 30)],
        lines=[S.road(1, [(0, 0), (3000, 0)], highway="residential", name="R")],
    )
    ref = _lengths(ZoningRun(pts, lns, pls, rules=REFERENCE_RULES))
    assert ref == {1: pytest.approx(80.0 + 2 * np.sqrt(400.0**2 - 250.0**2), abs=1.0)}
    assert _lengths(ZoningRun(pts, lns, pls)) == {1: pytest.approx(3000.0, abs=1e-6)}


def test_single_precision_rounds_outwards(spark):
    values = [5880123.456789, 480000.1, 12.5, 0.3, 5880000.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", grid.float_down(F.col("v")).alias("lo"), grid.float_up(F.col("v")).alias("hi")).collect()
    for r in rows:
        f = np.float32(r["v"])
        down = float(f) if float(f) <= r["v"] else float(np.nextafter(f, np.float32(-np.inf)))
        up = float(f) if float(f) >= r["v"] else float(np.nextafter(f, np.float32(np.inf)))
        assert r["lo"] <= r["v"] <= r["hi"]
        assert (r["lo"], r["hi"]) == (down, up)
