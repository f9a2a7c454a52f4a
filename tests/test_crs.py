"""Projection control points and round trips."""

import pytest
from pyspark.sql import functions as F

from calmzone.functions import crs

CONTROL = [
    # lon, lat, UTM 32N easting, northing, web Mercator x, y
    (9.0, 0.0, 500000.000, 0.000, 1001875.417, 0.000),
    (9.0, 52.0, 500000.000, 5761038.212, 1001875.417, 6800125.454),
    (12.0, 48.0, 723775.915, 5320655.789, 1335833.890, 6106854.835),
    (8.725420946651067, 53.11198049933926, 481620.629, 5884762.776, 971309.417, 7003738.203),
]


@pytest.fixture(scope="module")
def projected(spark):
    df = spark.createDataFrame([c[:2] for c in CONTROL], "lon double, lat double")
    p = F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"))
    utm = crs.apply_stages(p, crs.lonlat_to_utm_stages())
    merc = crs.lonlat_to_merc(F.col("lon"), F.col("lat"))
    out = df.select("lon", "lat", utm.alias("u"), merc.alias("m"))
    out = out.select(
        "*",
        crs.apply_stages(F.col("m"), crs.merc_to_utm_stages()).alias("u2"),
        crs.apply_stages(F.col("u"), crs.utm_to_lonlat_stages()).alias("back"),
        crs.apply_stages(F.col("u"), crs.utm_to_merc_stages()).alias("m2"),
    )
    return {(r["lon"], r["lat"]): r for r in out.collect()}


@pytest.mark.parametrize("lon,lat,e,n,mx,my", CONTROL)
def test_control_points(projected, lon, lat, e, n, mx, my):
    r = projected[(lon, lat)]
    assert abs(r["u"]["x"] - e) < 1e-3 and abs(r["u"]["y"] - n) < 1e-3
    assert abs(r["m"]["x"] - mx) < 1e-3 and abs(r["m"]["y"] - my) < 1e-3
    assert abs(r["u2"]["x"] - e) < 1e-3 and abs(r["u2"]["y"] - n) < 1e-3


@pytest.mark.parametrize("lon,lat,e,n,mx,my", CONTROL)
def test_round_trips(projected, lon, lat, e, n, mx, my):
    r = projected[(lon, lat)]
    assert abs(r["back"]["x"] - lon) < 1e-9 and abs(r["back"]["y"] - lat) < 1e-9
    assert abs(r["m2"]["x"] - mx) < 1e-3 and abs(r["m2"]["y"] - my) < 1e-3


def test_unknown_pair_rejected():
    with pytest.raises(ValueError):
        crs.stages_between(3857, 31467)
