"""Streams give the batch answer, also when stopped and resumed."""

import os

import pytest
from pyspark.sql import functions as F

from calmzone.functions.rules import DEFAULT_RULES
from calmzone.plans import zoning_reports
from calmzone.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _split_copy(spark, base, tables, folder):
    """Write each table's rows as two files, split by a hash of (id, version)."""
    for t in tables:
        df = read_table(spark, base, t)
        h = F.xxhash64("id", "version") % 2
        df.filter(h == 0).coalesce(1).write.mode("overwrite").parquet(f"{folder}/a/{t}")
        df.filter(h != 0).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b/{t}")


def _arrive(folder, part, table, live, name):
    src = f"{folder}/{part}/{table}"
    f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
    os.link(os.path.join(src, f), os.path.join(live, name))


@pytest.fixture(scope="module")
def small_base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _summaries(old, new):
    return new if old is None else old.unionByName(new).groupBy("id").agg(F.sum("n").alias("n"))


def test_picks_are_looked_up_in_segments_at_hand(spark):
    """A road through the middle of UTM zone 32 and two clicks, invented for the test."""
    x, y = 500_000.0, 5_300_000.0
    segments = spark.createDataFrame(
        [(7, 1, "Ring", "social", x, y, x, y + 200_000.0, x, y, x, y + 200_000.0)],
        "fid long, id long, name string, justification string, sx1 double, sy1 double, sx2 double, sy2 double,"
        " s_xmin double, s_ymin double, s_xmax double, s_ymax double",
    )
    clicks = spark.createDataFrame([(1, 9.0, 48.5), (2, 9.01, 48.5)], "pick_id long, lon double, lat double")
    found = zoning_reports.look_up_picks(segments, clicks, DEFAULT_RULES).collect()
    assert {r.pick_id: r.fid for r in found} == {1: 7, 2: None}
