"""Areas of multipolygons and import of odd entities, worked out by hand."""

import datetime

import numpy as np
import pytest
from calmzone.operators.components import connected_components
from calmzone.plans.layer_reports import layer_extent_of
from calmzone.sources.tables import SCHEMAS


def _ring(*points):
    return np.array([*points, points[0]], float)


SQUARE = _ring((0, 0), (10, 0), (10, 10), (0, 10))


def test_an_empty_layer_has_an_extent_row(spark):
    empty = spark.createDataFrame([], SCHEMAS["osm_points"])
    rows = layer_extent_of(empty, empty, empty).collect()
    assert len(rows) == 3 and all(r.n_features == 0 and r.lon_min is None for r in rows)


def test_a_star_and_a_chain_are_one_component_each(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5100)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).groupBy("component").count()
    assert sorted(tuple(r) for r in found.collect()) == [(0, 3000), (5000, 101)]
