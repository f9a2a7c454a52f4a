"""Vector tiles: an own small decoder reads back what the encoder wrote."""

import math
import struct

import pytest

from calmzone.functions.geometry import GEOM_TYPE
from calmzone.operators.maptiles import WORLD, vector_tiles
from calmzone.plans import serving

ROW = f"fid long, name string, length_m double, geom {GEOM_TYPE.simpleString()}"


def _fields(data):
    """(number, value) of each field of a protocol buffer."""
    at, out = 0, []

    def number():
        nonlocal at
        n = shift = 0
        while True:
            byte = data[at]
            at += 1
            n |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return n

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            out.append((tag >> 3, number()))
            continue
        size = 8 if tag & 7 == 1 else number()
        out.append((tag >> 3, data[at : at + size]))
        at += size
    return out


def _numbers(data):
    """A packed list of numbers, read as fields that all have number 1."""
    out, n, shift = [], 0, 0
    for byte in data:
        n |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            out.append(n)
            n = shift = 0
    return out


def _signed(n):
    return n // 2 if n % 2 == 0 else -(n + 1) // 2


def _decode_value(data):
    [(kind, value)] = _fields(data)
    return {1: lambda: value.decode(), 3: lambda: struct.unpack("<d", value)[0], 6: lambda: _signed(value)}[kind]()


def _lines(numbers):
    lines, at, x, y = [], 0, 0, 0
    while at < len(numbers):
        command, count = numbers[at] & 7, numbers[at] >> 3
        at += 1
        if command == 1:
            lines.append([])
        for _ in range(count):
            x, y = x + _signed(numbers[at]), y + _signed(numbers[at + 1])
            lines[-1].append((x, y))
            at += 2
    return lines


def decode(tile):
    """Per layer its features as (attributes, lines)."""
    out = {}
    for number, layer in _fields(tile):
        assert number == 3
        fields = _fields(layer)
        one = dict(fields)
        assert (one[15], one[5]) == (2, 4096)
        keys = [v.decode() for n, v in fields if n == 3]
        values = [_decode_value(v) for n, v in fields if n == 4]
        features = []
        for feature in (dict(_fields(v)) for n, v in fields if n == 2):
            assert feature[3] == 2
            tags = _numbers(feature.get(2, b""))
            features.append(({keys[k]: values[v] for k, v in zip(tags[::2], tags[1::2])}, _lines(_numbers(feature[4]))))
        out[one[1].decode()] = features
    return out


def _at(zoom, x, y):
    """Web Mercator metres of a place given in tiles."""
    return (x / 2**zoom - 0.5) * WORLD, (0.5 - y / 2**zoom) * WORLD


def _line(zoom, *parts):
    return ("MultiLineString", 3857, [[_at(zoom, *p) for p in part] for part in parts])


def _tiles(spark, rows, zooms=(12,)):
    found = vector_tiles({"roads": spark.createDataFrame(rows, ROW)}, list(zooms)).collect()
    assert len({(r.zoom, r.tile_x, r.tile_y) for r in found}) == len(found)
    return {(r.zoom, r.tile_x, r.tile_y): r for r in found}


def test_lines_are_cut_at_tile_edges(spark):
    rows = [
        (-7, "Kö\n ", 1.5, _line(12, [(100.5, 50.25), (102.5, 50.25)])),
        (8, None, None, _line(12, [(101.25, 50.5), (101.5, 50.5), (101.5, 50.75)], [(101.0, 50.0), (101.125, 50.125)])),
    ]
    found = _tiles(spark, rows)
    assert {k: r.n_roads for k, r in found.items()} == {(12, 100, 50): 1, (12, 101, 50): 2, (12, 102, 50): 1}
    middle = sorted(decode(found[12, 101, 50].tile)["roads"], key=lambda f: f[0]["fid"])
    assert middle == [
        ({"fid": -7, "name": "Kö\n ", "length_m": 1.5}, [[(0, 1024), (4096, 1024)]]),
        ({"fid": 8}, [[(1024, 2048), (2048, 2048), (2048, 3072)], [(0, 0), (512, 512)]]),
    ]


def test_edges_corners_and_points(spark):
    rows = [
        (1, "along a west edge", 1.0, _line(12, [(2048, 10.25), (2048, 10.5)])),
        (2, "along a north edge", 1.0, _line(12, [(20.25, 2048), (20.5, 2048)])),
        (3, "through a corner", 1.0, _line(12, [(29.5, 29.5), (30.5, 30.5)])),
        (4, "up to an edge", 1.0, _line(12, [(39.5, 39.5), (40, 39.5)])),
        (5, "a point", 0.0, _line(12, [(50.5, 50.5), (50.5, 50.5)])),
        (6, "under a unit", 0.1, _line(12, [(60.5, 60.5), (60.50001, 60.5)])),
        (7, "off the map", 1.0, _line(12, [(70.5, -0.5), (70.5, 0.5)])),
        (8, "no line", 1.0, None),
    ]
    found = _tiles(spark, rows)
    assert {k[1:] for k in found} == {(2048, 10), (20, 2048), (29, 29), (30, 30), (39, 39), (60, 60), (70, 0)}
    assert (found[12, 60, 60].n_roads, found[12, 60, 60].tile) == (1, b"")


def test_every_zoom_keeps_the_whole_length(spark):
    turns = [(2140.3 + 3 * math.cos(k), 1345.7 + 2 * math.sin(1.7 * k)) for k in range(40)]
    length = sum(math.dist(a, b) for a, b in zip(turns, turns[1:]))
    found = _tiles(spark, [(1, "x", 1.0, _line(12, turns))], (12, 13, 15))
    for zoom in (12, 13, 15):
        drawn = 0.0
        for (z, _, _), row in found.items():
            for _, lines in decode(row.tile)["roads"] if z == zoom else []:
                assert all(0 <= v <= 4096 for line in lines for p in line for v in p)
                drawn += sum(math.dist(a, b) for line in lines for a, b in zip(line, line[1:]))
        assert drawn / 4096 / 2 ** (zoom - 12) == pytest.approx(length, rel=1e-3)


def test_stored_tiles_are_read_by_place(spark, scratch_dir):
    rows = [(k, "x", 1.0, _line(12, [(100.2 + k, 50.5), (100.4 + k, 50.5)])) for k in range(5)]
    tiles = vector_tiles({"roads": spark.createDataFrame(rows, ROW)}, [12, 13])
    serving.write_map_tiles(tiles, f"{scratch_dir}/tiles")
    stored = serving.read_map_tiles(spark, f"{scratch_dir}/tiles")
    asked = stored.filter("zoom = 12 and tile_x = 103 and tile_y = 50")
    [(attributes, _)] = decode(asked.collect()[0].tile)["roads"]
    assert attributes["fid"] == 3
    plan = asked._jdf.queryExecution().toString()
    assert "EqualTo(tile_x,103)" in plan and "PartitionFilters: [isnotnull(zoom" in plan
