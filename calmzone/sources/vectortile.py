"""Map tiles in the open vector tile format, version 2.1: lines with attributes.

A tile is a protocol buffer: fields are written as a tag (number and wire type) and a value.
"""

from __future__ import annotations

import struct

EXTENT = 4096
# wire types of protocol buffers
VARINT, FIXED64, BYTES = 0, 1, 2
# commands and the line type of the tile format
MOVE_TO, LINE_TO, LINESTRING = 1, 2, 2


def snapped_lines(stretches: list[dict]) -> list[list[tuple[int, int]]]:
    """Straight stretches in parts of a tile's width as lines of whole tile units.

    Stretches that follow on each other become one line; those that shrink to a point are left out.
    """
    lines: list[list[tuple[int, int]]] = []
    for s in stretches:
        start = (round(s["x1"] * EXTENT), round(s["y1"] * EXTENT))
        end = (round(s["x2"] * EXTENT), round(s["y2"] * EXTENT))
        if not lines or lines[-1][-1] != start:
            lines.append([start])
        if end != start:
            lines[-1].append(end)
    return [line for line in lines if len(line) > 1]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _varint(number << 3 | VARINT) + _varint(value)
    return _varint(number << 3 | BYTES) + _varint(len(value)) + value


def _packed(numbers: list[int]) -> bytes:
    return b"".join(map(_varint, numbers))


def _zigzag(n: int) -> int:
    """Signed as unsigned, small amounts staying small."""
    return 2 * n if n >= 0 else -2 * n - 1


def _commands(lines: list[list[tuple[int, int]]]) -> list[int]:
    """Pen movements, each relative to the place before it."""
    out = []
    x = y = 0
    for line in lines:
        for i, (to_x, to_y) in enumerate(line):
            if i == 0:
                out.append(1 << 3 | MOVE_TO)
            elif i == 1:
                out.append(len(line) - 1 << 3 | LINE_TO)
            out += [_zigzag(to_x - x), _zigzag(to_y - y)]
            x, y = to_x, to_y
    return out


def _value(value: str | int | float) -> bytes:
    if isinstance(value, str):
        return _field(1, value.encode("utf-8"))
    if isinstance(value, float):
        return _varint(3 << 3 | FIXED64) + struct.pack("<d", value)
    return _field(6, _zigzag(value))


def _layer(name: str, features: list[tuple[dict, list]]) -> bytes:
    keys: dict[str, int] = {}
    values: dict[bytes, int] = {}
    body = []
    for attributes, lines in features:
        tags = []
        for key, value in attributes.items():
            if value is not None:
                tags += [keys.setdefault(key, len(keys)), values.setdefault(_value(value), len(values))]
        body.append(_field(2, _field(2, _packed(tags)) + _field(3, LINESTRING) + _field(4, _packed(_commands(lines)))))
    head = _field(15, 2) + _field(1, name.encode("utf-8"))
    tables = [_field(3, key.encode("utf-8")) for key in keys] + [_field(4, value) for value in values]
    return b"".join([head, *body, *tables, _field(5, EXTENT)])


def encode_tile(layers: dict[str, list[tuple[dict, list]]]) -> bytes:
    """A tile of ``layers``: per name its features, each a pair of attributes and snapped lines.

    Features without lines are left out, and so are layers without features.
    """
    drawn = {name: [f for f in features if f[1]] for name, features in layers.items()}
    return b"".join(_field(3, _layer(name, features)) for name, features in drawn.items() if features)
