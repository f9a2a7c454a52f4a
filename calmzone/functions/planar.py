"""Closed-form planar arithmetic on segments, evaluated in stages.

Formulas are written as *programs*: lists of levels, where each level names
values computed only from inputs and earlier levels. A program runs either on
flat rows (one projection per level, so whole-stage codegen keeps each value
once instead of inlining it everywhere) or inside an array lambda (one
``transform`` per level over structs). Inputs are coordinates relative to a
local origin, usually the first point of the road edge ``A``; the edge is
``t * D`` for t in [0, 1].

Intervals are parameter ranges ``[t0, t1]`` on the edge; empty has
``t0 > t1``. No NaN is ever produced: square roots are guarded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIG = 1e300

Env = dict[str, Column]
Level = list[tuple[str, Callable[[Env], Column]]]


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _clamp01(v: Column) -> Column:
    return F.least(F.greatest(v, _lit(0.0)), _lit(1.0))


def _lin(alpha: Column, beta: Column, lo: Column, hi: Column, first: bool) -> Column:
    """Bound of {t : lo <= alpha + beta * t <= hi} (first=True: lower)."""
    a = (lo - alpha) / beta
    b = (hi - alpha) / beta
    inside = (alpha >= lo) & (alpha <= hi)
    if first:
        return F.when(beta == 0, F.when(inside, _lit(-BIG)).otherwise(_lit(BIG))).otherwise(F.least(a, b))
    return F.when(beta == 0, F.when(inside, _lit(BIG)).otherwise(_lit(-BIG))).otherwise(F.greatest(a, b))


# ---------------------------------------------------------------- programs
# Inputs of all programs: dx, dy (edge vector), cx, cy, ex, ey (other
# segment's end points relative to the edge start) and, for capsules, r.

GEOMETRY_LEVELS: list[Level] = [
    [
        ("a", lambda v: v["dx"] * v["dx"] + v["dy"] * v["dy"]),
        ("fx", lambda v: v["ex"] - v["cx"]),
        ("fy", lambda v: v["ey"] - v["cy"]),
        ("bc", lambda v: v["dx"] * v["cx"] + v["dy"] * v["cy"]),
        ("be", lambda v: v["dx"] * v["ex"] + v["dy"] * v["ey"]),
        ("o1", lambda v: v["dx"] * v["cy"] - v["dy"] * v["cx"]),
        ("o2", lambda v: v["dx"] * v["ey"] - v["dy"] * v["ex"]),
    ],
    [
        ("f2", lambda v: v["fx"] * v["fx"] + v["fy"] * v["fy"]),
        ("pal", lambda v: -(v["cx"] * v["fx"] + v["cy"] * v["fy"])),
        ("pbe", lambda v: v["dx"] * v["fx"] + v["dy"] * v["fy"]),
        ("qal", lambda v: v["fy"] * v["cx"] - v["fx"] * v["cy"]),
        ("qbe", lambda v: v["fx"] * v["dy"] - v["fy"] * v["dx"]),
    ],
]

DISTANCE_LEVELS: list[Level] = [
    [
        ("u1", lambda v: F.when(v["a"] > 0, _clamp01(v["bc"] / v["a"])).otherwise(_lit(0.0))),
        ("u2", lambda v: F.when(v["a"] > 0, _clamp01(v["be"] / v["a"])).otherwise(_lit(0.0))),
        ("u3", lambda v: F.when(v["f2"] > 0, _clamp01(v["pal"] / v["f2"])).otherwise(_lit(0.0))),
        ("u4", lambda v: F.when(v["f2"] > 0, _clamp01((v["pal"] + v["pbe"]) / v["f2"])).otherwise(_lit(0.0))),
        # orientation of A and B relative to CE: qal and qal + qbe
        ("cross", lambda v: (v["o1"] * v["o2"] < 0) & (v["qal"] * (v["qal"] + v["qbe"]) < 0)),
    ],
    [
        ("dist", lambda v: F.when(v["cross"], _lit(0.0)).otherwise(
            F.least(
                F.hypot(v["cx"] - v["u1"] * v["dx"], v["cy"] - v["u1"] * v["dy"]),
                F.hypot(v["ex"] - v["u2"] * v["dx"], v["ey"] - v["u2"] * v["dy"]),
                F.hypot(v["cx"] + v["u3"] * v["fx"], v["cy"] + v["u3"] * v["fy"]),
                F.hypot(v["dx"] - v["cx"] - v["u4"] * v["fx"], v["dy"] - v["cy"] - v["u4"] * v["fy"]),
            )
        )),
    ],
]

CAPSULE_LEVELS: list[Level] = [
    [
        ("dc", lambda v: v["bc"] * v["bc"] - v["a"] * (v["cx"] * v["cx"] + v["cy"] * v["cy"] - v["r"] * v["r"])),
        ("de", lambda v: v["be"] * v["be"] - v["a"] * (v["ex"] * v["ex"] + v["ey"] * v["ey"] - v["r"] * v["r"])),
        ("flen", lambda v: F.sqrt(v["f2"])),
        ("pu", lambda v: F.when(v["f2"] > 0, _clamp01(v["pal"] / v["f2"])).otherwise(_lit(0.0))),
    ],
    [
        ("rc", lambda v: F.sqrt(F.greatest(v["dc"], _lit(0.0)))),
        ("re", lambda v: F.sqrt(F.greatest(v["de"], _lit(0.0)))),
        ("qlo", lambda v: -v["r"] * v["flen"]),
        ("qhi", lambda v: v["r"] * v["flen"]),
        ("pd", lambda v: F.hypot(v["cx"] + v["pu"] * v["fx"], v["cy"] + v["pu"] * v["fy"])),
    ],
    [
        ("c0", lambda v: F.when((v["dc"] >= 0) & (v["a"] > 0), (v["bc"] - v["rc"]) / v["a"]).otherwise(_lit(BIG))),
        ("c1", lambda v: F.when((v["dc"] >= 0) & (v["a"] > 0), (v["bc"] + v["rc"]) / v["a"]).otherwise(_lit(-BIG))),
        ("e0", lambda v: F.when((v["de"] >= 0) & (v["a"] > 0), (v["be"] - v["re"]) / v["a"]).otherwise(_lit(BIG))),
        ("e1", lambda v: F.when((v["de"] >= 0) & (v["a"] > 0), (v["be"] + v["re"]) / v["a"]).otherwise(_lit(-BIG))),
        ("p0", lambda v: _lin(v["pal"], v["pbe"], _lit(0.0), v["f2"], True)),
        ("p1", lambda v: _lin(v["pal"], v["pbe"], _lit(0.0), v["f2"], False)),
        ("q0", lambda v: _lin(v["qal"], v["qbe"], v["qlo"], v["qhi"], True)),
        ("q1", lambda v: _lin(v["qal"], v["qbe"], v["qlo"], v["qhi"], False)),
    ],
    [
        ("k0", lambda v: F.greatest(v["p0"], v["q0"])),
        ("k1", lambda v: F.least(v["p1"], v["q1"])),
    ],
    [
        ("h0", lambda v: F.least(v["c0"], v["e0"], F.when((v["f2"] > 0) & (v["k0"] <= v["k1"]), v["k0"]).otherwise(_lit(BIG)))),
        ("h1", lambda v: F.greatest(v["c1"], v["e1"], F.when((v["f2"] > 0) & (v["k0"] <= v["k1"]), v["k1"]).otherwise(_lit(-BIG)))),
    ],
    [
        ("t0", lambda v: F.when(v["a"] > 0, F.greatest(v["h0"], _lit(0.0))).otherwise(
            F.when(v["pd"] <= v["r"], _lit(0.0)).otherwise(_lit(BIG)))),
        ("t1", lambda v: F.when(v["a"] > 0, F.least(v["h1"], _lit(1.0))).otherwise(
            F.when(v["pd"] <= v["r"], _lit(1.0)).otherwise(_lit(-BIG)))),
    ],
]

CROSSING_LEVELS: list[Level] = [
    [
        ("den", lambda v: v["dx"] * v["fy"] - v["dy"] * v["fx"]),
        ("tn", lambda v: v["cx"] * v["fy"] - v["cy"] * v["fx"]),
        ("sn", lambda v: v["cx"] * v["dy"] - v["cy"] * v["dx"]),
    ],
    [
        ("tc", lambda v: F.when(
            (v["den"] != 0)
            & (v["sn"] / v["den"] >= 0)
            & (v["sn"] / v["den"] <= 1)
            & (v["tn"] / v["den"] > 0)
            & (v["tn"] / v["den"] < 1),
            v["tn"] / v["den"],
        )),
    ],
]


def combine(*programs: list[Level]) -> list[Level]:
    """Run several programs side by side, level by level."""
    out: list[Level] = []
    depth = max(len(p) for p in programs)
    for i in range(depth):
        level: Level = []
        for p in programs:
            if i < len(p):
                level.extend(p[i])
        out.append(level)
    return out


def run_on_columns(
    df: DataFrame,
    inputs: dict[str, Column],
    program: list[Level],
    outputs: dict[str, str],
    keep: Callable[[Env], Column] | None = None,
    prefix: str = "_p_",
) -> DataFrame:
    """Evaluate a program on flat rows; add ``outputs`` (name -> column).

    ``keep`` filters rows on the outputs. The filter runs inside a generator
    (``inline`` of a filtered one-element array) so the optimizer cannot push
    it below the level projections, which would inline every level into the
    predicate again.
    """
    names = list(inputs)
    base = df.columns
    cur = df.select("*", *[c.alias(prefix + k) for k, c in inputs.items()])
    env = {k: F.col(prefix + k) for k in names}
    for level in program:
        cur = cur.select("*", *[fn(env).alias(prefix + name) for name, fn in level])
        for name, _ in level:
            env[name] = F.col(prefix + name)
    packed = F.array(F.struct(*[env[src].alias(dst) for src, dst in outputs.items()]))
    if keep is not None:
        packed = F.filter(packed, lambda o: keep({src: o[dst] for src, dst in outputs.items()}))
    return cur.select(*base, F.inline(packed))


def _level_step(prev: list[str], level: Level) -> Callable[[Column], Column]:
    def step(e: Column) -> Column:
        env = {k: e[k] for k in prev}
        return F.struct(*[e[k].alias(k) for k in prev], *[fn(env).alias(name) for name, fn in level])

    return step


def run_on_array(arr: Column, inputs: Callable[[Column], dict[str, Column]], program: list[Level], outputs: list[str]) -> Column:
    """Evaluate a program per array element; returns an array of structs
    with ``outputs``. ``inputs(e)`` maps an element to the input values
    (outer columns may be referenced too)."""
    names: list[str] = []

    def start(e: Column) -> Column:
        values = inputs(e)
        names.extend(values)
        return F.struct(*[c.alias(k) for k, c in values.items()])

    cur = F.transform(arr, start)
    for level in program:
        cur = F.transform(cur, _level_step(list(names), level))
        names = names + [name for name, _ in level]
    return F.transform(cur, lambda e: F.struct(*[e[k].alias(k) for k in outputs]))


CAPSULE = GEOMETRY_LEVELS + CAPSULE_LEVELS
DISTANCE = GEOMETRY_LEVELS + DISTANCE_LEVELS
CAPSULE_DISTANCE_CROSSING = GEOMETRY_LEVELS + combine(CAPSULE_LEVELS, DISTANCE_LEVELS, CROSSING_LEVELS)


def relative_inputs(ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column, ex: Column, ey: Column, r: Column | None = None) -> dict[str, Column]:
    """Program inputs for edge AB and segment CE, relative to A."""
    d = {
        "dx": bx - ax,
        "dy": by - ay,
        "cx": cx - ax,
        "cy": cy - ay,
        "ex": ex - ax,
        "ey": ey - ay,
    }
    if r is not None:
        d["r"] = r
    return d


def capsule_columns(df: DataFrame, ax, ay, bx, by, cx, cy, ex, ey, r, t0: str = "t0", t1: str = "t1", strict: bool = False) -> DataFrame:
    """Rows with the part [t0, t1] of edge AB within distance r of segment
    CE; rows where that part is empty (or, with ``strict``, a single point)
    are dropped."""
    return run_on_columns(
        df,
        relative_inputs(ax, ay, bx, by, cx, cy, ex, ey, r),
        CAPSULE,
        {"t0": t0, "t1": t1},
        _open_interval if strict else _closed_interval,
    )


def _closed_interval(o: Env) -> Column:
    return o["t0"] <= o["t1"]


def _open_interval(o: Env) -> Column:
    return o["t0"] < o["t1"]


def distance_columns(df: DataFrame, ax, ay, bx, by, cx, cy, ex, ey, out: str = "dist") -> DataFrame:
    """Add the shortest distance between segments AB and CE."""
    return run_on_columns(df, relative_inputs(ax, ay, bx, by, cx, cy, ex, ey), DISTANCE, {"dist": out})


def point_seg_dist(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Distance from point P to segment AB (small enough to inline)."""
    ex = bx - ax
    ey = by - ay
    l2 = ex * ex + ey * ey
    t = F.when(l2 > 0, _clamp01(((px - ax) * ex + (py - ay) * ey) / l2)).otherwise(_lit(0.0))
    return F.hypot(px - (ax + t * ex), py - (ay + t * ey))
