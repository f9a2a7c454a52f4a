"""Grid-cell spatial join: the equi-join every theta join here is built on.

Each side gets the cells its (optionally widened) bounding box covers; the
join is an equi-join on the cell, so Spark shuffles both sides by cell and
adaptive execution can split hot cells. A pair whose boxes overlap in several
cells is kept only in the cell holding the lower-left corner of the boxes'
overlap (Dittrich and Seeger 2000), which removes duplicates without another
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_index(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def cells_of_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """Array of struct(cx, cy) of all cells a box touches."""
    return F.flatten(
        F.transform(
            F.sequence(cell_index(xmin, size), cell_index(xmax, size)),
            lambda i: F.transform(
                F.sequence(cell_index(ymin, size), cell_index(ymax, size)),
                lambda j: F.struct(i.alias("cx"), j.alias("cy")),
            ),
        )
    )


def with_cells(df: DataFrame, size: float, prefix: str = "", widen: Column | float = 0.0) -> DataFrame:
    """Explode rows to the cells of their box ``{prefix}xmin`` .. widened."""
    w = widen if isinstance(widen, Column) else F.lit(float(widen))
    cells = cells_of_box(
        F.col(f"{prefix}xmin") - w,
        F.col(f"{prefix}ymin") - w,
        F.col(f"{prefix}xmax") + w,
        F.col(f"{prefix}ymax") + w,
        size,
    )
    return df.withColumn("_cell", F.explode(cells)).select(
        *df.columns, F.col("_cell.cx").alias("cx"), F.col("_cell.cy").alias("cy")
    )


def boxes_overlap(a: str, b: str, widen_b: Column | float = 0.0) -> Column:
    """Closed-interval overlap of boxes with prefixes ``a`` and ``b``."""
    w = widen_b if isinstance(widen_b, Column) else F.lit(float(widen_b))
    return (
        (F.col(f"{a}xmin") <= F.col(f"{b}xmax") + w)
        & (F.col(f"{a}xmax") >= F.col(f"{b}xmin") - w)
        & (F.col(f"{a}ymin") <= F.col(f"{b}ymax") + w)
        & (F.col(f"{a}ymax") >= F.col(f"{b}ymin") - w)
    )


def reference_cell_ok(a: str, b: str, size: float, widen_b: Column | float = 0.0, cell: str = "cx") -> Column:
    """True in the one cell holding the lower-left corner of the overlap."""
    w = widen_b if isinstance(widen_b, Column) else F.lit(float(widen_b))
    px = F.greatest(F.col(f"{a}xmin"), F.col(f"{b}xmin") - w)
    py = F.greatest(F.col(f"{a}ymin"), F.col(f"{b}ymin") - w)
    return (cell_index(px, size) == F.col("cx")) & (cell_index(py, size) == F.col("cy"))


def box_join(
    left: DataFrame,
    right: DataFrame,
    size: float,
    left_prefix: str = "l_",
    right_prefix: str = "r_",
    widen_right: Column | float = 0.0,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Pairs of rows whose boxes overlap (right box widened), each pair once.

    Both inputs carry box columns ``{prefix}xmin, ymin, xmax, ymax``; all
    column names must already be distinct between the sides except the
    ``extra_keys``, which are equi-join keys in addition to the cell (for
    example a name). ``widen_right`` may be a column of the right side.
    """
    extra_keys = extra_keys or []
    lc = with_cells(left, size, left_prefix)
    rc = with_cells(right, size, right_prefix, widen_right)
    keys = ["cx", "cy", *extra_keys]
    joined = lc.join(rc, keys, "inner")
    cond = boxes_overlap(left_prefix, right_prefix, widen_right) & reference_cell_ok(
        left_prefix, right_prefix, size, widen_right
    )
    return joined.filter(cond).drop("cx", "cy")


def cut_at_cells(x1: Column, y1: Column, x2: Column, y2: Column, size: float) -> Column:
    """A segment cut at the grid lines of cells of ``size``.

    Returns array<struct(cx, cy, x1, y1, x2, y2)>, one sub-segment per cell
    the segment passes through (a cell is chosen by the sub-segment's middle);
    a segment of zero length gives one degenerate sub-segment.
    """

    def crossings(a: Column, b: Column) -> Column:
        lo = F.least(a, b)
        hi = F.greatest(a, b)
        k0 = F.ceil(lo / size).cast("long")
        k1 = F.floor(hi / size).cast("long")
        ks = F.when((b != a) & (k0 <= k1), F.sequence(k0, k1)).otherwise(F.array().cast("array<long>"))
        return F.transform(ks, lambda k: (k * size - a) / (b - a))

    ts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), crossings(x1, x2), crossings(y1, y2))))
    ts = F.filter(ts, lambda t: (t >= 0) & (t <= 1))
    n = F.size(ts)
    dx = x2 - x1
    dy = y2 - y1

    def piece(a: Column, b: Column) -> Column:
        mid = (a + b) / 2
        return F.struct(
            F.floor((x1 + dx * mid) / size).cast("long").alias("cx"),
            F.floor((y1 + dy * mid) / size).cast("long").alias("cy"),
            F.when(a <= 0, x1).otherwise(x1 + dx * a).alias("x1"),
            F.when(a <= 0, y1).otherwise(y1 + dy * a).alias("y1"),
            F.when(b >= 1, x2).otherwise(x1 + dx * b).alias("x2"),
            F.when(b >= 1, y2).otherwise(y1 + dy * b).alias("y2"),
        )

    return F.when(n >= 2, F.zip_with(F.slice(ts, 1, n - 1), F.slice(ts, 2, n - 1), piece)).otherwise(
        F.array(piece(F.lit(0.0), F.lit(0.0)))
    )


def _float_ulp(f: Column) -> Column:
    return F.coalesce(F.pow(F.lit(2.0), F.floor(F.log2(F.abs(f))) - 23), F.lit(1.4e-45))


def float_down(v: Column) -> Column:
    """The largest single-precision value not above ``v``."""
    f = v.cast("float").cast("double")
    return F.when(f > v, f - _float_ulp(f)).otherwise(f)


def float_up(v: Column) -> Column:
    """The smallest single-precision value not below ``v``."""
    f = v.cast("float").cast("double")
    return F.when(f < v, f + _float_ulp(f)).otherwise(f)


def single_precision_box(df: DataFrame, prefix: str) -> DataFrame:
    """Round the box ``{prefix}xmin .. ymax`` outwards to single precision."""
    for side, fn in (("xmin", float_down), ("ymin", float_down), ("xmax", float_up), ("ymax", float_up)):
        df = df.withColumn(prefix + side, fn(F.col(prefix + side)))
    return df
