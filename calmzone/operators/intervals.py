"""Interval algebra along lines, as window jobs.

A piece of a road is a set of closed intervals ``[ms, me]`` of distance along
the road. Merging and set differences are sweeps over rows sorted within
their key: the window partitions by the key (a road, a road-trigger pair),
so the work is spread over the cluster and each group holds one line's
intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-9


def merge_intervals(df: DataFrame, keys: list[str], start: str = "ms", end: str = "me", eps: float = EPS) -> DataFrame:
    """Union of intervals per key; touching intervals join.

    Returns ``keys + [start, end]``, one row per maximal interval.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.select(
        *keys,
        start,
        end,
        F.when(prev_end.isNull() | (F.col(start) > prev_end + eps), 1).otherwise(0).alias("_new"),
    )
    grouped = flagged.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_grp").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_grp")


def sweep(events: DataFrame, keys: list[str], keep: Column, counters: list[str], pos: str = "pos") -> DataFrame:
    """Generic +1/-1 sweep over interval end points.

    ``events`` holds ``keys, pos`` and one delta column per counter (+1 at an
    interval start, -1 at its end). After summing deltas per position, the
    running counts hold between consecutive positions; ``keep`` is a condition
    on the running counts (named like the counters). Returns the kept
    elementary stretches ``keys, ms, me`` (not yet merged).
    """
    per_pos = events.groupBy(*keys, pos).agg(*[F.sum(c).alias(c) for c in counters])
    w = Window.partitionBy(*keys).orderBy(pos)
    running = per_pos.select(
        *keys,
        F.col(pos).alias("ms"),
        F.lead(pos).over(w).alias("me"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in counters],
    )
    return running.filter(F.col("me").isNotNull() & keep).select(*keys, "ms", "me")


def interval_events(df: DataFrame, keys: list[str], counter: str, counters: list[str]) -> DataFrame:
    """Turn intervals ``keys, ms, me`` into sweep events for one counter."""
    zeros = {c: F.lit(0) for c in counters}
    starts = df.select(*keys, F.col("ms").alias("pos"), *[(F.lit(1) if c == counter else zeros[c]).alias(c) for c in counters])
    ends = df.select(*keys, F.col("me").alias("pos"), *[(F.lit(-1) if c == counter else zeros[c]).alias(c) for c in counters])
    return starts.unionByName(ends)


def complement_in(merged: DataFrame, bounds: DataFrame, keys: list[str], start: str = "t0", end: str = "t1", eps: float = EPS) -> DataFrame:
    """Gaps of merged intervals inside [lo, hi] per key.

    ``bounds`` has ``keys, lo, hi`` for every key (keys without intervals
    give the whole range). Returns ``keys, start, end`` of gaps longer than
    ``eps``.
    """
    w = Window.partitionBy(*keys).orderBy(start)
    with_prev = merged.select(*keys, start, end, F.lag(end).over(w).alias("_prev"))
    inner = with_prev.filter(F.col("_prev").isNotNull()).select(
        *keys, F.col("_prev").alias(start), F.col(start).alias(end)
    )
    firsts = merged.groupBy(*keys).agg(F.min(start).alias("_first"), F.max(end).alias("_last"))
    b = bounds.join(firsts, keys, "left")
    head = b.select(*keys, F.col("lo").alias(start), F.coalesce(F.col("_first"), F.col("hi")).alias(end))
    tail = b.filter(F.col("_last").isNotNull()).select(*keys, F.col("_last").alias(start), F.col("hi").alias(end))
    gaps = inner.unionByName(head).unionByName(tail)
    return gaps.filter(F.col(end) - F.col(start) > eps)
