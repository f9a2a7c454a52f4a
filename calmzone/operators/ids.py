"""Row numbering and key checks that avoid single-partition windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calmzone.session import materialize


def assign_ids(df: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Number rows 1..N in ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted by ``order``; each partition's row
    count (one small row per partition) gives its offset, which is broadcast
    back. The sorted rows are materialized first so both passes see the same
    partitions.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid, mid, cnt, first, off = "__ids_pid", "__ids_mid", "__ids_cnt", "__ids_first", "__ids_off"
    ranged = ranged.withColumn(pid, F.spark_partition_id()).withColumn(mid, F.monotonically_increasing_id())
    ranged = materialize(ranged)
    counts = ranged.groupBy(pid).agg(F.count(F.lit(1)).alias(cnt), F.min(mid).alias(first))
    # one row per partition: a window over it is bounded by the partition count
    w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, first, F.coalesce(F.sum(cnt).over(w), F.lit(0)).alias(off))
    out = ranged.join(F.broadcast(offsets), pid)
    out = out.withColumn(id_col, (F.col(off) + F.col(mid) - F.col(first) + 1).cast("long"))
    return out.drop(pid, mid, off, first)


def check_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are null or held by more than one row, with counts."""
    null_any = None
    for k in key:
        cond = F.col(k).isNull()
        null_any = cond if null_any is None else (null_any | cond)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(null_any | (F.col("n_rows") > 1))


def require_unique_key(df: DataFrame, key: list[str]) -> None:
    """Raise when a key is null or repeated (the stored layers' primary key)."""
    bad = check_key(df, key).limit(1).collect()
    if bad:
        raise ValueError(f"key {key} violated: {bad[0].asDict()}")
