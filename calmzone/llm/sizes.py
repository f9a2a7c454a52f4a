"""Joins with tables that are usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calmzone.session import materialize


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000, megabytes: int = 200) -> DataFrame:
    """``table``, stored and measured, and marked for a broadcast join if it has at most
    ``rows`` rows and ``megabytes`` of values; a larger one is joined by a shuffle, with the
    same result."""
    stored = materialize(table)
    if stored.count() > rows:
        return stored
    written = F.octet_length(F.to_json(F.struct(*stored.columns)))
    size = stored.agg(F.coalesce(F.sum(written), F.lit(0)).alias("bytes")).first()["bytes"]
    return F.broadcast(stored) if size <= megabytes * 1_000_000 else stored
