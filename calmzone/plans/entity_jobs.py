"""Jobs over the raw entity tables (nodes, ways, relations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calmzone.functions.timeutil import utc_date
from calmzone.operators import entities as E
from calmzone.sources.tables import read_entities, read_table


def latest_entities(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of every node, way and relation, with row counts."""
    return E.latest_entities(*read_entities(spark, base))


def write_latest_entities(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the latest full rows of each kind as Parquet tables under ``out``."""
    written = {}
    for kind, df in zip(E.KINDS, read_entities(spark, base)):
        path = f"{out.rstrip('/')}/latest_{kind}s"
        E.latest(df).write.mode("overwrite").parquet(path)
        written[kind] = path
    return written


def extract_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Entities by year of their latest edit, per kind."""
    return E.extract_freshness(*read_entities(spark, base))


def entity_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Twelve validation counts over the entity tables."""
    return E.entity_quality_report(*read_entities(spark, base))


def quarantine_broken_ways(spark: SparkSession, base: str) -> DataFrame:
    """Latest ways that reference nodes absent from the extract."""
    return E.quarantine_broken_ways(read_table(spark, base, "osm_nodes"), read_table(spark, base, "osm_ways"))


def assemble_ways(spark: SparkSession, base: str) -> DataFrame:
    """Latest ways with ordered coordinates, length and closure."""
    return E.assemble_ways(read_table(spark, base, "osm_nodes"), read_table(spark, base, "osm_ways"))


def pick_quality_of(picks: DataFrame) -> DataFrame:
    per_pick = picks.groupBy("pick_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("clicked_at").alias("clicked_at"),
        F.first("received_at").alias("received_at"),
        F.first("lon").alias("lon"),
        F.first("lat").alias("lat"),
    )
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("clicked_at"))) > 3600 * 1_000_000
    no_pos = F.col("lon").isNull() | F.col("lat").isNull()
    bad = ~no_pos & ((F.col("lat") < -90) | (F.col("lat") > 90) | (F.col("lon") < -180) | (F.col("lon") > 180))

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return per_pick.groupBy(utc_date(F.col("clicked_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_picks"),
        count_if(F.col("n") > 1).alias("n_retried"),
        count_if(late).alias("n_late"),
        count_if(no_pos).alias("n_no_position"),
        count_if(bad).alias("n_bad_position"),
    )


def pick_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per day of click: retried, late and positionless picks."""
    return pick_quality_of(read_table(spark, base, "map_picks"))
