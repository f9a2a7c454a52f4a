"""The latest-entities snapshot maintained from entity streams.

Node, way and relation files are read as file streams. Every micro-batch is
summarised per (kind, id) and merged into the snapshot: the highest version
wins (with its changeset and ts), row counts add up, and the set of versions
seen is united, so a late lower version never replaces a higher one and a
repeated row only raises ``rows_seen``.

Rewriting the snapshot for every batch would cost more with each one. So batches wait in a
table of their own until they are as many as those already in the snapshot, and are then
merged into it together; only those parts that hold their ids are rewritten. Readers merge
the waiting ones on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calmzone.sources.tables import SCHEMAS
from calmzone.session import files_key, job_folder
from calmzone.streaming import buckets, snapshots

STREAMS = (("node", "osm_nodes"), ("way", "osm_ways"), ("relation", "osm_relations"))
SNAPSHOT_COLUMNS = ["kind", "id", "version", "changeset", "ts", "rows_seen", "versions_seen"]


def entity_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The three entity tables as one stream of (kind, id, version, changeset, ts).

    A batch takes up to ``max_files`` files of each table, by default one for each core.
    """
    max_files = max_files or max(spark.sparkContext.defaultParallelism, 1)
    parts = []
    for kind, table in STREAMS:
        s = (
            spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files)
            .parquet(f"{base.rstrip('/')}/{table}*.parquet")
        )
        parts.append(s.select(F.lit(kind).alias("kind"), "id", "version", "changeset", "ts"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def summarise(rows: DataFrame) -> DataFrame:
    """Per (kind, id): top version row, rows seen, versions seen."""
    return rows.groupBy("kind", "id").agg(
        F.max(F.struct("version", "changeset", "ts")).alias("top"),
        F.count(F.lit(1)).alias("rows_seen"),
        F.array_sort(F.collect_set("version")).alias("versions"),
    )


def merge(old: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine a snapshot with a batch summary, keyed by (kind, id)."""
    both = batch if old is None else old.select("kind", "id", "top", "rows_seen", "versions").unionByName(batch)
    return both.groupBy("kind", "id").agg(
        F.max("top").alias("top"),
        F.sum("rows_seen").alias("rows_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
    )


def snapshot_view(snap: DataFrame) -> DataFrame:
    return snap.select(
        "kind",
        "id",
        F.col("top.version").alias("version"),
        F.col("top.changeset").alias("changeset"),
        F.col("top.ts").alias("ts"),
        F.col("rows_seen").cast("long").alias("rows_seen"),
        F.size("versions").cast("int").alias("versions_seen"),
    )


def _waiting(spark: SparkSession, out: str) -> tuple[int, list[int]]:
    """The last batch merged into the snapshot (-1 if none), and those that came after it."""
    last = snapshots.newest_epoch(spark, f"{out}/snapshot/state")
    last = -1 if last is None else last
    return last, [batch for batch in snapshots.committed_epochs(spark, f"{out}/arrived") if batch > last]


def _arrived(spark: SparkSession, out: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(*(snapshots.epoch_path(f"{out}/arrived", batch) for batch in batches))


def merge_waiting(spark: SparkSession, out: str, always: bool = True) -> None:
    """Merge the waiting batches into the snapshot, unless they are few and ``always`` is false."""
    out = out.rstrip("/")
    last, batches = _waiting(spark, out)
    if batches and (always or len(batches) > last):
        buckets.update(merge(None, _arrived(spark, out, batches)), f"{out}/snapshot", batches[-1], "id", merge)


def run_latest_entities_stream(
    spark: SparkSession, base: str, out: str, available_now: bool = True, max_files: int | None = None
):
    """Start (or resume) the stream; returns the StreamingQuery.

    ``out`` holds the checkpoint, the snapshot table and the batches that wait for it.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        snapshots.commit(summarise(batch), f"{out.rstrip('/')}/arrived", batch_id)
        merge_waiting(spark, out, always=False)

    writer = (
        entity_stream(spark, base, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    out = out.rstrip("/")
    snap = buckets.read(spark, f"{out}/snapshot")
    _, batches = _waiting(spark, out)
    if batches:
        snap = merge(snap, _arrived(spark, out, batches))
    if snap is None:
        empty = spark.createDataFrame([], "kind string, id long, top struct<version:int,changeset:long,ts:timestamp>, rows_seen long, versions array<int>")
        return snapshot_view(empty)
    return snapshot_view(snap)


def latest_entities_stream(spark: SparkSession, base: str) -> DataFrame:
    """Consume the entity streams to the end and return the snapshot.

    Progress and output live in the job folder for the files in ``base``: calling
    again resumes a run that was stopped, and replaced files are read anew. For a folder
    that keeps growing, give :func:`run_latest_entities_stream` a folder of its own.
    """
    out = job_folder(spark, "latest-entities-stream", files_key(spark, base))
    query = run_latest_entities_stream(spark, base, out)
    query.awaitTermination()
    merge_waiting(spark, out)
    return read_snapshot(spark, out)
