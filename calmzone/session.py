"""Session settings and lineage helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution coalesces the many
# small shuffle partitions of the cell joins and splits skewed cells.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "calmzone", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate that later stages read several times.

    With a checkpoint folder configured the rows are written there (reliable
    checkpoint, survives executor loss without recomputation). Without one the
    rows are persisted to memory and disk; lost blocks are then recomputed from
    lineage, which is still correct.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, job: str = "rows") -> tuple[DataFrame, str]:
    """``df`` written as Parquet in a folder of its own and read back, and that folder.

    Unlike a checkpoint, the rows read back carry the true size of their files. Loops that
    join a table with itself in each round need this: a checkpoint keeps the estimate of the
    plan behind it, a product of its inputs, which then grows beyond all bounds.
    """
    spark = df.sparkSession
    folder = job_folder(spark, job, uuid.uuid4().hex)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`stored` wrote and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def files_key(spark: SparkSession, folder: str) -> str:
    """Names, sizes and times of all files in a folder: changes whenever its data do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join([folder, *sorted(found)])


def job_folder(spark: SparkSession, job: str, key: str) -> str:
    """A folder for a job's outputs and progress, under the shared
    checkpoint folder the session names.

    The same job on the same input always gets the same folder, so a second
    run resumes the first. A session on one machine may leave the folder unset and
    then uses its warehouse; a cluster must name it, as its machines share no other.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{root.rstrip('/')}/calmzone-{job}-{tag}"
