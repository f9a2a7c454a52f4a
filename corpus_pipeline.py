"""From raw documents to packed training sequences.

Each stage reads what the one before it has written. The first three drop documents,
the fourth rewrites their texts, and the last gives the pieces of packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from calmzone.llm import jobs
from calmzone.session import job_folder

STAGES = [
    ("quality", jobs.keep_good),
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("personal_data", jobs.mask_personal_data),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = job_folder(spark, "pipeline", uuid.uuid4().hex)
    documents = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
