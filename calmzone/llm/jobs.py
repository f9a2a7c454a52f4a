"""The operators applied to the tables of a corpus folder.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calmzone.llm import (
    bpe,
    extraction,
    language_model,
    nearest,
    packing,
    privacy,
    quality,
    resampling,
    sharding,
    simhash,
    toxicity,
    winnowing,
)
from calmzone.llm.sizes import broadcast_if_small
from calmzone.session import job_folder, materialize


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document and digests of its ids and decoded bytes."""
    vocabulary = bpe.rank_file()
    documents = read(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    columns = [c for c in quality.MEASURES if c not in ("n_lines", "n_cries")]
    documents = read(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = materialize(quality.measure(documents).drop("text"))
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    steps = quality.certified_steps(measured.join(labels, "doc_id"))
    return quality.judge(measured, steps).select("doc_id", *columns, "base_failed", "kept")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard of each document, by a stored map of virtual slots that evens out bytes.

    The first version of the map deals the slots evenly; it is then edited for the bytes
    that the slots turn out to hold.
    """
    text = F.coalesce("text", F.lit(""))
    records = materialize(
        read(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            sharding.slot_of("doc_id", text).alias("virtual_slot"),
        )
    )
    stored = job_folder(spark, "slot-map", uuid.uuid4().hex)
    sharding.store_map(spark, sharding.new_map({}, shards), stored, version=1)
    load = sharding.slot_load(records)
    slot_map = sharding.rebalance(spark, stored, load, shards, tolerance=0.001)
    placed = sharding.place_in_shard(records, load, slot_map, ["doc_id", "text_crc32"])
    return sharding.assign(placed, sharding.read_map(spark, stored)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pieces of documents with the sequence and offset that each is packed at."""
    vocabulary = bpe.rank_file(name="byte_bpe_50k.json")
    pieces = packing.cut(documents.select("doc_id", "text"), vocabulary)
    return packing.pack(
        pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id of its group."""
    found = simhash.group(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and disclosing words of each document, as spans."""
    found = privacy.sanitise(read(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in privacy.KINDS),
        F.sha2(listed("base_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = extraction.extract(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``toxicity``, learned from the labels that aren't held out."""
    learned = labels.filter(~_held_out()).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
    labelled = documents.select("doc_id", "text").join(broadcast_if_small(learned), F.col("doc_id") == F.col("_id"))
    model = toxicity.fit(labelled, label="_toxic")
    return toxicity.score(documents, model)


def _held_out() -> Column:
    """Every fifth document, by its id, is kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, read(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest.search(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document is like those labelled good than like all of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct()
    target = documents.join(broadcast_if_small(good), "doc_id", "left_semi")
    return language_model.score(documents, target, bpe.rank_file(name="byte_bpe_50k.tiktoken"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is taken from benchmark items, and from which."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = winnowing.shared_passages(documents, read(spark, folder, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document and the rank of the twentieth part drawn to look like the benchmark."""
    found = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


# Stages of a corpus pipeline: (spark, documents so far, folder) -> documents left.
# Null texts count as empty, an empty table gives an empty one, repeated rows are treated
# alike, and other columns are passed on unchanged, whatever their names.


def _set_apart(documents: DataFrame, *used: str) -> DataFrame:
    """``documents`` with all columns but ``used`` in one, so that none clashes with those an operator adds."""
    return documents.select(*used, F.struct(*(c for c in documents.columns if c not in used)).alias("_others"))


def _put_back(rows: DataFrame, documents: DataFrame, *used: str) -> DataFrame:
    """``rows`` with the columns of ``documents``, undoing :func:`_set_apart`."""
    return rows.select(*(F.col(c) if c in used else F.col("_others")[c].alias(c) for c in documents.columns))


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    used = ("doc_id", "lang", "text")
    measured = quality.measure(_set_apart(documents, *used))
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    labelled = measured.drop("text", "_others").join(broadcast_if_small(labels), "doc_id")
    kept = quality.judge(measured, quality.certified_steps(labelled)).filter("kept")
    return _put_back(kept, documents, *used)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that are more probably clean than toxic."""
    used = ("doc_id", "text")
    scored = score_toxicity(_set_apart(documents, *used), read(spark, folder, "labels"))
    return _put_back(scored.filter("toxicity < 0.5"), documents, *used)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(documents)


def mask_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and disclosing words replaced."""
    used = ("doc_id", "text", "n_chars")
    masked = privacy.sanitise(_set_apart(documents, *used)).withColumn("text", F.col("clean_text"))
    counted = masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return _put_back(counted, documents, *used)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents)
