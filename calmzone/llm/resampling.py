"""Drawing documents that look like a target corpus, by importance resampling.

A text, lower-cased from A to Z, is cut into words by an untrained ``Split`` pre-tokeniser,
which gives each word with its offsets. Every run of one to three words is a feature: a
window from the start of one word to the end of the same or a later one. Features are
counted in buckets of their CRC-32, once for all documents and once for the target. A
bucket's gain is the log of how much more common it is in the target; a document's weight
is the sum of the gains of its features. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to their likeness.

Each text is cut once: its buckets are stored as 16-bit numbers, then counted and later
summed. Gains are thousandths, rounded down, so sums don't depend on their order.

Defined results: a null or wordless text has no features and weight 0; ties go to the
smaller key; an empty target gives every bucket a gain from the documents alone. Other
columns are dropped, as the result is about keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions
from calmzone.operators.ids import assign_ids
from calmzone.session import stored

#: Everything that separates words: ASCII signs and white space.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
BUCKETS = 10_000

#: Characters given to the pre-tokeniser at a time; long texts are cut between words.
_PIECE = 20_000
_PIECES = re.compile(rf"(?s).{{1,{_PIECE}}}[^\x00-\x2F\x3A-\x60\x7B-\x7F]*")


def splitter():
    """Pre-tokeniser that drops what lies between words."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(_BETWEEN), behavior="removed")


def words_with_offsets(text: str, split) -> Iterator[tuple[bytes, int, int]]:
    """Words of a lower-cased text as UTF-8, with their byte offsets in it."""
    from tokenizers import PreTokenizedString

    start = 0
    for piece in _PIECES.findall(text):
        cut = PreTokenizedString(piece)
        split.pre_tokenize(cut)
        content = piece.encode()
        for _, (a, b), _ in cut.get_splits("original", "byte"):
            yield content[a:b], start + a, start + b
        start += len(content)


def feature_buckets(words: list[bytes], buckets: int = BUCKETS, longest: int = 3) -> np.ndarray:
    """Bucket of every run of one to ``longest`` words joined by one space.

    The checksum of a longer run continues that of the run without its last word.
    """
    spaced = [b" " + w for w in words]
    sums = list(map(crc32, words))
    found = [sums]
    for n in range(1, longest):
        sums = list(map(crc32, spaced[n:], sums))
        found.append(sums)
    flat = np.fromiter((s for part in found for s in part), "u4", sum(map(len, found)))
    return (flat % buckets).astype("<u2")


def buckets_of(text: Column) -> Column:
    """``n_words`` and the buckets of all features of each whole text."""

    @F.arrow_udf("n_words long, buckets binary")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = splitter()
        for batch in batches:
            counts, packed = [], []
            for part in portions(batch):
                for value in part:
                    lowered = (value.as_py() or "").translate(_LOWER)
                    words = [w for w, _, _ in words_with_offsets(lowered, split)]
                    counts.append(len(words))
                    packed.append(feature_buckets(words).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], names=["n_words", "buckets"]
            )

    return found(text)


def histogram(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket, counted in tasks and summed."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), "<u2"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = featured.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, "i8")
    for row in rows.collect():  # one row a bucket
        out[row["bucket"]] = row["n"]
    return out


def gains_of(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    all_documents, all_target = float(documents.sum()), float(target.sum())
    share = (target + 1.0) * (all_documents + len(target)) / ((documents + 1.0) * (all_target + len(target)))
    return np.floor(1000 * np.log(share)).astype("i8")


def weight_of(buckets: Column, gains: np.ndarray) -> Column:
    """Sum of the gains of all features."""

    @F.arrow_udf("long")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([int(gains[np.frombuffer(v.as_py(), "<u2")].sum()) for v in batch], pa.int64())

    return weights(buckets)


def gumbel(key: Column, seed: int = 42) -> Column:
    """Thousandths of Gumbel noise that depends on the key and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def resample(
    documents: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    column: str = "text",
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """``key, n_words, n_features, weight, score, rank`` for every document.

    ``percent`` of the documents with ``least_words`` words or more are drawn; they have a
    ``rank`` from 1, by falling score.
    """
    cut = lambda df: df.withColumn("_cut", buckets_of(F.col("_text"))).select(*df.drop("_text").columns, "_cut.*")
    featured, _ = stored(cut(documents.select(F.col(key), F.col(column).alias("_text"))), "features")
    gains = gains_of(histogram(featured), histogram(cut(target.select(F.col(column).alias("_text")))))
    weighed = featured.select(
        key,
        "n_words",
        (F.octet_length("buckets") / 2).cast("long").alias("n_features"),
        weight_of(F.col("buckets"), gains).alias("weight"),
    )
    scored, _ = stored(weighed.withColumn("score", F.col("weight") + gumbel(F.col(key), seed)), "weights")
    able = scored.filter(F.col("n_words") >= least_words)
    ranked = assign_ids(able.select(key, (-F.col("score")).alias("_fall")), ["_fall", key], "rank")
    drawn = ranked.filter(F.col("rank") <= percent * able.count() // 100).select(F.col(key).alias("_key"), "rank")
    return scored.join(drawn, F.col(key) == F.col("_key"), "left").drop("_key")
