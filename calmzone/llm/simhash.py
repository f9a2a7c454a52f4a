"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked if at most ``max_bits`` of them
differ, and linked documents form groups. Only distinct fingerprints are compared.

The index lists fingerprints by the values of some of their eight bytes at fixed
positions. Each differing bit spoils one byte at most, so linked fingerprints share
at least 8 - ``max_bits`` positional bytes and meet in at least one list. For the pairs
of a list the shared bytes are tallied, pairs below that minimum are dropped, and the
rest are verified bit by bit.

Lists longer than ``crowded`` would give too many pairs. Their fingerprints are linked
through the values between them instead: two fingerprints differ in two bits or fewer
exactly if some value is at most one bit from both. A fingerprint has 65 such values and
a value has 65 such fingerprints, so the work is in proportion however large a group is,
and no link is lost.

Defined results: a null or empty text has fingerprint zero and is linked like any other;
equal texts share a fingerprint; other columns are kept, and columns with the names of
the outputs are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions
from calmzone.operators.components import connected_components
from calmzone.session import materialize

SEED = 42


def shingles(text: bytes, words: int) -> list[bytes]:
    """Overlapping runs of ``words`` words of a lower-cased text, joined by spaces;
    the whole sequence if it has fewer."""
    found = text.lower().split()
    if len(found) <= words:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def fingerprint_of(text: bytes, words: int) -> int:
    """Bits that are set in more than half of the hashes of a text's shingles."""
    from xxhash import xxh64_intdigest

    pieces = shingles(text, words)
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in pieces), "<u8", len(pieces))
    votes = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > len(hashes)).view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """64-bit fingerprint of a text column, as a signed long."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [
                fingerprint_of(t or b"", words)
                for part in portions(batch)
                for t in part.cast(pa.binary()).to_pylist()
            ]
            yield pa.array(np.array(found, "u8").view("i8"))

    return prints(F.coalesce(text, F.lit("")))


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(0xFF))


def _positions(max_bits: int) -> list[tuple[int, ...]]:
    """Positions of the bytes of each list: the eight bytes are four pairs, and
    ``max_bits`` differing bits leave at least 4 - ``max_bits`` pairs whole."""
    pairs = ((0, 1), (2, 3), (4, 5), (6, 7))
    return [sum(chosen, ()) for chosen in combinations(pairs, 4 - max_bits)]


def _meeting_points(value: Column, max_bits: int) -> list[Column]:
    """Values that two fingerprints have in common exactly if they are within
    ``max_bits`` bits: all those at most one bit away for two bits; for one bit, the
    fingerprint without bit i, for each i."""
    bits = [F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]
    if max_bits == 2:
        return [value, *(value.bitwiseXOR(bit) for bit in bits)]
    return [
        F.struct(F.lit(b).alias("bit"), value.bitwiseAND(F.bitwise_not(bit)).alias("rest"))
        for b, bit in enumerate(bits)
    ]


def links(fingerprints: DataFrame, max_bits: int = 2, crowded: int = 64) -> DataFrame:
    """Links ``src, dst`` that connect all fingerprints within ``max_bits`` (1 or 2) bits.

    ``fingerprints`` has one column ``value``, each value once. Within lists of up to
    ``crowded`` fingerprints every close pair is given; in longer ones, enough links to
    connect what close pairs connect.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    value = F.col("value")
    lists = []
    for number, positions in enumerate(_positions(max_bits)):
        mask = sum(0xFF << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        lists.append(F.struct(F.lit(number).alias("list"), value.bitwiseAND(F.lit(signed)).alias("bytes")))
    index = fingerprints.select("value", F.explode(F.array(*lists)).alias("at")).select("value", "at.*")
    key = ["list", "bytes"]
    shared = index.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    listed = materialize(index.join(shared, key))
    short = listed.filter(F.col("n") <= crowded)
    left, right = (short.select(*key, F.col("value").alias(name)) for name in ("src", "dst"))
    same = sum((_byte(F.col("src"), p) == _byte(F.col("dst"), p)).cast("int") for p in range(8))
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    pairs = left.join(right, key).filter((F.col("src") < F.col("dst")) & (same >= 8 - max_bits) & close)
    near = F.array(*_meeting_points(value, max_bits))
    between = (
        listed.filter(F.col("n") > crowded).select("value").distinct().select("value", F.explode(near).alias("near"))
    )
    hubs = between.groupBy("near").agg(F.collect_list("value").alias("values")).filter(F.size("values") > 1)
    spokes = hubs.select(F.array_min("values").alias("src"), F.explode("values").alias("dst")).filter("src < dst")
    return pairs.select("src", "dst").unionByName(spokes).distinct()


def group(
    documents: DataFrame, key: str = "doc_id", column: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``key, fingerprint, component_id`` of each document: the smallest key among
    all documents that links lead to, itself included. Null keys don't count for it."""
    prints = materialize(documents.select(key, fingerprint(F.col(column), words).alias("fingerprint")))
    return prints.join(_classes(prints, key, max_bits), "fingerprint").select(key, "fingerprint", "component_id")


def _classes(prints: DataFrame, key: str, max_bits: int) -> DataFrame:
    """``fingerprint, component_id`` and the ``kept`` document of its group."""
    first = F.min(F.struct(F.col(key).alias("id"), "fingerprint"))
    values = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("smallest"), first.alias("first")))
    found = links(values.select(F.col("fingerprint").alias("value")), max_bits)
    parts = connected_components(found).withColumnRenamed("node", "fingerprint")
    placed = materialize(
        values.join(parts, "fingerprint", "left").withColumn("part", F.coalesce("component", "fingerprint"))
    )
    ids = placed.groupBy("part").agg(F.min("smallest").alias("component_id"), F.min("first").alias("kept"))
    return placed.select("fingerprint", "part").join(ids, "part").drop("part")


def keep_first(
    documents: DataFrame, key: str = "doc_id", column: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``documents`` with one row of each group left, the one of the smallest key."""
    marked = documents.withColumn("_print", fingerprint(F.col(column), words))
    prints = materialize(marked.select(key, F.col("_print").alias("fingerprint")))
    kept = _classes(prints, key, max_bits).select("kept.*").distinct()
    kept = kept.select(F.col("id").alias("_id"), F.col("fingerprint").alias("_kept"))
    same = (F.col("_print") == F.col("_kept")) & F.col(key).eqNullSafe(F.col("_id"))
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_print"]).drop("_print")
