"""Spelling variants: rare words grouped under the common word one edit away.

Comparing all words with each other is out of the question, so edits are generated: each
word without one character, and with one character replaced. Bloom filters of the
vocabulary, one for each word length, are broadcast, and every edit is looked up there
first. All bits of a word lie in one 64-bit block, so a look-up reads one number. Only
edits that the filters know go on to a join with the vocabulary, which is exact and
removes false positives. An inserted character is a removed one seen from the other word.

A word's hash combines one number for each character and place. The hash of an edit then
follows from that of the word by a few operations, and the edit itself is written out only
if it was found.

Defined results: distance counts code points; ties go to the first word in code-point
order; a word without a common enough neighbour is its own root.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.sizes import broadcast_if_small
from calmzone.session import materialize, stored

#: Everything but Latin letters up to U+00FF.
_BETWEEN = "[^A-Za-zÀ-ÿ]+"

#: Size of all filters together at most. Fuller filters let more edits through to the
#: exact join and change no result.
FILTER_BYTES = 256_000_000
_BITS_A_WORD = 24
_PORTION = 2000  # words whose edits a task holds at a time


def letter_runs(text: Column) -> Column:
    """Runs of letters in a text, in lower case from A to Z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.split(lowered, _BETWEEN)


def vocabulary(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` for the values of ``word`` with enough characters and occurrences."""
    long_enough = words.filter(F.char_length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _at(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Number of each character at its place."""
    return _mixed((codes.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + (places.astype("u8") << np.uint64(40)))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _key(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash."""
    spread = _mixed(hashes)
    one, six = np.uint64(1), np.uint64(63)
    bits = np.zeros(hashes.shape, "u8")
    for shift in (0, 6, 12, 18):
        bits |= one << ((spread >> np.uint64(shift)) & six)
    return (spread >> np.uint64(24)) % np.uint64(blocks), bits


def _by_length(words: pa.Array) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for word in words.to_pylist():
        groups.setdefault(len(word), []).append(word)
    for length, found in groups.items():
        for start in range(0, len(found), _PORTION):
            yield length, found[start : start + _PORTION]


def build_filters(words: DataFrame, most_bytes: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """A Bloom filter for the words of each length."""
    counts = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    share = min(1.0, most_bytes * 8 / (_BITS_A_WORD * max(sum(counts.values()), 1)))
    blocks = {length: int(n * share * _BITS_A_WORD) // 64 + 1 for length, n in counts.items()}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch.column(0)):
                block, bits = _key(np.bitwise_xor.reduce(_at(_codes(part), np.arange(length)), axis=1), blocks[length])
                columns = [np.full(len(part), length), block.astype("i8"), bits.view("i8")]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["length", "block", "bits"])

    rows = words.select("word").mapInArrow(keyed, "length long, block long, bits long")
    # at most one row a block, so bounded like the filters
    merged = rows.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (merged[c].to_numpy() for c in ("length", "block", "bits"))
    filters = {n: np.zeros(size, "u8") for n, size in blocks.items()}
    for n, held in filters.items():
        of_length = length == n
        held[block[of_length]] = bits[of_length].view("u8")
    return filters


def _known(hashes: np.ndarray, held: np.ndarray) -> np.ndarray:
    block, bits = _key(hashes, len(held))
    return (held[block] & bits) == bits


def known_edits(words: list[str], filters: dict[int, np.ndarray], letters: np.ndarray) -> Iterator[tuple[str, str, bool]]:
    """``word, edit, shorter`` for the edits of words of one length that the filters know."""
    codes = _codes(words)
    length = codes.shape[1]
    places = np.arange(length)
    own = _at(codes, places)
    whole = np.bitwise_xor.reduce(own, axis=1)
    if length - 1 in filters:
        # characters before the removed one keep their place, later ones move up
        before = np.bitwise_xor.accumulate(own, axis=1) ^ own
        moved = _at(codes[:, 1:], places[:-1])
        after = np.zeros_like(own)
        after[:, :-1] = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1]
        # in a run of equal characters any removal gives the same word
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        for i, at in np.argwhere(_known(before ^ after, filters[length - 1]) & new).tolist():
            yield words[i], words[i][:at] + words[i][at + 1 :], True
    for at in range(length):
        edits = (whole ^ own[:, at])[:, None] ^ _at(letters, np.full(len(letters), at))
        found = _known(edits, filters[length]) & (codes[:, at, None] != letters)
        for i, letter in np.argwhere(found).tolist():
            yield words[i], words[i][:at] + chr(letters[letter]) + words[i][at + 1 :], False


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words`` (``word, n``) one edit apart, both ways."""
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))
    used = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().filter("letter <> ''").collect()
    letters = np.array(sorted(ord(r["letter"]) for r in used), "u4")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for _, part in _by_length(batch.column(0)):
                rows = [(w, counts[w], e, s) for w, e, s in known_edits(part, filters.value, letters)]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["word", "n", "edit", "shorter"])

    probes = words.select("word", "n").mapInArrow(edited, "word string, n long, edit string, shorter boolean")
    exact = words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    met = materialize(probes.join(exact, "edit"))
    longer = met.filter("shorter").select(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")).unionByName(longer)


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``).

    ``form`` is the commonest word one edit away, if it is at least ``ratio`` times as common
    as the word; ``root`` is where following the forms ends.
    """
    words, _ = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("fall"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.fall") >= ratio * F.col("n")
    formed = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.fall")).alias("form_n"),
        )
    )
    # each round doubles the steps taken; counts grow tenfold a step, so few rounds are needed
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = broadcast_if_small(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if moved.filter("next is not null").isEmpty():
            break
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
