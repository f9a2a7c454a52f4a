"""Toxic documents by a string-kernel classifier of their words.

The subsequence kernel compares two words by the short character sequences they share,
letters in order but not necessarily side by side; each skipped letter lowers the weight.
An insult with a letter put in, left out or changed, or with another ending, thus stays
close to the ones that were learned. A support vector machine works on the kernel values
between a word and a fixed number of landmark words (the Nyström method). Kernel and
landmarks then fold into one weight per character sequence, so scoring a word is a sum
over its sequences, however many landmarks there are.

Labels are given for documents, not words. A word counts as an insult if more of the
documents that hold it are toxic than chance allows; a quoted insult or a wrong label
doesn't rule it out. Each insult is learned with the share of its documents that are toxic,
so an everyday word that is only somewhat commoner in them stays on the harmless side. All
other words of clean documents are harmless. A document is as toxic as its worst word; a
logistic curve fitted on labelled documents turns that into a probability.

Defined results: a null or empty text scores as a document without insults; if the labels
hold no toxic document, or no clean one, every document scores the share of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions
from calmzone.session import materialize

#: Offsets of the characters of a sequence, and letters skipped.
_SHAPES = (((0, 1, 2, 3), 0), ((0, 1, 2, 4), 1), ((0, 1, 3, 4), 1), ((0, 2, 3, 4), 1))
_DECAY = 0.5
#: Commonest harmless words that the first machine always sees.
_USUAL = 2000
_EDGES = ".,;:!?()\"'"
#: Letters set apart by single spaces, as in a word spelled out to hide it.
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-cased words without punctuation around them, spelled-out ones joined."""
    text = text.lower()
    found = [w.strip(_EDGES) for w in text.split()]
    return found + [m[0].replace(" ", "") for m in _SPELLED.finditer(text)]


def sequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised kernel features of words: word number, sequence hash and weight.

    Words are taken with a space at either end, so that beginnings and endings count,
    and without signs put in between their letters.
    """
    words = [w if w.isalnum() else "".join(filter(str.isalnum, w)) for w in words]
    joined = " " + "   ".join(words) + "    "
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype("u8")
    lengths = np.fromiter(map(len, words), "i8", len(words)) + 3
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ends = (lengths - 1)[owner]  # the word and a space on either side
    owners, hashes, weights = [], [], []
    for offsets, skipped in _SHAPES:
        inside = np.flatnonzero(place + offsets[-1] < ends)
        value = np.zeros(len(inside), "u8")
        for offset in offsets:
            value = (value ^ codes[inside + offset]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        owners.append(owner[inside])
        hashes.append(value)
        weights.append(np.full(len(inside), _DECAY**skipped))
    owner, value, weight = map(np.concatenate, (owners, hashes, weights))
    order = np.lexsort((value, owner))
    owner, value, weight = owner[order], value[order], weight[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])][: len(owner)])
    if len(new):
        owner, value, weight = owner[new], value[new], np.add.reduceat(weight, new)
    norm = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, value, weight / norm[owner]


@dataclass
class Model:
    """Weight of each character sequence, sorted by hash, and the curve of the worst word."""

    hashes: np.ndarray
    weights: np.ndarray
    constant: float = -1.0
    slope: float = 4.0
    centre: float = 0.0

    def margins(self, words: Sequence[str], portion: int = 10_000) -> np.ndarray:
        """Signed distance of each word from the boundary; insults are positive."""
        parts = [self._margins(words[i : i + portion]) for i in range(0, len(words), portion)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _margins(self, words: Sequence[str]) -> np.ndarray:
        owner, value, weight = sequences(words)
        at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
        known = self.hashes[at] == value
        return np.bincount(owner[known], (weight * self.weights[at])[known], len(words)) + self.constant


def _against(words: Sequence[str], marks: Sequence[str], portion: int = 200) -> np.ndarray:
    """Kernel values of each word with each landmark.

    A portion of words needs memory for all its sequences times all landmarks.
    """
    owner, value, weight = sequences(marks)
    hashes, column = np.unique(value, return_inverse=True)
    features = np.zeros((len(hashes), len(marks)), "f4")
    features[column, owner] = weight
    out = np.zeros((len(words), len(marks)), "f4")
    for start in range(0, len(words), portion):
        owner, value, weight = sequences(words[start : start + portion])
        at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
        known = hashes[at] == value
        owner, at, weight = owner[known], at[known], weight[known]
        if len(owner):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            out[start + owner[first]] = np.add.reduceat(weight[:, None] * features[at], first)
    return out


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, rounds: int = 30) -> np.ndarray:
    """Linear support vector machine with weighted squared hinge loss, by Newton steps:
    each solves for the examples that are within the margin."""
    beta, within = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(rounds):
        rows = x[within]
        weighted = rows.T * weight[within]
        beta = np.linalg.solve(weighted @ rows + ridge * np.eye(len(beta)), weighted @ y[within])
        now = y * (x @ beta) < 1
        if (now == within).all():
            break
        within = now
    return beta


def _fit(insults: Mapping[str, float], harmless: Sequence[str], marks: Sequence[str], ridge: float) -> Model:
    values, vectors = np.linalg.eigh(_against(marks, marks).astype("f8"))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    # an insult is an example of both kinds, each with its share
    words = [*insults, *insults, *harmless]
    toxic = np.fromiter(insults.values(), "f8", len(insults))
    x = np.c_[_against(words, marks) @ root, np.ones(len(words))]
    y = np.r_[np.ones(len(insults)), -np.ones(len(insults) + len(harmless))]
    beta = _machine(x, y, np.r_[toxic, 1 - toxic, np.ones(len(harmless))], ridge)
    owner, value, weight = sequences(marks)
    hashes, column = np.unique(value, return_inverse=True)
    return Model(hashes, np.bincount(column, weight * (root @ beta[:-1])[owner]), beta[-1])


def train(
    insults: Mapping[str, float],
    harmless: Sequence[str],
    landmarks: int = 256,
    examples: int = 8000,
    ridge: float = 0.1,
    rounds: int = 4,
) -> Model:
    """A support vector machine over kernel values with landmark words.

    ``insults`` has the share of each word's documents that are toxic.
    The landmarks are insults at first. Each further round adds the harmless words that
    come closest to insults, and trains on the ``examples`` closest, so that the machine
    learns what sets them apart. Of the insults, too, those nearest the boundary are trained
    on. All words are looked at in each round; the others don't change the machine.
    """
    marks = list(insults)[:landmarks]
    closest = list(harmless)[:examples]
    hardest = dict(islice(insults.items(), examples))
    model = _fit(hardest, closest, marks, ridge)
    for _ in range(rounds - 1):
        if len(insults) > examples:
            known = list(insults)
            order = np.argsort(model.margins(known), kind="stable")[:examples]
            hardest = {known[i]: insults[known[i]] for i in order.tolist()}
        order = np.argsort(-model.margins(harmless), kind="stable")
        known = set(marks)
        marks += [harmless[i] for i in order[:landmarks].tolist() if harmless[i] not in known]
        closest = list(dict.fromkeys([*closest[: examples // 2], *(harmless[i] for i in order[:examples].tolist())]))
        model = _fit(hardest, closest, marks, ridge)
    return model


def curve(margins: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and centre of the logistic curve through labelled margins, by Newton steps."""
    x = np.c_[margins, np.ones(len(margins))]
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(2), x.T @ (toxic - p) - ridge * beta)
        beta += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    slope = max(float(beta[0]), 1e-3)
    return slope, -float(beta[1]) / slope


def worst_word(text: Column, model: Model, entries: int = 400_000) -> Column:
    """Largest margin among the words of each whole text."""

    @F.arrow_udf("double")
    def worst(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for batch in batches:
            found = []
            for part in portions(batch):
                listed = [set(words_of(t)) if t else () for t in part.to_pylist()]
                new = [w for w in set().union(*listed) if w not in known]
                known.update(zip(new, model.margins(new).tolist()))
                found += [max(map(known.__getitem__, words), default=model.constant) for words in listed]
                if len(known) > entries:
                    known = {}
            yield pa.array(found, pa.float64())

    return worst(F.coalesce(text, F.lit("")))


def _split(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.transform(words, lambda w: F.btrim(w, F.lit(_EDGES)))


def _evidence(toxic: Column, clean: Column, share: float) -> Column:
    """How sure a word is commoner in toxic texts: minus the log of Chernoff's bound on the
    chance of so many toxic texts among those that hold it, if ``share`` of all are toxic."""
    held = toxic + clean
    part = lambda n, p: F.when(n > 0, n * F.log(n / (held * p))).otherwise(F.lit(0.0))
    return F.when(toxic > share * held, part(toxic, share) + part(clean, 1 - share)).otherwise(F.lit(0.0))


def _picked(wanted: int, rows: int) -> Column:
    """Whether a row is among about ``wanted`` of ``rows``, by a hash of its text."""
    return F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * wanted / max(rows, 1)) + 1


def fit(
    labelled: DataFrame,
    column: str = "text",
    label: str = "toxic",
    chance: float = 1e-3,
    documents: int = 4000,
) -> Model:
    """A model from documents with a 0/1 label; rows without one don't count.

    Insults are looked for in all labelled documents. The harmless words are all those of
    about ``documents`` labelled documents, picked by a hash of their text, and the curve is
    fitted on the same documents. A word counts once for each different text that holds it,
    so that copies of one document prove nothing.
    """
    rows = labelled.select(F.col(column).alias("text"), F.col(label).alias("toxic")).filter("toxic in (0, 1)")
    count = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = count["n"], count["toxic"] or 0
    share = toxic / n if n else 0.0
    if not 0 < share < 1:
        centre = -np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return Model(np.zeros(1, "u8"), np.zeros(1), 0.0, 1.0, float(centre))
    texts = rows.withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy", "toxic"])
    counted = materialize(
        texts.select("toxic", _picked(documents, n).alias("picked"), F.explode(F.array_distinct(_split(F.col("text")))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"), F.bool_or("picked").alias("picked"))
    )
    surely = _evidence(F.col("toxic"), F.col("clean"), share)
    seen = counted.withColumn("evidence", surely).filter(F.col("evidence") >= -np.log(chance))
    usable = F.col("picked") & (F.col("clean") > 0) & (F.col("word") != "")
    clean = counted.filter(usable & (surely < -np.log(chance))).select("word", F.col("clean").alias("n"))
    # a single character has no sequences to compare
    listed = seen.filter(F.length("word") > 1).orderBy(F.desc("evidence"), "word").collect()
    bad = {r["word"]: r["toxic"] / (r["toxic"] + r["clean"]) for r in listed}
    # the commonest words first, then the others in random order
    found = clean.orderBy(F.desc("n"), "word").select("word").toArrow()["word"].to_pylist()
    mixed = np.random.default_rng(1).permutation(len(found[_USUAL:]))
    good = found[:_USUAL] + [found[_USUAL + i] for i in mixed.tolist()]
    if not bad or not good:
        return Model(np.zeros(1, "u8"), np.zeros(1), 0.0, 1.0, float(-np.log(share / (1 - share))))
    model = train(bad, good)
    sample = rows.filter(_picked(documents, n)).select(worst_word(F.col("text"), model).alias("margin"), "toxic").toPandas()
    if sample["toxic"].nunique() == 2:
        model.slope, model.centre = curve(sample["margin"].to_numpy(), sample["toxic"].to_numpy("f8"))
    return model


def score(documents: DataFrame, model: Model, column: str = "text", output: str = "toxicity") -> DataFrame:
    """``documents`` with the probability that each is toxic."""
    margin = worst_word(F.col(column), model)
    return documents.withColumn(output, 1 / (1 + F.exp(-model.slope * (margin - model.centre))))
