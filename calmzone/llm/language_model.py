"""Scoring documents by the difference of two language models.

One model is made from a target corpus, the kind of text wanted, the other from the
background, all documents. They are matched: bigrams of the same tokens, with the same
smoothing and the same table. A document's score is its mean loss per token under the
background model less that under the target model; the higher, the more the document is
like the target and unlike the rest.

A bigram's probability is its count with a share of the token's own probability added. The
counts of single tokens are as many as the vocabulary has tokens and go to every task. The
table of bigrams grows with the corpus; it is joined, by broadcast only while it is small.

Defined results: a null or empty text has no tokens and scores 0; an empty target or
background leaves the uniform distribution over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions
from calmzone.llm.bpe import read_ranks, tokenizer
from calmzone.llm.sizes import broadcast_if_small
from calmzone.session import materialize

#: Weight of a token's own probability, in occurrences of the token before it.
PRIOR = 50.0


def pairs_of(ids: list[int], start: int) -> np.ndarray:
    """Each token with the one before it, as one number; ``start`` stands before the first."""
    tokens = np.array([start, *ids], "i8")
    return tokens[:-1] << 32 | tokens[1:]


def count_pairs(documents: DataFrame, vocabulary: bytes, column: str = "text") -> DataFrame:
    """``pair, n``: how often each bigram occurs in all whole texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(vocabulary)
        for batch in batches:
            for part in portions(batch.column(0)):
                found = [pairs_of(own.encode_ordinary(t), own.n_vocab) for t in part.to_pylist() if t]
                if found:
                    pair, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.record_batch([pa.array(pair), pa.array(n)], names=["pair", "n"])

    counts = documents.select(F.col(column).cast("string")).mapInArrow(counted, "pair long, n long")
    return counts.groupBy("pair").agg(F.sum("n").alias("n"))


@dataclass
class TokenCounts:
    """Log probability of each token, and log weight of what follows each token."""

    token: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, pairs: DataFrame, count: str, tokens: int) -> TokenCounts:
        """Sums over the bigram table; at most one row per token of the vocabulary."""
        sums = {}
        for name, part in (("token", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), ("before", F.shiftright("pair", 32))):
            rows = pairs.groupBy(part.cast("int").alias("id")).agg(F.sum(count).alias("n")).toPandas()
            sums[name] = np.zeros(tokens + 1)
            sums[name][rows["id"].to_numpy("i8")] = rows["n"].to_numpy("f8")
        share = (sums["token"] + 1) / (sums["token"].sum() + tokens)
        return cls(np.log(share), np.log(PRIOR / (sums["before"] + PRIOR)))


def score(
    documents: DataFrame,
    target: DataFrame,
    vocabulary: bytes,
    column: str = "text",
) -> DataFrame:
    """``documents``, without the text, with ``n_tokens``, ``target_loss``,
    ``background_loss`` and ``score``."""
    tokens = max(read_ranks(vocabulary).values()) + 1
    sides = [
        count_pairs(rows, vocabulary, column).select("pair", *(c.alias(n) for n, c in zip(("wanted", "usual"), counts)))
        for rows, counts in ((target, (F.col("n"), F.lit(0))), (documents, (F.lit(0), F.col("n"))))
    ]
    pairs = sides[0].unionByName(sides[1]).groupBy("pair").agg(F.sum("wanted").alias("wanted"), F.sum("usual").alias("usual"))
    pairs = materialize(pairs)
    models = {name: TokenCounts.of(pairs, name, tokens) for name in ("wanted", "usual")}

    # what the table adds to a bigram's log probability beyond that of an unseen one
    singles = documents.sparkSession.createDataFrame(
        pa.table(
            {"id": np.arange(tokens + 1)}
            | {f"{name}_token": model.token for name, model in models.items()}
        )
    )
    seen = pairs.withColumn("id", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    gain = lambda name: F.log1p(F.col(name) / (PRIOR * F.exp(f"{name}_token"))).alias(f"{name}_gain")
    table = seen.join(F.broadcast(singles), "id").select("pair", gain("wanted"), gain("usual"))

    kind = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int32())]))

    @F.arrow_udf("struct<n:long,wanted:double,usual:double,pairs:array<struct<pair:long,n:int>>>")
    def unseen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = tokenizer(vocabulary)
        for batch in batches:
            for_all, lists = [], []
            for part in portions(batch):
                for text in part.to_pylist():
                    pair = pairs_of(own.encode_ordinary(text or ""), own.n_vocab)
                    token, before = pair & 0xFFFFFFFF, pair >> 32
                    for_all.append([len(pair), *((m.token[token] + m.after[before]).sum() for m in models.values())])
                    lists.append(np.unique(pair, return_counts=True))
            sums = np.array(for_all, "f8").reshape(-1, 3)
            edges = np.cumsum([0, *(len(p) for p, _ in lists)], dtype="i4")
            pair, n = (np.concatenate([*(x[i] for x in lists), np.zeros(0, "i8")]) for i in (0, 1))
            rows = pa.StructArray.from_arrays(
                [pa.array(pair.astype("i8")), pa.array(n.astype("i4"))], fields=list(kind.value_type)
            )
            yield pa.StructArray.from_arrays(
                [
                    pa.array(sums[:, 0].astype("i8")),
                    pa.array(sums[:, 1]),
                    pa.array(sums[:, 2]),
                    pa.ListArray.from_arrays(pa.array(edges), rows),
                ],
                names=["n", "wanted", "usual", "pairs"],
            )

    others = [c for c in documents.columns if c not in (column, "n_tokens", "target_loss", "background_loss", "score")]
    first = documents.select(
        F.struct(F.monotonically_increasing_id().alias("_row"), *others).alias("_document"),
        unseen(F.coalesce(F.col(column), F.lit(""))).alias("_sums"),
    )
    listed = first.select(
        "_document", "_sums.n", "_sums.wanted", "_sums.usual", F.explode_outer("_sums.pairs").alias("_pair")
    )
    joined = listed.withColumn("pair", F.col("_pair.pair")).join(broadcast_if_small(table), "pair", "left")
    total = lambda name: F.first(name) + F.coalesce(F.sum(F.col("_pair.n") * F.col(f"{name}_gain")), F.lit(0.0))
    scored = joined.groupBy("_document").agg(
        F.first("n").alias("n_tokens"), total("wanted").alias("_wanted"), total("usual").alias("_usual")
    )
    loss = lambda name: F.when(F.col("n_tokens") > 0, -F.col(name) / F.col("n_tokens")).otherwise(F.lit(0.0))
    return scored.select(
        *(F.col("_document")[c].alias(c) for c in others),
        "n_tokens",
        loss("_wanted").alias("target_loss"),
        loss("_usual").alias("background_loss"),
        (loss("_usual") - loss("_wanted")).alias("score"),
    )
