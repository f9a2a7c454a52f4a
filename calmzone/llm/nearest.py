"""Approximate nearest neighbours by learned partitions.

On a sample of the vectors, the graph of nearest neighbours is cut into parts of equal
size with few edges between them. A small classifier learns from a vector which parts its
neighbours lie in. Every vector of the table is stored under its most probable part; a
query is sent to the several most probable ones, as many as the sample shows are needed,
and compared there with all vectors by exact inner product. The most probable part is
searched first; the others return only vectors at least as near as the last one kept there,
so what is returned grows with the queries and not with the parts.

Parts are split into blocks of bounded size, of rows and of queries, so no task depends on
how vectors are spread. Equal vectors are compared once: of each, the k + 1 smallest ids are
kept, as no query can have more of them among its k nearest.

Defined results: vectors that are null, zero, or hold null or non-finite components take no
part; with fewer than k candidates a query has them all; ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calmzone.session import materialize


def neighbour_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest rows of each row by inner product, itself left out."""
    out = np.empty((len(x), degree), "i4")
    for start in range(0, len(x), 1000):
        scores = x[start : start + 1000] @ x.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out[start : start + 1000] = np.argpartition(-scores, degree - 1, axis=1)[:, :degree]
    return out


def balanced_parts(graph: np.ndarray, depth: int, rng: np.random.Generator, slack: float = 0.1) -> np.ndarray:
    """Part of each node, 2**``depth`` in all, none over ``1 + slack`` times the mean.

    Parts are halved again and again: a random value per node is averaged over
    neighbours until it varies slowly along the graph, and the nodes are cut at its
    median. Then nodes move to the part most of their neighbours are in, where there is room.
    """
    n = len(graph)
    part = np.zeros(n, "i4")
    for _ in range(depth):
        value = rng.standard_normal(n)
        for _ in range(40):
            near = value[graph]
            same = part[graph] == part[:, None]
            value = value + (near * same).sum(1) / np.maximum(same.sum(1), 1)
            size = np.maximum(np.bincount(part), 1)
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        start = np.r_[0, np.bincount(part).cumsum()]
        rank = np.empty(n, "i8")
        rank[order] = np.arange(n) - start[part[order]]
        part = 2 * part + (2 * rank >= np.bincount(part)[part])
    parts = 2**depth
    room = (1 + slack) * n / parts - np.bincount(part, minlength=parts)
    for _ in range(10):
        votes = np.zeros((n, parts), "i4")
        np.add.at(votes, (np.arange(n)[:, None], part[graph]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if room[best[i]] >= 1:
                room[part[i]] += 1
                room[best[i]] -= 1
                part[i] = best[i]
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probable parts of a vector."""

    hidden: np.ndarray
    output: np.ndarray
    probes: int = 1

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.c_[np.maximum(np.c_[x, np.ones(len(x))] @ self.hidden, 0), np.ones(len(x))] @ self.output

    def parts(self, x: np.ndarray, probes: int) -> np.ndarray:
        """The most probable parts of each row, best first."""
        return np.argsort(-self.scores(x), axis=1, kind="stable")[:, :probes].astype("i4")


def _learn(x: np.ndarray, target: np.ndarray, rng: np.random.Generator, width: int = 128, epochs: int = 40) -> Router:
    """Fit by Adam steps on the cross entropy with the parts of each row's neighbours."""
    x = np.c_[x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))]
    layers = [
        rng.standard_normal((x.shape[1], width)) * np.sqrt(2 / x.shape[1]),
        rng.standard_normal((width + 1, target.shape[1])) * np.sqrt(1 / width),
    ]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(len(x) // 256, 1)):
            a = np.maximum(x[rows] @ layers[0], 0)
            a1 = np.c_[a, np.ones(len(a))]
            z = a1 @ layers[1]
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[rows]) / len(rows)
            slopes = [x[rows].T @ ((error @ layers[1][:-1].T) * (a > 0)), a1.T @ error]
            step += 1
            for w, m, v, g in zip(layers, mean, square, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Router(*layers)


def train_router(
    sample: np.ndarray, parts: int, recall: float = 0.97, degree: int = 20, seed: int = 5
) -> Router:
    """A router over up to ``parts`` parts, with the probes that reach ``recall`` of the
    neighbours of sample rows it wasn't trained on."""
    rng = np.random.default_rng(seed)
    degree = min(degree, len(sample) - 1)
    depth = max(int(np.log2(max(min(parts, len(sample) // 50), 1))), 0)
    if depth == 0:
        return Router(np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1)))
    graph = neighbour_graph(sample, degree)
    part = balanced_parts(graph, depth, rng)
    target = np.zeros((len(sample), 2**depth))
    np.add.at(target, (np.arange(len(sample))[:, None], part[graph]), 1 / degree)
    held_out = np.arange(len(sample)) % 5 == 0
    router = _learn(sample[~held_out], target[~held_out], rng)
    order = router.parts(sample, 2**depth)
    hits = (order[held_out][:, :, None] == order[graph[held_out], 0][:, None, :]).sum(2).cumsum(1).mean(0) / degree
    router.probes = min(int(np.searchsorted(hits, recall)) + 1, 2**depth)
    return router


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def _routed(vector: Column, router: Router, probes: int) -> Column:
    @F.arrow_udf("array<int>")
    def parts(vectors: pa.Array) -> pa.Array:
        found = router.parts(_matrix(vectors), probes) if len(vectors) else np.zeros((0, probes), "i4")
        edges = pa.array(np.arange(0, found.size + 1, probes, dtype="i4"))
        return pa.ListArray.from_arrays(edges, pa.array(found.ravel()))

    return parts(vector)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: finite, without nulls, and not zero."""
    wrong = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda v: v != 0), F.lit(False))


def _nearest_in_block(k: int):
    """The best k vectors of a block for each of its queries."""
    schema = pa.schema([("query", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])

    def best(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return schema.empty_table()
        x, ids = _matrix(rows["near"]), rows["ids"].combine_chunks()
        first = np.array([i[0].as_py() for i in ids])
        numbers, q = queries["query"].to_numpy(), _matrix(queries["wanted"])
        bounds = queries["least"].to_numpy()
        query, chosen, score = [], [], []
        for start in range(0, len(q), 500):
            part = slice(start, start + 500)
            for number, enough, scores in zip(numbers[part], bounds[part], q[part] @ x.T):
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                at = np.flatnonzero(scores >= max(least, enough))
                at = at[np.lexsort((first[at], -scores[at]))][:k]
                query.append(np.full(len(at), number))
                chosen.append(at)
                score.append(scores[at])
        columns = [np.concatenate(query), ids.take(pa.array(np.concatenate(chosen))), np.concatenate(score)]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=schema)

    return best


def _compared(stored: DataFrame, sent: DataFrame, k: int, block: int) -> DataFrame:
    """``query, ids, score``: the best ``k`` of each part for the queries sent to it, none below their ``least``.

    A part's rows and queries are dealt into blocks; each pair of blocks is one group.
    """
    count = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    blocks = F.broadcast(materialize(count(stored, "row_blocks").join(count(sent, "query_blocks"), "part")))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda value, name: F.pmod(F.xxhash64(value), F.col(name)).cast("int")
    left = stored.join(blocks, "part").select(
        "part", own("vector", "row_blocks").alias("r"), every("query_blocks").alias("q"), "ids", F.col("vector").alias("near")
    )
    right = sent.join(blocks, "part").select(
        "part", every("row_blocks").alias("r"), own("query", "query_blocks").alias("q"), "query", F.col("vector").alias("wanted"), "least"
    )
    keys = ["part", "r", "q"]
    both = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return both.applyInArrow(_nearest_in_block(k), "query long, ids array<long>, score double")


def search(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    key: str = "vec_id",
    column: str = "embedding",
    sample: int = 10_000,
    part_rows: int = 1000,
    most_parts: int = 64,
    block: int = 5000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest of each row that ``queries`` selects.

    The router is trained on about ``sample`` vectors, for parts of about ``part_rows``
    rows but at most ``most_parts`` parts; all rows are indexed.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(column).alias("vector"), queries.alias("asks"))
    rows = materialize(rows.filter(usable(F.col("vector"))))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (
        rows.withColumn("place", place)
        .filter(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    distinct = materialize(distinct)
    n = distinct.count()
    part = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * sample / max(n, 1)) + 1
    learned = distinct.filter(part).select("vector").toArrow()["vector"]
    if len(learned) < 2:
        learned = pa.chunked_array([pa.array([[1.0], [1.0]])])
    router = train_router(_matrix(learned), min(n // part_rows, most_parts))

    asked = materialize(
        rows.filter("asks").groupBy("vector").agg(F.min("id").alias("query")).select("query", "vector")
    )
    stored = materialize(distinct.withColumn("part", F.get(_routed(F.col("vector"), router, 1), F.lit(0))))
    routes = F.posexplode(_routed(F.col("vector"), router, router.probes)).alias("probe", "part")
    sent = materialize(asked.select("query", "vector", routes))
    order = [F.desc("score"), F.get("ids", F.lit(0))]
    place = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    first = F.col("probe") == 0
    near = _compared(stored, sent.filter(first).withColumn("least", F.lit(float("-inf"))), k + 1, block)
    near = materialize(near.withColumn("at", place).filter(F.col("at") <= k + 1).drop("at"))
    # a query that found fewer than it needs takes all from the other parts
    bound = near.groupBy("query").agg(F.when(F.count(F.lit(1)) > k, F.min("score")).alias("bound"))
    least = F.coalesce("bound", F.lit(float("-inf"))).alias("least")
    others = sent.filter(~first).join(bound, "query", "left").select("query", "vector", "part", least)
    found = near.unionByName(_compared(stored, others, k + 1, block))
    best = found.withColumn("at", place)
    merged = best.filter(F.col("at") <= k + 1).select("query", "score", F.explode("ids").alias("vec_id"))
    # equal query vectors were searched once; each leaves out its own id
    twins = rows.filter("asks").join(asked, "vector").select(F.col("id").alias("query_id"), "query")
    ranked = (
        twins.join(merged, "query")
        .filter(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    )
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
