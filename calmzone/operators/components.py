"""Connected components of a graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every round finds each node's
smallest neighbour, a minimum that is combined before the shuffle, and joins it
back to the edges. The number of rounds grows with log^2 of the node count
instead of the graph's diameter, so long chains (a road split into hundreds of
cells) converge quickly. No node's neighbourhood is ever held in one task:
adaptive execution splits the join where a node has very many edges.

Node ids may be any orderable type (longs or structs); the component of a
node is the smallest node in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calmzone.session import discard, stored


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u > v, no self loops, each once."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges with ``m``, the smallest of ``u`` and all its neighbours ``v``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    out = _with_smallest(both).filter(F.col("v") > F.col("u"))
    return _oriented(out.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are oriented (u > v): each u points at its smaller neighbours
    rows = _with_smallest(edges)
    out = rows.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        rows.select("u", F.col("m").alias("v"))
    )
    return _oriented(out)


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("u", "v") % F.lit(1 << 40)), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    nodes: DataFrame | None = None,
) -> DataFrame:
    """``node, component`` for every node of an edge or of ``nodes``.

    ``edges`` holds undirected links ``src - dst`` (self loops allowed);
    ``nodes`` (a ``node`` column) adds nodes that may have no link. The
    component is the smallest node id of its connected part. Each round's
    edge list is written out and read back, so lineage stays one round deep and
    every round is planned from the true size of the edges.
    """
    # written once as given: inputs built from unions of many branches are
    # planned on their own, before the rounds filter and regroup them
    spark = edges.sparkSession
    raw, _ = stored(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")), "links")
    ends = raw.select(F.col("u").alias("node")).unionByName(raw.select(F.col("v").alias("node")))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("node"))
    nodes = ends.distinct()
    current, folder = stored(_oriented(raw), "links")
    previous = _signature(current)
    while True:
        current, done = stored(_small_star(_large_star(current)), "links")
        discard(spark, folder)
        folder = done
        sig = _signature(current)
        if sig == previous:
            break
        previous = sig
    # at the fixed point every edge points from a node to its component's
    # smallest node; the smallest nodes themselves have no edge as ``u``
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
