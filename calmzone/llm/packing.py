"""Packing documents into training sequences of one length.

Documents are tokenized, closed with an end token and cut into pieces no longer
than a sequence. The pieces are dealt at random into groups of bounded size, and
each group is packed on its own by first-fit decreasing: the longest piece first,
each into the first sequence that has room. A tournament tree over the room left
in each sequence finds that one in logarithmic time.

Defined results: the name of a special token of the vocabulary within a text is that
token; a null or empty document is a single end token; a piece longer
than a sequence has a sequence of its own; an empty table gives no sequences. Other
columns are kept; columns with the names of the outputs are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calmzone.llm.batches import portions
from calmzone.llm.bpe import tokenizer
from calmzone.session import materialize

PIECES = "array<struct<start:long,length:long,token_ids:binary>>"


def token_pieces(text: Column, vocabulary: bytes, capacity: int = 1024, end_token: int = 0) -> Column:
    """Pieces of each whole text: start and length in tokens, and the ids as
    little-endian unsigned 32-bit numbers."""

    @F.arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = partial(tokenizer(vocabulary).encode, allowed_special="all")
        for batch in batches:
            found, starts, lengths = [], [], []
            for part in portions(batch):
                for value in part:
                    ids = np.array([*encode(value.as_py() or ""), end_token], "<u4")
                    found.append(ids.tobytes())
                    starts.append(np.arange(0, len(ids), capacity))
                    lengths.append(np.diff(starts[-1], append=len(ids)))
            counts = np.array([0, *map(len, starts)]).cumsum()
            start = np.concatenate([*starts, np.zeros(0, "i8")]).astype("i8")
            length = np.concatenate([*lengths, np.zeros(0, "i8")]).astype("i8")
            edges = pa.array(np.concatenate([[0], length.cumsum() * 4]).astype("i4"))
            ids = pa.Array.from_buffers(
                pa.binary(), len(length), [None, edges.buffers()[1], pa.py_buffer(b"".join(found))]
            )
            rows = pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), ids], names=["start", "length", "token_ids"]
            )
            yield pa.ListArray.from_arrays(pa.array(counts.astype("i4")), rows)

    return pieces(F.coalesce(text, F.lit("")))


def cut(documents: DataFrame, vocabulary: bytes, column: str = "text", capacity: int = 1024) -> DataFrame:
    """One row per piece: the document's other columns, ``start``, ``length``,
    ``token_ids`` and ``doc_tokens`` (with the end token)."""
    new = ("start", "length", "token_ids", "doc_tokens")
    kept = [c for c in documents.columns if c != column and c not in new]
    found = documents.select(*kept, token_pieces(F.col(column), vocabulary, capacity).alias("_pieces"))
    last = F.element_at("_pieces", -1)
    return found.select(
        *kept, (last["start"] + last["length"]).alias("doc_tokens"), F.explode("_pieces").alias("_piece")
    ).select(*kept, "_piece.*", "doc_tokens")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Node i of the tree holds the most room that any sequence below it has left;
    the leaves are the sequences in order.
    """
    n = len(lengths)
    leaves = 1 << max(n - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    sequence, offset = np.zeros(n, "i8"), np.zeros(n, "i8")
    needs = np.minimum(lengths, capacity)
    for i in np.argsort(-needs, kind="stable").tolist():
        need, node = int(needs[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 1024, group_pieces: int = 10_000, seed: int = 7) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each is packed at.

    A group holds about ``group_pieces`` pieces, so no task depends on the size
    of the table. Pieces are dealt by their place in the stored table, which
    spreads repeated rows too.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = materialize(pieces.select(*kept))
    groups = stored.count() // group_pieces + 1
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(groups))
    schema = T.StructType(
        [*stored.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def packed(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = first_fit_decreasing(np.nan_to_num(lengths).astype("i8"), capacity)
        first = table["_group"][0].as_py() << 32
        out = table.drop_columns(["_group"])
        return out.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    return stored.withColumn("_group", group).groupBy("_group").applyInArrow(packed, schema)
