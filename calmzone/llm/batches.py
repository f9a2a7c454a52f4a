"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task handles at a time.
PORTION = 4_000_000


def portions(texts: pa.Array, size: int = PORTION) -> Iterator[pa.Array]:
    """Consecutive slices of a text column of about ``size`` bytes each, one text at least."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(lengths, dtype="i8") // size, append=-1))
    start = 0
    for end in ends.tolist():
        yield texts.slice(start, end + 1 - start)
        start = end + 1
