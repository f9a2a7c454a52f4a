"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written directly from a vocabulary of byte strings and ranks;
nothing is trained. Every byte is mapped to one printable character, so that a
piece of the model is a byte string in disguise; a piece's score is its negative
rank, so that the best-scored merge is the one of lowest rank; and the normaliser
is the identity. Merging then takes the same steps as byte-pair encoding by
ranks. Texts are first split by a pattern and each match is encoded on its own.

Defined results: a null or empty text has no ids and decodes to empty bytes; other
columns are kept, and an existing column of the output's name is replaced.
"""

from __future__ import annotations

import base64
import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions

#: Contractions, words, numbers and signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

def rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a vocabulary file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of ``base64 rank``."""
    return {base64.b64decode(k): int(v) for k, v in (line.split() for line in content.splitlines() if line)}


def byte_characters() -> list[str]:
    """One visible character for each byte value: itself where it is printable
    Latin-1, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a length-delimited, varint or 32-bit float value."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece i is the byte string of the i-th rank.

    An unknown piece, which every model must have, follows at the end; no text
    reaches it as long as all 256 single bytes have ranks.
    """
    chars = byte_characters()
    pieces = sorted(ranks, key=ranks.__getitem__)
    out = [
        _field(1, _field(1, "".join(chars[b] for b in piece).encode()) + _field(2, -float(ranks[piece])))
        for piece in pieces
    ]
    unknown, bpe = 2, 2
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    out.append(_field(2, _field(3, bpe) + _field(40, len(pieces))))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    out.append(_field(3, identity))
    return b"".join(out)


class ByteCodec:
    """Encoder of one vocabulary.

    The ids of up to ``entries`` matches of at most ``longest`` characters are
    remembered, since most are words that come again; when the store is full it
    starts anew. Neither bound changes a result.
    """

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN, entries: int = 100_000, longest: int = 48):
        import regex
        import sentencepiece

        self.ranks = read_ranks(content)
        pieces = sorted(self.ranks, key=self.ranks.__getitem__)
        self.ids = np.array([self.ranks[p] for p in pieces], "<u4")
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.ranks))
        self.to_chars = str.maketrans({b: c for b, c in enumerate(byte_characters())})
        self.entries = entries
        self.longest = longest
        self.known: dict[str, bytes] = {}

    def _encode(self, match: list[str]) -> Iterator[bytes]:
        """Packed ids of each match. One that is itself in the vocabulary is one
        token, even where no chain of merges leads to it."""
        raw = [m.encode() for m in match]
        found = self.model.encode([m.decode("latin-1").translate(self.to_chars) for m in raw], num_threads=1)
        for m, ids in zip(raw, found):
            rank = self.ranks.get(m) if len(ids) > 1 else None
            yield self.ids[ids].tobytes() if rank is None else struct.pack("<I", rank)

    def pack(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [self.split(t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self._encode(new)))
        packed = [b"".join(map(self.known.__getitem__, matches)) for matches in split]
        for match in new:
            if len(match) > self.longest:
                del self.known[match]
        if len(self.known) > self.entries:
            self.known = {}
        return packed


@lru_cache(maxsize=2)
def codec(content: bytes, pattern: str = SPLIT_PATTERN) -> ByteCodec:
    """The codec of a vocabulary, built once in each worker."""
    return ByteCodec(content, pattern)


@lru_cache(maxsize=2)
def bytes_by_id(content: bytes) -> dict[int, bytes]:
    """The byte string of each id, all that decoding needs."""
    return {rank: piece for piece, rank in read_ranks(content).items()}


def read_tokenizer_file(content: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE vocabulary in JSON."""
    found = json.loads(content)
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = found["model"]["vocab"]
    return {bytes(map(byte.__getitem__, p)): i for p, i in vocabulary.items() if p not in special}, special


@lru_cache(maxsize=2)
def tokenizer(vocabulary: bytes):
    """Tokenizer for operators that only need ids, built once in each worker.

    ``vocabulary`` is a rank file, or a JSON file that may also name special tokens.
    """
    import tiktoken

    ranks, special = read_tokenizer_file(vocabulary) if vocabulary[:1] == b"{" else (read_ranks(vocabulary), {})
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_text(text: Column, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(vocabulary, pattern)
        for batch in batches:
            found = [x for part in portions(batch) for x in own.pack(part.to_pylist())]
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype="i4")
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.ListArray.from_arrays(pa.array(offsets), values)

    return ids(text)


def decode_ids(ids: Column, vocabulary: bytes) -> Column:
    """Bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = bytes_by_id(vocabulary).__getitem__
        for batch in batches:
            listed = (v.values.to_numpy().tolist() if v.is_valid else () for v in batch)
            yield pa.array([b"".join(map(piece, ids)) for ids in listed], pa.binary())

    return content(ids)


def encode(documents: DataFrame, vocabulary: bytes, column: str = "text", output: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of each whole text in ``output``."""
    return documents.withColumn(output, encode_text(F.coalesce(F.col(column), F.lit("")), vocabulary))


def decode(documents: DataFrame, vocabulary: bytes, column: str = "token_ids", output: str = "content") -> DataFrame:
    """``documents`` with the bytes that the ids in ``column`` stand for in ``output``."""
    return documents.withColumn(output, decode_ids(F.col(column), vocabulary))
