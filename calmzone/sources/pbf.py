"""Read binary map extracts (the PBF format) in parallel.

An extract file is a sequence of blobs, each preceded by a 4-byte length and
a header naming its type and size. Reading has two Spark steps:

1. **Index**: one task per file walks the blob headers (it reads a few bytes
   per blob and seeks over the data), giving ``path, offset, length`` rows.
2. **Decode**: the index is spread over the cluster and every task inflates
   and decodes its own blobs into entity rows (``mapInPandas``), so no task
   holds more than a few blobs and the files are never read whole by one
   task or by the driver.

The decoded rows carry the columns of the node, way and relation tables
(``kind`` tells them apart); :func:`entity_tables` splits them. Dense nodes,
plain nodes, ways and relations are read; coordinates follow the block's
granularity and offsets, timestamps its date granularity. In dense nodes an
editor with no user name (string 0) has neither a user nor a uid; elsewhere
both are read as written.
"""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("blob_type", T.StringType()),
    ]
)

MEMBER = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("ref", T.LongType()), T.StructField("role", T.StringType())]
)

ENTITY_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("refs", T.ArrayType(T.LongType())),
        T.StructField("members", T.ArrayType(MEMBER)),
    ]
)

MEMBER_TYPES = ("node", "way", "relation")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


# ------------------------------------------------------------ wire format

def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _zigzag(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def fields(buf: bytes):
    """(field number, wire type, value) of a message; length-delimited values
    are bytes, varints ints."""
    pos = 0
    end = len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        num, wire = key >> 3, key & 7
        if wire == 0:
            val, pos = _varint(buf, pos)
        elif wire == 2:
            n, pos = _varint(buf, pos)
            val = buf[pos : pos + n]
            pos += n
        elif wire == 1:
            val = buf[pos : pos + 8]
            pos += 8
        elif wire == 5:
            val = buf[pos : pos + 4]
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield num, wire, val


def packed(buf: bytes) -> list[int]:
    out = []
    pos = 0
    while pos < len(buf):
        v, pos = _varint(buf, pos)
        out.append(v)
    return out


def _deltas(values: list[int]) -> list[int]:
    out = []
    acc = 0
    for v in values:
        acc += _zigzag(v)
        out.append(acc)
    return out


# ------------------------------------------------------------ index

def scan_blobs(read, path: str):
    """Blob headers of one file: yields (offset, length, type) of each blob's
    data, ``read(offset, n)`` returning file bytes."""
    offset = 0
    while True:
        head = read(offset, 4)
        if len(head) < 4:
            return
        (hlen,) = struct.unpack(">I", head)
        header = read(offset + 4, hlen)
        btype, size = None, 0
        for num, _, val in fields(header):
            if num == 1:
                btype = val.decode("utf-8")
            elif num == 3:
                size = val
        data_at = offset + 4 + hlen
        yield data_at, size, btype
        offset = data_at + size


def _opener(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem.open_input_file(inner)


def _index_files(batches):
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            with _opener(path) as f:
                def read(at, n, f=f):
                    f.seek(at)
                    return f.read(n)

                for off, length, btype in scan_blobs(read, path):
                    rows.append((path, off, length, btype))
        yield pd.DataFrame(rows, columns=["path", "offset", "length", "blob_type"])


# ------------------------------------------------------------ decode

def blob_payload(raw: bytes) -> bytes:
    data = None
    for num, _, val in fields(raw):
        if num == 1:
            data = bytes(val)
        elif num == 3:
            data = zlib.decompress(val)
        elif num in (4, 5, 6, 7):
            raise ValueError("only raw and zlib blobs are supported")
    if data is None:
        raise ValueError("empty blob")
    return data


def _info(buf: bytes, strings: list[str], date_gran: int) -> dict:
    out = {"version": None, "changeset": None, "uid": None, "user": None, "ts": None}
    for num, _, val in fields(buf):
        if num == 1:
            out["version"] = val
        elif num == 2:
            out["ts"] = EPOCH + dt.timedelta(milliseconds=_signed64(val) * date_gran)
        elif num == 3:
            out["changeset"] = _signed64(val)
        elif num == 4:
            out["uid"] = _signed64(val)
        elif num == 5:
            out["user"] = strings[val] if val else None
    return out


def _tags(keys: list[int], vals: list[int], strings: list[str]) -> dict:
    return {strings[k]: strings[v] for k, v in zip(keys, vals)}


def _empty_row() -> dict:
    return {f.name: None for f in ENTITY_SCHEMA.fields}


def decode_block(data: bytes) -> list[dict]:
    """Entity rows of one PrimitiveBlock."""
    strings: list[str] = []
    groups = []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for num, _, val in fields(data):
        if num == 1:
            strings = [bytes(s).decode("utf-8") for n, _, s in fields(val) if n == 1]
        elif num == 2:
            groups.append(val)
        elif num == 17:
            gran = val
        elif num == 18:
            date_gran = val
        elif num == 19:
            lat_off = _signed64(val)
        elif num == 20:
            lon_off = _signed64(val)

    def coord(raw: int, off: int) -> float:
        return (off + gran * raw) / 1e9

    rows = []
    for g in groups:
        for num, _, val in fields(g):
            if num == 2:
                rows += _dense(val, strings, coord, lat_off, lon_off, date_gran)
            elif num == 1:
                rows.append(_node(val, strings, coord, lat_off, lon_off, date_gran))
            elif num == 3:
                rows.append(_way(val, strings, date_gran))
            elif num == 4:
                rows.append(_relation(val, strings, date_gran))
    return rows


def _dense(buf, strings, coord, lat_off, lon_off, date_gran) -> list[dict]:
    ids, lats, lons, kv, info = [], [], [], [], None
    for num, _, val in fields(buf):
        if num == 1:
            ids = _deltas(packed(val))
        elif num == 8:
            lats = _deltas(packed(val))
        elif num == 9:
            lons = _deltas(packed(val))
        elif num == 10:
            kv = packed(val)
        elif num == 5:
            info = val
    n = len(ids)
    versions, stamps, changesets, uids, users = [None] * n, [None] * n, [None] * n, [None] * n, [0] * n
    if info is not None:
        for num, _, val in fields(info):
            if num == 1:
                versions = packed(val)
            elif num == 2:
                stamps = _deltas(packed(val))
            elif num == 3:
                changesets = _deltas(packed(val))
            elif num == 4:
                uids = _deltas(packed(val))
            elif num == 5:
                users = _deltas(packed(val))
    rows = []
    k = 0
    for i in range(n):
        tags = {}
        while kv and k < len(kv) and kv[k] != 0:
            tags[strings[kv[k]]] = strings[kv[k + 1]]
            k += 2
        k += 1
        row = _empty_row()
        user = strings[users[i]] if users[i] else None
        row.update(
            kind="node", id=ids[i], version=versions[i], changeset=changesets[i],
            uid=uids[i] if user is not None else None, user=user,
            ts=EPOCH + dt.timedelta(milliseconds=stamps[i] * date_gran) if stamps[i] is not None else None,
            lat=coord(lats[i], lat_off), lon=coord(lons[i], lon_off), tags=tags,
        )
        rows.append(row)
    return rows


def _node(buf, strings, coord, lat_off, lon_off, date_gran) -> dict:
    row = _empty_row()
    keys, vals = [], []
    for num, _, val in fields(buf):
        if num == 1:
            row["id"] = _zigzag(val)
        elif num == 2:
            keys = packed(val)
        elif num == 3:
            vals = packed(val)
        elif num == 4:
            row.update(_info(val, strings, date_gran))
        elif num == 8:
            row["lat"] = coord(_zigzag(val), lat_off)
        elif num == 9:
            row["lon"] = coord(_zigzag(val), lon_off)
    row.update(kind="node", tags=_tags(keys, vals, strings))
    return row


def _way(buf, strings, date_gran) -> dict:
    row = _empty_row()
    keys, vals, refs = [], [], []
    for num, _, val in fields(buf):
        if num == 1:
            row["id"] = _signed64(val)
        elif num == 2:
            keys = packed(val)
        elif num == 3:
            vals = packed(val)
        elif num == 4:
            row.update(_info(val, strings, date_gran))
        elif num == 8:
            refs = _deltas(packed(val))
    row.update(kind="way", tags=_tags(keys, vals, strings), refs=refs)
    return row


def _relation(buf, strings, date_gran) -> dict:
    row = _empty_row()
    keys, vals, roles, mems, types = [], [], [], [], []
    for num, _, val in fields(buf):
        if num == 1:
            row["id"] = _signed64(val)
        elif num == 2:
            keys = packed(val)
        elif num == 3:
            vals = packed(val)
        elif num == 4:
            row.update(_info(val, strings, date_gran))
        elif num == 8:
            roles = packed(val)
        elif num == 9:
            mems = _deltas(packed(val))
        elif num == 10:
            types = packed(val)
    members = [{"type": MEMBER_TYPES[t], "ref": m, "role": strings[r]} for r, m, t in zip(roles, mems, types)]
    row.update(kind="relation", tags=_tags(keys, vals, strings), members=members)
    return row


def _decode_blobs(batches):
    """Entity rows, one frame per blob: a task holds one block at a time, however many it decodes."""
    for pdf in batches:
        for path, offset, length in zip(pdf["path"], pdf["offset"], pdf["length"]):
            with _opener(path) as f:
                f.seek(int(offset))
                raw = f.read(int(length))
            out = pd.DataFrame(decode_block(blob_payload(raw)), columns=[f.name for f in ENTITY_SCHEMA.fields])
            for col in ("version", "changeset", "uid"):
                out[col] = out[col].astype("Int64")
            yield out


def read_extract(spark: SparkSession, paths: list[str], blobs_per_task: int = 4) -> DataFrame:
    """Decoded entity rows of all extract files in ``paths``."""
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    index = files.repartition(max(1, len(paths))).mapInPandas(_index_files, INDEX_SCHEMA)
    data = index.filter(F.col("blob_type") == "OSMData")
    n_tasks = max(1, spark.sparkContext.defaultParallelism)
    spread = data.repartition(n_tasks, "path", "offset").select("path", "offset", "length")
    return spread.mapInPandas(_decode_blobs, ENTITY_SCHEMA)


def entity_tables(entities: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split decoded rows into node, way and relation tables."""
    meta = ["id", "version", "changeset", "uid", "user", "ts"]
    nodes = entities.filter(F.col("kind") == "node").select(*meta, "lon", "lat", "tags")
    ways = entities.filter(F.col("kind") == "way").select(*meta, "refs", "tags")
    rels = entities.filter(F.col("kind") == "relation").select(*meta, "members", "tags")
    return nodes, ways, rels
