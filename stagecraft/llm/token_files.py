"""Token ids in seekable zstandard files.

Documents are sorted by id and encoded shard by shard. A shard is a chain of
independent zstandard frames of about ``FRAME_BYTES`` of ids (little-endian,
unsigned 32-bit), closed by a seek table in a skippable frame: compressed size,
plain size and checksum (low half of XXH64) of each frame, then the number of
frames, a flag byte and the magic number of the public seekable format. Any
zstandard tool can unpack a shard; the reader here fetches only the frames of
the documents asked for and verifies them.

The returned index names each document's shard, frame and place. Shards are
written under a temporary name and moved, with the same content whoever writes
them, so a repeated task does no harm.

Defined results: a NULL text is empty and holds only the end id; NULL ids come
first; rows that share an id keep a fixed order by text; an empty table gives an
empty index; other columns are ignored.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import stored
from .tokenizing import part_ids

#: Ids, in bytes, after which a frame is closed. A document is never divided.
FRAME_BYTES = 1 << 18

_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
INDEX = "doc_id long, shard string, frame long, place long, first long, n_tokens long"


class _Shard:
    """Frames of one shard on their way to a file."""

    def __init__(self, out):
        self.out, self.entries, self.waiting, self.size = out, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, ids: bytes) -> tuple[int, int]:
        """The frame and the place in it where ``ids`` will stand."""
        if self.size >= FRAME_BYTES:
            self.flush()
        at = len(self.entries), self.size
        self.waiting.append(ids)
        self.size += len(ids)
        return at

    def flush(self) -> None:
        if self.waiting:
            plain = b"".join(self.waiting)
            packed = self.packer.compress(plain)
            self.out.write(packed)
            self.entries.append(struct.pack("<3I", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), _CHECKSUMS, _SEEKABLE)
        self.out.write(struct.pack("<2I", _SKIPPABLE, len(table)) + table)


def write_tokens(docs: DataFrame, folder: str, model: str, end_id: int) -> DataFrame:
    """Writes the ids of all ``docs`` to ``folder``; returns their index.

    ``folder`` is a new folder in a store that all executors reach; ``model`` is
    the content of a tokenizers JSON file. ``end_id`` closes each document.
    """
    closing = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"shard-{TaskContext.get().partitionId():06d}.zst"
        ids_of, rows, first = part_ids(model, joined=True), [], 0
        draft = f"{root}/.{name}.{uuid.uuid4().hex}"
        store.create_dir(root, recursive=True)
        with store.open_output_stream(draft) as out:
            shard = _Shard(out)
            for batch in batches:
                # one text at a time: a batch of them would stand in memory twice
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    doc_id, ids = doc_id.as_py(), ids_of(text.as_py()) + closing
                    rows.append((doc_id, f"{folder}/{name}", *shard.add(ids), first, len(ids) // 4))
                    first += len(ids) // 4
            shard.close()
        store.move(draft, f"{root}/{name}")
        names = ["doc_id", "shard", "frame", "place", "first", "n_tokens"]
        types = [pa.int64(), pa.string(), *[pa.int64()] * 4]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return stored(rows.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(write, INDEX), "token-index")


def _frames(path: str) -> tuple[pa.NativeFile, list[tuple[int, int, int, int]]]:
    """An open shard, and start, packed size, size and checksum of its frames."""
    store, root = fs.FileSystem.from_uri(path)
    file = store.open_input_file(root)
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError(f"{path} has no seek table")
    file.seek(file.size() - 9 - 12 * count)
    entries, at = [], 0
    for packed, plain, checksum in struct.iter_unpack("<3I", file.read(12 * count)):
        entries.append((at, packed, plain, checksum))
        at += packed
    return file, entries


def _read(batch: pa.RecordBatch, shard: dict) -> Iterator[bytes]:
    """The ids of each document of an index; ``shard`` holds what is open."""
    for row in batch.to_pylist():
        if shard.get("path") != row["shard"]:
            shard["file"], shard["entries"] = _frames(row["shard"])
            shard["path"], shard["frame"] = row["shard"], None
        if shard["frame"] != row["frame"]:
            start, packed, size, checksum = shard["entries"][row["frame"]]
            shard["file"].seek(start)
            plain = zstandard.ZstdDecompressor().decompress(shard["file"].read(packed), max_output_size=size)
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {row['frame']} of {row['shard']} is damaged")
            shard["frame"], shard["plain"] = row["frame"], plain
        yield shard["plain"][row["place"] : row["place"] + 4 * row["n_tokens"]]


def _by_shard(index: DataFrame) -> DataFrame:
    return index.repartition("shard").sortWithinPartitions("shard", "first")


def read_tokens(index: DataFrame) -> DataFrame:
    """``(doc_id, shard, first, ids)`` for the documents of an index, or of any
    part of it. ``ids`` is binary; only the frames that hold them are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = {}
        for batch in batches:
            ids = pa.array(_read(batch, shard), pa.binary())
            yield pa.RecordBatch.from_arrays([*_places(batch), ids], ["doc_id", "shard", "first", "ids"])

    return _by_shard(index).mapInArrow(read, "doc_id long, shard string, first long, ids binary")


def _places(batch: pa.RecordBatch) -> list[pa.Array]:
    return [batch.column(name) for name in ("doc_id", "shard", "first")]


def token_report(index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, as read back.

    ``start`` counts the ids of all documents before it, over all shards. Ids are
    summed up where they are read, so a task holds one frame of them at a time.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = {}
        for batch in batches:
            sums = np.array([(len(ids) // 4, zlib.crc32(ids)) for ids in _read(batch, shard)], np.int64).reshape(-1, 2)
            columns = [*_places(batch), pa.array(sums[:, 0]), pa.array(sums[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "first", "n_tokens", "ids_crc32"])

    schema = "doc_id long, shard string, first long, n_tokens long, ids_crc32 long"
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    read = _by_shard(index).mapInArrow(summed, schema)
    return read.join(starts, "shard").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
