"""Best-fit packing of documents into sequences of fixed length.

Documents are placed from the longest to the shortest, all of one length at
once. They look for their successor, the smallest gap in any open sequence that
holds them, and fill such gaps by rank; the gaps shrink, and the rest tries
again. Where no gap is large enough, new sequences are opened.

Lengths and gaps are whole numbers up to the sequence length, so documents of
one length are interchangeable. Both are therefore kept as sorted runs: how many
documents have a length, and which neighbouring sequences have a gap. The plan
made from them grows with the sequence length, never with the documents, and is
made on the driver. Spark counts the lengths, ranks the documents of each
length, and places every document by its rank.

Defined results: a NULL or empty text holds only its end id; a longer document
than a sequence is cut into full pieces and a rest, others are never cut; rows
that share an id are packed separately; an empty table gives an empty result.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import ranked
from .scratch import stored
from .tokenizing import part_ids

SEQUENCE_TOKENS = 2048

_PIECES = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pieces(docs: DataFrame, model: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``; ``model`` is the content
    of a tokenizers JSON file and ``end_id`` closes each document."""
    closing = struct.pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = part_ids(model, joined=False)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = ids_of(text) + closing
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _PIECES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def packing_plan(lengths: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go; ``lengths`` counts them by length.

    Each entry ``(length, rank, each, n, sequence, gap)`` puts ``each`` documents,
    from rank ``rank`` on, into the gap of each of ``n`` sequences from
    ``sequence`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, opened = [], 0
    for length in sorted(lengths, reverse=True):
        rank, waiting = 0, lengths[length]
        while waiting:
            successor = bisect_left(sizes, length)
            gap = sizes[successor] if successor < len(sizes) else size
            each = min(gap // length, waiting)
            if successor < len(sizes):
                sequence, free = gaps[gap].pop()
            else:
                sequence, free = opened, waiting // each
                opened += free
            n = min(free, waiting // each)
            plan.append((length, rank, each, n, sequence, gap))
            rank, waiting = rank + n * each, waiting - n * each
            for left, first, count in ((gap, sequence + n, free - n), (gap - each * length, sequence, n)):
                if left and count:
                    if not gaps.get(left):
                        gaps[left] = []
                        if left not in sizes:
                            insort(sizes, left)
                    gaps[left].append((first, count))
            if gap in gaps and not gaps[gap]:
                del gaps[gap]
                sizes.remove(gap)
    return plan


def packed(rows: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``rows``, which have a ``length``, with ``sequence_id`` and ``offset``."""
    rows = stored(rows, "pieces")
    # at most ``size`` rows, whatever the number of documents
    lengths = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    schema = "of long, low long, each long, n long, sequence long, gap long"
    plan = rows.sparkSession.createDataFrame(packing_plan(lengths, size), schema)
    numbered = ranked(rows, ["length"], ["doc_id", "piece", "ids_crc32"])
    within = F.col("rank") - F.col("low")
    hit = (F.col("length") == F.col("of")) & (within >= 0) & (within < F.col("n") * F.col("each"))
    return numbered.join(plan, hit).select(
        *rows.columns,
        (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.lit(size) - F.col("gap") + F.pmod(within, F.col("each")) * F.col("length")).alias("offset"),
    )
