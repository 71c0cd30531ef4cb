"""Packing documents into sequences of fixed length without changing their order.

All documents, in ascending order of their ids, form one stream of tokens, and
each sequence is a window of it. A window may end where a document ends, where a
sentence ends, or, in text without sentence marks, every few tokens. Dynamic
programming picks the ends with the least total cost: the padding that fills a
window up to its length, and a penalty for each cut through a document or a
sentence. The best earlier end within reach of a place is the head of a monotone
queue, so the work grows with the number of places only. A window whose length is
a power of two needs no padding.

Spark deals the documents to tasks by ranges of ids. A task works through its
range in stretches, and hands the last windows of each on to the next; it holds
one stretch or one document, whichever is longer. Only the last windows of a task
can hold more padding than elsewhere.

Defined results: a NULL or empty text holds only its end id; rows that share an id
are packed separately, as are repeated rows; rows without an id come first; an
empty table gives an empty result. Only ``doc_id`` and ``text`` are read, so other
columns of any name do no harm.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenizing import PartIds, part_ids

SEQUENCE_TOKENS = 2048

#: Cost of a cut between two sentences of a document, in tokens of padding.
SENTENCE_CUT = 16

#: Cost of a cut through a sentence.
INNER_CUT = 64

#: Shortest sequence that may stay unpadded at a power of two.
LEAST_UNPADDED = 256

#: Tokens that a task packs at once, and windows it hands on to the next stretch.
STRETCH_TOKENS, OPEN_WINDOWS = 1 << 20, 8

#: Places where a long sentence may be cut are this many tokens apart.
INNER_STEP = 64

BEFORE_SPACE, ALWAYS = 1, 2

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def packed_in_order(docs: DataFrame, model: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` per piece.

    ``model`` is the content of a tokenizers JSON file with byte-level tokens,
    ``end_id`` closes each document, and ``size``, a power of two, is the longest
    sequence. Sequence ids ascend with the documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(part_ids(model, joined=True), end_id, size, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                if packer.add(doc_id.as_py(), text.as_py()):
                    yield packer.pieces(last=False)
        yield packer.pieces(last=True)

    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = ", ".join(f"{name} long" for name in _SCHEMA.names)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)


def sentence_ends(ids_of: PartIds) -> tuple[np.ndarray, np.ndarray]:
    """For each token: whether it ends a sentence, ``BEFORE_SPACE`` or ``ALWAYS``,
    and whether it starts with white space."""
    tokenizer = ids_of.tokenizer
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    always = np.array([bool(re.search(r"[\n。！？]$", t)) for t in texts])
    before_space = np.array([bool(re.search(r"[.!?][\"')\]»”]*$", t)) for t in texts])
    return np.where(always, ALWAYS, before_space * BEFORE_SPACE), np.array([t[:1].isspace() for t in texts])


def best_cuts(places: list[int], penalties: list[int], size: int = SEQUENCE_TOKENS) -> list[int]:
    """Indices of the places where windows end, with the least total cost.

    ``places`` ascend from 0 in steps of at most ``size``; the last one always
    ends a window, and cutting at a place costs its penalty.
    """
    at = np.asarray(places)
    unpadded: dict[int, list[int]] = {}
    length = size // 2
    while length >= LEAST_UNPADDED:
        found = np.minimum(np.searchsorted(at, at - length), len(at) - 1)
        for end in np.flatnonzero(at[found] == at - length).tolist():
            unpadded.setdefault(end, []).append(int(found[end]))
        length //= 2
    # cost of the best windows up to a place, alone and with the place added
    cost, level, before = [0] * len(places), [0] * len(places), [0] * len(places)
    queue = deque([0])
    for end in range(1, len(places)):
        place = places[end]
        while places[queue[0]] < place - size:
            queue.popleft()
        start = queue[0]
        best = level[start] + size - place
        if end in unpadded:
            for other in unpadded[end]:
                if cost[other] < best:
                    start, best = other, cost[other]
        best += penalties[end]
        cost[end], before[end] = best, start
        level[end] = best = best + place
        while queue and level[queue[-1]] >= best:
            queue.pop()
        queue.append(end)
    cuts, end = [], len(places) - 1
    while end:
        cuts.append(end)
        end = before[end]
    return cuts[::-1]


class _Packer:
    """The documents of a task that are not yet packed."""

    def __init__(self, ids_of: PartIds, end_id: int, size: int, first_sequence: int):
        self.ids_of, self.closing, self.size, self.sequence = ids_of, struct.pack("<I", end_id), size, first_sequence
        self.ending, self.spaced = sentence_ends(ids_of)
        self.waiting, self.stretch = 0, max(STRETCH_TOKENS, 4 * OPEN_WINDOWS * size)
        #: (doc_id, tokens of the document, tokens of it already packed, the other ids)
        self.docs: list[tuple[int | None, int, int, bytes]] = []

    def add(self, doc_id: int | None, text: str | None) -> bool:
        """Whether enough documents wait to pack a stretch."""
        ids = self.ids_of(text) + self.closing
        self.docs.append((doc_id, len(ids) // 4, 0, ids))
        self.waiting += len(ids) // 4
        return self.waiting >= self.stretch

    def _places(self, ids: np.ndarray, ends: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """Where windows may end, and what it costs."""
        ending = np.flatnonzero(self.ending[ids[:-1]])
        ending = ending[(self.ending[ids[ending]] == ALWAYS) | self.spaced[ids[ending + 1]]]
        kind = np.zeros(len(ids) + 1, np.int8)
        kind[ending + 1], kind[ends], kind[0] = 1, 2, 2
        known = np.flatnonzero(kind)
        steps = (np.diff(known) - 1) // INNER_STEP
        inner = np.repeat(known[:-1], steps)
        inner = inner + INNER_STEP * (np.arange(len(inner)) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
        if last:
            # the rest of a task can be dealt to unpadded sequences
            tail = len(ids) - np.arange(LEAST_UNPADDED, self.size + 1, LEAST_UNPADDED)
            inner = np.append(inner, tail[tail > 0])
        inner = inner[kind[inner] == 0]
        kind[inner] = 3
        places = np.flatnonzero(kind)
        return places, np.array([0, SENTENCE_CUT, 0, INNER_CUT])[kind[places]]

    def pieces(self, last: bool) -> pa.RecordBatch:
        """Packs what waits, but for the last windows if more documents follow."""
        if not self.docs:
            return pa.RecordBatch.from_pylist([], _SCHEMA)
        ids = np.frombuffer(b"".join(d[3] for d in self.docs), "<u4")
        ends = np.cumsum([len(d[3]) // 4 for d in self.docs])
        places, penalties = self._places(ids, ends, last)
        cuts = places[best_cuts(places.tolist(), penalties.tolist(), self.size)]
        if not last:
            cuts = cuts[:-OPEN_WINDOWS]
        edges = np.union1d(np.append(ends[ends < cuts[-1]], 0), cuts)
        begins, lengths = edges[:-1], np.diff(edges)
        doc, window = np.searchsorted(ends, begins, "right"), np.searchsorted(cuts, begins, "right")
        doc_begins = np.append(0, ends[:-1])
        packed = np.array([d[2] for d in self.docs])
        data = memoryview(ids.tobytes())
        columns = [
            [self.docs[d][0] for d in doc.tolist()],
            begins - doc_begins[doc] + packed[doc],
            lengths,
            [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begins.tolist(), edges[1:].tolist(), strict=True)],
            np.array([d[1] for d in self.docs])[doc],
            self.sequence + window,
            begins - np.append(0, cuts[:-1])[window],
        ]
        self._drop(int(cuts[-1]), ends)
        self.sequence += len(cuts)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_SCHEMA)

    def _drop(self, done: int, ends: np.ndarray) -> None:
        """Forgets the first ``done`` of the waiting tokens."""
        first = int(np.searchsorted(ends, done, "right"))
        self.docs = self.docs[first:]
        if self.docs:
            doc_id, tokens, packed, ids = self.docs[0]
            gone = done - (int(ends[first - 1]) if first else 0)
            self.docs[0] = (doc_id, tokens, packed + gone, ids[4 * gone :])
        self.waiting -= done
