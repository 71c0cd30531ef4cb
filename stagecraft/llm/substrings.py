"""Removal of word sequences that occur more than once.

A word goes if any window of ``WINDOW_WORDS`` consecutive words that covers it also
starts somewhere else, in another document or the same one.

Windows are found in two steps, so that few of them travel. A full window can only
repeat if the shorter ones inside it do. So each document first reports windows of
half the length: of those inside every full window the one with the smallest hash,
which is the same one wherever the full window stands. Only full windows whose half
one occurs elsewhere are then compared as a whole, and nothing that repeats is lost.

Equal texts are compared once; with a second copy, all their windows repeat.
Occurrences are counted by aggregates that combine inside every task, so a
passage in a third of all documents is no burden to a single one.

Defined results: NULL, empty and short texts lose nothing; rows that repeat a text
are copies of each other whatever their id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import window_hashes, word_hashes

WINDOW_WORDS = 35


def _chosen(short: np.ndarray, inside: int) -> np.ndarray:
    """For each full window, the place of the smallest of its ``inside`` short ones."""
    view = np.lib.stride_tricks.sliding_window_view(short, inside)
    return view.argmin(1) + np.arange(len(view))


def _occurrences(docs: DataFrame, full: int) -> DataFrame:
    """``(body, window, at)``: the windows that may repeat.

    docs: ``(body, text)`` for windows of half the length, or ``(body, text, alive)``
    for full ones; ``alive`` holds the places of half windows that occur elsewhere.
    """
    half, whole = -(-full // 2), "alive" in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = word_hashes(batch.column(1))
            out = []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                if b - a < full:
                    continue
                windows = window_hashes(hashes[a:b], half)
                places = _chosen(windows, full - half + 1)
                if whole:
                    places = np.flatnonzero(np.isin(places, batch.column(2)[i].values.to_numpy()))
                    windows = window_hashes(hashes[a:b], full)
                places = np.unique(places)
                out.append((np.full(len(places), i), windows[places], places))
            rows, windows, places = (np.concatenate(x) for x in zip(*out, strict=True)) if out else [np.empty(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(windows.view(np.int64)), pa.array(places.astype(np.int32))],
                ["body", "window", "at"],
            )

    return docs.mapInArrow(find, "body long, window long, at int")


def _repeated(found: DataFrame) -> DataFrame:
    """``(body, alive)``: per text the places of windows that occur elsewhere."""
    counts = found.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(counts.select("window"), "window", "left_semi").groupBy("body").agg(F.collect_list("at").alias("alive"))


def repeated_windows(docs: DataFrame, full: int = WINDOW_WORDS) -> DataFrame:
    """``(body, copies, alive)``: ``alive`` has the places, in words, at which a
    repeated window starts. Texts without any, and without copies, are left out.

    ``body`` is the 64-bit hash of the text.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("body"), F.col("doc_id").cast("long"), "text")
    # one row of each text speaks for its copies
    known = stored(texts.groupBy("body").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("speaker")), "text-copies")
    halves = stored(_occurrences(texts.select("body", "text"), full).distinct(), "windows")
    alive = stored(_repeated(halves).join(known, "body").select("body", F.col("speaker").alias("doc_id"), "alive"), "repeated-windows")
    # by id too, so that the copies of a frequent text do not meet in one task
    again = texts.join(alive, (texts["body"] == alive["body"]) & texts["doc_id"].eqNullSafe(alive["doc_id"]))
    found = stored(_occurrences(again.select(texts["body"], "text", "alive"), full), "windows")
    return stored(known.where("copies > 1").select("body", "copies").join(_repeated(found), "body", "full"), "repeated-windows")


def without_repeats(docs: DataFrame, full: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``; kept words are joined by a space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copies, alive in zip(*[batch.column(i) for i in (1, 2, 3)], strict=True):
                words = (text.as_py() or "").encode().split()
                starts = np.zeros(len(words) + 1, np.int64)
                if len(words) >= full and copies.is_valid:
                    starts[: len(words) - full + 1] = 1
                elif alive.is_valid:
                    starts[alive.values.to_numpy()] = 1
                total = np.concatenate([np.zeros(full, np.int64), np.cumsum(starts)])
                gone = (total[full:] > total[:-full])[: len(words)]
                kept = b" ".join([w for w, x in zip(words, gone.tolist(), strict=True) if not x]) if gone.any() else b" ".join(words)
                rows.append((len(words), int(gone.sum()), kept.decode()))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_words", "n_removed", "kept_text"])

    found = repeated_windows(docs, full)
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(found, F.xxhash64("text") == F.col("body"), "left")
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return rows.select("doc_id", "text", "copies", "alive").mapInArrow(cut, schema)
