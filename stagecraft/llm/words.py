"""Words of a text: the runs of characters other than ASCII white space.

``word_array`` is the column form. ``word_hashes`` is the form for Python
workers and cuts at the same characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a worker hashes at once; bounds its memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)


def word_array(text: Column) -> Column:
    """The words in order; an empty array for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (and
    the last one ends). NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and the index of each text's first word.

    ``fold_case`` lowers A-Z (and nothing else). Hashes are polynomials over
    the bytes, taken for all words of a slice at once.
    """
    data, offsets = text_bytes(column)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    found, places, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], int(offsets[0])
    while at < offsets[-1]:
        end = _word_end(data, edge, min(at + SLICE_BYTES, int(offsets[-1])), int(offsets[-1]))
        part = data[at:end]
        inside = ~_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[at + 1 : end]
        starts = np.flatnonzero(begins)
        if len(starts):
            depth = np.arange(len(part)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
            powers = np.cumprod(np.full(max(int(depth[inside].max()), 1) + 1, _BASE))
            value = ((_LOWER[part] if fold_case else part).astype(np.uint64) + np.uint64(1)) * inside
            value *= powers[np.where(inside, depth, 0)]
            found.append(mixed(np.add.reduceat(value, starts)))
            places.append(starts + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def _word_end(data: np.ndarray, edge: np.ndarray, end: int, last: int) -> int:
    """The first place from ``end`` on that lies between two words."""
    while end < last:
        free = _SPACE[data[end : end + 4096]] | edge[end : min(end + 4096, last)]
        if free.any():
            return end + int(free.argmax())
        end = min(end + 4096, last)
    return end


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` consecutive words, by start position.

    Windows are built by doubling: two neighbouring windows of one width give
    one of twice the width, so the work grows with the logarithm of ``width``.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    out, done = mixed(hashes + np.uint64(width)), 1
    while done < width:
        step = min(done, width - done)
        left, right = out[: len(out) - step], out[step:]
        out = mixed(left * np.uint64(0x9E3779B97F4A7C15) + right + np.uint64(step))
        done += step
    return out
