"""Toxicity scores by a subsequence string kernel.

Two words are alike if they share subsequences of three letters. Gaps are
allowed and weigh less, so an insult with an inserted character or an unusual
ending still resembles its plain form. Symbols and digits between letters are
passed over, and single letters with white space between them are one word, so
``i.d.i.o.t`` and ``i d i o t`` are read like the plain word. A sentence's kernel with a landmark is the
sum over its words. The landmarks are words of the training sentences; a linear
support vector machine is trained in the Nyström space they span.

Since every subsequence has at most ``MAX_GAP`` skipped letters, the kernel is an
inner product of weighted subsequence counts. A trained machine is therefore one
weight per subsequence, and a sentence is scored by summing over its letters,
however many landmarks there are. A document's score follows its most toxic
sentence, turned into a probability on the training documents, each scored by a
machine that was trained without it.

Only a label's documents are known to be toxic, not their sentences. Training
starts with all sentences of toxic documents and then keeps, in each of them, the
one that scores highest.

Defined results: NULL and empty texts get the score of a sentence without
letters; labels that are NULL are not used;
without labels of both kinds all scores are 0; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import text_bytes

#: Most labelled documents of each class, by hash, that the classifier is trained
#: on. It reads their whole texts, as scoring does.
TRAINING_DOCUMENTS = 800

#: Parts of the training documents that are scored by a machine trained on the others.
FOLDS = 4

#: Texts whose letters are held in memory together.
BATCH_TEXTS = 64

LANDMARKS = 400
MAX_GAP = 1
GAP_WEIGHT = 0.5

_LETTERS = 40
_WORD = re.compile(r"[^\W\d_]+")
_GAPS = [(a, b) for a in range(1, MAX_GAP + 2) for b in range(1, MAX_GAP + 2) if a + b <= MAX_GAP + 2]


def _alphabet() -> np.ndarray:
    """A code for each byte: letters whatever their case, other characters of words
    by hash, and 0 for symbols, digits and white space."""
    codes = np.zeros(256, np.int64)
    codes[128:] = 27 + np.arange(128) % (_LETTERS - 27)
    for n in range(26):
        codes[[65 + n, 97 + n]] = n + 1
    return codes


_CODES = _alphabet()
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_STOPS = np.isin(np.arange(256), list(b".!?"))

#: First bytes of characters that are symbols, and how many bytes follow.
_SYMBOLS = {0xC2: 1, 0xE2: 2}


def _subsequences(codes: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Places, numbers and weight of the three-letter subsequences in words."""
    for a, b in _GAPS:
        n = len(codes) - a - b
        if n > 0:
            inside = np.flatnonzero(words[:n] == words[a + b :])
            number = (codes[inside] * _LETTERS + codes[inside + a]) * _LETTERS + codes[inside + a + b]
            yield inside, number, GAP_WEIGHT ** (a + b - 2)


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code, word and sentence of each letter, and the first sentence of each text.

    Sentences end at line breaks, and at punctuation before white space.
    """
    codes, space = _CODES[data], _SPACE[data]
    for first, more in _SYMBOLS.items():
        for k in range(more + 1):
            codes[np.flatnonzero(data == first) + k] = 0
    starts = np.zeros(len(data) + 1, np.int64)
    starts[:-1] = data == 10
    starts[1:-1] |= space[1:] & _STOPS[data[:-1]]
    starts[offsets] = 1
    sentence = np.cumsum(starts)
    at = np.flatnonzero(codes)
    own, gaps = sentence[at], np.cumsum(space)[at]
    begins = np.diff(gaps, prepend=-1) + np.diff(own, prepend=-1) > 0
    # words of one character, which can have several bytes
    word = np.cumsum(begins) - 1
    single = np.bincount(word, data[at] >> 6 != 2) == 1
    heads = np.flatnonzero(begins)[1:]
    begins[heads[single[1:] & single[:-1] & (own[heads] == own[heads - 1])]] = False
    return codes[at], np.cumsum(begins), own, sentence[offsets]


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of the texts and where each starts, ``BATCH_TEXTS`` at a time."""
    for i in range(0, len(column), BATCH_TEXTS):
        data, offsets = text_bytes(column.slice(i, BATCH_TEXTS))
        yield data[int(offsets[0]) : int(offsets[-1])], offsets - offsets[0]


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentence, number and weighted count of each distinct subsequence, in order;
    counts are scaled so that long or repetitive sentences weigh no more than
    others. Then the first sentence of each text."""
    codes, words, sentence, edges = _letters(data, offsets)
    keys, weights = [np.empty(0, np.int64)], []
    for places, numbers, weight in _subsequences(codes, words):
        keys.append((sentence[places] * _LETTERS**3 + numbers) * len(_GAPS) + len(weights))
        weights.append(weight)
    found = np.sort(np.concatenate(keys))
    distinct = found // len(_GAPS)
    firsts = np.flatnonzero(np.diff(distinct, prepend=-1))
    values = np.add.reduceat(np.array(weights)[found % len(_GAPS)], firsts) if len(found) else np.empty(0)
    rows, numbers = np.divmod(distinct[firsts], _LETTERS**3)
    values /= np.sqrt(1 + np.bincount(rows, values**2, 1))[rows]
    return rows, numbers, values.astype(np.float32), edges


def sentence_scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The highest sentence score of each text, 0 at least."""
    out = []
    for data, offsets in _slices(column):
        rows, numbers, values, edges = _counts(data, offsets)
        scores = np.bincount(rows, weights[numbers] * values, int(edges[-1]) + 1)
        out += [scores[a:b].max(initial=0.0) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.array(out)


def _machine(x: np.ndarray, labels: np.ndarray, used: np.ndarray, turns: int = 200) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, both classes weighing
    the same) on the ``used`` rows; the last column of ``x`` is 1, its weight the offset."""
    bad, clean = used & (labels > 0), used & (labels < 0)
    cost = (bad * (0.5 / max(bad.sum(), 1)) + clean * (0.5 / max(clean.sum(), 1))).astype(np.float32)
    w, momentum = np.zeros(x.shape[1], np.float32), np.float32(0)
    spread = sum(x[i : i + 4096].T @ (x[i : i + 4096] * cost[i : i + 4096, None]) for i in range(0, len(x), 4096))
    step = np.float32(1.0 / (2 * np.linalg.eigvalsh(spread)[-1] + 1e-5))
    for _ in range(turns):
        ahead = w + np.float32(0.9) * momentum
        slack = np.maximum(0, 1 - labels * (x @ ahead))
        new = ahead - step * (-2 * (x.T @ (cost * labels * slack)) + np.float32(1e-5) * ahead)
        momentum, w = new - w, new
    return w


def _subsequence_counts(word: str, dims: int) -> np.ndarray:
    """A word's weighted subsequence counts, scaled to length 1."""
    out = np.zeros(dims, np.float32)
    codes = _CODES[np.frombuffer(word.encode(), np.uint8)]
    for _, numbers, weight in _subsequences(codes, np.zeros(len(codes))):
        np.add.at(out, numbers, weight)
    return out / max(float(np.linalg.norm(out)), 1e-6)


def _landmarks(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words of the sample: half those most typical of toxic documents, half
    the most frequent others."""
    counts = (Counter(), Counter())
    for text, guilty in zip(texts, toxic, strict=True):
        counts[int(guilty)].update({w for w in _WORD.findall(text.lower()) if len(w) > 3})
    clean, bad = counts
    share = len(texts) / max(toxic.sum(), 1) - 1
    typical = sorted(bad, key=lambda w: (clean[w] / share - bad[w], w))[: LANDMARKS // 2]
    frequent = sorted(clean, key=lambda w: (-clean[w], w))
    return typical + [w for w in frequent if w not in typical][: LANDMARKS // 2]


def _points(data: np.ndarray, offsets: np.ndarray, project: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence with subsequences as a point (with a last column of 1), and
    the text it is from."""
    rows, numbers, values, edges = _counts(data, offsets)
    full, starts = np.unique(rows, return_index=True)
    points = np.ones((len(full), project.shape[1] + 1), np.float32)
    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(rows)], strict=True)):
        points[i, :-1] = values[a:b] @ project[numbers[a:b]]
    return points, np.searchsorted(edges, full, "right") - 1


def _trained(points: np.ndarray, labels: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The machine that keeps only the highest sentence of each toxic document."""
    used = np.ones(len(points), bool)
    for _ in range(4):
        machine = _machine(points, labels, used)
        # sentences by document, the highest score first
        order = np.lexsort((-(points @ machine), owner))
        used = labels < 0
        used[order[np.flatnonzero(np.diff(owner[order], prepend=-1))]] = True
    return machine


def train(texts: list[str], toxic: np.ndarray, share: float) -> tuple[np.ndarray, float, float]:
    """Weights by subsequence, and slope and offset of the probability; ``share``
    is that of toxic documents among all, of which the texts are a sample."""
    column, dims = pa.array(texts, pa.large_string()), _LETTERS**3
    landmark = np.stack([_subsequence_counts(word, dims) for word in _landmarks(texts, toxic)])
    values, vectors = np.linalg.eigh(landmark @ landmark.T)
    strong = values > 1e-4 * values[-1]
    basis = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
    project = (basis.T @ landmark).T
    parts = [_points(data, offsets, project) for data, offsets in _slices(column)]
    points = np.concatenate([p for p, _ in parts])
    owner = np.concatenate([o + i * BATCH_TEXTS for i, (_, o) in enumerate(parts)])
    del parts
    guilty = toxic[owner] > 0
    labels = np.where(guilty, 1.0, -1.0).astype(np.float32)
    weights = project @ _trained(points, labels, owner)[:-1]
    top = np.zeros(len(texts))
    for fold in range(FOLDS):
        others = owner % FOLDS != fold
        if 0 < guilty[others].sum() < others.sum():
            machine = _trained(points[others], labels[others], owner[others])
            np.maximum.at(top, owner[~others], points[~others, :-1] @ machine[:-1])
    slope, offset, scale = 1.0, 0.0, top.std() or 1.0
    part = np.where(toxic > 0, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(toxic)
    for _ in range(5000):
        wrong = part * (1 / (1 + np.exp(-np.clip(slope * top / scale + offset, -30, 30))) - toxic)
        slope, offset = slope - 3 * (wrong @ top) / scale, offset - 3 * wrong.sum()
    return weights, slope / scale, offset


def _training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list, dict[bool, int]]:
    """At most ``TRAINING_DOCUMENTS`` texts of each class, and how many there are.

    Documents are chosen by the hashes of their texts; only the chosen texts travel.
    """
    known = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    hashed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"))
    hashes = stored(hashed.join(known, "doc_id"), "label-hashes")
    sizes = {r["toxic"]: r["count"] for r in hashes.groupBy("toxic").count().collect()}
    chosen = [hashes.where(F.col("toxic") == kind).orderBy("h", "doc_id").limit(TRAINING_DOCUMENTS) for kind in sizes]
    if not chosen:
        return [], sizes
    ids = stored(reduce(DataFrame.union, chosen).dropDuplicates(["doc_id", "h"]), "training-ids")
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where(F.xxhash64("text") == F.col("h"))
    return texts.dropDuplicates(["doc_id", "h"]).select("text", "toxic").orderBy("toxic", "h", "doc_id").collect(), sizes


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for all ``docs``; ``labels`` has ``(doc_id, toxic)`` for
    some of them."""
    sample, sizes = _training_sample(docs, labels)
    if len(sizes) == 2:
        toxic = np.array([float(r["toxic"]) for r in sample])
        weights, slope, offset = train([r["text"] for r in sample], toxic, sizes[True] / sum(sizes.values()))
    else:
        weights, slope, offset = np.zeros(_LETTERS**3), 1.0, -700.0
    weights = weights.astype(np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.clip(slope * sentence_scores(batch.column(1), weights) + offset, -700, 700)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-margin)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double")
