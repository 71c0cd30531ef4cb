"""Finding personal data with fixed patterns and boosted trees.

Fixed patterns give the base spans: e-mail and IP addresses, card numbers that
pass their checksum, and phone numbers. They miss what is mistyped or written
another way. So generous patterns propose further candidates, which may overlap:
anything like an address, long runs of digits, and within a run all neighbouring
groups of digits, as two numbers can stand side by side. Gradient-boosted trees
judge a candidate by its format and its surroundings. They learn from the
candidates of all documents, labelled by whether a base pattern holds for them,
without seeing what makes those certain (the checksum, the plus sign). Candidates
that look the same are one example, weighted by their number. A quarter of the
examples is held out. On these the lowest score is found above which at least
``LEAST_PRECISION`` are personal data, and candidates above it are added to the base spans. They are sought in the text
between base spans; of those that overlap, the one with the highest score is taken.

Defined results: a NULL or empty text has no spans; equal rows get equal spans; an
empty table, or one without examples of both kinds, only uses the base patterns.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import stored

KINDS = ("email", "ip", "card", "phone", "other")

LEAST_PRECISION = 0.95

#: Digits of the longest personal numbers (bank accounts). Longer runs are proposed
#: whole, and in parts of up to this many.
MOST_DIGITS = 34

_PATTERNS = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), "@"),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), "."),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), ""),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), "+"),
}
_CANDIDATE = re.compile(r"[+(]?[0-9][0-9 ().-]{5,}[0-9]|\S+(?:@| ?[(\[] ?at ?[)\]] ?)\S+")
_DIGIT = re.compile(r"[0-9]")
_GROUP = re.compile(r"[0-9]+")
_LETTER = re.compile(r"[^\W\d_]")

#: Characters of the shortest number that is proposed, as in ``_CANDIDATE``.
LEAST_LENGTH = 7


def _passes_checksum(digits: str) -> bool:
    """The Luhn checksum: from the right, every second digit counts double."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in parts)
    digits = "".join(_GROUP.findall(found))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_checksum(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _is_card(found: str) -> bool:
    return _PATTERNS["card"][0].fullmatch(found) is not None and _holds("card", found)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` in code points, sorted; ``kind`` indexes ``KINDS``."""
    spans = []
    if _DIGIT.search(text) or "@" in text:
        for n, (kind, (pattern, needed)) in enumerate(_PATTERNS.items()):
            if needed in text:
                spans += [(n, m.start(), m.end()) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return spans


def _proposed(text: str, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end)`` of each candidate, and the digits before and after it in
    the same run."""
    for m in _CANDIDATE.finditer(text, start, end):
        yield m.start(), m.end(), 0, 0
        groups = [g.span() for g in _GROUP.finditer(text, *m.span())] if "@" not in m[0] and not _LETTER.search(m[0]) else []
        ends = [0, *accumulate(b - a for a, b in groups)]
        for i, (a, _) in enumerate(groups):
            # an opening sign belongs to the first group after it
            a -= a > m.start() and text[a - 1] in "+("
            for j in range(i, len(groups)):
                if ends[j + 1] - ends[i] > MOST_DIGITS:
                    break
                b = groups[j][1]
                if b - a >= LEAST_LENGTH and (a, b) != m.span():
                    yield a, b, ends[i], ends[-1] - ends[j + 1]


def candidates(text: str, spans: Sequence[tuple[int, int, int]] = ()) -> list[tuple[int, int, list[float]]]:
    """``(start, end, features)`` of all outside ``spans`` that may be personal data."""
    out = []
    if _DIGIT.search(text) or "@" in text or " at" in text or "(at" in text or "[at" in text:
        at, free = 0, []
        for a, b in sorted((a, b) for _, a, b in spans):
            free.append((at, a))
            at = max(at, b)
        for start, end, ahead, behind in chain.from_iterable(_proposed(text, a, b) for a, b in [*free, (at, len(text))] if a < b):
            found, before, after = text[start:end], text[max(0, start - 12) : start], text[end : end + 2]
            groups = [len(g) for g in _GROUP.findall(found)]
            features = [
                len(found),
                sum(groups),
                len(groups),
                max(groups, default=0),
                sum(c.isalpha() for c in found),
                found.count("."),
                found.count("-") + found.count(" "),
                "(" in found,
                "@" in found,
                before[-1:].isalnum() or before[-1:] in ("-", ".", "_"),
                after[:1].isalnum(),
                before.rstrip()[-1:] in ("=", ":", '"', "#"),
                sum(c.isdigit() for c in before),
                ahead,
                behind,
            ]
            out.append((start, end, [float(x) for x in features]))
    return out


def best_apart(scored: list[tuple[float, int, int]]) -> list[tuple[int, int]]:
    """Of ``(score, start, end)`` the best that do not overlap, longer ones first
    among equals, sorted by place."""
    taken: list[tuple[int, int]] = []
    for _, a, b in sorted(scored, key=lambda x: (-x[0], x[1] - x[2], x[1])):
        at = bisect(taken, (a, b))
        if (at == 0 or taken[at - 1][1] <= a) and (at == len(taken) or b <= taken[at][0]):
            taken.insert(at, (a, b))
    return taken


def _trees(model) -> list[tuple[float, list[tuple[int, float, int, int, float]]]]:
    """Each tree's weight and nodes ``(feature, threshold, left, right, value)``;
    leaves have feature -1."""

    def flat(node, nodes):
        at = len(nodes)
        nodes.append(None)
        if node.getClass().getSimpleName() == "LeafNode":
            nodes[at] = (-1, 0.0, -1, -1, node.prediction())
        else:
            left, right = flat(node.leftChild(), nodes), flat(node.rightChild(), nodes)
            nodes[at] = (node.split().featureIndex(), node.split().threshold(), left, right, 0.0)
        return at

    out = []
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        nodes: list = []
        flat(tree._call_java("rootNode"), nodes)
        out.append((weight, nodes))
    return out


def score(features: list[float], trees) -> float:
    """The boosted margin; higher is more likely personal data."""
    total = 0.0
    for weight, nodes in trees:
        at = 0
        while nodes[at][0] >= 0:
            feature, threshold, left, right, _ = nodes[at]
            at = left if features[feature] <= threshold else right
        total += weight * nodes[at][4]
    return total


def grade(margin: float) -> int:
    """The margin in whole thousandths, in which the least one is sought."""
    return floor(1000 * margin)


def learned_judge(docs: DataFrame, text: str = "text") -> tuple[list, int]:
    """The trees and the least grade; no trees if there is nothing to learn."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for value in batch.column(0).to_pylist():
                base = sorted({(a, b) for _, a, b in base_spans(value)})
                exact = set(base)
                for start, end, features in candidates(value):
                    rows.append(features)
                    if "@" in value[start:end]:
                        held = any(b <= end for _, b in base[bisect(base, (start,)) : bisect(base, (end,))])
                    else:
                        held = (start, end) in exact
                    # a card number beside another one is no base span, but passes its checksum
                    labels.append(float(held or _is_card(value[start:end])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["features", "label"]
            )

    found = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(examples, "features array<double>, label double")
    found = stored(found.groupBy("features", "label").agg(F.count("*").cast("double").alias("n")), "span-examples")
    found = found.withColumn("held_out", F.pmod(F.xxhash64("features"), F.lit(4)) == 0)
    training = found.where("not held_out").select(array_to_vector("features").alias("features"), "label", "n")
    if training.select("label").distinct().count() < 2:
        return [], 0
    trees = _trees(GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="n").fit(training))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = [grade(score(features, trees)) for features in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(grades, pa.int64()), *batch.columns[1:]], ["grade", "label", "n"])

    judged = found.where("held_out").select("features", "label", "n").mapInArrow(graded, "grade long, label double, n double")
    # scores lie between -5 and 5, so there are at most 10,000 grades
    grades = judged.groupBy("grade").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect()
    grades.sort(key=lambda r: -r["grade"])
    shares = np.cumsum([r["right"] for r in grades]) / np.cumsum([r["n"] for r in grades])
    good = [r["grade"] for r, share in zip(grades, shares, strict=True) if share >= LEAST_PRECISION]
    return (trees, good[-1]) if good else ([], 0)


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, added)`` per document: arrays of ``(kind, start, end)``."""
    trees, least = learned_judge(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            base, added = [], []
            for value in batch.column(1).to_pylist():
                spans = base_spans(value or "")
                base.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans])
                judged = [(score(f, trees), a, b) for a, b, f in candidates(value or "", spans)] if trees else []
                more = best_apart([x for x in judged if grade(x[0]) >= least])
                added.append([{"kind": "other", "start": a, "end": b} for a, b in more])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, span), pa.array(added, span)], ["doc_id", "base", "added"])

    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, base {span}, added {span}")


def span_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, the base spans as a digest, and all spans as text."""

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS[:4]]
    return personal_spans(docs).select(
        "doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans")
    )
