"""Removal of repeated lines against plain Python, on whole tables and made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from stagecraft.llm.lines import without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def expected(rows):
    """Texts and dropped lines; every pair of neighbouring lines and every long line
    is a run, and its first occurrence stays."""
    docs = {(i, text): [(n, x.strip(SPACE)) for n, x in enumerate(text.split("\n")) if x.strip(SPACE)] for i, text in rows if text is not None}
    runs = {}
    for (i, text), lines in docs.items():
        places = [(lines[k][1], lines[k + 1][1], lines[k][0], lines[k + 1][0]) for k in range(len(lines) - 1)]
        places += [(x, None, n, n) for n, x in lines if len([w for w in x.split(" ") if w]) >= 50]
        for one, other, start, end in places:
            runs.setdefault((one, other), []).append(((i is not None, i or 0), start, end, (i, text)))
    dropped = {}
    for places in runs.values():
        first = min(places, key=lambda p: p[:3])
        for place in places:
            if place is not first:
                lines = {n for n in place[1:3] if place[3] != first[3] or n > first[2]}
                dropped.setdefault(place[3], set()).update(lines)
    out = Counter()
    for i, text in rows:
        gone = dropped.get((i, text), set())
        left = text if text is None or not gone else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
        if not gone or left.strip(SPACE):
            out[i, left, len(gone)] += 1
    return out


def check(docs):
    got = Counter(tuple(r) for r in without_repeated_lines(docs).select("doc_id", "text", "n_lines_dropped").collect())
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert got == want and any(n for _, _, n in got)


def test_whole_table(spark, odd_dir):
    check(spark.read.parquet(f"{odd_dir}/documents.parquet"))


def test_made_up_rows(spark):
    """Few different lines, so runs overlap; column names clash with the operator's own."""
    rng = random.Random(7)
    long = " ".join(f"w{i}" for i in range(60))
    texts = ["\n".join(rng.choices(["a", "b", " b ", "c", "d", "e f", "", long], k=rng.randrange(9))) for _ in range(60)]
    rows = [(i, t, 1, "x") for i, t in enumerate([*texts, "a\na\na\na", None, "", long, long])]
    rows += [rows[5], (None, "z\ny\nx", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped int, n_lines_dropped string").repartition(3)
    check(docs)
    assert without_repeated_lines(docs).columns == ["doc_id", "text", "dropped", "n_lines_dropped"]


def test_first_occurrence_stays_whole(spark):
    rows = spark.createDataFrame([(1, "a\na\na\na")], "doc_id long, text string")
    assert without_repeated_lines(rows).first()["text"] == "a\na"
