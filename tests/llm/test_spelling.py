"""Spelling forms against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stagecraft.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("block_words", [50_000, 40])
def test_forms_of_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "SEARCHED_AT_ONCE", 70)
    rng = random.Random(6)
    words = ["".join(rng.choices("abàÿ", k=rng.choice([4, 5, 5, 6, 7, 9]))) for _ in range(700)] + ["b" * 3000, "b" * 2999]
    text = [w for w in words for _ in range(rng.choice([1, 3, 6, 12, 24, 50]))]
    rng.shuffle(text)
    texts = [" ".join(text[i : i + 500]) for i in range(0, len(text), 500)] + [None, "", "Éclair éclair-ECLAIR 12,eclair'eclair"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(4)
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = expected(Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(upper))))
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(r["root"] != (r["form"] or r["word"]) for r in got) > 5
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
