"""Hard negatives against scores of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import hard_negatives as hn


def expected(rows, is_anchor, n=5):
    usable = {}
    for vec_id, label, vector in rows:
        if vec_id is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (label, anchor) in usable.items():
        if not is_anchor(a):
            continue
        scores = [(-sum(x * y for x, y in zip(anchor, v)), i, other) for i, (other, v) in usable.items() if i != a]
        scores.sort()
        for minus, positive, _ in [s for s in scores if s[2] == label][:n]:
            fits = [s for s in scores if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus]
            out |= {(a, positive, rank, i, -minus, -m) for rank, (m, i, _) in enumerate(fits[:n], 1)}
    return out


@pytest.mark.parametrize("tree_rows, block", [(16_384, 16_384), (300, 7)])
def test_negatives_of_all_pairs(spark, monkeypatch, tree_rows, block):
    monkeypatch.setattr(hn, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hn, "LEAF_ROWS", 20)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(1500):
        centre = rng.choice(centres)
        spread = 0 if i % 3 == 0 else 0.2
        rows.append((i, rng.choice([0, 0, 1, 2]), [float(single(c + rng.gauss(0, spread) if spread else c)) for c in centre]))
    rows += [(2000, None, [1.0] * 6), (2001, 1, None), (2002, 1, [1.0, None]), (2003, 1, [math.nan] * 6), (2004, 1, [math.inf] * 6)]
    rows += [(2010, 0, []), (2020, 1, [3.0]), (2030, 2, [0.5] * 9), (None, 1, [1.0] * 6), (2040, 77, [1.0] * 6)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(5)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and set(map(tuple, got)) == want
    if block == 7:
        twice = hn.hard_negatives(df.union(df), F.col("vec_id") % 10 == 0)
        assert set(map(tuple, twice.collect())) == want
        assert hn.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def single(x):
    """``x`` in the precision of the table."""
    return struct.unpack("f", struct.pack("f", x))[0]


def test_bounds_skip_distant_nodes(monkeypatch):
    """Few leaves of a clustered table are scored."""
    import numpy as np
    import pyarrow as pa

    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 8))
    vectors = np.repeat(centres, 250, 0) + random.normal(size=(10_000, 8)) / 100
    table = pa.table({"id": np.arange(10_000), "label": np.zeros(10_000, int), "vector": vectors.tolist(), "goals": pa.nulls(10_000, pa.list_(pa.int64()))})
    tree, best, scored = hn.CoverTree(table), hn.BestRows(table.slice(0, 1), 5), []
    score = best._score
    monkeypatch.setattr(best, "_score", lambda anchors, tree, members: (scored.append(len(members)), score(anchors, tree, members)))
    best.search(tree)
    assert 0 < sum(scored) < 2000
    exact = np.floor(256 * vectors) @ np.floor(256 * vectors[0])
    assert best.scores[0, 0].tolist() == sorted(exact[1:], reverse=True)[:5]
