"""Order-preserving packing: least-cost cuts by brute force, ids by plain encoding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stagecraft.llm import ordered_packing
from stagecraft.llm.jobs import tokenizer_file

MODEL = tokenizer_file("byte_bpe_50k.json")


def padding(length, size):
    return 0 if length >= 256 and length & (length - 1) == 0 else size - length


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(60):
        places = [0]
        for _ in range(rng.randrange(1, 90)):
            places.append(places[-1] + rng.choice([1, 16, 64, 100, 156, 256, 700, 1024]))
        penalties = [rng.choice([0, 0, 16, 64]) for _ in places]
        cost = [0] + [10**9] * (len(places) - 1)
        for end in range(1, len(places)):
            lengths = [(i, places[end] - places[i]) for i in range(end)]
            cost[end] = penalties[end] + min(cost[i] + padding(n, 1024) for i, n in lengths if n <= 1024)
        cuts = ordered_packing.best_cuts(places, penalties, 1024)
        lengths = np.diff([0, *(places[c] for c in cuts)])
        assert cuts[-1] == len(places) - 1 and lengths.max() <= 1024
        assert sum(padding(int(n), 1024) for n in lengths) + sum(penalties[c] for c in cuts) == cost[-1]


def check_pieces(docs, texts, size=2048):
    """Every id lies in one piece, sequences have no gaps; returns their lengths."""
    tokenizer = Tokenizer.from_str(MODEL)
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in ordered_packing.packed_in_order(docs, MODEL, 1, size).collect():
        pieces[r["doc_id"]].append(r)
        filled[r["sequence_id"]].append((r["offset"], r["length"], r["doc_id"] if r["doc_id"] is not None else -1, r["start"]))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            part = ids[at : at + r["length"]]
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += r["length"]
        assert at == len(ids)
    order = []
    for sequence in sorted(filled):
        at = 0
        for offset, length, doc_id, start in sorted(filled[sequence]):
            assert offset == at and length > 0
            at += length
            order.append((doc_id, start))
        assert at <= size
    assert order == sorted(order)
    return [sum(p[1] for p in parts) for parts in filled.values()]


def test_pieces_of_a_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    lengths = check_pieces(docs, {r["doc_id"]: r["text"] for r in docs.collect()})
    assert sum(padding(n, 2048) for n in lengths) < 0.02 * sum(lengths)


def test_pieces_of_odd_rows(spark, monkeypatch):
    """Made-up texts: no sentence marks, one very long word, special tokens written out."""
    monkeypatch.setattr(ordered_packing, "STRETCH_TOKENS", 4096)
    texts = {
        1: None,
        2: "",
        3: "word " * 50_000,
        4: "x" * 300_000,
        5: "A sentence. <|endoftext|> Another one! İ. İ, \n\n end",
        6: "好。" * 5000,
        None: "no id",
    }
    texts |= {i: "One short line of text. " * (i % 50) for i in range(7, 400)}
    rows = [(i, t, "clash", 0) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, offset string, length int")
    check_pieces(docs, texts)
    check_pieces(docs, texts, 256)
    assert ordered_packing.packed_in_order(docs.limit(0), MODEL, 1).count() == 0
    repeated = ordered_packing.packed_in_order(docs.where("doc_id = 3").union(docs.where("doc_id = 3")), MODEL, 1)
    assert repeated.groupBy().sum("length").first()[0] == 2 * (len(Tokenizer.from_str(MODEL).encode(texts[3]).ids) + 1)


def test_part_wise_ids_equal_plain_encoding():
    from stagecraft.llm.tokenizing import PartIds

    rng = random.Random(8)
    signs = ["İ", ".", ",", " ", "\n", "a", "B", "é", "<|endoftext|>", "1", "'s", "ß", "́", "好", "\x1c", "  ", "\n", "$&", "!", "'", "é\n", "A.\nB", "\0", "\u2028"]
    for name, joined in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        model = tokenizer_file(name)
        plain, parts = Tokenizer.from_str(model), PartIds(model, joined)
        for _ in range(20_000):
            text = "".join(rng.choices(signs, k=rng.randrange(11)))
            assert np.frombuffer(parts(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
