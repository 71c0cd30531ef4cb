"""Fingerprint reports against plain Python: edited texts, order and likeness."""

from __future__ import annotations

import hashlib
import re

from stagecraft.llm.fingerprints import fingerprint_report


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def containment(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / min(len(a), len(b)) if a and b else float(a == b)


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    texts = [(r["doc_id"], r["text"] or "") for r in docs.orderBy("doc_id", ascending=False).collect()]
    got = {r["doc_id"]: r for r in fingerprint_report(docs).collect()}
    assert len(got) == len(texts)
    errors, by_text = [], {}
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        row, third = got[doc_id], len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        errors.append(abs(row["near_edited"] - containment(text, edited)))
        errors.append(abs(row["near_next"] - containment(text, after)))
    assert sum(errors) / len(errors) < 0.02 and sorted(errors)[int(0.99 * len(errors))] < 0.2


def test_ends_of_a_table(spark):
    rows = [(None, "no id", 1), (3, "a b c d e f", 1), (3, "a b c d e f", 1), (1, None, 1)]
    got = fingerprint_report(spark.createDataFrame(rows, "doc_id int, text string, own int")).collect()
    assert sorted((r["n_chars"], r["near_next"]) for r in got) == [(0, 0.0), (5, 0.0), (11, 0.0), (11, 1.0)]
    one = fingerprint_report(spark.createDataFrame(rows[1:2], "doc_id int, text string, own int")).collect()
    assert [r["near_next"] for r in one] == [1.0]
