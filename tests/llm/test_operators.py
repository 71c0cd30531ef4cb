"""The corpus operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagecraft.llm import fingerprints, lines, minhash, mixing, packing, personal_data, quality, substrings, token_files, toxicity
from stagecraft.llm.jobs import tokenizer_file
from stagecraft.llm.scratch import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, odd rows. ``n_words``
    clashes with a column that operators add."""
    random = np.random.default_rng(5)
    letters = random.choice(list("abcdefgh"), (12, 10, 12, 5))
    texts = ["\n".join(" ".join("".join(word) for word in line) for line in text) for text in letters]
    near = texts[0].split(" ")
    near[50] = "changed"
    passage = "\n".join(texts[1].split("\n")[2:7])
    texts += [texts[0], " ".join(near), texts[2] + "\n" + passage, passage + "\nend.", None, "", " \n\t", "one", "x " * 3000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None)], SCHEMA).coalesce(3).cache()
    yield table
    table.unpersist(blocking=True)


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_near_duplicates(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(docs).collect() if r["doc_id"] is not None}
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = words((r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_few_pairs_of_heavily_edited_copies_are_compared(spark, monkeypatch):
    # made-up copies of one text, edited in different places: hardly any two are similar enough
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for copy in range(240):
        edited = list(base)
        for at in random.choice(30, 4, replace=False) * 5:
            edited[at] = f"copy{copy}at{at}"
        texts.append(edited)
    sets = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    root = list(range(240))
    for a in range(240):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    compared, confirmed = [], minhash._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(table).collect()} == dict(enumerate(root))
    assert sum(compared) < 10 * 240


def test_nodes_with_many_common_bands_have_few_links(spark, monkeypatch):
    # three families; each node has its family's ten shingles and one of its own
    random = np.random.default_rng(4)
    crowd = [(1000 * (node % 3) + int(band), node) for node in range(300) for band in random.choice(200, 20, replace=False)]
    sets = [(node, [0], [*range(100 * (node % 3), 100 * (node % 3) + 10), 1000 + node]) for node in range(300)]
    followed, components = [], minhash.components

    def counted(links):
        followed.append(links.count())
        return components(links)

    monkeypatch.setattr(minhash, "components", counted)
    found = minhash._differences(
        spark.createDataFrame(crowd, "band long, node long"),
        spark.createDataFrame(sets, "node long, sketch array<long>, shingles array<long>"),
    )
    assert sorted((r["node"], r["differ"]) for r in found.collect()) == [(node, 1) for node in range(300)]
    assert sum(followed) < 2 * 300


def test_one_near_duplicate_stays(docs):
    left = Counter(r["doc_id"] for r in minhash.without_near_duplicates(docs).collect())
    assert left[0] == 1 and left[3] == 1 and 12 not in left and 13 not in left


def check_substrings(docs):
    rows = docs.collect()
    seen = Counter(tuple(words(r["text"])[i : i + 35]) for r in rows for i in range(len(words(r["text"])) - 34))
    expected = Counter()
    for r in rows:
        w = words(r["text"])
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[r["doc_id"], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, substrings.without_repeats(docs).collect())) == expected


def test_repeated_substrings(docs):
    check_substrings(docs)


def test_repeated_substrings_with_odd_ids(spark):
    """Made-up texts whose ids are missing, repeated, or shared by different texts."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(90)) for name in "abcd")
    shared = " ".join(a.split()[20:60])
    rows = [(None, a), (None, a), (1, a), (1, f"{b} {shared}"), (2, c), (2, c), (3, f"{d} {c} {d}"), (3, None), (None, None), (4, "")]
    check_substrings(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))


def test_texts_are_shuffled_twice_to_find_repeated_substrings(docs, monkeypatch, capsys):
    """Once to compare those that may repeat something, once to cut the repeats."""
    plain = docs.sparkSession.createDataFrame(docs.collect(), SCHEMA)
    stored = substrings.stored

    def explained(df, name):
        df.explain("formatted")
        return stored(df, name)

    monkeypatch.setattr(substrings, "stored", explained)
    docs.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        substrings.without_repeats(plain).explain("formatted")
    finally:
        docs.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\btext#", capsys.readouterr().out)) == 2


def test_repeated_lines(docs):
    got = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    by_id = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert got[0] == by_id[0] and 12 not in got
    assert 14 not in got and got[2] == by_id[2]
    assert got[15] == "end." and got[16] is None and got[17] == ""


def test_repeated_long_line(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))
    texts = [f"a\n{long}\nb", f"c\n {long}\nd", long, short, short, f"{long}\ne\n{long}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines_dropped"]) for r in lines.without_repeated_lines(rows).collect()}
    assert got == {0: (texts[0], 0), 1: ("c\nd", 1), 3: (short, 0), 4: (short, 0), 5: ("e", 2)}


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    model = tokenizer_file("byte_bpe_50k.json")
    index = token_files.write_tokens(docs, scratch_path(spark, "tokens"), model, 2)
    tokenizer, at = Tokenizer.from_str(model), 0
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    report = sorted(token_files.token_report(index).collect(), key=lambda r: r["start"])
    ids = {r["doc_id"]: np.frombuffer(r["ids"], np.uint32).tolist() for r in token_files.read_tokens(index.where("doc_id in (1, 16)")).collect()}
    assert ids == {i: [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2] for i in (1, 16)}
    for r in report:
        assert (r["start"], r["n_tokens"]) == (at, len(tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids) + 1)
        at += r["n_tokens"]


def test_token_report_reads_and_sums_in_one_pass(spark, docs):
    index = token_files.write_tokens(docs, scratch_path(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), 2)
    plan = token_files.token_report(index)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_packing_is_gapless(docs):
    rows = packing.packed(packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), 0)).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}


def test_mix_meets_targets(docs):
    rows = mixing.mixed_documents(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mixed_documents(docs).collect()), key=str)


def test_fingerprints(docs):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_report(docs).collect()}
    assert rows[0]["fingerprint"] == rows[12]["fingerprint"] != rows[1]["fingerprint"]
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    third = len(texts[5]) // 3
    edited = texts[5][: len(texts[5]) - third] + texts[4][:third]
    assert rows[5]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[16]["fingerprint"] == "" and rows[5]["near_edited"] > rows[5]["near_next"]


def test_short_text_inside_a_long_one(spark):
    long = [f"w{i}" for i in range(600)]
    rows = [(n, " ".join(long[i : i + 4 + n]), " ".join(long)) for n in range(1, 21) for i in range(0, 570, 7)]
    both = spark.createDataFrame(rows, "n int, short string, long string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(both, "short", "x"), "long", "y")
    got = both.select("n", (both["x"][0] < 0).alias("sampled"), fingerprints.likeness(both["x"], both["y"]).alias("likeness")).collect()
    # found exactly where one of the n shingles is in the kept half of all hashes
    assert all(r["likeness"] == float(r["sampled"]) for r in got)
    missed = Counter(r["n"] for r in got if not r["likeness"])
    assert all(missed[n] / 82 < 2.0**-n + 0.15 for n in range(1, 21)) and not any(missed[n] for n in range(12, 21))


def test_toxicity_from_tables(spark):
    # made-up labelled texts
    rows = [(i, f"Kamel rensa lake {i}. " + ("You idiot." if i % 2 else "Maren."), i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(labelled, labelled).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in scores) and len(scores) == 60


def test_quality_counts(docs):
    rows = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    assert rows[20]["n_repeat_words"] == rows[20]["n_words"] == 3000 and rows[20]["base_failed"]
    assert rows[1]["kept"] and not rows[16]["kept"] and rows[1]["word_chars"] == 600


def test_personal_data():
    # made-up addresses and numbers
    text = "a.b@mail.example.com 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111111111111112 +1 (234) 555-0000"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.base_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.25"),
        ("phone", "+1 (234) 555-0000"),
    ]


def test_addresses_with_many_zeros():
    # made-up addresses
    zeros = "0" * 5000
    assert [text for text in (f"{zeros}.1.2.3", f"1.2.3.{zeros}9", f"1.2.3.{zeros}256") if personal_data.base_spans(text)] == [
        f"{zeros}.1.2.3",
        f"1.2.3.{zeros}9",
    ]


def test_neighbouring_numbers_are_proposed_singly():
    # made-up addresses and numbers
    text = "10.0.0.25 555 123 4567 and 4111 1111 1111 1111 5500 0000 0000 0004"
    found = {text[a:b] for a, b, _ in personal_data.candidates(text, personal_data.base_spans(text))}
    assert {"555 123 4567", "4111 1111 1111 1111", "5500 0000 0000 0004"} <= found
    assert not any("0.25" in x for x in found)
    assert personal_data.best_apart([(1.0, 0, 9), (2.0, 5, 12), (1.0, 12, 20), (0.5, 0, 5)]) == [(0, 5), (5, 12), (12, 20)]


def test_neighbouring_cards_are_found(spark):
    # made-up card numbers that pass the checksum, alone and in pairs, and others that do not
    def card(n):
        digits = f"4{n * 7919 % 10**14:014d}"
        return next(digits + str(c) for c in range(10) if personal_data._passes_checksum(digits + str(c)))

    starts = ["7" * (i % 7 % 6) + " pay" for i in range(600)]
    texts = [f"{s} {card(i)} now" if i % 3 else f"{s} {card(i)} {card(i + 1)} now, lot 20{i:03d} 4711" for i, s in enumerate(starts)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_spans(rows).where("doc_id % 3 = 0").collect():
        text = texts[r["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in r["added"]] == [word for word in text.split() if len(word) == 16]


def test_personal_data_is_learnt_from_every_document(spark):
    # made-up phone numbers, only in texts whose hashes are higher than those of all others
    texts = spark.range(18_000).select("id", F.concat(F.lit("case "), F.lpad(F.col("id").cast("string"), 9, "5")).alias("text"))
    number = F.concat(F.lit(" +46 70 123 45 67"), F.expr("repeat('1', int(id % 5))"))
    calls = texts.select("id", F.concat("text", F.lit(" "), F.expr("repeat('x', int(id % 7))"), number).alias("text"))
    rows = texts.where(F.xxhash64("text") < 0).union(calls.where(F.xxhash64("text") > 0))
    trees, _ = personal_data.learned_judge(rows)
    assert trees


def toxic_scores(texts):
    """Scores by a machine trained on made-up texts; half of them end in an insult."""
    random = np.random.default_rng(3)
    sentences = [" ".join("".join(w) for w in random.choice(list("aeklmnrs"), (8, 5))) + ". " for _ in range(40 * 30)]
    training = ["".join(sentences[i : i + 30]) + ("You idiot." if i % 60 else "") for i in range(0, len(sentences), 30)]
    weights, slope, offset = toxicity.train(training, np.array([float(t.endswith("idiot.")) for t in training]), 0.5)
    return slope * toxicity.sentence_scores(pa.array(texts), weights) + offset


def test_toxicity_learns_from_whole_texts():
    insult, clean = toxic_scores(["Such an idiot.", "Kamel rensa lake."])
    assert insult > 0 > clean


def test_toxicity_sees_through_disguises():
    # made-up disguises of the insult that was trained on
    disguised = ["i.d.i.o.t", "i*d*i*o*t", "i d i o t", "id*iot", "i.d.i.o.t!", "i·d·i·o·t", "i - d - i - o - t", "1d1i1o1t, i1d1i1o1t"]
    assert min(toxic_scores([f"Kamel {word} lake." for word in disguised])) > 0
    assert max(toxic_scores(["Kamel id. Io. T lake.", "Rensa 3.5 lake", "", None])) < 0


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = tokenizer_file("word_bpe_49k.json")
    for result in (
        minhash.near_duplicates(none),
        lines.without_repeated_lines(none),
        substrings.without_repeats(none),
        mixing.mixed_documents(none),
        quality.quality_report(none),
        fingerprints.fingerprint_report(none),
        personal_data.span_report(none),
        packing.packed(packing.pieces(none, model, 0)),
    ):
        assert result.count() == 0


def test_pipeline(spark):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert rows.count() > 0 and rows.where("offset + length > 2048").isEmpty()
