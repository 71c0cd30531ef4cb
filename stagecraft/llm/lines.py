"""Removal of repeated runs of lines.

A run of lines that already stood earlier in the corpus is deleted; its first
occurrence stays. A run has several lines or one long line, as a line often holds
a whole paragraph. Runs are found by winnowing: of every two neighbouring lines the
one with the smaller hash is selected as a fingerprint, so any two copies of a run
select the same lines, and every pair of neighbours belongs to one fingerprint.
Only fingerprints that occur at several places are looked at further. From there
the match is extended to the line before and the line after, and matches that
touch join into the full repeated run. Copies are never paired with each other:
each match looks up its first occurrence, found by an aggregate that combines
inside every task, so a passage in a third of all documents costs no more than
any other.

"Earlier" is by document id (NULL first), then by position. Lines are compared
without outer white space; blank lines are neither compared nor counted, and
are kept. Rows that repeat another row's id and text are one document: they
count once and are cut alike. A document left without any word is removed, unless it had none
before. A NULL text stays NULL. An empty table gives an empty result. Other
columns, whatever their names, are passed on; ``n_lines_dropped`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import word_count

#: Words from which on a single line is a run.
RUN_WORDS = 50

_SPACE = " \t\n\x0b\x0c\r"


def _line_hashes(text: Column, words: int) -> Column:
    """``(n, h, long)`` of each line that is not blank: its number from 0, its hash,
    and whether it has at least ``words`` words."""
    trimmed = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)))

    def line(x: Column, n: Column) -> Column:
        # words are counted only where there are bytes enough for them
        long = (F.octet_length(x) >= 2 * words - 1) & (word_count(x) >= words)
        return F.struct(n.alias("n"), F.when(x != "", F.xxhash64(x)).alias("h"), long.alias("long"))

    hashed = F.transform(trimmed, line)
    return F.filter(hashed, lambda x: x["h"].isNotNull())


def fingerprints(docs: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """``(doc_id, body, h, n, before, after, long)``: the selected lines.

    ``body`` is the 64-bit hash of the text and, with ``doc_id``, names the document.
    ``before`` and ``after`` are the neighbouring lines that the selected one stands
    for, else NULL.
    """
    lines = F.col("lines")

    def selected(x: Column, i: Column) -> Column:
        left, right = F.get(lines, i - 1), F.get(lines, i + 1)
        return F.struct(
            x["h"].alias("h"),
            x["n"].alias("n"),
            F.when(x["h"] <= left["h"], left).alias("before"),
            F.when(x["h"] < right["h"], right).alias("after"),
            x["long"].alias("long"),
        )

    chosen = F.filter(F.transform(lines, selected), lambda x: x["before"].isNotNull() | x["after"].isNotNull() | x["long"])
    hashed = _line_hashes(F.col("text"), words).alias("lines")
    keyed = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("body"), hashed)
    return keyed.select("doc_id", "body", F.inline(chosen))


def repeated_lines(docs: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """``(doc_id, body, dropped)``: the numbers of the lines to delete. Documents
    without repeated runs are left out."""
    selected = stored(fingerprints(docs, words), "line-fingerprints")
    # min and max of the places differ exactly where a fingerprint has two or more
    place = F.struct("doc_id", "body", "n")
    shared = selected.groupBy("h").agg(F.min(place).alias("a"), F.max(place).alias("z")).where("a != z")
    candidates = selected.join(shared.select("h"), "h", "left_semi")

    def match(found: Column, one: Column, other: Column, start: Column, end: Column) -> Column:
        return F.when(found, F.struct(F.xxhash64(one, other).alias("content"), start.alias("start"), end.alias("end")))

    h, n, before, after = (F.col(c) for c in ("h", "n", "before", "after"))
    extended = F.array(
        match(before.isNotNull(), before["h"], h, before["n"], n),
        match(after.isNotNull(), h, after["h"], n, after["n"]),
        match(F.col("long"), h, F.lit(None).cast("long"), n, n),
    )
    runs = candidates.select("doc_id", "body", F.inline(F.filter(extended, lambda x: x.isNotNull())))
    run = F.struct("doc_id", "body", "start", "end")
    first = runs.groupBy("content").agg(F.min(run).alias("first"), F.max(run).alias("last")).where("first != last")
    later = runs.join(first, "content").where(run != F.col("first"))
    # a line that ends the first occurrence can begin the next one, and stays
    same = F.struct("doc_id", "body").eqNullSafe(F.struct("first.doc_id", "first.body"))
    free = F.filter(F.array("start", "end"), lambda x: ~same | (x > F.col("first.end")))
    dropped = later.select("doc_id", "body", F.explode(free).alias("n")).groupBy("doc_id", "body")
    return dropped.agg(F.collect_set("n").alias("dropped"))


def without_repeated_lines(docs: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with shortened texts, and the column ``n_lines_dropped`` (long).

    Texts meet their cuts by a shuffle: the cuts grow with the corpus, so they are
    not broadcast.
    """
    cuts = stored(repeated_lines(docs, words), "line-cuts").hint("shuffle_merge")
    others = [c for c in docs.columns if c != "n_lines_dropped"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    joined = rows.join(cuts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("body")), "left")
    remaining = F.array_join(F.filter(F.split("text", "\n"), lambda x, n: ~F.array_contains("dropped", n)), "\n")
    changed = F.col("dropped").isNotNull()
    cut = joined.select(
        "row",
        F.when(changed, remaining).otherwise(F.col("text")).alias("text"),
        F.when(changed, F.size("dropped")).otherwise(F.lit(0)).cast("long").alias("n_lines_dropped"),
    )
    columns = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in others]
    with_words = (F.col("n_lines_dropped") == 0) | (F.btrim("text", F.lit(_SPACE)) != "")
    return cut.where(with_words).select(*columns, "n_lines_dropped")
