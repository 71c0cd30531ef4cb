"""Quality rules whose cutoffs follow the data.

Every document is measured once. Per language and source a mergeable KLL
quantile sketch holds the distribution of each measure; a document is
rejected when a measure lies far outside the bulk of its own group (beyond the
upper quartile plus a multiple of the quartile range). So a source that is
naturally rich in symbols is held to its own standard, and a source without
outliers loses nothing. Groups with few documents use their language's merged
sketch, or that of the whole table.

Two fixed rules apply before: documents under ``MIN_WORDS`` words, and those
in which more than half of the words lie in repeated three-word windows.

Defined results: a NULL or empty text has no words and is rejected; NULL
languages and sources form groups of their own; equal rows get equal verdicts;
an empty table gives an empty result; other columns pass through, and a column
that carries the name of a measure is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import word_array

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Least documents for a group's own cutoffs.
MIN_GROUP = 200

#: Quartile ranges above the upper quartile at which a measure is an outlier.
FENCE = 4.0

#: Measure and the least distance of its cutoff from the upper quartile. All
#: are shares of the words or lines, but for the mean length of a word.
MEASURES = {
    "symbol_share": 0.1,
    "capital_share": 0.15,
    "repeat_share": 0.35,
    "duplicate_line_share": 0.4,
    "word_length": 4.0,
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _window_hashes(words: Column) -> Column:
    """64-bit hash of each window of three consecutive words."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )
    return F.when(F.size(words) >= 3, windows).otherwise(F.array().cast("array<bigint>"))


def _covered(ordered: Column) -> Column:
    """Number of words under the windows that share their hash with another.

    ``ordered`` holds the windows ``(h, i)`` by hash, so equal ones are neighbours.
    It is only built for documents in which two hashes agree.
    """
    shared = F.filter(
        ordered,
        lambda x, j: ((j > 0) & (F.get(ordered, j - 1)["h"] == x["h"]))
        | F.coalesce(F.get(ordered, j + 1)["h"] == x["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(shared, lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts (long) named in ``COUNTS`` and the shares."""
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.drop(*COUNTS, *MEASURES).withColumn("_words", word_array(F.col(text)))
    out = out.withColumns(
        {
            "_windows": _window_hashes(F.col("_words")),
            "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    out = out.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.col("_ordered").isNull(), F.lit(0))
            .otherwise(_covered(F.col("_ordered")))
            .cast("long"),
            "_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")),
            "_n_lines": F.size("_lines"),
        }
    )
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    out = out.withColumns(
        {
            "symbol_share": F.col("n_symbols") / words,
            "capital_share": F.col("_capitals") / chars,
            "repeat_share": F.col("n_repeat_words") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
            "word_length": F.col("word_chars") / words,
        }
    )
    return out.drop("_words", "_windows", "_lines", "_ordered", "_capitals", "_n_lines")


def cutoffs(rows: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``(lang, source, limit_<measure>...)``, one row per group of measured rows."""
    sketches = stored(
        rows.where(F.col("n_words") >= MIN_WORDS)
        .groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.groupBy(F.lit(1).alias("one")).agg(*merged)

    def fences(sketch: DataFrame, prefix: str, *keys: str) -> DataFrame:
        def fence(measure: str, least: float) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
            return high + F.greatest(FENCE * (high - low), F.lit(least))

        return sketch.select(
            *[F.col(k).alias(f"{prefix}_{k}") for k in keys],
            F.struct(*[fence(m, least).alias(m) for m, least in MEASURES.items()]).alias(prefix),
            (F.col("n") >= MIN_GROUP).alias(f"{prefix}_enough"),
        )

    own, wider, widest = fences(sketches, "own", "lang", "source"), fences(by_lang, "wider", "lang"), fences(overall, "widest", "one")
    joined = own.join(wider, own["own_lang"].eqNullSafe(wider["wider_lang"])).join(widest, F.lit(1) == widest["widest_one"])
    chosen = F.when(F.col("own_enough"), F.col("own")).when(F.col("wider_enough"), F.col("wider")).otherwise(F.col("widest"))
    limits = joined.select(F.col("own_lang").alias("_lang"), F.col("own_source").alias("_source"), chosen.alias("_limits"))
    return stored(limits, "quality-cutoffs")


def judged(rows: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Measured ``rows`` with ``base_failed`` and ``kept`` (both boolean)."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    outlier = reduce(
        Column.__or__, [F.coalesce(F.col(m) > F.col("_limits")[m], F.lit(False)) for m in MEASURES]
    )
    joined = rows.drop("base_failed", "kept").join(
        limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left"
    )
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~outlier}).drop("_lang", "_source", "_limits")


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document, without its text."""
    rows = stored(measured(docs).drop("text"), "quality-measures")
    return judged(rows, cutoffs(rows))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``.

    Verdicts are stored under the id and the hash of the text, and then select
    the rows.
    """
    rows = docs.select("doc_id", "text", "lang", "source").withColumn("_body", F.xxhash64("text"))
    verdicts = stored(measured(rows).drop("text"), "quality-measures")
    good = stored(judged(verdicts, cutoffs(verdicts)).where("kept").select(F.col("doc_id").alias("_id"), "_body"), "good-documents")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_body"))
    return docs.join(good, same, "left_semi")
