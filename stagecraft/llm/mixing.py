"""Mixing sources to target sizes by entropy balancing.

Each source gets a target number of words. Among all document rates that meet
it, those closest to 1 in relative entropy are ``exp(t * size)``, at most
``MAX_COPIES``, with one tilt ``t`` per source. The tilt is the solution of a
convex dual problem, found by Newton steps for all sources at once; a step is one
aggregation over the counts of documents by source and size. Rates are then
rounded to whole copies: along the sizes of a source the copies follow the summed
rates, so the words taken stay within about one document of the target.

Defined results: a NULL or empty text has size 0 and adds no words; a NULL source
is a source of its own, the last in order; rows that share an id count
separately; an empty table gives an empty result. The same table always gives
the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import ranked
from .scratch import stored
from .words import word_count

#: Weights dealt to the sources in order, again and again.
WEIGHTS = (3, 1, 2)

#: Size of the mix as a share of all words.
MIX_SHARE = 1.5

#: Most copies of a document, and so of a source.
MAX_COPIES = 2

_STEPS, _CLOSE = 60, 1e-6
_SOURCE = ["_source", "_no_source"]


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` for every source of ``sizes``, which has ``source_size``.

    A target stops at ``MAX_COPIES`` times its source; the excess is shared by
    weight among the others. In order of how soon they are full, the common
    share per weight is the largest that any prefix of full sources leaves.
    """
    order = Window.orderBy("_no_source", "_source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_COPIES)) * F.col("source_size"))
    full = Window.orderBy(F.col("most") / F.col("weight"), "_no_source", "_source")
    before = F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything) * MIX_SHARE
    shared = weighed.withColumn("share", (total - before) / onwards)
    level = F.max("share").over(everything)
    return shared.withColumn("target", F.least("most", F.col("weight") * level)).select(*sizes.columns, "target")


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(tilt * size / mean, F.lit(50.0))))


def source_tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` of each source; counts: ``(source, size, n)``."""
    state = targets.select("*", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.lit(False).alias("done"))
    for _ in range(_STEPS):
        state = stored(state, "source-tilts")
        if state.where("not done").isEmpty():
            break
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < MAX_COPIES, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = counts.join(state.where("not done"), _SOURCE).groupBy(*_SOURCE).agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        now = state.join(sums, _SOURCE, "left")
        short = F.col("words") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        # Newton on the logarithms, which are nearly linear in the tilt
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        inside = (newton > low) & (newton < high)
        near = F.abs(F.col("words") - F.col("target")) <= _CLOSE * F.col("target")
        done = F.col("done") | F.coalesce(near, F.lit(True)) | (F.col("high") - F.col("low") < 1e-9)
        state = now.select(
            *targets.columns,
            F.when(done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
            F.when(done, F.col("low")).otherwise(low).alias("low"),
            F.when(done, F.col("high")).otherwise(high).alias("high"),
            done.alias("done"),
        )
    return state.select(*targets.columns, "tilt")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, body, size, source_size, target, copies, taken)`` per document.

    ``body`` is the 64-bit hash of the text.
    """
    sized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("body"),
        F.coalesce("source", F.lit("")).alias("_source"),
        F.col("source").isNull().alias("_no_source"),
        word_count(F.col("text")).alias("size"),
    )
    sized = stored(sized, "document-sizes")
    counts = stored(sized.groupBy(*_SOURCE, "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    sizes = counts.groupBy(*_SOURCE).agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"),
        F.greatest(F.sum(F.col("size") * F.col("n")) / F.sum("n"), F.lit(1.0)).alias("mean"),
    )
    tilts = source_tilts(counts, stored(source_targets(sizes), "source-targets"))
    upwards = Window.partitionBy(*_SOURCE).orderBy("size")
    full = F.col("target") >= MAX_COPIES * F.col("source_size")
    rate = F.when(full, F.lit(float(MAX_COPIES))).otherwise(_rate(F.col("tilt"), F.col("size"), F.col("mean")))
    cells = counts.join(tilts, _SOURCE).withColumn("sum", F.sum(F.col("n") * rate).over(upwards))
    total = F.round("sum").cast("long")
    cells = cells.withColumn("total", total).withColumn("cell", F.col("total") - F.coalesce(F.lag("total").over(upwards), F.lit(0)))
    cells = stored(cells.select(*_SOURCE, "size", "n", "cell", "source_size", "target"), "size-copies")
    numbered = ranked(sized, [*_SOURCE, "size"], ["doc_id", "body"]).join(cells, [*_SOURCE, "size"])
    copies = F.floor(F.col("cell") / F.col("n")) + (F.col("rank") < F.pmod("cell", "n")).cast("long")
    return numbered.withColumn("copies", copies).select(
        "doc_id", "body", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    chosen = mixed_documents(docs).groupBy(F.col("doc_id").alias("_id"), "body").agg(F.max("copies").cast("int").alias("_copies"))
    chosen = stored(chosen.where("_copies > 0"), "chosen-documents")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("body"))
    repeated = docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*[docs[c] for c in docs.columns])
