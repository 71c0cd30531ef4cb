"""Document fingerprints by a threshold-scaled sketch.

A fingerprint holds every distinct hash of a document's five-word shingles that
lies in the lowest ``1 / SCALE`` of all hash values, so its size follows the
document's. The threshold is the same for all documents: fingerprints of parts
merge by union, and the share of the smaller one that the other contains
estimates the containment, however unequal two documents are. A text without any
hash that low keeps its lowest one, which tells it from others but is not found in
longer ones; at half of all hashes that happens to one in 1,000 texts of ten
shingles. With fewer than five words the whole sequence is one shingle.

Defined results: a NULL or empty text has an empty fingerprint, which is like
another empty one (1) and unlike all others (0); rows that share an id stand
next to each other; an empty table gives an empty result. Only ``doc_id`` and
``text`` are read, so other columns of any name do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import stored
from .words import word_array

SHINGLE_WORDS = 5
SCALE = 2

_LAST = -(2**63) + 2**64 // SCALE - 1


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` (sorted hashes) as ``name``."""
    words = F.col("_words")
    shingles = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[words[i + j] for j in range(SHINGLE_WORDS)]),
    )
    hashes = F.when(F.size(words) >= SHINGLE_WORDS, shingles).when(F.size(words) > 0, F.array(F.xxhash64(words)))
    hashed = docs.withColumn("_words", word_array(F.col(text))).withColumn("_hashes", hashes)
    low = F.filter("_hashes", lambda h: h <= F.lit(_LAST))
    kept = F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(F.array(F.array_min("_hashes")))
    empty = F.array().cast("array<bigint>")
    return hashed.withColumn(name, F.when(F.col("_hashes").isNull(), empty).otherwise(kept)).drop("_words", "_hashes")


def likeness(x: Column, y: Column) -> Column:
    """Containment of the smaller document in the other, 0 to 1."""
    least = F.least(F.size(x), F.size(y))
    both = F.when(F.size(x) == F.size(y), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(least == 0, both).otherwise(F.size(F.array_intersect(x, y)) / least)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_block``, a range of ids that ascends as ids fall. Both the number of
    blocks and the documents in each grow with the root of the table."""
    ids = rows.select("doc_id")
    blocks = int(ids.count() ** 0.5 / 8) + 1
    cuts = ids.select(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 10 * blocks)).first()[0]
    edges = F.array(*[F.lit(x).cast("long") for x in sorted(set(cuts or []))])
    below = F.size(F.filter(edges, lambda x: x < F.col("doc_id")))
    return rows.withColumn("_block", F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(-below))


def _first_texts(rows: DataFrame) -> DataFrame:
    """``(_block, first_after)``: the text that follows the last one of each block."""
    heads = rows.groupBy("_block").agg(F.max(F.struct("doc_id", (-F.col("_order")).alias("o"))).alias("head"))
    down = Window.orderBy("_block")
    following = F.coalesce(F.lead("head").over(down), F.first("head").over(down))
    heads = stored(heads.select("_block", following.alias("head")), "block-heads")
    same = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("_order") == -F.col("head.o"))
    found = rows.select("doc_id", "_order", "text").join(heads, same)
    # repeated rows have equal texts
    return stored(found.groupBy("_block").agg(F.first("text").alias("first_after")), "block-firsts")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, whose last third is replaced
    by the start of the next document, with their likeness.

    The next document has the next lower id; after the lowest comes the highest.
    Texts move once, to their block of ids, and are hashed there; only the first
    text of each block is fetched for the block before.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # ties by hash; halved, so that its sign can be turned
    rows = _blocks(rows).withColumn("_order", F.shiftright(F.xxhash64("text"), 1))
    near = Window.partitionBy("_block").orderBy(F.desc_nulls_last("doc_id"), "_order")
    placed = rows.withColumn("_after", F.lead("text").over(near)).join(_first_texts(rows), "_block")
    placed = placed.withColumn("_outside", F.when(F.col("_after").isNull(), F.col("first_after")))
    hashed = with_fingerprint(with_fingerprint(placed, "text", "own"), "_outside", "outside")
    hashed = hashed.withColumn("next_own", F.coalesce(F.lead("own").over(near), F.col("outside")))
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    start = F.substring(F.coalesce("_after", "_outside"), F.lit(1), third)
    edited = F.concat(F.substring("text", F.lit(1), length - third), start)
    compared = with_fingerprint(hashed.withColumn("edited", edited), "edited", "changed")
    return compared.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
