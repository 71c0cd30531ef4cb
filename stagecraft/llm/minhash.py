"""Near-duplicate documents by min-max hashing.

A document's set holds the hashes of its distinct five-word shingles (A-Z
lowered); with fewer words, the whole sequence is one shingle. Under each of
``PERMUTATIONS`` random permutations both the smallest and the largest value
are kept, so one hash evaluation serves two signature values. Signatures are
cut into ``BANDS`` bands; documents that agree in a band are candidates. A pair
exactly at the threshold is missed with a probability of 2 in 100,000, a more
similar one less often. Every link is confirmed on the full sets.

Groups of thousands of copies are not compared pair by pair. Documents with
equal sets form one node. In each round every node is compared with one pivot,
the member of its bands that it shares most bands with, and confirmed links
join components. Nodes of one component need no further comparison, so after a
few rounds only the pairs between different components remain; these are all
compared, and no link between components is lost.

Shingles that no other node has count against every link of a node. So nodes
with too many of them are left out, and pairs that could not reach the threshold
with all their other shingles are not compared. This keeps a large group of
heavily edited copies, all similar but not similar enough, from being paired.
The first pivots are the nodes with the smallest share of such shingles, which
stand in the middle of their group.

Where many pairs are left, each node is also described by how its set differs from
the shingles that most of its family has. Two sets that both differ much are similar
only if they share most differences, so two copies that were edited in different
places are told apart without their full sets.

Defined results: NULL and empty texts have no shingles and are linked with
nothing; rows that repeat a text belong together; a NULL id counts as larger
than all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .words import mixed, window_hashes, word_hashes

SHINGLE_WORDS = 5

#: Least percentage of the union that two linked sets share.
LEAST_PERCENT = 75

PERMUTATIONS = 100
BANDS = 40

#: Pairs between components, per node, that are compared without a further round.
PAIRS_PER_NODE = 4

#: Two bits of each of 64 * SKETCH_WORDS signature values tell apart most pairs
#: that are far from similar. At the threshold 36 of 192 values differ on average
#: (standard deviation 5.4); 2 in a million such pairs differ in more than this.
SKETCH_WORDS = 3
MOST_DIFFERENT = 62

#: Length, in 64-bit words, of the bitmap that marks a node's differences.
MARK_WORDS = 8

#: Links found in a round, per node, below which pivots no longer pay.
LEAST_YIELD = 0.02

_SEED = 20_011


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = word_hashes(column, fold_case=True)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield np.unique(window_hashes(hashes[a:b], min(SHINGLE_WORDS, b - a))) if b > a else np.empty(0, np.uint64)


def _signature(shingles: np.ndarray, factor: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """The smallest values of all permutations, then the largest."""
    low, high = np.full(len(factor), 2**64 - 1, np.uint64), np.zeros(len(factor), np.uint64)
    for at in range(0, len(shingles), 128):
        values = shingles[at : at + 128, None] * factor
        values += shift
        np.minimum(low, values.min(0), out=low)
        np.maximum(high, values.max(0), out=high)
    return np.concatenate([low, high])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(_SEED)
    factor = random.integers(0, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = random.integers(0, 2**63, PERMUTATIONS, np.uint64)
    for batch in batches:
        signatures = np.zeros((len(batch), 2 * PERMUTATIONS), np.uint64)
        count, node = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64)
        for i, shingles in enumerate(_shingle_sets(batch.column(1))):
            count[i] = len(shingles)
            if len(shingles):
                node[i] = xxhash.xxh3_64_intdigest(shingles.tobytes())
                signatures[i] = _signature(shingles, factor, shift)
        bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(batch), 1))
        for values in signatures.reshape(len(batch), BANDS, -1).transpose(2, 0, 1):
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + values)
        kept = mixed(signatures[:, : 64 * SKETCH_WORDS])
        planes = np.concatenate([kept & np.uint64(1), (kept >> np.uint64(1)) & np.uint64(1)], axis=1)
        sketch = np.packbits(planes.astype(bool), axis=1).view(np.int64)
        empty = count == 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(count),
                pa.array(node.view(np.int64), mask=empty),
                _lists(bands.view(np.int64)),
                _lists(sketch),
            ],
            ["doc_id", "n_shingles", "node", "bands", "sketch"],
        )


def _lists(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one list."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.view(np.int64) for x in _shingle_sets(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int64()))], ["node", "sketch", "shingles"]
        )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The smallest node spreads along the links; each pass also takes over the
    label of one's label, which halves the remaining distance.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node")
    while True:
        labels = stored(labels, "labels")
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        step = labels.join(near, labels["node"] == near["a"]).join(further, "label")
        moved = stored(step.select("node", "label", F.least("near", "jump").alias("new")), "labels-moved")
        if moved.where("new < label").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = moved.select("node", F.least("label", "new").alias("label"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(100 * shared >= LEAST_PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _alike(x: Column, y: Column) -> Column:
    """False for pairs whose sketches rule out a link."""
    differ = [
        F.bit_count(x[i].bitwiseXOR(y[i]).bitwiseOR(x[i + SKETCH_WORDS].bitwiseXOR(y[i + SKETCH_WORDS])))
        for i in range(SKETCH_WORDS)
    ]
    return sum(differ[1:], differ[0]) <= MOST_DIFFERENT


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        differ, marks = np.zeros(len(batch), np.int64), np.zeros((len(batch), 64 * MARK_WORDS), bool)
        for i, (shingles, usual) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
            other = np.setxor1d(shingles.values.to_numpy(), usual.values.to_numpy(), assume_unique=True)
            differ[i] = len(other)
            marks[i, mixed(other.view(np.uint64)) % np.uint64(64 * MARK_WORDS)] = True
        hidden = differ - marks.sum(1)
        columns = [batch.column(0), pa.array(differ), pa.array(hidden), _lists(np.packbits(marks, axis=1).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "differ", "hidden", "marks"])


def _families(crowd: DataFrame) -> DataFrame:
    """``(node, family)`` of the members ``(band, node)``; bands connect a family.

    In each pass every family joins the smallest one that it shares a band with.
    So a node has one link to follow, however many bands it has in common with others.
    """
    shelves = stored(crowd.select("band", F.col("node").alias("family")), "family-bands")
    nodes = shelves.select(F.col("family").alias("node"), "family").distinct()
    merged = F.coalesce("component", "family").alias("family")
    while True:
        heads = shelves.groupBy("band").agg(F.min("family").alias("head"))
        nearest = shelves.join(heads, "band").groupBy("family").agg(F.min("head").alias("head"))
        links = stored(nearest.where("head < family").select(F.col("family").alias("a"), F.col("head").alias("b")), "family-links")
        if links.isEmpty():
            return nodes
        found = components(links).withColumnRenamed("node", "family")
        nodes = stored(nodes.join(found, "family", "left").select("node", merged), "family-nodes")
        shelves = stored(shelves.join(found, "family", "left").select("band", merged).distinct(), "family-bands")


def _differences(crowd: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, differ, hidden, marks)``: in how many shingles a node differs from
    the usual ones of its family, a bitmap of them, and how many share a bit.

    A family is all nodes that bands connect; usual is what more than half of it has.
    """
    members = stored(sets.join(_families(crowd), "node").select("node", "family", "shingles"), "families")
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("nodes"))
    shares = members.select("family", F.explode("shingles").alias("s")).groupBy("family", "s").agg(F.count(F.lit(1)).alias("n"))
    usual = shares.join(sizes, "family").where("2 * n > nodes").groupBy("family").agg(F.collect_list("s").alias("usual"))
    described = members.join(usual, "family", "left").select("node", "shingles", F.coalesce("usual", F.array().cast("array<long>")))
    return stored(described.mapInArrow(_marked, "node long, differ long, hidden long, marks array<long>"), "differences")


def _differ_alike() -> Column:
    """False for pairs that share too few differences for a link.

    Sets x and y differ in ``differ + other_differ`` shingles less twice the
    differences they share; bits in common and hidden ones are at least as many.
    """
    shared = sum((F.bit_count(F.col("marks")[i].bitwiseAND(F.col("other_marks")[i])) for i in range(MARK_WORDS)), F.least("hidden", "other_hidden"))
    apart = F.col("differ") + F.col("other_differ") - 2 * shared
    return (100 - LEAST_PERCENT) * (F.col("n") + F.col("other_n")) >= (100 + LEAST_PERCENT) * apart


def _linkable(sets: DataFrame) -> DataFrame:
    """``(node, sketch, n, common)`` of the nodes that can have a link: ``common``
    of their ``n`` shingles occur in another node."""
    one = sets.select("node", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("nodes"))
    own = one.where("nodes = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    sized = sets.select("node", "sketch", F.size("shingles").cast("long").alias("n")).join(own, "node", "left")
    counted = sized.select("node", "sketch", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))
    return counted.where(100 * F.col("common") >= LEAST_PERCENT * F.col("n"))


def _linked_nodes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, component)`` of all linked nodes.

    members: ``(band, node)``; sets: ``(node, sketch, shingles)``.
    """
    linkable = stored(_linkable(sets), "linkable-nodes")
    members = members.join(linkable.select("node"), "node", "left_semi").select("band", "node")
    links, placed, settled = None, members.withColumn("component", F.col("node")), False
    n_nodes = linkable.count()
    for turn in numbers(1):
        if links is not None:
            found = components(links)
            placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = stored(placed, "band-members")
        # nodes of other components in the same band: n^2 less the squares of its components
        parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
        open_bands = stored(
            parts.groupBy("band")
            .agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("pairs"))
            .where("pairs > 0"),
            "open-bands",
        )
        left = open_bands.agg(F.sum("pairs")).first()[0] or 0
        if not left:
            break
        crowd = placed.join(open_bands.select("band"), "band").join(linkable, "node")
        few = left <= 2 * PAIRS_PER_NODE * n_nodes
        last = settled or few
        if last:
            if not few:
                crowd = crowd.join(_differences(crowd, sets), "node")
            shelves = crowd.groupBy("node").agg(F.collect_set("band").alias("bands"))
            crowd = crowd.join(shelves, "node")
            other = crowd.select(*[F.col(c).alias(f"other_{c}") for c in crowd.columns])
            apart = (F.col("component") != F.col("other_component")) & (F.col("node") < F.col("other_node"))
            most = F.least("common", "other_common")
            enough = 100 * most >= LEAST_PERCENT * (F.col("n") + F.col("other_n") - most)
            alike = _alike(F.col("sketch"), F.col("other_sketch"))
            # a pair with several bands in common is taken from the lowest
            lowest = F.array_min(F.array_intersect("bands", "other_bands")) == F.col("band")
            near = crowd.join(other, (F.col("band") == F.col("other_band")) & apart & enough & alike & (F.lit(True) if few else _differ_alike()) & lowest)
            pairs = near.select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        else:
            outside = 1 - F.col("common") / F.col("n") if turn == 1 else F.lit(0.0)
            order = F.struct(outside, F.xxhash64("node", F.lit(turn)), F.col("node").alias("node"), F.col("component").alias("c"))
            pivots = crowd.groupBy("band").agg(F.min(order).alias("p")).select("band", "p.node", "p.c")
            pivots = pivots.withColumnRenamed("node", "pivot")
            shared = crowd.join(pivots, "band").where("component != c").groupBy("node", "pivot").count()
            best = shared.groupBy("node").agg(F.max(F.struct("count", "pivot")).alias("p"))
            pairs = best.select(F.col("node").alias("a"), F.col("p.pivot").alias("b"))
        fresh = stored(_confirmed(pairs, sets), "near-links")
        links = fresh if links is None else links.union(fresh)
        settled = fresh.count() < LEAST_YIELD * n_nodes
        if last:
            break
    if links is None:
        return members.select("node", F.col("node").alias("component")).limit(0)
    return components(links)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``."""
    schema = "doc_id long, n_shingles long, node long, bands array<long>, sketch array<long>"
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signed, schema), "signatures")
    bands = signed.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a != z"), "shared-bands")
    members = stored(bands.join(shared.select("band"), "band").distinct(), "band-members")
    # one text for each node with candidates; equal sets can be read from any
    found = signed.where("doc_id is not null").join(members.select("node").distinct(), "node").groupBy("node")
    chosen = stored(found.agg(F.min(F.struct("doc_id", "sketch")).alias("d")).select("node", "d.*"), "chosen-texts")
    # tables that grow with the corpus meet texts by a shuffle, never by a broadcast
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen.hint("shuffle_merge"), "doc_id").select("node", "sketch", "text")
    sets = stored(texts.mapInArrow(_sets, "node long, sketch array<long>, shingles array<long>"), "shingle-sets")
    found = stored(_linked_nodes(members, sets), "near-components")
    rows = signed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        F.when(F.col("component").isNull(), F.lit(True)).otherwise(F.col("doc_id").eqNullSafe(F.col("smallest"))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies.

    Where kept rows share an id, they are the same text or one of them is
    arbitrary; one row stays.
    """
    kept = near_duplicates(docs).where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"))
    kept = stored(kept, "kept-ids").withColumnRenamed("doc_id", "_id")
    joined = docs.join(kept.hint("shuffle_merge"), F.col("doc_id").eqNullSafe(F.col("_id")))
    single, repeated = joined.where("_rows = 1"), joined.where("_rows > 1 and _id is not null")
    nameless = joined.where("_id is null")
    return (
        single.select(*docs.columns)
        .union(repeated.select(*docs.columns).dropDuplicates(["doc_id"]))
        .union(nameless.where("_rows > 1").select(*docs.columns).dropDuplicates(["text"]))
    )
