"""Hard negatives for contrastive training: rows of another label that score close
to, but not above, an anchor's positive.

The score of a row is the inner product with the anchor. Candidates get one more
component that brings them all to the same norm; then the nearest candidates are
those with the highest products, and a cover tree over them bounds the scores
below each node: the centres of a level are at least as far from each other as
the radius within which they cover their candidates. A search descends best first,
skips nodes whose bounds lie outside all wanted windows, and scores the
candidates of the remaining leaves exactly. Where vectors lie in all directions
alike, bounds exclude little and most leaves are scored.

The anchors are a stated set of queries against all rows. Spark deals anchors to
blocks and candidates to stripes, and each pair of a block and a stripe is one
task: it holds the anchors of the block, one tree of candidates at a time, and the
best rows so far. The first search finds the positives, the second the negatives.

Defined results: rows without id, label or vector, or with a component that is NULL,
NaN or infinite, take no part; of rows that share an id, one is taken; shorter
vectors are filled with zeros; equal scores are ordered by id; an anchor without
positives, or a positive without negatives, gives no rows; an empty table gives an
empty result. Scores are exact up to 2^53. Only the named columns are read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored

#: Components are scaled by this and rounded down, so that scores are whole numbers.
LEVELS = 256

#: A negative scores between these percentages of its positive.
WINDOW_PERCENT = (80, 100)

#: Anchors that a task holds, and candidates in a tree.
BLOCK_ANCHORS, TREE_ROWS = 16_384, 16_384

#: Most candidates in a leaf, and most children of a node.
LEAF_ROWS, CHILDREN = 256, 16


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. An anchor's positives are
    the ``n_positives`` other rows of its label with the highest scores; each gets
    the ``n_negatives`` highest rows of other labels within ``WINDOW_PERCENT`` of
    its score.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("id"), row.alias("row"), is_anchor.alias("is_anchor"))
    usable = usable.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor"))
    candidates = stored(usable.select("id", "row.*", "is_anchor"), "candidates")
    anchors = candidates.where("is_anchor").drop("is_anchor")
    candidates = candidates.drop("is_anchor")

    goals = F.lit(None).cast("array<long>")
    found = _best(anchors.withColumn("goals", goals), candidates, n_positives).drop("goal")
    positives = stored(found.withColumnsRenamed({"id": "positive_id", "score": "positive_score", "rank": "goal"}), "positives")
    by_rank = F.sort_array(F.collect_list(F.struct("goal", "positive_score")))
    goals = positives.groupBy(F.col("anchor_id").alias("id")).agg(by_rank.getField("positive_score").alias("goals"))
    found = _best(anchors.join(goals, "id"), candidates, n_negatives)
    negatives = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    result = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return negatives.join(positives, ["anchor_id", "goal"]).select(*result)


def _best(anchors: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """``(anchor_id, goal, rank, id, score)``: the ``n`` best candidates for each
    of an anchor's ``goals``, numbered from 1, or for its label if ``goals`` is NULL."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, best = [], [], None
        for batch in batches:
            is_anchor = batch["is_anchor"]
            block.append(batch.filter(is_anchor))
            waiting.append(batch.filter(pa.compute.invert(is_anchor)))
            if sum(map(len, waiting)) >= TREE_ROWS:
                best = best or BestRows(pa.Table.from_batches(block), n)
                best.search(CoverTree(pa.Table.from_batches(waiting)))
                waiting = []
        if any(map(len, block)):
            best = best or BestRows(pa.Table.from_batches(block), n)
            if any(map(len, waiting)):
                best.search(CoverTree(pa.Table.from_batches(waiting)))
            yield best.found()

    blocks = anchors.count() // BLOCK_ANCHORS + 1
    # the number of stripes and the rows in each both grow with the root of the table
    stripes = int((candidates.count() / 1024) ** 0.5) + 1
    left = anchors.select(
        (F.pmod(F.xxhash64("id"), F.lit(blocks)) * stripes).alias("part"), F.lit(True).alias("is_anchor"), "id", "label", "vector", "goals"
    ).withColumn("part", F.explode(F.sequence(F.col("part"), F.col("part") + (stripes - 1))))
    right = candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"), F.lit(False).alias("is_anchor"), "id", "label", "vector"
    ).withColumn("part", F.col("part") * stripes + F.pmod(F.xxhash64("id"), F.lit(stripes)))
    dealt = left.unionByName(right, allowMissingColumns=True).repartitionById(blocks * stripes, F.col("part").cast("int"))
    found = dealt.sortWithinPartitions(F.desc("is_anchor")).mapInArrow(search, "anchor_id long, goal int, id long, score long")
    # n rows from each stripe
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, n)
    ranked = found.groupBy("anchor_id", "goal").agg(best.alias("best")).select("anchor_id", "goal", F.posexplode("best"))
    return ranked.select("anchor_id", "goal", (F.col("pos") + 1).alias("rank"), "col.id", (-F.col("col.minus")).alias("score"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Scaled whole components, filled with zeros to one length."""
    vectors = vectors.combine_chunks()
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(int(lengths.max()), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(LEVELS * vectors.flatten().to_numpy().astype(float))
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


class CoverTree:
    """Candidates below centres that cover them, level by level.

    ``children[i]`` are the nodes below node ``i``; a leaf has ``members`` instead.
    """

    def __init__(self, rows: pa.Table):
        self.ids, self.labels, self.vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.norm = float(squares.max())
        # all candidates lie on a sphere once this component is added
        self.points = np.column_stack([self.vectors, np.sqrt(self.norm - squares)])
        self.centres, self.radii, self.children, self.members = [], [], [], []
        self._node(0, np.arange(len(self.ids)), self._distances(0, np.arange(len(self.ids))))
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if len(self.members[node]) > LEAF_ROWS:
                self._split(node)
                open_nodes += self.children[node]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.norm - 2 * (self.points[members] @ self.points[centre]), 0))

    def _node(self, centre: int, members: np.ndarray, distances: np.ndarray) -> int:
        self.centres.append(centre)
        self.radii.append(float(distances.max()))
        self.children.append([])
        self.members.append(members)
        return len(self.centres) - 1

    def _split(self, node: int) -> None:
        """Adds the farthest candidate as a centre until the radius is halved."""
        members, centres = self.members[node], [self.centres[node]]
        nearest = self._distances(centres[0], members)
        owner = np.zeros(len(members), int)
        while len(centres) < CHILDREN and nearest.max() > self.radii[node] / 2:
            centres.append(int(members[nearest.argmax()]))
            distances = self._distances(centres[-1], members)
            closer = distances < nearest
            owner[closer], nearest[closer] = len(centres) - 1, distances[closer]
        if len(np.unique(owner)) == 1:
            # copies of one vector: any division covers them equally well
            owner = np.arange(len(members)) * CHILDREN // len(members)
            centres *= CHILDREN
        for i, centre in enumerate(centres):
            mine = owner == i
            if mine.any():
                self.children[node].append(self._node(centre, members[mine], nearest[mine]))
        self.members[node] = members[:0]


class BestRows:
    """The best candidates so far for each window of each anchor of a block."""

    def __init__(self, anchors: pa.Table, n: int):
        self.ids, self.labels, self.vectors, self.n = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"]), n
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        goals = anchors["goals"].to_pylist()
        self.same_label = goals[0] is None
        shape = (len(goals), 1 if self.same_label else max(map(len, goals)))
        self.low, self.high = np.full(shape, -np.inf if self.same_label else np.inf), np.full(shape, np.inf)
        for i, scores in enumerate(goals):
            for j, score in enumerate(scores or ()):
                self.low[i, j], self.high[i, j] = -(-WINDOW_PERCENT[0] * score // 100), WINDOW_PERCENT[1] * score // 100
        self.scores = np.full((*shape, n), -np.inf)
        self.rows = np.full((*shape, n), np.iinfo(np.int64).max)

    def _wanted(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Anchors with a window that scores from ``least`` to ``most`` can improve."""
        floor = np.maximum(self.low[anchors], self.scores[anchors, :, -1])
        return ((most[:, None] >= floor) & (least[:, None] <= self.high[anchors])).any(axis=1)

    def search(self, tree: CoverTree) -> None:
        """Takes the candidates of a tree into account."""
        everyone = np.arange(len(self.ids))
        waiting = [(0.0, 0, everyone, np.full(len(everyone), -np.inf), np.full(len(everyone), np.inf))]
        while waiting:
            _, node, anchors, least, most = heapq.heappop(waiting)
            still = self._wanted(anchors, least, most)
            anchors = anchors[still]
            if not len(anchors):
                continue
            if not tree.children[node]:
                self._score(anchors, tree, tree.members[node])
                continue
            children = tree.children[node]
            total = self.squares[anchors, None] + tree.norm
            apart = np.sqrt(np.maximum(total - 2 * _product(self.vectors[anchors], tree.vectors[tree.centres[children]]), 0))
            radii = tree.radii[children]
            # one more on either side makes up for rounding
            most = (total - np.maximum(apart - radii, 0) ** 2) / 2 * (1 + 1e-12) + 1
            least = (total - (apart + radii) ** 2) / 2 * (1 + 1e-12) - 1
            for i, child in enumerate(children):
                heapq.heappush(waiting, (-float(most[:, i].max()), child, anchors, least[:, i], most[:, i]))

    def _score(self, anchors: np.ndarray, tree: CoverTree, members: np.ndarray) -> None:
        """Scores the candidates of a leaf exactly."""
        scores, ids = _product(self.vectors[anchors], tree.vectors[members]), tree.ids[members]
        allowed = (self.labels[anchors, None] == tree.labels[members]) == self.same_label
        allowed &= self.ids[anchors, None] != ids
        for goal in range(self.low.shape[1]):
            worst, row = self.scores[anchors, goal, -1, None], self.rows[anchors, goal, -1, None]
            inside = (scores >= self.low[anchors, goal, None]) & (scores <= self.high[anchors, goal, None])
            at, member = np.nonzero(allowed & inside & ((scores > worst) | ((scores == worst) & (ids < row))))
            if not len(at):
                continue
            touched, at = np.unique(at, return_inverse=True)
            whose = anchors[touched]
            owner = np.concatenate([np.repeat(np.arange(len(touched)), self.n), at])
            score = np.concatenate([self.scores[whose, goal].ravel(), scores[touched[at], member]])
            row = np.concatenate([self.rows[whose, goal].ravel(), ids[member]])
            order = np.lexsort((row, -score, owner))
            first = np.searchsorted(owner[order], np.arange(len(touched)))
            kept = order[first[:, None] + np.arange(self.n)]
            self.scores[whose, goal], self.rows[whose, goal] = score[kept], row[kept]

    def found(self) -> pa.RecordBatch:
        anchor, goal, place = np.nonzero(self.scores > -np.inf)
        columns = [self.ids[anchor], goal + 1, self.rows[anchor, goal, place], self.scores[anchor, goal, place]]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        arrays = [pa.array(c.astype(np.int64)).cast(t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["anchor_id", "goal", "id", "score"])
