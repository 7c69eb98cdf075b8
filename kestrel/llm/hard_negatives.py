"""Hard negatives: vectors of another label that score almost as high as a positive.

Candidates lie in blocks with a cover tree each. A node of the tree has a centre and
the greatest distance of any of its vectors from it, its covering radius, which shrinks
from level to level. Vectors get one more component that brings all of a block to one
norm, so a distance bounds how far the inner products of a node's vectors with an
anchor can lie from that of the centre. The search opens the nodes with the highest
possible scores first, leaves out those outside every wanted window of scores, and
verifies the vectors of a leaf exactly. It ends when no open node can improve the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm import vectors
from kestrel.session import materialize

#: Nodes of so many vectors are not split further.
LEAF = 32
#: Covering radii shrink at least by this factor from a level to the next.
SHRINK = 1.3
#: Nodes that the search opens at once.
OPENED = 64
#: Stands for a missing positive; no inner product has this value.
NONE = -(1 << 63)


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows, and one row per node: the node's rows in this order (first,
    end), its centre, its covering radius and its children (first, end; both 0 for a leaf)."""
    norms = np.einsum("ij,ij->i", x, x)
    placed = np.column_stack([x, np.sqrt(norms.max() - norms)])
    order = np.arange(len(x))
    nodes = [[0, len(x), 0, np.linalg.norm(placed - placed[0], axis=1).max(), 0, 0]]
    for node in nodes:  # grows on the way
        first, end, centre, radius = node[:4]
        if end - first <= LEAF or radius == 0:
            continue
        rows = order[first:end]
        points, centres = placed[rows], [centre]
        near, owner = np.linalg.norm(points - placed[centre], axis=1), np.zeros(len(rows), np.int64)
        while near.max() > radius / SHRINK:
            centres.append(rows[near.argmax()])
            distance = np.linalg.norm(points - placed[centres[-1]], axis=1)
            closer = distance < near
            near[closer], owner[closer] = distance[closer], len(centres) - 1
        order[first:end] = rows[np.argsort(owner, kind="stable")]
        ends = first + np.cumsum(np.bincount(owner, minlength=len(centres)))
        node[4:] = len(nodes), len(nodes) + len(centres)
        for i, row in enumerate(centres):
            nodes.append([ends[i - 1] if i else first, ends[i], row, near[owner == i].max(), 0, 0])
    place = np.empty(len(x), np.int64)
    place[order] = np.arange(len(x))
    tree = np.array(nodes, np.float64)
    tree[:, 2] = place[tree[:, 2].astype(np.int64)]
    return order, tree


def _ranges(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the intervals, one interval after the other."""
    size = end - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Block:
    """The vectors of a block in the order of its cover tree, with their labels."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        whole = np.frombuffer(row["vectors"], np.int64).reshape(len(self.ids), -1)
        self.labels, self.x = whole[:, 0], whole[:, 1:]
        self.near = self.x.astype(np.float64)
        tree = np.frombuffer(row["tree"]).reshape(-1, 6)
        self.first, self.end, centre, self.child, self.last = tree[:, [0, 1, 2, 4, 5]].T.astype(np.int64)
        self.radius, self.centres = tree[:, 3], self.near[centre]
        self.longest = np.sqrt(np.einsum("ij,ij->i", self.near, self.near).max())

    def best(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best vectors for each window ``low`` to ``high``.

        ``wanted`` tells for each vector if it may be returned. Ties go to smaller ids.
        """
        length = np.linalg.norm(query.astype(np.float64))
        middle = self.centres @ query
        reach = length * self.radius * (1 + 1e-9) + 1e-9 * length * self.longest
        top, bottom = middle + reach, middle - reach
        exact = length * self.longest < 1 << 52
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in low]
        floor, open_ = low.astype(np.float64), np.array([0])
        while True:
            useful = (top[open_, None] >= floor) & (bottom[open_, None] <= high)
            open_ = open_[useful.any(1)]
            if not len(open_):
                return found
            open_ = open_[np.argsort(-top[open_], kind="stable")]
            now, later = open_[:OPENED], open_[OPENED:]
            leaf = self.child[now] == 0
            inner = now[~leaf]
            open_ = np.concatenate([later, _ranges(self.child[inner], self.last[inner])])
            at = _ranges(self.first[now[leaf]], self.end[now[leaf]])
            at = at[wanted[at]]
            if not len(at):
                continue
            scores = (self.near[at] @ query).astype(np.int64) if exact else self.x[at] @ query
            for w in range(len(low)):
                inside = (scores >= low[w]) & (scores <= high[w]) & (scores >= floor[w])
                if inside.any():
                    ids = np.concatenate([found[w][0], self.ids[at[inside]]])
                    values = np.concatenate([found[w][1], scores[inside]])
                    keep = vectors.largest(values, ids, k)
                    found[w] = ids[keep], values[keep]
                    if len(keep) == k:
                        floor[w] = max(floor[w], found[w][1][-1])


FOUND = "query_id long, place int, vec_id long, score long"


def _rows(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> list[pa.RecordBatch]:
    size = [len(ids) for _, _, ids, _ in found]
    return [pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.array([f[0] for f in found], np.int64), size)),
        pa.array(np.repeat(np.array([f[1] for f in found], np.int32), size)),
        *(pa.array(np.concatenate([np.empty(0, np.int64), *(f[c] for f in found)])) for c in (2, 3))],
        ["query_id", "place", "vec_id", "score"])]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(data: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80,
         most: int = 100, vec_id: str = "vec_id", vector: str = "vector", label: str = "label",
         block_rows: int = 1 << 14, anchor_rows: int = 1 << 10) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest vectors of the same label.

    Vectors are arrays of whole numbers and scores their inner products, which must fit 64
    bits; labels are whole numbers. An anchor's positives are the ``positives`` best other
    vectors of its label. A negative has another label and scores from ``least`` to ``most`` percent
    of the positive; the ``negatives`` best are returned with their ``rank``, from 1. Ties go
    to the smaller id. Pairs without negatives have no rows.

    ``anchors`` are rows of ``data``. Rows with a NULL id, label or vector, or with a
    vector that holds a NULL or has an unusual length, take no part. Of rows that share an id, one
    counts: that of the smallest label, then vector. Other columns are ignored.
    """
    usable = data.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & vectors.finite(vector))
    rows = vectors.of_one_length(usable, vector).groupBy(F.col(vec_id).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("v"))).alias("row"))
    rows = materialize(rows.select("id", F.concat(F.array("row.label"), "row.v").alias("v")))
    asked = rows.join(anchors.select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi")

    def index(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                x = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                order, tree = cover_tree(x[:, 1:].astype(np.float64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int32()),
                     *(pa.array([a.tobytes()], pa.binary()) for a in (ids[order], x[order], tree))],
                    ["block", "ids", "vectors", "tree"])

    trees = materialize(vectors.pack(rows, "id", "v", "int64", block_rows).mapInArrow(
        index, "block int, ids binary, vectors binary, tree binary"))
    blocks = (trees.agg(F.max("block")).first()[0] or 0) + 1

    def same_label(row: dict) -> list[pa.RecordBatch]:
        block, asked_ids = Block(row), np.frombuffer(row["query_ids"], np.int64)
        queries = np.frombuffer(row["query_vectors"], np.int64).reshape(len(asked_ids), -1)
        ends = np.array([-np.inf]), np.array([np.inf])
        return _rows([(i, 0, *block.best(q[1:], (block.labels == q[0]) & (block.ids != i), *ends, positives)[0])
                      for i, q in zip(asked_ids, queries)])

    nearest = vectors.search_blocks(trees, vectors.pack(asked, "id", "v", "int64", anchor_rows), blocks,
                                    same_label, FOUND)
    nearest = materialize(_ranked(nearest, positives).select(
        F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
        F.col("rank").alias("place"), F.col("score").alias("positive_score")))
    # An anchor is sent with the scores of its positives in front of its vector.
    scores = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))
    scored = asked.join(scores, "id").select("id", F.concat(
        *[F.array(F.coalesce(F.get("scores", F.lit(i))["positive_score"], F.lit(NONE)))
          for i in range(positives)], "v").alias("v"))

    def other_label(row: dict) -> list[pa.RecordBatch]:
        block, asked_ids = Block(row), np.frombuffer(row["query_ids"], np.int64)
        out = []
        for i, q in zip(asked_ids, np.frombuffer(row["query_vectors"], np.int64).reshape(len(asked_ids), -1)):
            have = q[:positives][q[:positives] != NONE].tolist()
            # Whole scores between the exact percentages, rounded inward.
            low, high = (np.array(x, np.int64) for x in zip(*[(-(-least * p // 100), most * p // 100) for p in have]))
            found = block.best(q[positives + 1:], block.labels != q[positives], low, high, negatives)
            out += [(i, w + 1, *f) for w, f in enumerate(found)]
        return _rows(out)

    found = vectors.search_blocks(trees, vectors.pack(scored, "id", "v", "int64", anchor_rows), blocks,
                                  other_label, FOUND)
    return _ranked(found, negatives).withColumnRenamed("query_id", "anchor_id").join(
        nearest, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
