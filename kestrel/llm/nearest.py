"""Approximate nearest neighbours by counting collisions on single projections.

Each block of vectors keeps one sorted array per random projection. A query
opens a window around its own projection in every array and widens all windows
step by step (virtual rehashing: a wider window equals a coarser hash, without
another index). A vector collides once for every window that holds it. Once
enough vectors have collided on the required share of projections, exactly these are
verified with their inner products.

The largest inner product is turned into the smallest distance by giving every
vector one more component that brings it to the same length; queries get 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables, vectors
from kestrel.session import materialize

#: At least so many vectors per wanted neighbour are verified in a block.
LEAST = 50


def candidates(data: np.ndarray, queries: np.ndarray, longest: float, projections: int,
               share: float, verify: float, at_least: int, width: float, growth: float,
               seed: int):
    """Yield, per query, the positions in ``data`` that collide often enough."""
    n, dims = data.shape
    axes = np.random.default_rng(seed).standard_normal((dims + 1, projections))
    unit = data / longest
    rest = np.sqrt(np.maximum(0.0, 1.0 - np.einsum("ij,ij->i", unit, unit)))
    placed = unit @ axes[:-1] + rest[:, None] * axes[-1]
    order = np.argsort(placed, axis=0)
    arrays = np.take_along_axis(placed, order, 0).T.copy()
    order = order.T.copy()
    norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
    centres = (queries / norms) @ axes[:-1]
    need, enough = int(np.ceil(share * projections)), min(n, max(at_least, int(verify * n)))
    steps = [width * growth ** i for i in range(64)]
    edges: list[tuple[np.ndarray, np.ndarray]] = []

    def windows(step: int) -> tuple[np.ndarray, np.ndarray]:
        while len(edges) <= step:
            w = steps[len(edges)]
            edges.append((
                np.stack([np.searchsorted(a, c - w) for a, c in zip(arrays, centres.T)], 1),
                np.stack([np.searchsorted(a, c + w, "right") for a, c in zip(arrays, centres.T)], 1)))
        return edges[step]

    for q in range(len(queries)):
        hits = np.zeros(n, np.int64)
        lo = hi = None
        for step in range(len(steps)):
            new_lo, new_hi = (e[q].tolist() for e in windows(step))
            if lo is None:
                parts = [o[a:b] for o, a, b in zip(order, new_lo, new_hi)]
            else:
                parts = [o[a:b] for o, a, b in zip(order, new_lo, lo)]
                parts += [o[a:b] for o, a, b in zip(order, hi, new_hi)]
            hits += np.bincount(np.concatenate(parts), minlength=n)
            lo, hi = new_lo, new_hi
            found = np.flatnonzero(hits >= need)
            if len(found) >= enough:
                break
        yield found if len(found) >= enough else np.arange(n)


def nearest(data: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id",
            vector: str = "embedding", projections: int = 64, share: float = 0.65,
            verify: float = 0.2, width: float = 0.5, growth: float = 1.25, seed: int = 11,
            block_rows: int = 1 << 14, query_rows: int = 1 << 10) -> DataFrame:
    """The ``k`` vectors of ``data`` with the largest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision. A row of ``data`` with the query's own id is
    no candidate. Vectors that are NULL, zero, of unusual length or that hold
    NULL or non-finite components take no part, as query or candidate. With
    ``k`` candidates or fewer, all are returned. Query rows that repeat an id ask
    once; repeated rows of ``data`` are candidates of their own.

    ``verify`` is the least share of a block that must collide on ``share`` of
    the ``projections`` before the windows stop growing. It sets the recall:
    0.2 finds over 0.9 of the true neighbours even among unclustered vectors.
    """
    length = F.sqrt(F.aggregate(F.col(vector).cast("array<double>"), F.lit(0.0),
                                lambda s, x: s + x * x))
    def usable(df: DataFrame) -> DataFrame:
        return df.filter(vectors.finite(vector)).withColumn("__length", length).filter(
            "__length > 0")

    data = vectors.of_one_length(usable(data), vector)
    longest, dims = data.agg(F.max("__length"), F.max(F.size(vector))).first()
    queries = usable(queries).filter(F.size(vector) == (dims or 0))
    packed = materialize(vectors.pack(data, vec_id, vector, "float64", block_rows))
    blocks = packed.agg(F.max("block")).first()[0]
    asked = vectors.pack(vectors.once(queries, vec_id, vector), vec_id, vector, "float64", query_rows)

    def score(row: dict) -> list[pa.RecordBatch]:
        ids = np.frombuffer(row["ids"], np.int64)
        asked_ids = np.frombuffer(row["query_ids"], np.int64)
        x = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
        q = np.frombuffer(row["query_vectors"]).reshape(len(asked_ids), -1)
        found = candidates(x, q, longest, projections, share, verify, LEAST * k, width, growth, seed)
        out = []
        for query_id, v, at in zip(asked_ids, q, found):
            at = at[ids[at] != query_id]
            scores = np.einsum("ij,j->i", x[at], v)
            top = vectors.largest(scores, ids[at], k)
            out.append((np.full(len(top), query_id), ids[at][top], scores[top]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
        return [pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])]

    scored = vectors.search_blocks(packed, asked, (blocks or 0) + 1, score,
                                   vectors.SCORED.format("double"))
    return vectors.best(scored, k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    data = tables.read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest(data, data.filter("vec_id % 20 = 0"), 20)
