"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores, one for each slice of the components.
Phase 1 gathers, from every block of vectors, the vectors with the highest
partial scores of each slice, with their full scores. The k-th best of those is
a floor that no member of the answer can miss. Phase 2 gives every block the
floor, divided evenly among the slices: a vector that stays below its share in
every slice cannot reach the floor, so only the others are collected. Phase 3
resolves their remaining partial scores exactly.

Partial scores may be negative, so shares are counted from the lowest partial
score that any vector has in that slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables, vectors
from kestrel.session import materialize

#: Sums of integers below this are exact in single and in double precision.
EXACT = ((np.float32, 1 << 24), (np.float64, 1 << 53))


def _matrices(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, type]:
    ids, asked = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
    x = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
    q = np.frombuffer(row["query_vectors"], np.int64).reshape(len(asked), -1)
    bound = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1]
    exact = next((t for t, most in EXACT if bound < most), np.float64)
    return ids, asked, x, q, exact


def _partials(x: np.ndarray, q: np.ndarray, slices: int, dtype: type) -> list[np.ndarray]:
    cuts = [x.shape[1] * i // slices for i in range(slices + 1)]
    x, q = x.astype(dtype), q.astype(dtype)
    return [q[:, a:b] @ x[:, a:b].T for a, b in zip(cuts, cuts[1:])]


def top_scores(data: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id",
               vector: str = "vector", slices: int = 2, block_rows: int = 1 << 14,
               query_rows: int = 1 << 10) -> DataFrame:
    """The ``k`` highest inner products of integer vectors for each query, exactly.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. A row of ``data`` with the query's own id is no
    candidate. With ``k`` candidates or fewer, all are returned. Vectors must
    have one length and no NULL component; inner products must fit 64 bits. Query rows that
    repeat an id ask once; repeated rows of ``data`` are candidates of their own.
    """
    packed = materialize(vectors.pack(data, vec_id, vector, "int64", block_rows))
    asked = materialize(vectors.pack(vectors.once(queries, vec_id, vector), vec_id, vector, "int64", query_rows))
    blocks = (packed.agg(F.max("block")).first()[0] or 0) + 1

    def gather(row: dict) -> list[pa.RecordBatch]:
        ids, asked_ids, x, q, dtype = _matrices(row)
        partials = _partials(x, q, slices, dtype)
        lows = np.stack([p.min(1) for p in partials], 1).astype(np.float64)
        take = min(k + 1, len(ids))
        seen = [np.argpartition(p, len(ids) - take, 1)[:, len(ids) - take:] for p in partials]
        best = []
        for i, query_id in enumerate(asked_ids):
            at = np.unique(np.concatenate([s[i] for s in seen]))
            at = at[ids[at] != query_id]
            best.append(np.sort(x[at] @ q[i])[::-1][:k].tolist())
        return [pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(asked_ids), row["query_block"], np.int32)), pa.array(asked_ids),
             pa.array(best, pa.list_(pa.int64())), pa.array(lows.tolist(), pa.list_(pa.float64()))],
            ["block", "query_id", "best", "lows"])]

    lists = vectors.search_blocks(packed, asked, blocks, gather,
                                  "block int, query_id long, best array<long>, lows array<double>")
    every = F.sort_array(F.flatten(F.collect_list("best")), asc=False)
    floors = lists.groupBy("block", "query_id").agg(
        F.when(F.size(every) >= k, F.element_at(every, k)).alias("floor"),
        F.array(*[F.min(F.element_at("lows", i + 1)) for i in range(slices)]).alias("lows"))
    cutoffs = floors.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("query_id", "floor", "lows"))).alias("cutoffs"))

    def resolve(row: dict) -> list[pa.RecordBatch]:
        ids, asked_ids, x, q, dtype = _matrices(row)
        cutoffs = row["cutoffs"]
        own = np.searchsorted([c["query_id"] for c in cutoffs], asked_ids)
        floor = np.array([-np.inf if c["floor"] is None else c["floor"] for c in cutoffs])[own]
        lows = np.array([c["lows"] for c in cutoffs])[own]
        share = ((floor - lows.sum(1)) / slices)[:, None] + lows
        share -= 1e-9 * (np.abs(share) + 1)
        able = np.zeros((len(asked_ids), len(ids)), bool)
        for s, partial in enumerate(_partials(x, q, slices, dtype)):
            able |= partial >= share[:, s, None]
        out = [(np.empty(0, np.int64),) * 3]
        for i, query_id in enumerate(asked_ids):
            at = np.flatnonzero(able[i])
            at = at[ids[at] != query_id]
            scores = x[at] @ q[i]
            top = vectors.largest(scores, ids[at], k)
            top = top[scores[top] >= floor[i]]
            out.append((np.full(len(top), query_id), ids[at][top], scores[top]))
        return [pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                           ["query_id", "vec_id", "score"])]

    scored = vectors.search_blocks(packed, asked.hint("merge").join(cutoffs, "block"), blocks, resolve,
                                   vectors.SCORED.format("long"))
    return vectors.best(scored, k)


def quantized_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best integer scores of every embedding whose id is divisible by 20.

    Components are quantized to ``floor(64 * x)``. Vectors that are NULL, of
    unusual length or that hold NULL or non-finite components take no part.
    """
    data = tables.read(spark, data_dir, "embeddings").filter(vectors.finite("embedding"))
    data = vectors.of_one_length(data, "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_scores(data, data.filter("vec_id % 20 = 0"), 20)
