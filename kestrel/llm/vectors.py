"""Vectors packed into blocks, and query blocks carried to every data block.

A search compares a stated set of query vectors with all vectors. Both are
packed into rows that hold a few thousand vectors as one matrix, so a task
works with matrix products. Query blocks are copied to each data block and
joined there; no pair of single vectors is ever a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block int, ids binary, vectors binary"
SCORED = "query_id long, vec_id long, score {}"


def finite(vector: str) -> Column:
    """True for arrays without NULL, NaN or infinite components; NULL arrays are out."""
    value = F.col(vector)
    good = F.forall(value, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    return value.isNotNull() & F.coalesce(good, F.lit(False))


def of_one_length(df: DataFrame, vector: str) -> DataFrame:
    """Keep the vectors of the most frequent length (the smallest of equals)."""
    sizes = df.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return df.filter(F.size(vector) == (sizes["n"] if sizes else 0))


def once(queries: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """One row per query id, the one with the greatest vector, so that repeated rows ask once."""
    return queries.groupBy(vec_id).agg(F.max(vector).alias(vector))


def pack(df: DataFrame, vec_id: str, vector: str, dtype: str, rows: int) -> DataFrame:
    """Blocks of about ``rows`` vectors: number, ids (int64) and a row-major matrix.

    Rows are dealt by a hash of the id, so blocks are equally full.
    """
    blocks = max(1, math.ceil(df.count() / rows))
    kind = {"float64": "double", "int64": "bigint"}[dtype]
    dealt = df.select(F.col(vec_id).cast("long").alias("id"),
                      F.col(vector).cast(f"array<{kind}>").alias("v"),
                      F.pmod(F.xxhash64(vec_id), F.lit(blocks)).cast("int").alias("block"))

    def to_matrix(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        matrix = flat.reshape(len(ids), -1)[order]
        return pa.table({"block": table.column("block").slice(0, 1).cast(pa.int32()),
                         "ids": pa.array([ids[order].tobytes()], pa.binary()),
                         "vectors": pa.array([matrix.tobytes()], pa.binary())})

    return dealt.groupBy("block").applyInArrow(to_matrix, BLOCK)


def search_blocks(data: DataFrame, queries: DataFrame, blocks: int,
                  score: Callable[..., list[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``score(data_row, query_row)`` for every data block with every query block.

    ``queries`` may carry more columns than ``pack`` gives. Rows are dicts.

    The copies of the queries are shuffled, never broadcast: compressed files and a row
    before its copies look small enough for that, but the driver would hold every copy.
    """
    spread = queries.withColumnRenamed("block", "query_block").withColumnsRenamed(
        {"ids": "query_ids", "vectors": "query_vectors"}).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
    joined = data.hint("merge").join(spread, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from score({k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()})

    return joined.mapInArrow(run, schema)


def best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= edge)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]
