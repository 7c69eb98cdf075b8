"""Sharding by histogram sort: shards of nearly equal bytes with one exchange.

Documents are ordered by a 63-bit key made of the text's CRC-32 and a hash of
the id, so equal texts are neighbours while a text with very many copies can
still be divided. Splitters between shards are found by counting: each round
sums the exact bytes below a set of candidate keys in every partition and
narrows the bracket around each splitter, until the bytes below it are within
the tolerance. Only then are the rows exchanged, once.

A shard is made of several key ranges of bounded size, so ranking the rows of
a shard never puts it into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm import tables
from kestrel.session import materialize

#: Keys are below 2**63: 32 bits of CRC, then 31 bits of the id's hash.
KEY_END = 1 << 63
#: Candidate keys counted in one round, over all splitters.
PROBES = 1 << 13


def with_key(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and the sort key ``key``.

    A NULL text has no bytes, so its size is 1 and its checksum is 0.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    crc = F.crc32(body)
    low = F.xxhash64(F.col(doc_id)).bitwiseAND(F.lit((1 << 31) - 1))
    return (docs.withColumn("size", F.octet_length(body).cast("long") + 1)
            .withColumn("text_crc32", crc)
            .withColumn("key", F.shiftleft(F.col("text_crc32"), 31).bitwiseOR(low)))


def _bytes_between(keyed: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes of the rows below each probe (``probes`` ascending)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            np.add.at(total, at, batch.column(1).to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "bytes"])

    parts = keyed.select("key", "size").mapInArrow(count, "cell long, bytes long")
    cells = np.zeros(len(probes) + 1, np.int64)
    for row in parts.groupBy("cell").agg(F.sum("bytes").alias("bytes")).collect():
        cells[row["cell"]] = row["bytes"]
    return np.cumsum(cells)[:-1]


def find_splitters(keyed: DataFrame, ranges: int, tolerance: float = 0.002) -> list[int]:
    """``ranges - 1`` ascending keys that divide the bytes into equal ranges.

    Each is off by at most ``tolerance`` of a range, or by the bytes of the
    rows that share one key. Only counts for the candidate keys, at most
    ``PROBES`` or 8 for each splitter, reach the driver.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / ranges for i in range(1, ranges)]
    if not total or not goals:
        return []
    slack = tolerance * total / ranges
    low, high = [0] * len(goals), [KEY_END - 1] * len(goals)
    best: list[tuple[float, int]] = [(g, 0) for g in goals]
    open_ = set(range(len(goals)))
    while open_:
        each = max(8, PROBES // len(open_))
        brackets = {(low[i], high[i]) for i in open_}
        probes = np.array(sorted({lo + (hi - lo) * j // (each + 1)
                                  for lo, hi in brackets for j in range(1, each + 1)}
                                 | {hi for _, hi in brackets}), np.int64)
        below = _bytes_between(keyed, probes)
        for i in list(open_):
            at = int(np.searchsorted(below, goals[i]))
            for j in (at - 1, at):
                if 0 <= j < len(probes):
                    best[i] = min(best[i], (abs(float(below[j]) - goals[i]), int(probes[j])))
            low[i] = max(low[i], int(probes[at - 1])) if at else low[i]
            high[i] = min(high[i], int(probes[at])) if at < len(probes) else high[i]
            if best[i][0] <= slack or high[i] - low[i] <= 1:
                open_.discard(i)
    return sorted(key for _, key in best)


def place(keyed: DataFrame, shards: int, splitters: list[int], doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the gapless position in the shard from 0.

    ``splitters`` divide the keys into a multiple of ``shards`` ranges. The
    window below is the only exchange of the rows.
    """
    cuts = np.array(splitters, np.int64)
    per_shard = (len(splitters) + 1) // shards

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right").astype("int32"))

    ranged = keyed.withColumn("range", range_of("key"))
    counts = {r["range"]: r["count"] for r in ranged.groupBy("range").count().collect()}
    starts, below = [], 0
    for r in range(len(splitters) + 1):
        below = 0 if r % per_shard == 0 else below
        starts.append((r, r // per_shard, below))
        below += counts.get(r, 0)
    table = keyed.sparkSession.createDataFrame(starts, "range int, shard int, before long")
    order = Window.partitionBy("range").orderBy("key", doc_id)
    return (ranged.withColumn("slot", F.row_number().over(order) - 1)
            .join(F.broadcast(table), "range")
            .withColumn("slot", F.col("slot") + F.col("before"))
            .drop("range", "before", "key"))


def shard(docs: DataFrame, shards: int, range_bytes: int = 32 << 20,
          tolerance: float = 0.002) -> DataFrame:
    """Place every row in one of ``shards`` shards of nearly equal bytes.

    ``docs`` has been through ``with_key``. Rows with NULL or empty texts are
    placed like any other; an empty table stays empty. ``range_bytes`` bounds
    what one task ranks. The number of ranges is proportional to the bytes.
    """
    total = docs.agg(F.sum("size")).first()[0] or 0
    ranges = shards * max(1, round(total / range_bytes / shards))
    splitters = find_splitters(docs, ranges, tolerance)
    if len(splitters) + 1 < ranges:
        return docs.drop("key").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    return place(docs, shards, splitters)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 16 shards of nearly equal bytes."""
    docs = with_key(tables.read(spark, data_dir, "documents"))
    keyed = materialize(docs.select("doc_id", "size", "text_crc32", "key"))
    return shard(keyed, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
