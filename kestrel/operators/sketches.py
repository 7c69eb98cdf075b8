"""Bounded-memory frequency and cardinality estimates.

``summarize`` is the Misra-Gries summary: each task folds its Arrow batches into
at most ``k`` counters. Summaries are mergeable. Adding them by key keeps the
bound, and so does ``cut``, which brings the sum back to ``k`` counters, so a
stream can carry one summary from batch to batch. Every estimate is at most the
true count and at least ``true - N / (k + 1)``, where ``N`` is the number of rows
summarised. ``N`` itself is kept under the NULL key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import materialize

SUMMARY = T.StructType([T.StructField("k", T.StringType()), T.StructField("c", T.LongType())])


def _counters(error: float) -> int:
    return math.ceil(1.0 / error)


def _misra_gries(k: int):
    """Task function folding Arrow batches into at most ``k`` counters and the number of rows."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            rows += len(pdf)
            counters = counters.add(pdf["k"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"k": [*counters.index, None], "c": [*counters.tolist(), rows]})
    return fold


def summarize(df: DataFrame, key: str, error: float, null_as_key: bool = False) -> DataFrame:
    """The summary of a column: tagged key texts ``k`` with counts ``c``, added up over the tasks.

    ``error`` bounds the under-estimate as a fraction of the rows with a non-NULL
    key, or of all rows when ``null_as_key``.
    """
    src = df.select(F.col(key).alias("__key"))
    if not null_as_key:
        src = src.filter(F.col("__key").isNotNull())
    # Keys travel as tagged text so that NULL can be one key of its own.
    tagged = src.select(F.when(F.col("__key").isNull(), F.lit("n"))
                        .otherwise(F.concat(F.lit("v"), F.col("__key").cast("string"))).alias("k"))
    return merge(tagged.mapInPandas(_misra_gries(_counters(error)), SUMMARY))


def merge(summaries: DataFrame) -> DataFrame:
    """Add up the counters of several summaries."""
    return summaries.groupBy("k").agg(F.sum("c").alias("c"))


def cut(summary: DataFrame, error: float) -> DataFrame:
    """Bring a merged summary back to the number of counters that ``error`` needs.

    The greatest count that is left out is taken off all the others.
    """
    size = _counters(error)
    summary = materialize(summary)
    top = summary.filter(F.col("k").isNotNull()).orderBy(F.col("c").desc()).limit(size + 1)
    found, least = top.agg(F.count(F.lit(1)), F.min("c")).first()
    if found <= size:
        return summary
    total = F.col("k").isNull()
    return summary.filter(total | (F.col("c") > least)).withColumn(
        "c", F.when(total, F.col("c")).otherwise(F.col("c") - F.lit(least)))


def frequent(summary: DataFrame, key: str, dtype: T.DataType, error: float, support: float) -> DataFrame:
    """Keys of a stored summary whose count may reach ``support * N``, as ``(key, est)``."""
    total = summary.filter(F.col("k").isNull()).agg(F.sum("c")).first()[0] or 0
    kept = summary.filter(F.col("k").isNotNull() & (F.col("c") > 0)
                          & (F.col("c") >= F.lit((support - error) * total)))
    original = F.when(F.col("k") == "n", F.lit(None)).otherwise(F.expr("substring(k, 2)")).cast(dtype)
    return kept.select(original.alias(key), F.col("c").alias("est"))


def heavy_hitters(df: DataFrame, key: str, error: float, support: float,
                  null_as_key: bool = False) -> DataFrame:
    """Keys whose count may reach ``support * N``, with estimated counts.

    Every key with a true count of at least ``support * N`` is returned; a key is
    returned only if its estimate reaches ``(support - error) * N``. Returns
    ``(key, est)`` with the key's original type. The rows are read once.
    """
    summary = materialize(summarize(df, key, error, null_as_key))
    return frequent(summary, key, df.schema[key].dataType, error, support)


def distinct_per_group(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values of ``col`` per group."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("est"))
