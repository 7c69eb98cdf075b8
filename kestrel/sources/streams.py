"""Synthetic and file-backed streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rate_stream(spark: SparkSession, rows_per_second: int = 10, modulus: int | None = None) -> DataFrame:
    """An unbounded ``(timestamp, value)`` stream with ``value`` counting from 0.

    With ``modulus`` the value is folded into ``[0, modulus)``, which turns the
    counter into a stream of ids (for example video ids for the view jobs).
    """
    df = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    if modulus:
        df = df.withColumn("value", F.col("value") % F.lit(modulus))
    return df
