"""Loading of the corpus tables, and the held-out split by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at once to Python, for the rest of the session.

    Executors hold whole batches of texts in memory outside the heap, and a batch
    cannot exceed 2 GB. A lower setting of the session is kept.
    """
    if not 0 < int(spark.conf.get(_BATCH)) <= rows:
        spark.conf.set(_BATCH, rows)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number: CRC-32 of the id written as text, modulo ``folds``."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).cast("int")
