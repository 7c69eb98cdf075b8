"""State and output tables for streaming jobs driven by ``foreachBatch``.

Spark re-runs a micro-batch with the same id and the same rows after a
failure, so everything here is keyed by the batch id:

* ``BatchTable`` writes a batch's rows to a new folder ``root/batch=<id>/try=<n>``.
  Readers take the last complete try, so a retried batch never duplicates output
  and nothing that exists is overwritten.
* ``VersionedTable`` keeps carried state the same way under ``root/v=<id>``. A batch
  reads the newest complete version *older* than itself and writes its own,
  so a retry recomputes from the same starting state. Versions that no retry can
  need are deleted by the run that wrote them.
* ``OrderGuard`` stops a job whose input arrives out of order.
* ``Ledger`` claims a batch id before its output is written; a claimed id is
  never written again, which gives at-most-once output.

Folders are listed through the Hadoop file system of the path, so the same
code works on a local disk or a shared cluster file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers ``n`` of the entries ``<prefix>n`` in ``folder``, ascending."""
    fs, path = hadoop_fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))


def _write_try(df: DataFrame, folder: str) -> None:
    tries = _numbers(df.sparkSession, folder, "try=")
    df.write.parquet(f"{folder}/try={tries[-1] + 1 if tries else 0}")


def _complete_try(spark: SparkSession, folder: str) -> str | None:
    """The last completely written try in ``folder``."""
    for number in reversed(_numbers(spark, folder, "try=")):
        fs, marker = hadoop_fs(spark, f"{folder}/try={number}/_SUCCESS")
        if fs.exists(marker):
            return f"{folder}/try={number}"
    return None


class BatchTable:
    """Append-only output, one folder per micro-batch, idempotent on retry."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_try(df, f"{self.root}/batch={batch_id}")

    def _paths(self) -> dict[int, str]:
        found = {b: _complete_try(self.spark, f"{self.root}/batch={b}")
                 for b in _numbers(self.spark, self.root, "batch=")}
        return {b: path for b, path in found.items() if path}

    def batches(self) -> list[int]:
        return list(self._paths())

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one written batch."""
        return self.spark.read.parquet(_complete_try(self.spark, f"{self.root}/batch={batch_id}"))

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """All rows written so far, with a ``batch`` column."""
        paths = self._paths()
        if not paths:
            if schema is None:
                raise ValueError(f"no batches under {self.root}")
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("int"))
        return (self.spark.read.option("basePath", self.root).parquet(*paths.values())
                .drop("try"))


class VersionedTable:
    """Carried state: one complete snapshot per micro-batch, old ones deleted."""

    #: A retry of the last batch reads the version before it.
    KEEP = 2

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._own: list[int] = []

    def versions(self) -> list[int]:
        return [v for v in _numbers(self.spark, self.root, "v=")
                if _complete_try(self.spark, f"{self.root}/v={v}")]

    def before(self, batch_id: int) -> DataFrame:
        """The newest snapshot written by an earlier batch, or an empty table."""
        for version in reversed(_numbers(self.spark, self.root, "v=")):
            path = _complete_try(self.spark, f"{self.root}/v={version}") if version < batch_id else None
            if path:
                return self.spark.read.schema(self.schema).parquet(path)
        return self.spark.createDataFrame([], self.schema)

    def latest(self) -> DataFrame:
        return self.before(1 << 62)

    def write(self, df: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/v={batch_id}"
        fs, path = hadoop_fs(self.spark, folder)
        new = not fs.exists(path)
        _write_try(df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]), folder)
        if new:
            self._own.append(batch_id)
        while len(self._own) > self.KEEP:
            fs, path = hadoop_fs(self.spark, f"{self.root}/v={self._own.pop(0)}")
            fs.delete(path, True)


class OutOfOrderInput(ValueError):
    """A micro-batch starts before rows that were already processed."""


class OrderGuard:
    """Checks that micro-batches arrive in the order of a sequence column.

    Jobs that carry cursors, buffers or last values would compute wrong
    results from rows delivered late, so such a batch stops the job before
    anything of it is written. No row is skipped.
    """

    SCHEMA = T.StructType([T.StructField("last", T.LongType())])

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.table = VersionedTable(spark, root, self.SCHEMA)
        self.column = column

    def check(self, batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min(self.column), F.max(self.column)).first()
        if low is None:
            return
        done = self.table.before(batch_id).agg(F.max("last")).first()[0]
        if done is not None and low < done:
            raise OutOfOrderInput(
                f"micro-batch {batch_id} starts at {self.column} {low}, but {self.column} {done} was "
                f"already processed; deliver the input in {self.column} order to a new root folder")
        self.table.write(batch.sparkSession.range(1, numPartitions=1).select(
            F.lit(high).alias("last")), batch_id)


class Ledger:
    """Batch ids claimed for output; a claimed id is never claimed twice."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def claim(self, batch_id: int) -> bool:
        """Record ``batch_id``; False if it was already recorded."""
        fs, path = hadoop_fs(self.spark, f"{self.root}/claimed-{batch_id}")
        if fs.exists(path):
            return False
        fs.create(path, False).close()
        return True


def latest_per_key(changes: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The last version of each key in a changelog (NULL keys are one key)."""
    values = [c for c in changes.columns if c not in keys and c != order]
    last = F.max_by(F.struct(*values), F.col(order)).alias("__v")
    return changes.groupBy(*keys).agg(last).select(*keys, *[F.col(f"__v.{c}").alias(c)
                                                          for c in values])
