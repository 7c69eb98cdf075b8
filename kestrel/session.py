"""Session construction and shared scratch folders."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kestrel") -> SparkSession:
    """A session with the settings every job here assumes: UTC time and AQE."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). When neither is set, a local session gets a fresh
    local folder; on a cluster that is an error, because executors could not
    see each other's files there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_scopes = threading.local()


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the stage tables that it materialized.

    For work that has written all its results by then, such as a
    micro-batch. A frame that was built in the block can't be read after it.
    """
    outer = getattr(_scopes, "paths", None)
    _scopes.paths = made = []
    try:
        yield
    finally:
        _scopes.paths = outer
        jvm = spark.sparkContext._jvm
        for name in made:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used at pipeline stage boundaries: it cuts the lineage (so a lost
    executor never forces a recomputation of earlier stages) and stops a
    result that several later steps read from being computed more than
    once. A written table costs one job, and later reads get column pruning
    and filter pushdown. Inside ``temporary_stages`` the table is deleted at the
    end of the block.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    if getattr(_scopes, "paths", None) is not None:
        _scopes.paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
