"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size``
times. The expected copies are summed along the source in order of document
size, one random offset is added, and a document is emitted once for each whole
number that its step crosses. Because neighbours in that order have similar
sizes, the words taken stay close to the target. The prefix sums are kept as
integers, so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm import tables
from kestrel.operators.ordering import order_span, running
from kestrel.session import materialize

#: Expected copies are counted in units of 2**-24.
UNIT = 1 << 24
#: Words are what lies between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float,
                   most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target``.

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share ``volume`` times the total size. No target exceeds ``most`` times its
    source's size; what is cut off is shared among the others by weight until
    all fit. Only sums over the sources reach the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    cap = F.col("source_size") * float(most)
    whole, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = ((whole or 0) * volume / weight if weight else 0.0), -1
    while True:
        over = F.col("weight") * level >= cap
        n, used, free = sources.agg(
            F.count(F.when(over, 1)), F.sum(F.when(over, cap).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if n <= full or not free:
            break
        level, full = (whole * volume - used) / free, n
    return sources.select("source", "source_size",
                          F.least(cap, F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...], volume: float = 1.5, most: float = 2.0,
        seed: int = 17, block_rows: int = 1 << 14) -> DataFrame:
    """Add ``copies``, how often the mix takes each row, with its source's figures.

    ``docs`` needs ``doc_id``, ``source`` and ``size``. NULL is a source of its
    own. Documents without words may be taken, which adds nothing. Repeated rows
    are sampled as separate documents. No row is taken more than ``most`` times,
    rounded up. The same rows and ``seed`` give the same mix.
    """
    targets = source_targets(docs, weights, volume, most)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    spread = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    joined = docs.join(targets.withColumnRenamed("source", "__source"),
                       F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    stepped = (joined.withColumn("__step", F.round(share * UNIT).cast("long"))
               .withColumn("__order", F.col("size") + spread))
    summed = running(stepped, ["source"], ["__order", "doc_id"],
                     {"__sum": ("sum", F.col("__step"))},
                     order_span(docs.withColumn("__order", F.col("size") + spread), "__order",
                                block_rows))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(UNIT))
    upto = F.floor((F.col("__sum") + offset) / UNIT)
    before = F.floor((F.col("__sum") - F.col("__step") + offset) / UNIT)
    return summed.withColumn("copies", (upto - before).cast("int")).drop(
        "__step", "__order", "__sum")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 3, 1, 2 takes."""
    docs = tables.read(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix(sizes, (3, 1, 2)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
