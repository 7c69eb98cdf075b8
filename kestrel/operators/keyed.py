"""Keyed-log operators: threshold filter, per-key counts, leaders and history.

All take the decoded log (``key_text``, ``num_value`` plus the envelope
columns). ``key_text`` is compared exactly; NULL is one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import format_record
from kestrel.operators import ordering
from kestrel.operators.ordering import number_rows, running
from kestrel.session import materialize


def threshold_filter(df: DataFrame, col: str = "num_value", threshold: int = 500) -> DataFrame:
    """Rows strictly above ``threshold`` with a printable record line."""
    return (df.filter(F.col(col) > F.lit(threshold))
            .select("topic", "partition", "offset", "key_text", col,
                    format_record(("Partition", "partition"), ("Offset", "offset"),
                                  ("Key", "key_text"), ("Value", col)).alias("line")))


def key_counts(df: DataFrame, key: str = "key_text") -> DataFrame:
    """Number of records per key; values are ignored and every row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("records"))


def top_keys(counts: DataFrame, key: str = "key_text", count: str = "records") -> DataFrame:
    """Every key tied at the highest count.

    The maximum is a one-row aggregate, broadcast to the counts: its size
    is fixed at one row whatever the number of keys.
    """
    top = counts.agg(F.max(count).alias("__m"))
    return (counts.join(F.broadcast(top), counts[count] == top["__m"], "inner")
            .select(key, count))


def leader_history(df: DataFrame, key: str = "key_text",
                   order: tuple[str, ...] = ("timestamp", "topic", "partition", "offset"),
                   chunk: int = 4096) -> DataFrame:
    """The keys tied at the highest running count after every record.

    Rows are numbered ``step`` in ``order``; ``c`` is the running count of a
    row's key and ``m`` the running maximum of ``c``. A key is a leader
    after step ``i`` exactly when its ``m(i)``-th record is at or before
    ``i``, i.e. when some row ``j <= i`` has ``c(j) = m(j) = m(i)``. So each
    such "record-setting" row ``j`` is a leader from step ``j`` to the last
    step at level ``m(j)``. Those step ranges are exploded in bounded
    chunks (``explode_range``), so the output is produced without any
    pairing of rows and no task expands an unbounded range.
    """
    numbered = materialize(number_rows(df, order))
    steps_span = float(ordering.BLOCK_ROWS)
    counted = materialize(running(numbered, [key], ["step"], {"c": ("count", F.lit(1))}, steps_span))
    with_max = materialize(running(counted, [], ["step"], {"m": ("max", F.col("c"))}, steps_span))
    level_end = with_max.groupBy("m").agg(F.max("step").alias("last_step"))
    records = (with_max.filter(F.col("c") == F.col("m"))
               .select(key, F.col("step").alias("first"), "m")
               .join(level_end, "m"))
    steps = explode_range(records.select(key, F.col("m").alias("records"), "first", "last_step"),
                          "first", "last_step", "step", chunk)
    envelope = numbered.select("step", "topic", "partition", "offset")
    return (steps.join(envelope, "step")
            .select("step", "topic", "partition", "offset", key, "records"))


def leader_changes(df: DataFrame, key: str = "key_text",
                   order: tuple[str, ...] = ("timestamp", "topic", "partition", "offset")) -> DataFrame:
    """The steps at which the set of leading keys changes.

    A key joins the leaders when its running count reaches the running maximum.
    ``kind`` is ``tie`` when others already had that count, and ``new`` when the
    key now leads alone and did not before; a sole leader that extends its lead
    changes nothing. ``leaders`` is the number of keys leading after the step.
    """
    numbered = materialize(number_rows(df, order))
    steps_span = float(ordering.BLOCK_ROWS)
    counted = materialize(running(numbered, [key], ["step"], {"c": ("count", F.lit(1))}, steps_span))
    with_max = materialize(running(counted, [], ["step"], {"m": ("max", F.col("c"))}, steps_span))
    records = with_max.filter(F.col("c") == F.col("m"))
    ranked = running(records, ["m"], ["step"], {"leaders": ("count", F.lit(1))}, steps_span)
    before = records.groupBy((F.col("m") + 1).alias("m")).agg(F.count("*").alias("__before"))
    changed = ranked.join(before, "m", "left").filter(
        "leaders > 1 OR __before IS NULL OR __before > 1")
    return changed.select("step", "topic", "partition", "offset", key, F.col("m").alias("records"),
                         "leaders",
                         F.when(F.col("leaders") == 1, F.lit("new")).otherwise(F.lit("tie")).alias("kind"))


def explode_range(df: DataFrame, start: str, end: str, out: str, chunk: int = 4096) -> DataFrame:
    """One row per integer in ``[start, end]`` of every input row (none if ``start > end``).

    The range is cut in three levels (``chunk**2``, ``chunk`` and single
    values), so no array longer than ``chunk`` is built; the middle level is
    spread over the cluster before the last expansion, so no task expands a
    long range alone.
    """
    big, small = chunk * chunk, chunk
    top = df.filter(F.col(start) <= F.col(end)).select("*", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(end) - F.col(start)) / F.lit(big)))).alias("__a"))
    top = (top.withColumn("__lo", F.col(start) + F.col("__a") * F.lit(big))
           .withColumn("__hi", F.least(F.col("__lo") + F.lit(big - 1), F.col(end))))
    mid = top.select("*", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("__hi") - F.col("__lo")) / F.lit(small)))).alias("__b"))
    mid = (mid.withColumn("__lo2", F.col("__lo") + F.col("__b") * F.lit(small))
           .withColumn("__hi2", F.least(F.col("__lo2") + F.lit(small - 1), F.col("__hi")))
           .repartition("__lo2"))
    rows = mid.select("*", F.explode(F.sequence(F.col("__lo2"), F.col("__hi2"))).alias(out))
    return rows.drop(start, end, "__a", "__lo", "__hi", "__b", "__lo2", "__hi2")


def latest_records(log: DataFrame) -> DataFrame:
    """The record of greatest offset of every key in a partition; keys are compared as bytes.

    Records without a key are left out. Tombstones (NULL values) stay, so that
    an older record merged later does not bring a deleted key back.
    """
    last = F.max_by(F.struct(*log.columns), "offset").alias("__last")
    return (log.filter(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(last)
            .select("__last.*"))
