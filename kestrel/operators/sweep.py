"""Sweeps over intervals: how much is open at each moment, without joining intervals to moments.

An interval becomes two changes, one up at its start and one down at its end. The
changes are added up per group and moment, and their running sum is what is open
from that moment on. An interval is never copied to the moments it spans, so long
ones cost as much as short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import BLOCK_ROWS, order_span, running
from kestrel.session import materialize

MINUTE = 60_000_000


def levels(intervals: DataFrame, by: Sequence[str], start: str, end: str,
           amounts: Sequence[str]) -> DataFrame:
    """Sums of ``amounts`` over the intervals open from each moment on.

    ``start`` (included) and ``end`` (excluded) are whole numbers; an interval whose ``end`` is
    NULL stays open. One row per group and moment ``at`` at which an interval starts or
    ends. Moments of a busy group are spread over tasks by a prefix scan.
    """
    up = F.struct(F.col(start).alias("at"), *[F.col(a).alias(a) for a in amounts])
    down = F.struct(F.col(end).alias("at"), *[(-F.col(a)).alias(a) for a in amounts])
    changes = materialize(
        intervals.select(*by, F.inline(F.array(up, down))).filter(F.col("at").isNotNull())
        .groupBy(*by, "at").agg(*[F.sum(a).alias(a) for a in amounts]))
    sums = {f"__{a}": ("sum", F.col(a)) for a in amounts}
    return running(changes, by, ["at"], sums, order_span(changes, "at", BLOCK_ROWS)).select(
        *by, "at", *[F.col(f"__{a}").alias(a) for a in amounts])


def buffered(readings: DataFrame, span: Sequence[float], keep: int = 10,
             key: str = "sensor_addr") -> DataFrame:
    """Adds ``waiting``: after each reading, how many its sensor holds back for the next summary.

    0 after a reachable reading, else the unreachable ones since the last reachable one, at most ``keep``.
    """
    reach = F.col("reachable")
    counted = materialize(running(readings, [key], ["seq"],
                                  {"__u": ("count", F.when(~reach, F.lit(1)))}, span))
    since = running(counted, [key], ["seq"], {"__sent": ("max", F.when(reach, F.col("__u")))}, span)
    held = F.col("__u") - F.coalesce("__sent", F.lit(0))
    return since.withColumn("waiting", F.when(reach, F.lit(0)).otherwise(
        F.least(held, F.lit(keep))).cast("long")).drop("__u", "__sent")


def outage_minutes(readings: DataFrame, span: Sequence[float], keep: int = 10, key: str = "sensor_addr",
                   scope: str = "collector_id") -> DataFrame:
    """Per ``scope`` and minute with readings: sensors offline at its end, and what they hold back.

    A sensor's state is that of its latest reading by ``ts``, then ``seq``, and counts for that
    reading's collector until the sensor's next one, over minutes without readings too.
    A sensor has at most one state a minute, so a window over them stays small.
    """
    minute = F.floor(F.unix_micros("ts") / F.lit(MINUTE))
    states = buffered(readings, span, keep, key).groupBy(key, minute.alias("m")).agg(
        F.max_by(F.struct(scope, "reachable", "waiting"), F.struct("ts", "seq")).alias("s"))
    until = F.lead("m").over(Window.partitionBy(key).orderBy("m"))
    offline = states.withColumn("until", until).filter(~F.col("s.reachable")).select(
        F.col(f"s.{scope}").alias(scope), "m", "until", F.lit(1).cast("long").alias("open"),
        F.col("s.waiting").alias("waiting"))
    # Minutes with readings join the sweep as empty intervals, so each of them has a row.
    present = readings.select(scope, minute.alias("m")).distinct().select(
        scope, "m", F.col("m").alias("until"), F.lit(0).cast("long").alias("open"),
        F.lit(0).cast("long").alias("waiting"))
    swept = levels(offline.unionByName(present), [scope], "m", "until", ["open", "waiting"])
    return present.select(scope, F.col("m").alias("at")).join(swept, [scope, "at"]).select(
        scope, F.timestamp_micros(F.col("at") * MINUTE).alias("minute_start"),
        F.col("open").alias("open_outages"), F.col("waiting").alias("buffered_readings"))


def peak_levels(intervals: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """Per group: intervals, the most that were open at once, and when that first began and ended.

    An interval that ends when another starts is replaced by it. A NULL group is one of its own.
    """
    one = intervals.select(F.struct(by).alias("g"), start, end, F.lit(1).cast("long").alias("open"))
    open_ = materialize(levels(one, ["g"], start, end, ["open"]))
    peaks = open_.groupBy("g").agg(F.max(F.struct("open", (-F.col("at")).alias("at"))).alias("top"))
    fewer = (open_.join(peaks, "g").filter((F.col("at") > -F.col("top.at")) & (F.col("open") < F.col("top.open")))
             .groupBy("g").agg(F.min("at").alias("over")))
    totals = one.groupBy("g").agg(F.count(F.lit(1)).alias("total"))
    return peaks.join(fewer, "g").join(totals, "g").select(
        F.col(f"g.{by}").alias(by), "total", F.col("top.open").alias("peak"),
        (-F.col("top.at")).alias("peak_start"), F.col("over").alias("peak_end"))
