"""Periodic sensor readings: outage summaries, sender admission, last-N means.

Input rows are ``(seq, collector_id, sensor_addr, ts, reachable, value)``
in a global sampling order ``seq``. A sensor buffers its readings while
unreachable and, on reconnection, sends one summary (the mean of its last
buffered readings) before the live reading. A collector admits only its
first few distinct senders and reports the mean of its last received
readings.

Order-dependent steps use the skew-safe scans of ``ordering``; outage
buffers use aggregates and an equi-join on ``(sensor, position)``, so no
sensor, outage or collector is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import running, trailing
from kestrel.session import materialize

OUTPUT = ["sensor_addr", "seq", "part", "collector_id", "ts", "value", "outage_len"]


def _outage_groups(readings: DataFrame, span: float, key: str) -> DataFrame:
    """Adds ``__g`` (outage id: reachable rows seen before) and ``__u``
    (1-based position among the sensor's unreachable rows)."""
    reach = F.col("reachable")
    scanned = running(readings, [key], ["seq"],
                      {"__r": ("count", F.when(reach, F.lit(1))),
                       "__u": ("count", F.when(~reach, F.lit(1)))}, span)
    return scanned.withColumn("__g", F.col("__r") - F.when(reach, F.lit(1)).otherwise(F.lit(0)))


def _outages(grouped: DataFrame, key: str, keep: int) -> DataFrame:
    """Per (sensor, outage): its length and the mean of its last ``keep`` values."""
    unreachable = grouped.filter(~F.col("reachable"))
    stats = (unreachable.groupBy(key, "__g")
             .agg(F.count(F.lit(1)).alias("outage_len"), F.max("__u").alias("__umax")))
    # The last `keep` buffered positions of each outage, then their values.
    first_kept = F.greatest(F.col("__umax") - F.lit(keep - 1),
                            F.col("__umax") - F.col("outage_len") + 1)
    positions = stats.select(key, "__g",
                             F.explode(F.sequence(first_kept, F.col("__umax"))).alias("__u"))
    kept = positions.join(unreachable.select(key, "__u", "value"), [key, "__u"], "inner")
    means = kept.groupBy(key, "__g").agg(F.avg(F.col("value").cast("double")).alias("__mean"))
    return stats.drop("__umax").join(means, [key, "__g"], "inner")


def summarize_outages(readings: DataFrame, span: float, keep: int = 10,
                      key: str = "sensor_addr") -> DataFrame:
    """What each sensor sends: a summary (``part`` 0) before each reading that
    ends an outage, then every reachable reading itself (``part`` 1).

    The summary is the mean of the non-NULL values among the outage's last
    ``keep`` readings and carries the outage length; an outage still open
    at the end emits nothing.
    """
    grouped = materialize(_outage_groups(readings, span, key))
    outages = _outages(grouped, key, keep)
    live = grouped.filter(F.col("reachable"))
    joined = live.join(outages, [key, "__g"], "left")
    summaries = joined.filter(F.col("outage_len").isNotNull()).select(
        key, "seq", F.lit(0).alias("part"), "collector_id", "ts",
        F.col("__mean").alias("value"), F.col("outage_len").cast("bigint").alias("outage_len"))
    lives = joined.select(
        key, "seq", F.lit(1).alias("part"), "collector_id", "ts",
        F.col("value").cast("double").alias("value"), F.lit(0).cast("bigint").alias("outage_len"))
    return summaries.unionByName(lives)


def outage_stats(readings: DataFrame, span: float, key: str = "sensor_addr") -> DataFrame:
    """Per sensor: rows, unreachable rows, outages, longest outage, and whether
    its last row is unreachable."""
    grouped = _outage_groups(readings, span, key)
    per_outage = (grouped.filter(~F.col("reachable")).groupBy(key, "__g")
                  .agg(F.count(F.lit(1)).alias("__len")))
    outages = per_outage.groupBy(key).agg(F.count(F.lit(1)).alias("outages"),
                                          F.max("__len").alias("longest_outage"))
    totals = readings.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~F.col("reachable"), F.lit(1))).alias("unreachable"),
        (~F.max_by("reachable", "seq")).alias("open_outage"))
    return (totals.join(outages, key, "left")
            .select(key, "readings", "unreachable",
                    F.coalesce("outages", F.lit(0)).cast("bigint").alias("outages"),
                    F.coalesce("longest_outage", F.lit(0)).cast("bigint").alias("longest_outage"),
                    "open_outage"))


def rank_senders(rows: DataFrame, span: float, scope: str = "collector_id",
                 key: str = "sensor_addr") -> DataFrame:
    """Per (scope, sender): first seq, row count and 1-based rank by first seq."""
    firsts = rows.groupBy(scope, key).agg(F.min("seq").alias("first_seq"),
                                          F.count(F.lit(1)).alias("received"))
    return running(firsts, [scope], ["first_seq"], {"sender_rank": ("count", F.lit(1))}, span)


def admit_first_keys(rows: DataFrame, ranks: DataFrame, limit: int = 10,
                     scope: str = "collector_id", key: str = "sensor_addr") -> DataFrame:
    """Rows of the first ``limit`` senders of each scope."""
    admitted = ranks.filter(F.col("sender_rank") <= F.lit(limit)).select(scope, key)
    return rows.join(admitted, [scope, key], "left_semi")


def refused_rows(rows: DataFrame, ranks: DataFrame, limit: int = 10,
                 scope: str = "collector_id", key: str = "sensor_addr") -> DataFrame:
    """Rows of senders ranked after ``limit``, with the sender's rank."""
    refused = ranks.filter(F.col("sender_rank") > F.lit(limit)).select(scope, key, "sender_rank")
    return rows.join(refused, [scope, key], "inner")


def _nonzero(value: str) -> Column:
    return F.when(F.col(value) != 0, F.col(value).cast("double"))


def last_n_mean(rows: DataFrame, span: float, n: int = 10, scope: str = "collector_id",
                order: tuple[str, ...] = ("seq",), value: str = "value") -> DataFrame:
    """Mean of the values other than 0 and NULL among the last ``n`` rows of the
    scope, up to and including each row; NULL if there are none. Zero and
    NULL still take a slot."""
    ranked = running(rows, [scope], list(order), {"__rank": ("count", F.lit(1))}, span)
    framed = trailing(ranked, [scope], "__rank", n,
                      {"__s": F.sum(_nonzero(value)), "__c": F.count(_nonzero(value))})
    return (framed.withColumn("mean", F.when(F.col("__c") > 0, F.col("__s") / F.col("__c")))
            .drop("__s", "__c", "__rank"))


def collector_means(readings: DataFrame, span: float, keep: int = 10, limit: int = 10,
                    n: int = 10) -> DataFrame:
    """Summarize outages, admit the first ``limit`` senders per collector, then the
    last-``n`` mean over the admitted rows in ``(seq, part)`` order."""
    sent = materialize(summarize_outages(readings, span, keep))
    ranks = rank_senders(sent, span)
    admitted = materialize(admit_first_keys(sent, ranks, limit))
    means = last_n_mean(admitted, span, n, order=("seq", "part"))
    return means.select("collector_id", "seq", "part", "ts", "sensor_addr", "value", "mean")


def alerts(means: DataFrame, span: float, above: float = 19.0, margin: float = 1e-4) -> DataFrame:
    """Runs of rows whose mean exceeds ``above`` by more than ``margin``, per collector.

    A run and the row that clears it have the same number of calm rows before them, so
    one prefix count and one aggregation find all runs, however long they are.
    """
    high = F.coalesce(F.col("mean") - F.lit(above) > F.lit(margin), F.lit(False))
    counted = running(means.withColumn("__high", high), ["collector_id"], ["seq", "part"],
                      {"__calm": ("count", F.when(~high, F.lit(1)))}, span, exclusive=True)
    first = F.min(F.when(F.col("__high"), F.struct("seq", "part", "ts"))).alias("__first")
    clearing = F.max(F.when(~F.col("__high"), F.struct("seq", "ts"))).alias("__clearing")
    return (counted.groupBy("collector_id", "__calm")
            .agg(first, clearing, F.count(F.when(F.col("__high"), F.lit(1))).alias("readings"),
                 F.max(F.when(F.col("__high"), F.col("mean"))).alias("peak_mean"))
            .filter("readings > 0")
            .select("collector_id", F.col("__first.seq").alias("opened_seq"),
                    F.col("__first.part").alias("opened_part"), F.col("__first.ts").alias("opened_ts"),
                    F.col("__clearing.seq").alias("cleared_seq"), F.col("__clearing.ts").alias("cleared_ts"),
                    "readings", "peak_mean"))


def latest_collector_mean(means: DataFrame) -> DataFrame:
    """Per collector: its last admitted row, admitted senders and the mean then."""
    last = F.struct("seq", "part")
    return (means.groupBy("collector_id")
            .agg(F.max(last).alias("__last"),
                 F.countDistinct("sensor_addr").alias("admitted_senders"),
                 F.max_by("mean", last).alias("mean"))
            .select("collector_id", F.col("__last.seq").alias("last_seq"),
                    F.col("__last.part").alias("last_part"), "admitted_senders", "mean"))


def admission_report(received: DataFrame, ranks: DataFrame, limit: int = 10,
                     scope: str = "collector_id") -> DataFrame:
    """Per collector: distinct, admitted and refused senders, received and refused rows."""
    refused = F.col("sender_rank") > F.lit(limit)
    senders = ranks.groupBy(scope).agg(
        F.count(F.lit(1)).alias("senders"),
        F.count(F.when(~refused, F.lit(1))).alias("admitted_senders"),
        F.count(F.when(refused, F.lit(1))).alias("refused_senders"),
        F.sum("received").alias("received"),
        F.sum(F.when(refused, F.col("received")).otherwise(F.lit(0))).alias("refused_readings"))
    return senders.select(scope, "senders", "admitted_senders", "refused_senders",
                          F.col("received").cast("bigint"), F.col("refused_readings").cast("bigint"))
