"""Jobs over field collector readings (``field_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import series as ops
from kestrel.operators import sweep
from kestrel.operators.ordering import order_span
from kestrel.session import materialize
from kestrel.sources.tables import load_table


def _readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    readings = load_table(spark, data_dir, "field_readings")
    return readings, order_span(readings, "seq")


def _received(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("reachable"))


def outage_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage summaries and live readings, as each sensor sends them."""
    readings, span = _readings(spark, data_dir)
    return ops.summarize_outages(readings, span).select(*ops.OUTPUT)


# Stage one of the collector pipeline in DuckDB: what each sensor sends.
_SENT_SQL = """
s AS (
  SELECT *, sum(CASE WHEN reachable THEN 1 ELSE 0 END) OVER w AS r,
            sum(CASE WHEN NOT reachable THEN 1 ELSE 0 END) OVER w AS u
  FROM field_readings
  WINDOW w AS (PARTITION BY sensor_addr ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (SELECT *, CASE WHEN reachable THEN r - 1 ELSE r END AS g FROM s),
o AS (SELECT sensor_addr, g, count(*) AS outage_len, max(u) AS umax
      FROM g WHERE NOT reachable GROUP BY ALL),
sm AS (SELECT g.sensor_addr, g.g, avg(g.value) AS sval
       FROM g JOIN o USING (sensor_addr, g)
       WHERE NOT g.reachable AND g.u > o.umax - 10 GROUP BY ALL),
live AS (SELECT * FROM g WHERE reachable),
sent AS (
  SELECT live.sensor_addr, live.seq, 0 AS part, live.collector_id, live.ts,
         sm.sval AS value, CAST(o.outage_len AS BIGINT) AS outage_len
  FROM live JOIN o USING (sensor_addr, g) JOIN sm USING (sensor_addr, g)
  UNION ALL
  SELECT sensor_addr, seq, 1, collector_id, ts, CAST(value AS DOUBLE), CAST(0 AS BIGINT) FROM live)
"""

OUTAGE_SUMMARIES_SQL = "WITH " + _SENT_SQL + """
SELECT sensor_addr, seq, part, collector_id, make_timestamp(epoch_us(ts)) AS ts, value, outage_len
FROM sent
"""


def admit_first_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received rows of each collector's first ten distinct senders."""
    readings, span = _readings(spark, data_dir)
    received = _received(readings)
    ranks = ops.rank_senders(received, span)
    return (ops.admit_first_keys(received, ranks, 10)
            .select("seq", "collector_id", "sensor_addr",
                    F.col("value").cast("double").alias("value")))


_RANKED_SQL = """
rcv AS (SELECT * FROM field_readings WHERE reachable),
f AS (SELECT collector_id, sensor_addr, min(seq) AS first_seq, count(*) AS received
      FROM rcv GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY collector_id ORDER BY first_seq) AS rk FROM f)
"""

ADMIT_FIRST_SENDERS_SQL = "WITH " + _RANKED_SQL + """
SELECT rcv.seq, rcv.collector_id, rcv.sensor_addr, CAST(rcv.value AS DOUBLE) AS value
FROM rcv JOIN k USING (collector_id, sensor_addr) WHERE k.rk <= 10
"""


def refused_sender_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received rows of senders after the first ten, with the sender's rank."""
    readings, span = _readings(spark, data_dir)
    received = _received(readings)
    ranks = ops.rank_senders(received, span)
    return (ops.refused_rows(received, ranks, 10)
            .select("seq", "collector_id", "sensor_addr", "sender_rank"))


REFUSED_SENDER_READINGS_SQL = "WITH " + _RANKED_SQL + """
SELECT rcv.seq, rcv.collector_id, rcv.sensor_addr, k.rk AS sender_rank
FROM rcv JOIN k USING (collector_id, sensor_addr) WHERE k.rk > 10
"""


def admitted_senders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up to ten admitted senders per collector (batch form)."""
    readings, span = _readings(spark, data_dir)
    ranks = ops.rank_senders(_received(readings), span)
    return (ranks.filter(F.col("sender_rank") <= 10)
            .select("collector_id", "sensor_addr", F.col("sender_rank").alias("admit_rank"),
                    "first_seq", "received"))


ADMITTED_SENDERS_TABLE_SQL = "WITH " + _RANKED_SQL + """
SELECT collector_id, sensor_addr, rk AS admit_rank, first_seq, received FROM k WHERE rk <= 10
"""


def last_ten_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every received reading, the mean of its collector's last ten received values."""
    readings, span = _readings(spark, data_dir)
    received = _received(readings).select(
        "seq", "collector_id", "sensor_addr", F.col("value").cast("double").alias("value"))
    return ops.last_n_mean(received, span).select("seq", "collector_id", "sensor_addr",
                                                  "value", "mean")


LAST_TEN_MEAN_SQL = """
SELECT seq, collector_id, sensor_addr, CAST(value AS DOUBLE) AS value,
       avg(CASE WHEN value <> 0 THEN CAST(value AS DOUBLE) END) OVER (
         PARTITION BY collector_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS mean
FROM field_readings WHERE reachable
"""


def collector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage summaries, first-ten admission and last-ten means per collector."""
    readings, span = _readings(spark, data_dir)
    return ops.collector_means(readings, span).drop("ts")


_MEANS_SQL = """,
fs AS (SELECT collector_id, sensor_addr, min(seq) AS first_seq FROM sent GROUP BY ALL),
ks AS (SELECT *, row_number() OVER (PARTITION BY collector_id ORDER BY first_seq) AS rk FROM fs),
adm AS (SELECT sent.* FROM sent JOIN ks USING (collector_id, sensor_addr) WHERE ks.rk <= 10),
means AS (
  SELECT collector_id, seq, part, ts, sensor_addr, value,
         avg(CASE WHEN value <> 0 THEN value END) OVER (
           PARTITION BY collector_id ORDER BY seq, part
           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS mean
  FROM adm)
"""

COLLECTOR_MEANS_SQL = "WITH " + _SENT_SQL + _MEANS_SQL + """
SELECT collector_id, seq, part, sensor_addr, value, mean FROM means
"""


def collector_latest_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector, the last-ten mean after its whole stream."""
    return ops.latest_collector_mean(collector_means(spark, data_dir))


COLLECTOR_LATEST_MEAN_SQL = "WITH " + _SENT_SQL + _MEANS_SQL + """
SELECT collector_id, arg_max(seq, seq * 2 + part) AS last_seq,
       arg_max(part, seq * 2 + part) AS last_part,
       count(DISTINCT sensor_addr) AS admitted_senders,
       arg_max(mean, seq * 2 + part) AS mean
FROM means GROUP BY collector_id
"""


def collector_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector, the stretches in which its last-ten mean was above 19 (batch form)."""
    readings, span = _readings(spark, data_dir)
    return ops.alerts(materialize(ops.collector_means(readings, span)), span)


COLLECTOR_ALERTS_SQL = "WITH " + _SENT_SQL + _MEANS_SQL + """,
h AS (SELECT *, coalesce(mean - 19 > 0.0001, false) AS high,
             lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts,
             row_number() OVER w AS place
      FROM means WINDOW w AS (PARTITION BY collector_id ORDER BY seq, part)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY collector_id ORDER BY seq, part) AS run
         FROM h WHERE high)
SELECT collector_id, min(seq) AS opened_seq, arg_min(part, place) AS opened_part,
       make_timestamp(epoch_us(arg_min(ts, place))) AS opened_ts,
       arg_max(struct_pack(v := next_seq), place).v AS cleared_seq,
       make_timestamp(epoch_us(arg_max(struct_pack(v := next_ts), place).v)) AS cleared_ts,
       count(*) AS readings, max(mean) AS peak_mean
FROM runs GROUP BY collector_id, run
"""


def sensor_outage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: how often and how long it was unreachable, and if it still is."""
    readings, span = _readings(spark, data_dir)
    return ops.outage_stats(readings, span)


SENSOR_OUTAGE_STATS_SQL = "WITH " + _SENT_SQL + """,
runs AS (SELECT sensor_addr, g, count(*) AS len FROM g WHERE NOT reachable GROUP BY ALL),
t AS (SELECT sensor_addr, count(*) AS readings,
             count(*) FILTER (WHERE NOT reachable) AS unreachable,
             NOT arg_max(reachable, seq) AS open_outage
      FROM field_readings GROUP BY sensor_addr)
SELECT t.sensor_addr, t.readings, t.unreachable,
       coalesce((SELECT count(*) FROM runs WHERE runs.sensor_addr = t.sensor_addr), 0) AS outages,
       coalesce((SELECT max(len) FROM runs WHERE runs.sensor_addr = t.sensor_addr), 0)
         AS longest_outage,
       t.open_outage
FROM t
"""


def collector_admission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector: how many senders were admitted or refused, and their received rows."""
    readings, span = _readings(spark, data_dir)
    received = _received(readings)
    return ops.admission_report(received, ops.rank_senders(received, span))


COLLECTOR_ADMISSION_REPORT_SQL = "WITH " + _RANKED_SQL + """
SELECT collector_id, count(*) AS senders,
       count(*) FILTER (WHERE rk <= 10) AS admitted_senders,
       count(*) FILTER (WHERE rk > 10) AS refused_senders,
       CAST(sum(received) AS BIGINT) AS received,
       CAST(coalesce(sum(received) FILTER (WHERE rk > 10), 0) AS BIGINT) AS refused_readings
FROM k GROUP BY collector_id
"""


def collector_outage_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and minute: sensors in an open outage and the readings they hold back."""
    readings, span = _readings(spark, data_dir)
    return sweep.outage_minutes(readings, span)


COLLECTOR_OUTAGE_MINUTES_SQL = """
WITH u AS (
  SELECT *, epoch_us(ts) // 60000000 AS m,
         sum(CASE WHEN reachable THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_addr ORDER BY seq) AS r
  FROM field_readings),
b AS (SELECT *, CASE WHEN reachable THEN 0 ELSE least(10, count(*) FILTER (NOT reachable) OVER (
        PARTITION BY sensor_addr, r ORDER BY seq)) END AS held FROM u),
state AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY sensor_addr, m ORDER BY ts DESC, seq DESC) = 1),
present AS (SELECT DISTINCT collector_id, m FROM u),
pairs AS (SELECT p.collector_id, p.m, s.sensor_addr FROM present p
          JOIN (SELECT DISTINCT collector_id, sensor_addr FROM u) s USING (collector_id)),
cur AS (SELECT p.collector_id, p.m, s.reachable, s.held FROM pairs p ASOF JOIN state s
        ON p.sensor_addr = s.sensor_addr AND p.m >= s.m WHERE s.collector_id = p.collector_id)
SELECT p.collector_id, make_timestamp(p.m * 60000000) AS minute_start,
       count(*) FILTER (NOT reachable) AS open_outages, CAST(coalesce(sum(held), 0) AS BIGINT) AS buffered_readings
FROM present p LEFT JOIN cur USING (collector_id, m) GROUP BY ALL
"""
