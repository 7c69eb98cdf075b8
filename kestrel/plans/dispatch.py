"""Jobs over the sensor dispatcher mailbox (``dispatch_inbox``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import assignment as ops
from kestrel.operators.ordering import order_span, running
from kestrel.session import scratch_path
from kestrel.sources.tables import load_table


def _inbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    inbox = load_table(spark, data_dir, "dispatch_inbox")
    return inbox, order_span(inbox, "seq")


def quarantine_invalid_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings with a NULL or negative temperature, with the reason.

    Writes them to the table ``quarantine`` and all others to the table ``valid`` under
    ``root``, a new folder by default.
    """
    root = root or scratch_path(spark, "readings")
    inbox = load_table(spark, data_dir, "dispatch_inbox")
    valid, rejected = ops.split_invalid(ops.readings_of(inbox))
    valid.write.parquet(f"{root}/valid")
    columns = ["seq", "dispatcher_id", "sensor_id", "temperature", "reason"]
    rejected.select(*columns).write.parquet(f"{root}/quarantine")
    return spark.read.schema(rejected.select(*columns).schema).parquet(f"{root}/quarantine")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings that pass the check, unchanged."""
    inbox, _ = _inbox(spark, data_dir)
    valid, _ = ops.split_invalid(ops.readings_of(inbox))
    return valid


QUARANTINE_INVALID_READINGS_SQL = """
SELECT seq, dispatcher_id, sensor_id, temperature,
       CASE WHEN temperature IS NULL THEN 'missing' ELSE 'negative' END AS reason
FROM dispatch_inbox WHERE logic IS NULL AND (temperature IS NULL OR temperature < 0)
"""


def running_sensor_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative mean of each sensor's valid temperatures in seq order."""
    inbox, span = _inbox(spark, data_dir)
    valid, _ = ops.split_invalid(ops.readings_of(inbox))
    means = ops.running_bucket_means(valid, span, by=("sensor_id",))
    return means.select("seq", "sensor_id", "temperature", "running_mean", "running_count")


RUNNING_SENSOR_MEAN_SQL = """
SELECT seq, sensor_id, temperature,
       avg(temperature) OVER w AS running_mean, count(*) OVER w AS running_count
FROM dispatch_inbox WHERE logic IS NULL AND temperature >= 0
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def round_robin_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dispatcher's readings dealt to 3 buckets in turn."""
    inbox, span = _inbox(spark, data_dir)
    return (ops.assign_round_robin(ops.readings_of(inbox), span)
            .select("seq", "dispatcher_id", "sensor_id", "bucket"))


ROUND_ROBIN_BUCKETS_SQL = """
SELECT seq, dispatcher_id, sensor_id,
       CAST((row_number() OVER (PARTITION BY dispatcher_id ORDER BY seq) - 1) % 3 AS INTEGER) AS bucket
FROM dispatch_inbox WHERE logic IS NULL
"""


def sticky_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new sensor joins the emptiest bucket and keeps it."""
    inbox, span = _inbox(spark, data_dir)
    return (ops.assign_sticky(ops.readings_of(inbox), span)
            .select("seq", "dispatcher_id", "sensor_id", "bucket"))


STICKY_BUCKETS_SQL = """
WITH r AS (SELECT * FROM dispatch_inbox WHERE logic IS NULL),
f AS (SELECT dispatcher_id, sensor_id, min(seq) AS first_seq FROM r GROUP BY ALL),
b AS (SELECT *, (row_number() OVER (PARTITION BY dispatcher_id ORDER BY first_seq) - 1) % 3 AS b
      FROM f)
SELECT r.seq, r.dispatcher_id, r.sensor_id, CAST(b.b AS INTEGER) AS bucket
FROM r JOIN b ON r.dispatcher_id = b.dispatcher_id AND r.sensor_id IS NOT DISTINCT FROM b.sensor_id
"""

# Policy in force and bucket of every reading, shared by several SQL statements below.
_POLICY_SQL = """
c AS (
  SELECT *, last_value(logic IGNORE NULLS) OVER (
      PARTITION BY dispatcher_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cur
  FROM dispatch_inbox),
rd AS (
  SELECT seq, dispatcher_id, sensor_id, temperature,
         CASE WHEN cur IS NULL OR cur = 1 THEN 'balanced' ELSE 'round_robin' END AS policy
  FROM c WHERE logic IS NULL),
rr AS (
  SELECT *, (row_number() OVER (PARTITION BY dispatcher_id ORDER BY seq) - 1) % 3 AS b
  FROM rd WHERE policy = 'round_robin'),
reg AS (
  SELECT dispatcher_id, sensor_id, min(seq) AS first_seq, count(*) AS balanced_readings
  FROM rd WHERE policy = 'balanced' GROUP BY ALL),
regb AS (
  SELECT *, (row_number() OVER (PARTITION BY dispatcher_id ORDER BY first_seq) - 1) % 3 AS b
  FROM reg),
bal AS (
  SELECT rd.*, regb.b FROM rd JOIN regb
    ON rd.dispatcher_id = regb.dispatcher_id AND rd.sensor_id IS NOT DISTINCT FROM regb.sensor_id
  WHERE rd.policy = 'balanced'),
pb AS (
  SELECT seq, dispatcher_id, sensor_id, temperature, policy, CAST(b AS INTEGER) AS bucket FROM rr
  UNION ALL
  SELECT seq, dispatcher_id, sensor_id, temperature, policy, CAST(b AS INTEGER) AS bucket FROM bal)
"""


def _assigned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, float]:
    inbox, span = _inbox(spark, data_dir)
    return inbox, ops.assign_by_policy(inbox, span), span


def policy_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's policy and bucket under the latest control message."""
    _, assigned, _ = _assigned(spark, data_dir)
    return assigned.select("seq", "dispatcher_id", "sensor_id", "policy", "bucket")


POLICY_BUCKETS_SQL = "WITH " + _POLICY_SQL + """
SELECT seq, dispatcher_id, sensor_id, policy, bucket FROM pb
"""


def bucketed_sensor_means(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Assign by policy, reject invalid readings, then running means per bucket.

    Rejected readings go to the table ``rejected`` under ``root``, a new folder by
    default, with their bucket and the reason.
    """
    _, assigned, span = _assigned(spark, data_dir)
    valid, rejected = ops.split_invalid(assigned)
    rejected.write.parquet(f"{root or scratch_path(spark, 'bucketed-means')}/rejected")
    means = ops.running_bucket_means(valid, span)
    return means.select("seq", "dispatcher_id", "sensor_id", "bucket", "temperature",
                        "running_mean", "running_count")


BUCKETED_SENSOR_MEANS_SQL = "WITH " + _POLICY_SQL + """
SELECT seq, dispatcher_id, sensor_id, bucket, temperature,
       avg(temperature) OVER w AS running_mean, count(*) OVER w AS running_count
FROM pb WHERE temperature >= 0
WINDOW w AS (PARTITION BY dispatcher_id, bucket ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def final_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-reading count and mean per dispatcher and bucket after all readings."""
    _, assigned, _ = _assigned(spark, data_dir)
    valid, _ = ops.split_invalid(assigned)
    return (valid.groupBy("dispatcher_id", "bucket")
            .agg(F.count(F.lit(1)).alias("accepted"),
                 F.avg("temperature").alias("mean_temperature")))


FINAL_BUCKET_MEANS_SQL = "WITH " + _POLICY_SQL + """
SELECT dispatcher_id, bucket, count(*) AS accepted, avg(temperature) AS mean_temperature
FROM pb WHERE temperature >= 0 GROUP BY dispatcher_id, bucket
"""


def bucket_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, accepted readings and sensors per dispatcher and bucket, zeros included."""
    inbox, assigned, _ = _assigned(spark, data_dir)
    return ops.bucket_loads(inbox, assigned)


BUCKET_LOADS_SQL = "WITH " + _POLICY_SQL + """,
g AS (SELECT DISTINCT d.dispatcher_id, b.bucket
      FROM dispatch_inbox d, (VALUES (0), (1), (2)) b(bucket)),
l AS (SELECT dispatcher_id, bucket, count(*) AS readings,
             count(*) FILTER (WHERE temperature >= 0) AS accepted,
             count(DISTINCT sensor_id) AS sensors
      FROM pb GROUP BY dispatcher_id, bucket)
SELECT g.dispatcher_id, CAST(g.bucket AS INTEGER) AS bucket, coalesce(l.readings, 0) AS readings,
       coalesce(l.accepted, 0) AS accepted, coalesce(l.sensors, 0) AS sensors
FROM g LEFT JOIN l USING (dispatcher_id, bucket)
"""


def sensor_bucket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors registered under the balanced policy, with bucket and counts (batch form)."""
    inbox, span = _inbox(spark, data_dir)
    return ops.balanced_registrations(inbox, span)


SENSOR_BUCKET_TABLE_SQL = "WITH " + _POLICY_SQL + """
SELECT dispatcher_id, sensor_id, CAST(b AS INTEGER) AS bucket, first_seq, balanced_readings FROM regb
"""


def rejected_readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, rejected readings, and whether all were rejected."""
    inbox, _ = _inbox(spark, data_dir)
    bad = ~ops.accepted()
    return (ops.readings_of(inbox).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(bad, F.lit(1))).alias("rejected"))
            .withColumn("all_rejected", F.col("rejected") == F.col("readings")))


REJECTED_READINGS_PER_SENSOR_SQL = """
SELECT sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE temperature IS NULL OR temperature < 0) AS rejected,
       count(*) FILTER (WHERE temperature IS NULL OR temperature < 0) = count(*) AS all_rejected
FROM dispatch_inbox WHERE logic IS NULL GROUP BY sensor_id
"""


VALID_READINGS_SQL = """
SELECT seq, dispatcher_id, sensor_id, temperature, logic
FROM dispatch_inbox WHERE logic IS NULL AND temperature >= 0
"""


def dispatcher_policy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch between control messages per dispatcher, with its policy and counts."""
    inbox, span = _inbox(spark, data_dir)
    return ops.policy_periods(inbox, span)


DISPATCHER_POLICY_PERIODS_SQL = """
WITH c AS (
  SELECT *, last_value(CASE WHEN logic IS NOT NULL THEN seq END IGNORE NULLS) OVER w AS start_seq,
            last_value(logic IGNORE NULLS) OVER w AS cur
  FROM dispatch_inbox
  WINDOW w AS (PARTITION BY dispatcher_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT dispatcher_id, start_seq, cur AS logic,
       CASE WHEN cur IS NULL OR cur = 1 THEN 'balanced' ELSE 'round_robin' END AS policy,
       count(*) FILTER (WHERE logic IS NULL) AS readings,
       count(*) FILTER (WHERE logic IS NULL AND temperature >= 0) AS accepted,
       count(DISTINCT CASE WHEN logic IS NULL THEN sensor_id END) AS sensors,
       max(CASE WHEN logic IS NULL THEN seq END) AS last_reading_seq
FROM c GROUP BY dispatcher_id, start_seq, cur
"""
