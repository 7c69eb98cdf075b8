"""Jobs over the keyed log: decoding, counts, leaders and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import keyed, sketches
from kestrel.sources import keyed_log as codec
from kestrel.sources.tables import load_table


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    log = load_table(spark, data_dir, "keyed_log")
    return log.select("topic", "partition", "offset", "timestamp",
                      codec.key_text("key").alias("key_text"),
                      codec.int32_value("value").alias("num_value"))


# DuckDB decoding used by the SQL statements below.
_DECODED_SQL = """
d AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         try(decode(key)) AS key_text,
         CASE WHEN octet_length(value) = 4 THEN
           CAST(CASE WHEN CAST(('0x' || hex(value)) AS UBIGINT) >= 2147483648
                     THEN CAST(('0x' || hex(value)) AS BIGINT) - 4294967296
                     ELSE CAST(('0x' || hex(value)) AS BIGINT) END AS INTEGER) END AS num_value
  FROM keyed_log)
"""


def decode_keyed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text keys and signed 32-bit values of every log row."""
    return codec.decode_keyed_log(load_table(spark, data_dir, "keyed_log"))


DECODE_KEYED_LOG_SQL = "WITH " + _DECODED_SQL + """
SELECT topic, "partition", "offset", key_text, num_value FROM d
"""


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per exact key text over the whole log (NULL is one key)."""
    return keyed.key_counts(_decoded(spark, data_dir))


KEY_COUNTS_SQL = "WITH " + _DECODED_SQL + """
SELECT key_text, COUNT(*) AS records FROM d GROUP BY key_text
"""


def popular_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key tied at the highest record count."""
    return keyed.top_keys(keyed.key_counts(_decoded(spark, data_dir)))


POPULAR_KEYS_SQL = "WITH " + _DECODED_SQL + """,
k AS (SELECT key_text, COUNT(*) AS records FROM d GROUP BY key_text)
SELECT key_text, records FROM k WHERE records = (SELECT max(records) FROM k)
"""


def leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading keys after every record, in (timestamp, topic, partition, offset) order."""
    return keyed.leader_history(_decoded(spark, data_dir))


LEADER_HISTORY_SQL = "WITH " + _DECODED_SQL + """,
n AS (SELECT topic, "partition", "offset", key_text,
             row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS step FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY step) AS c FROM n),
m AS (SELECT *, max(c) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM c),
rec AS (SELECT key_text, step AS first, m FROM m WHERE c = m),
lvl AS (SELECT m, max(step) AS last_step FROM m GROUP BY m)
SELECT n.step, n.topic, n."partition", n."offset", rec.key_text, rec.m AS records
FROM rec JOIN lvl USING (m) JOIN n ON n.step BETWEEN rec.first AND lvl.last_step
"""


def threshold_records(spark: SparkSession, data_dir: str, threshold: int = 500) -> DataFrame:
    """Decoded rows with a value above ``threshold`` and their record line (batch form)."""
    return keyed.threshold_filter(_decoded(spark, data_dir), "num_value", threshold)


THRESHOLD_PRINTER_SQL = "WITH " + _DECODED_SQL + """
SELECT topic, "partition", "offset", key_text, num_value,
       'Partition: ' || "partition" || chr(9) || 'Offset: ' || "offset" || chr(9) ||
       'Key: ' || coalesce(key_text, 'null') || chr(9) || 'Value: ' || num_value AS line
FROM d WHERE num_value > 500
"""


def decodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose key and value decode, with their timestamp (batch form of ingestion)."""
    log = load_table(spark, data_dir, "keyed_log")
    ok = log.filter(codec.undecodable_reason("key", "value").isNull())
    return ok.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                     codec.key_text("key").alias("key_text"),
                     codec.int32_value("value").alias("num_value"))


INGEST_KEYED_LOG_SQL = "WITH " + _DECODED_SQL + """
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS ts, key_text, num_value
FROM d WHERE num_value IS NOT NULL AND (key IS NULL OR key_text IS NOT NULL)
"""


def approx_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with at least 1% of the log, counted to within 0.1% of its rows."""
    hh = sketches.heavy_hitters(_decoded(spark, data_dir), "key_text", error=0.001,
                                support=0.01, null_as_key=True)
    return hh.withColumnRenamed("est", "est_records")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct key byte strings per log partition."""
    log = load_table(spark, data_dir, "keyed_log")
    return sketches.distinct_per_group(log, "partition", "key").withColumnRenamed("est", "est_keys")


def keyed_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot be decoded, with their raw bytes and the reason (batch form)."""
    log = load_table(spark, data_dir, "keyed_log")
    reason = codec.undecodable_reason("key", "value")
    return (log.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "key", "value", "reason"))


KEYED_LOG_QUARANTINE_SQL = "WITH " + _DECODED_SQL + """
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", key, value,
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN octet_length(value) <> 4 THEN 'bad_value_length'
            ELSE 'invalid_key_utf8' END AS reason
FROM d WHERE num_value IS NULL OR (key IS NOT NULL AND key_text IS NULL)
"""


def leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the log at which the set of leading keys changes."""
    return keyed.leader_changes(_decoded(spark, data_dir))


LEADER_CHANGES_SQL = "WITH " + _DECODED_SQL + """,
n AS (SELECT topic, "partition", "offset", key_text,
             row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS step FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY step) AS c FROM n),
m AS (SELECT *, max(c) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY step) AS leaders FROM m WHERE c = m),
b AS (SELECT m + 1 AS m, count(*) AS before FROM r GROUP BY m)
SELECT step, topic, "partition", "offset", key_text, r.m AS records, leaders,
       CASE WHEN leaders = 1 THEN 'new' ELSE 'tie' END AS kind
FROM r LEFT JOIN b ON r.m = b.m
WHERE leaders > 1 OR before IS NULL OR before > 1
"""


def compact_keyed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of every key that was not deleted (batch form)."""
    log = load_table(spark, data_dir, "keyed_log")
    return keyed.latest_records(log).filter(F.col("value").isNotNull())


COMPACT_KEYED_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       timestampType
FROM (SELECT * FROM keyed_log WHERE key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
"""
