"""Jobs over chat requests, the route list and forecast snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import WHITE_SPACE
from kestrel.operators import requests as ops
from kestrel.operators.ordering import order_span
from kestrel.session import materialize, scratch_path
from kestrel.sources.tables import load_table


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = ops.distinct_requests(load_table(spark, data_dir, "requests"))
    return ops.route_requests(reqs, load_table(spark, data_dir, "routes"))


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.snapshots(load_table(spark, data_dir, "forecasts"))


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request once per seq, unchanged (batch form)."""
    return ops.distinct_requests(load_table(spark, data_dir, "requests"))


INGEST_REQUESTS_SQL = """
SELECT DISTINCT seq, make_timestamp(epoch_us(ts)) AS ts, chat_id, content FROM requests
"""


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request classified by exact text match."""
    return _routed(spark, data_dir).select("seq", "chat_id", "content", *ops.ROUTE_COLUMNS)


_ROUTED_SQL = """
q AS (SELECT DISTINCT seq, ts, chat_id, content FROM requests),
rt AS (SELECT q.seq, q.ts, q.chat_id, q.content, coalesce(r.kind, 'unknown') AS kind, r.city,
              r.lookup_city, r.metric, r.horizon_days
       FROM q LEFT JOIN routes r ON q.content = r.content),
sn AS (SELECT DISTINCT city, issued_at FROM forecasts),
snv AS (SELECT DISTINCT ON (city, issued_at) city, issued_at, slots FROM forecasts),
vals AS (
  SELECT s.city, s.issued_at, m.metric, h.horizon_days,
         CASE WHEN m.metric = 'forecast' THEN s.slots[8 * h.horizon_days + 1].weather[1].description
              ELSE CASE WHEN s.slots[8 * h.horizon_days + 1].wind.speed
                             = floor(s.slots[8 * h.horizon_days + 1].wind.speed)
                        THEN CAST(CAST(s.slots[8 * h.horizon_days + 1].wind.speed AS BIGINT) AS VARCHAR)
                        ELSE CAST(s.slots[8 * h.horizon_days + 1].wind.speed AS VARCHAR) END
         END AS value
  FROM snv s, (VALUES ('forecast'), ('wind')) m(metric), (VALUES (1), (2)) h(horizon_days)),
looked AS (
  SELECT rt.*, sn.issued_at FROM (SELECT * FROM rt WHERE kind = 'question') rt
  ASOF LEFT JOIN sn ON rt.lookup_city = sn.city AND rt.ts >= sn.issued_at),
valued AS (
  SELECT looked.*, vals.value FROM looked LEFT JOIN vals
    ON looked.lookup_city = vals.city AND looked.issued_at = vals.issued_at
   AND looked.metric = vals.metric AND looked.horizon_days = vals.horizon_days),
answered AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN 'first'
                 WHEN lag(value) OVER w = value THEN 'same' ELSE 'changed' END AS change
  FROM valued WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY city, metric, horizon_days ORDER BY seq))
"""

ROUTE_REQUESTS_SQL = "WITH " + _ROUTED_SQL + """
SELECT seq, chat_id, content, kind, city, lookup_city, metric, horizon_days FROM rt
"""


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question requests with the snapshot of their city in force at request time."""
    questions = _routed(spark, data_dir).filter(F.col("kind") == "question")
    snaps = _snaps(spark, data_dir).select("city", "issued_at")
    return (ops.snapshot_as_of(questions, snaps)
            .select("seq", "lookup_city", "ts", "issued_at"))


FORECAST_AS_OF_SQL = "WITH " + _ROUTED_SQL + """
SELECT seq, lookup_city, make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp(epoch_us(issued_at)) AS issued_at FROM looked
"""


def forecast_slot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: description and wind speed one and two days ahead."""
    return ops.slot_values(_snaps(spark, data_dir))


FORECAST_SLOT_VALUES_SQL = "WITH " + _ROUTED_SQL + """
SELECT city, make_timestamp(epoch_us(issued_at)) AS issued_at, metric, horizon_days, value
FROM vals
"""


def forecast_slots_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per three-hour slot of each snapshot."""
    return ops.flatten_slots(_snaps(spark, data_dir))


FORECAST_SLOTS_FLAT_SQL = """
WITH s AS (SELECT DISTINCT ON (city, issued_at) city, issued_at, slots FROM forecasts),
e AS (SELECT city, issued_at, unnest(range(len(slots))) AS i, slots FROM s)
SELECT city, make_timestamp(epoch_us(issued_at)) AS issued_at, CAST(i AS INTEGER) AS slot,
       make_timestamp(epoch_us(issued_at) + i * 3 * 3600 * 1000000) AS slot_start,
       slots[i + 1].weather[1].description AS description,
       CAST(coalesce(len(slots[i + 1].weather), 0) AS INTEGER) AS weather_count,
       slots[i + 1].wind.speed AS wind_speed
FROM e
"""


def _valued(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = _routed(spark, data_dir).filter(F.col("kind") == "question")
    valued = ops.answer_values(questions, _snaps(spark, data_dir))
    return valued.filter(F.col("value").isNotNull())


def _answered(spark: SparkSession, data_dir: str) -> DataFrame:
    span = order_span(load_table(spark, data_dir, "requests"), "seq")
    return materialize(ops.label_changes(_valued(spark, data_dir), span))


def answer_change_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered question labelled first, same or changed."""
    return _answered(spark, data_dir).select("seq", "city", "metric", "horizon_days", "value",
                                             "change")


ANSWER_CHANGE_LABELS_SQL = "WITH " + _ROUTED_SQL + """
SELECT seq, city, metric, horizon_days, value, change FROM answered
"""


def answer_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One reply per distinct request.

    Also writes the table ``usage``, the answered questions of every minute, under
    ``root``, a new folder by default.
    """
    root = root or scratch_path(spark, "answers")
    requests = load_table(spark, data_dir, "requests")
    labelled = materialize(ops.labelled_requests(requests, load_table(spark, data_dir, "routes"),
                                                 load_table(spark, data_dir, "forecasts")))
    ops.usage_per_minute(labelled.filter(F.col("value").isNotNull()), requests).write.parquet(f"{root}/usage")
    return ops.with_status_and_reply(labelled)


def usage_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered forecast and wind questions per minute, idle minutes as zeros."""
    return ops.usage_per_minute(_valued(spark, data_dir),
                                load_table(spark, data_dir, "requests"))


USAGE_COUNTS_PER_MINUTE_SQL = "WITH " + _ROUTED_SQL + """,
mins AS (SELECT range AS m FROM range(
          (SELECT CAST(floor(min(epoch_us(ts)) / 60000000) AS BIGINT) FROM requests),
          (SELECT CAST(floor(max(epoch_us(ts)) / 60000000) AS BIGINT) FROM requests) + 1)),
c AS (SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS m,
             count(*) FILTER (WHERE metric = 'forecast') AS forecast,
             count(*) FILTER (WHERE metric = 'wind') AS wind
      FROM answered GROUP BY 1)
SELECT make_timestamp(mins.m * 60000000) AS window_start,
       coalesce(c.forecast, 0) AS forecast, coalesce(c.wind, 0) AS wind,
       '{"forecast":' || coalesce(c.forecast, 0) || ',"wind":' || coalesce(c.wind, 0) || '}'
         AS counters_json
FROM mins LEFT JOIN c USING (m)
"""


def answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each answer was in force, and how many it reached (batch form)."""
    return ops.answer_history(ops.distinct_requests(load_table(spark, data_dir, "requests")),
                              load_table(spark, data_dir, "routes"), _snaps(spark, data_dir))


ANSWER_HISTORY_SQL = "WITH " + _ROUTED_SQL + """,
told AS (
  SELECT r.content, sn.issued_at, v.value AS answer,
         lag({'v': v.value}) OVER (PARTITION BY r.content ORDER BY sn.issued_at) AS before
  FROM routes r JOIN sn ON r.lookup_city = sn.city
  LEFT JOIN vals v ON sn.city = v.city AND sn.issued_at = v.issued_at
                  AND r.metric = v.metric AND r.horizon_days = v.horizon_days
  WHERE r.kind = 'question'),
periods AS (
  SELECT content, issued_at AS valid_from, answer,
         lead(issued_at) OVER (PARTITION BY content ORDER BY issued_at) AS valid_to
  FROM told WHERE before IS NULL OR before.v IS DISTINCT FROM answer)
SELECT p.content, make_timestamp(epoch_us(valid_from)) AS valid_from,
       make_timestamp(epoch_us(valid_to)) AS valid_to, answer, count(q.seq) AS requests,
       count(DISTINCT q.chat_id) AS chats
FROM periods p LEFT JOIN q ON q.content = p.content AND q.ts >= valid_from AND (valid_to IS NULL OR q.ts < valid_to)
GROUP BY ALL
"""


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every chat, and whether they end with a text that was not understood (batch form)."""
    return ops.chat_sessions(_routed(spark, data_dir))


CHAT_SESSIONS_SQL = "WITH " + _ROUTED_SQL + """,
p AS (SELECT *, lag(ts) OVER (PARTITION BY chat_id ORDER BY ts, seq) AS before FROM rt),
n AS (SELECT *, count(*) FILTER (before IS NULL OR epoch_us(ts) - epoch_us(before) >= 1800000000) OVER (
        PARTITION BY chat_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT chat_id, make_timestamp(epoch_us(min(ts))) AS session_start,
       make_timestamp(epoch_us(max(ts))) AS session_end, count(*) AS requests,
       count(*) FILTER (kind = 'question') AS questions, count(*) FILTER (kind = 'unknown') AS unknown,
       arg_max(kind = 'unknown', {'ts': ts, 'seq': seq}) AS gave_up
FROM n GROUP BY chat_id, session
"""


def usage_counter_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the latest minute's counters as the single line of a file, and read it back.

    The file is replaced as a whole; ``path`` defaults to a new folder under
    the shared checkpoint root.
    """
    from kestrel.sources.sinks import write_single_line

    per_minute = usage_counts_per_minute(spark, data_dir)
    latest = per_minute.orderBy(F.col("window_start").desc()).limit(1)
    target = path or scratch_path(spark, "usage-counter")
    write_single_line(latest.select(F.col("counters_json").alias("line")), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


USAGE_COUNTER_FILE_SQL = USAGE_COUNTS_PER_MINUTE_SQL.replace(
    "SELECT make_timestamp(mins.m * 60000000) AS window_start,\n"
    "       coalesce(c.forecast, 0) AS forecast, coalesce(c.wind, 0) AS wind,\n"
    "       '{\"forecast\":'",
    "SELECT '{\"forecast\":'") + " ORDER BY mins.m DESC LIMIT 1"


def last_answer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: last answer, its seq, answers and changes (batch form)."""
    return ops.last_answers(_answered(spark, data_dir))


LAST_ANSWER_TABLE_SQL = "WITH " + _ROUTED_SQL + """
SELECT city, metric, horizon_days, arg_max(value, seq) AS last_value, max(seq) AS last_seq,
       count(*) AS answers, count(*) FILTER (WHERE change = 'changed') AS changes
FROM answered GROUP BY city, metric, horizon_days
"""


def unknown_request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that matched no route, with request and chat counts."""
    return ops.unknown_texts(_routed(spark, data_dir))


UNKNOWN_REQUEST_TEXTS_SQL = "WITH " + _ROUTED_SQL + """
SELECT content, count(*) AS requests, count(DISTINCT chat_id) AS chats,
       make_timestamp(epoch_us(min(ts))) AS first_ts
FROM rt WHERE kind = 'unknown' GROUP BY content
"""


ANSWER_REQUESTS_SQL = "WITH " + _ROUTED_SQL + """,
rows AS (
  SELECT seq, chat_id, kind, city, metric, horizon_days, value, change FROM answered
  UNION ALL
  SELECT seq, chat_id, kind, city, metric, horizon_days, value, NULL FROM valued WHERE value IS NULL
  UNION ALL
  SELECT seq, chat_id, kind, city, metric, horizon_days, NULL, NULL FROM rt WHERE kind <> 'question'),
st AS (
  SELECT *, CASE WHEN kind = 'question' THEN
                   CASE WHEN value IS NOT NULL THEN 'answered' ELSE 'unavailable' END
                 ELSE kind END AS status
  FROM rows)
SELECT seq, chat_id, kind, status, city, metric, horizon_days, value, change,
       CASE status
         WHEN 'answered' THEN
           CASE WHEN metric = 'wind'
                THEN 'Wind speed in ' || city || ' '
                     || CASE WHEN horizon_days = 1 THEN 'tomorrow' ELSE 'the day after tomorrow' END
                     || ': ' || value || ' m/s'
                ELSE 'Weather in ' || city || ' '
                     || CASE WHEN horizon_days = 1 THEN 'tomorrow' ELSE 'the day after tomorrow' END
                     || ': ' || value END
           || CASE change WHEN 'same' THEN ' (no change since the last answer)'
                          WHEN 'changed' THEN ' (changed since the last answer)' ELSE '' END
         WHEN 'unavailable' THEN 'No forecast is available for ' || coalesce(city, 'that city')
                                 || ' at the moment.'
         WHEN 'help' THEN 'Ask for the weather or the wind in a city, for tomorrow or the day after tomorrow.'
         ELSE 'Sorry, I did not understand that request.' END AS reply
FROM st
"""


def suggest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests that match no known text exactly, the known text they meant."""
    return ops.suggest_routes(ops.distinct_requests(load_table(spark, data_dir, "requests")),
                              load_table(spark, data_dir, "routes"))


_REDUCED_SQL = f"lower(regexp_replace(content, '[{WHITE_SPACE}?\uff1f]+', '', 'g'))"
SUGGEST_QUESTIONS_SQL = f"""
WITH k AS (SELECT {_REDUCED_SQL} AS r, min(content) AS suggestion FROM routes
           GROUP BY r HAVING count(*) = 1 AND r <> '')
SELECT q.seq, q.chat_id, q.content, k.suggestion
FROM (SELECT DISTINCT seq, chat_id, content, {_REDUCED_SQL} AS r FROM requests
      WHERE content NOT IN (SELECT content FROM routes)) q JOIN k USING (r)
"""


def revised_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that a later forecast overturned, with both values."""
    snaps = _snaps(spark, data_dir)
    questions = _routed(spark, data_dir).filter(F.col("kind") == "question")
    return ops.revised_answers(materialize(ops.answer_values(questions, snaps)), snaps)


REVISED_ANSWERS_SQL = "WITH " + _ROUTED_SQL.rsplit("answered AS (", 1)[0] + """
told AS (SELECT *, issued_at + to_hours(24 * horizon_days) AS moment FROM valued WHERE value IS NOT NULL),
fin AS (SELECT told.*, s.slots[CAST(floor(epoch(told.moment - s.issued_at) / 10800) AS BIGINT) + 1] AS slot
        FROM told ASOF JOIN snv s ON told.lookup_city = s.city AND told.moment >= s.issued_at),
f AS (SELECT *, CASE WHEN metric = 'forecast' THEN slot.weather[1].description
                     WHEN slot.wind.speed = floor(slot.wind.speed)
                     THEN CAST(CAST(slot.wind.speed AS BIGINT) AS VARCHAR)
                     ELSE CAST(slot.wind.speed AS VARCHAR) END AS final_value FROM fin)
SELECT seq, chat_id, city, metric, horizon_days, value AS told_value, final_value
FROM f WHERE value <> final_value
"""
