"""Live jobs for watching a running system: alerts, chat sessions, usage per minute, frequent keys.

Each goes on where it stopped when it is called again with the same ``root``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from kestrel.functions.text import counters_to_json
from kestrel.operators import requests as request_ops
from kestrel.operators import sketches
from kestrel.sources import keyed_log as codec
from kestrel.sources.tables import load_table
from kestrel.streaming import jobs, keyed
from kestrel.streaming.state import BatchTable, VersionedTable, latest_per_key

# ---------------------------------------------------------------- alerts

ALERT = ["collector_id", "opened_seq", "opened_part"]
ALERTS = T.StructType([T.StructField("collector_id", T.LongType()),
                       T.StructField("opened_seq", T.LongType()),
                       T.StructField("opened_part", T.IntegerType()),
                       T.StructField("opened_ts", T.TimestampType()),
                       T.StructField("cleared_seq", T.LongType()),
                       T.StructField("cleared_ts", T.TimestampType()),
                       T.StructField("readings", T.LongType()),
                       T.StructField("peak_mean", T.DoubleType())])
_OPEN = "opened_seq long, opened_part int, opened_ts long, readings long, peak_mean double"
_CHANGE = ("collector_id long, opened_seq long, opened_part int, opened_ts long, cleared_seq long, "
           "cleared_ts long, readings long, peak_mean double")
_LATE = "sensor_addr string, seq long, ts long, reachable boolean, value double, reason string"


class Alarm(StatefulProcessor):
    """Opens an alert when a collector's mean rises above a limit and clears it at the next calm row.

    State: the open alert. Gives one row for each alert that the rows changed, and hands on late rows.
    """

    def __init__(self, above: float, margin: float):
        self.above, self.margin = above, margin

    def init(self, handle) -> None:
        self.alert = handle.getValueState("alert", _OPEN)

    def handleInputRows(self, key, rows, timerValues):
        rows = pd.concat(list(rows))
        late = rows[rows.reason.notna()]
        rows = rows[rows.reason.isna()].sort_values(["seq", "part"])
        alert = list(self.alert.get()) if self.alert.exists() else None
        was_open, changed, out = alert is not None, False, []
        for seq, part, ts, mean in zip(*(rows[c].tolist() for c in ("seq", "part", "ts", "mean"))):
            if mean is not None and mean - self.above > self.margin:
                alert = alert or [seq, part, ts, 0, mean]
                alert[3:] = alert[3] + 1, max(alert[4], mean)
                changed = True
            elif alert:
                out.append((key[0], *alert[:3], seq, ts, *alert[3:]))
                alert = None
        if alert and changed:
            self.alert.update(tuple(alert))
            out.append((key[0], *alert[:3], None, None, *alert[3:]))
        elif was_open and not alert:
            self.alert.clear()
        changes = pd.DataFrame(out, columns=[c.split()[0] for c in _CHANGE.split(", ")], dtype=object)
        aside = late.assign(collector_id=key[0])[["collector_id", *(c.split()[0] for c in _LATE.split(", "))]]
        yield pd.concat([changes, aside.astype(object)]).reindex(
            columns=[c.split()[0] for c in f"{_CHANGE}, {_LATE}".split(", ")])

    def close(self) -> None:
        pass


def collector_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                     source: DataFrame | None = None, delay: int = 0, finish: bool = False,
                     above: float = 19.0, margin: float = 1e-4) -> DataFrame:
    """Alerts of every collector, raised while the mean of its last ten readings is above ``above``.

    Each micro-batch stores the alerts that it opened, prolonged or cleared; the result has the
    last state of each. ``delay``, ``finish`` and the table ``late`` under ``root`` are those of
    ``collector_means_live``.
    """
    root = jobs._root(spark, "collector-alerts", root)
    out, late = BatchTable(spark, f"{root}/alerts"), BatchTable(spark, f"{root}/late")

    def step(readings: DataFrame) -> DataFrame:
        means = keyed.collector_stream(readings).withColumn("ts", F.unix_micros("ts"))
        return means.groupBy("collector_id").transformWithStateInPandas(
            Alarm(above, margin), f"{_CHANGE}, {_LATE}", "Append", "None").select(
            *[F.timestamp_micros(c).alias(c) if c.endswith("ts") else c
              for c in [*ALERTS.names, *(c.split()[0] for c in _LATE.split(", "))]])

    def write(df: DataFrame, bid: int) -> None:
        out.write(df.filter(F.col("reason").isNull()).select(*ALERTS.names), bid)
        late.write(df.filter(F.col("reason").isNotNull()).select(
            *jobs.SCHEMAS["field_readings"].names, "reason"), bid)

    jobs._keyed_run(spark, jobs._stream_arg(spark, data_dir, "field_readings", source), step, write, root,
                    delay, finish)
    return latest_per_key(out.read(ALERTS), ALERT).select(*ALERTS.names)


# ---------------------------------------------------------------- sessions

SESSIONS = T.StructType([T.StructField("chat_id", T.LongType()),
                         T.StructField("session_start", T.LongType()),
                         T.StructField("session_end", T.LongType()),
                         T.StructField("last_seq", T.LongType()),
                         T.StructField("gave_up", T.BooleanType()),
                         T.StructField("requests", T.LongType()),
                         T.StructField("questions", T.LongType()),
                         T.StructField("unknown", T.LongType())])


class ChatSessions(StatefulProcessor):
    """Keeps a chat's sessions, whatever the order in which its requests arrive.

    State: the sessions by start, and the start of the newest. Requests after that start touch
    the newest session only; an earlier one may join two sessions, so it reads all of the chat's.
    """

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle) -> None:
        self.sessions = handle.getMapState(
            "sessions", "session_start long",
            "session_end long, last_seq long, gave_up boolean, requests long, questions long, unknown long")
        self.newest = handle.getValueState("newest", "session_start long")

    def handleInputRows(self, key, rows, timerValues):
        rows = pd.concat(list(rows))
        newest = self.newest.get()[0] if self.newest.exists() else None
        if newest is None:
            stored = []
        elif int(rows.ts.min()) >= newest:
            stored = [(newest, *self.sessions.getValue((newest,)))]
        else:
            stored = [(k[0], *v) for k, v in self.sessions.iterator()]
        single = [(ts, ts, seq, kind == "unknown", 1, int(kind == "question"), int(kind == "unknown"))
                  for seq, ts, kind in zip(*(rows[c].tolist() for c in ("seq", "ts", "kind")))]
        merged: list[tuple] = []
        for session in sorted(stored + single):
            if merged and session[0] - merged[-1][1] < self.gap:
                first = merged.pop()
                last = max(first, session, key=lambda s: s[1:3])
                session = (first[0], *last[1:4], *(a + b for a, b in zip(first[4:], session[4:])))
            merged.append(session)
        before, after = set(stored), set(merged)
        for start in {s[0] for s in before} - {s[0] for s in after}:
            self.sessions.removeKey((start,))
        for session in after - before:
            self.sessions.updateValue(session[:1], session[1:])
        self.newest.update((merged[-1][0],))
        yield pd.DataFrame({"chat_id": [key[0]], "sessions": [len(after - before)]})

    def close(self) -> None:
        pass


def chat_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                  source: DataFrame | None = None, gap_s: int = 1800) -> DataFrame:
    """Sessions of every chat, updated as requests arrive, in any order and possibly repeated.

    A pause of ``gap_s`` seconds ends a session. ``gave_up`` marks those whose last request
    was not understood. The sessions are read from the state that the stream keeps.
    """
    root = jobs._root(spark, "chat-sessions", root)
    routed = request_ops.route_requests(jobs._distinct_request_stream(spark, data_dir, source),
                                        load_table(spark, data_dir, "routes"))
    updates = routed.select("chat_id", "seq", F.unix_micros("ts").alias("ts"), "kind").groupBy(
        "chat_id").transformWithStateInPandas(ChatSessions(gap_s * 1_000_000),
                                              "chat_id long, sessions long", "Append", "None")
    with jobs._settings(spark, jobs.ROCKSDB):
        jobs._run(updates.writeStream.format("noop"), f"{root}/checkpoint")
    found = jobs._state_table(spark, root, "sessions", SESSIONS)
    return found.select("chat_id", *[F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end")],
                        "requests", "questions", "unknown", "gave_up")


def answer_history(spark: SparkSession, data_dir: str, root: str | None = None,
                   source: DataFrame | None = None, forecasts: DataFrame | None = None) -> DataFrame:
    """From when to when each question's answer was in force, and how many requests and chats it reached.

    Requests and forecasts arrive as two streams, in any order and possibly repeated. Both are
    landed once under ``root``; the periods are derived from all that has landed, so a late
    forecast splits or moves them.
    """
    root = jobs._root(spark, "answer-history", root)
    landed = jobs.ingest_requests(spark, data_dir, f"{root}/asked", source)
    snapshots = jobs._stream_arg(spark, data_dir, "forecasts", forecasts).dropDuplicates(["city", "issued_at"])
    jobs._run(snapshots.writeStream.format("parquet").option("path", f"{root}/told/forecasts"),
              f"{root}/told/checkpoint")
    told = spark.read.schema(jobs.SCHEMAS["forecasts"]).parquet(f"{root}/told/forecasts")
    return request_ops.answer_history(landed, load_table(spark, data_dir, "routes"), told)


# ---------------------------------------------------------------- usage

COVERED = T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType())])


def usage_counts_live(spark: SparkSession, data_dir: str, root: str | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Answered forecast and wind questions per minute from the request stream.

    Every micro-batch adds its own counts to the table ``minutes`` under ``root``, and a row of
    zeros for each idle minute that has passed since the last request. Only the first and the
    last minute so far are carried.
    """
    root = jobs._root(spark, "usage-counts", root)
    covered = VersionedTable(spark, f"{root}/covered", COVERED)
    out = BatchTable(spark, f"{root}/minutes")

    def on_batch(batch: DataFrame, replies: DataFrame, bid: int) -> None:
        counts = jobs._answered_per_minute(batch, replies)
        reached = batch.agg(F.min(jobs._minute()).alias("low"), F.max(jobs._minute()).alias("high"))
        low, high = reached.first()
        if low is None:
            return
        last = covered.before(bid).first()
        gaps = [(low, last.low), (last.high + 1, high + 1)] if last else [(low, high + 1)]
        for start, end in gaps:
            passed = spark.range(start, max(start, end)).select(
                F.col("id").alias("m"), F.lit(0).alias("forecast"), F.lit(0).alias("wind"))
            counts = counts.unionByName(passed)
        out.write(counts.groupBy("m").agg(F.sum("forecast").alias("forecast"), F.sum("wind").alias("wind")), bid)
        covered.write(covered.before(bid).unionByName(reached).agg(
            F.min("low").alias("low"), F.max("high").alias("high")), bid)

    jobs._answer_run(spark, data_dir, f"{root}/answers", source, on_batch)
    total = out.read(jobs.MINUTES).groupBy("m").agg(F.sum("forecast").alias("forecast"), F.sum("wind").alias("wind"))
    return total.select(F.timestamp_seconds(F.col("m") * 60).alias("window_start"), "forecast", "wind",
                        counters_to_json(forecast=F.col("forecast"), wind=F.col("wind")).alias("counters_json"))


# ---------------------------------------------------------------- frequent keys


def _frequent(stream: DataFrame, key: str, root: str, error: float, support: float,
              null_as_key: bool) -> DataFrame:
    """Carry one summary of at most ``1 / error`` counters from batch to batch."""
    spark = stream.sparkSession
    summary = VersionedTable(spark, f"{root}/summary", sketches.SUMMARY)

    def step(df: DataFrame, bid: int) -> None:
        new = sketches.summarize(df, key, error, null_as_key)
        summary.write(sketches.cut(sketches.merge(summary.before(bid).unionByName(new)), error), bid)

    jobs._foreach(stream, step, root, persist=False)
    return sketches.frequent(summary.latest(), key, stream.schema[key].dataType, error, support)


def approx_top_keys_live(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Keys with at least 1% of the log so far, counted to within 0.1% of its rows, in bounded memory."""
    root = jobs._root(spark, "approx-top-keys", root)
    log = jobs._stream_arg(spark, data_dir, "keyed_log", source).select(codec.key_text("key").alias("key_text"))
    return _frequent(log, "key_text", root, 0.001, 0.01, True).withColumnRenamed("est", "est_records")


def approx_views_per_video_live(spark: SparkSession, data_dir: str, root: str | None = None,
                                source: DataFrame | None = None) -> DataFrame:
    """Videos with at least 0.1% of the views so far, counted to within 0.01% of them, in bounded memory."""
    root = jobs._root(spark, "approx-views", root)
    views = jobs._stream_arg(spark, data_dir, "video_views", source).select("value")
    return _frequent(views, "value", root, 0.0001, 0.001, False).withColumnRenamed("est", "est_views")
