"""Structured Streaming jobs over a data folder.

Every job reads its table as a file stream, runs until the available input
is consumed (``availableNow``), and returns the resulting table. Pass the
same ``root`` again to resume: the checkpoint under ``root`` records the
consumed input, and the carried state and outputs are keyed by batch id, so
a restart neither loses nor repeats rows. Without ``root`` a new folder is
taken under the session's shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import courses as course_ops
from kestrel.operators import keyed as keyed_ops
from kestrel.operators import requests as request_ops
from kestrel.session import scratch_path, temporary_stages
from kestrel.sources import keyed_log as codec
from kestrel.sources.csv import read_csv_table
from kestrel.sources.tables import SCHEMAS, load_table, table_path
from kestrel.streaming import keyed, requests_live
from kestrel.streaming.state import (BatchTable, Ledger, OrderGuard, VersionedTable, hadoop_fs,
                                      latest_per_key)


def table_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A table's Parquet files in ``folder`` as a stream, oldest file first.

    The table is one file or a folder of files. With ``glob``, its files are those of
    ``folder`` whose names match.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # Spark takes a plain path for a folder; as a pattern it may be a file as well.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return (root or scratch_path(spark, name)).rstrip("/")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], root: str,
             mode: str = "append", in_order_of: str | None = None, persist: bool = True) -> None:
    """Run ``fn`` on every micro-batch.

    The batch is persisted for the duration of ``fn``: it feeds several
    writes (output and carried state), and every write must see the same
    rows without recomputing the stream's own stateful operators. With
    ``in_order_of`` a batch that goes back in that column stops the job.
    Without ``persist``, ``fn`` must read the batch only once.
    """
    spark = stream.sparkSession
    guard = OrderGuard(spark, f"{root}/progress", in_order_of) if in_order_of else None

    def once(df: DataFrame, bid: int) -> None:
        if persist:
            df.persist()
        try:
            if guard:
                guard.check(df, bid)
            with temporary_stages(spark):
                fn(df, bid)
        finally:
            if persist:
                df.unpersist()

    _run(stream.writeStream.outputMode(mode).foreachBatch(once), f"{root}/checkpoint")


ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries that start in the block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _stream_arg(spark, data_dir, table, source):
    return source if source is not None else table_stream(spark, data_dir, table)


# ---------------------------------------------------------------- courses


def _update_changelog(stream: DataFrame, keys: list[str], root: str) -> DataFrame:
    """Run an update-mode aggregate; keep every batch's changed rows and
    return the latest row per key."""
    spark = stream.sparkSession
    out = BatchTable(spark, f"{root}/changes")
    _foreach(stream, lambda df, bid: out.write(df, bid), root, mode="update")
    schema = T.StructType(stream.schema.fields)
    return latest_per_key(out.read(schema), keys)


def course_watch_time_windows(spark: SparkSession, data_dir: str, root: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Watched seconds per course in 60 s windows sliding by 10 s, over the view stream.

    Each micro-batch emits the windows it changed; the result is the last
    emitted value of every window. There is no watermark, as the windows
    must keep counting late views.
    """
    root = _root(spark, "course-watch-time", root)
    views = _stream_arg(spark, data_dir, "video_views", source)
    agg = course_ops.watch_time_windows_stream(views, load_table(spark, data_dir, "videos"))
    return _update_changelog(agg, ["window_start", "window_end", "course_name"], root)


def course_watch_time_watermarked(spark: SparkSession, data_dir: str, root: str | None = None,
                                  watermark: str = "10 minutes",
                                  source: DataFrame | None = None) -> DataFrame:
    """Sliding-window watch time with a watermark: window state older than the
    watermark is dropped and views later than that are ignored."""
    root = _root(spark, "course-watch-time-wm", root)
    views = _stream_arg(spark, data_dir, "video_views", source)
    agg = course_ops.watch_time_windows_stream(views, load_table(spark, data_dir, "videos"),
                                               watermark=watermark)
    return _update_changelog(agg, ["window_start", "window_end", "course_name"], root)


def video_view_share(spark: SparkSession, data_dir: str, root: str | None = None,
                     source: DataFrame | None = None) -> DataFrame:
    """All-time views per video as a share of its course's students, over the view stream."""
    root = _root(spark, "video-view-share", root)
    views = _stream_arg(spark, data_dir, "video_views", source)
    agg = course_ops.view_share_stream(views, load_table(spark, data_dir, "videos"),
                                       load_table(spark, data_dir, "courses"))
    return _update_changelog(agg, ["video_id", "course_name", "course_students"], root)


def course_stats_app(spark: SparkSession, data_dir: str, root: str | None = None,
                     print_rows: int = 0) -> DataFrame:
    """The course statistics application: professor hours once, then both view streams.

    Returns the professor hours. With ``print_rows`` the hours are also
    printed. The two streams run to the end of the available views here;
    ``kestrel.streaming.apps`` runs them until stopped.
    """
    from kestrel.operators.courses import hours_per_professor
    from kestrel.sources.sinks import console_sink

    root = _root(spark, "course-stats", root)
    hours = hours_per_professor(load_table(spark, data_dir, "profs"),
                                load_table(spark, data_dir, "courses"))
    if print_rows:
        console_sink(hours, print_rows)
    course_watch_time_windows(spark, data_dir, f"{root}/watch-time")
    video_view_share(spark, data_dir, f"{root}/view-share")
    return hours


VIDEO_COUNTS = T.StructType([T.StructField("video_id", T.LongType()),
                             T.StructField("views", T.LongType())])


def course_report_from_csv(spark: SparkSession, csv_dir: str, views: DataFrame,
                           root: str) -> DataFrame:
    """One report row per course line, updated as views arrive.

    ``csv_dir`` holds the headerless files ``courses``, ``profs`` and ``videos``;
    ``views`` is the view stream. The views of each video are carried under
    ``root``, so a restart neither loses nor recounts any.
    """
    courses, profs, videos = (read_csv_table(spark, f"{csv_dir}/{name}", SCHEMAS[name])
                              for name in ("courses", "profs", "videos"))
    counts = VersionedTable(spark, f"{root}/views", VIDEO_COUNTS)
    reports = BatchTable(spark, f"{root}/reports")

    def step(df: DataFrame, bid: int) -> None:
        new = df.groupBy(F.col("value").alias("video_id")).agg(F.count(F.lit(1)).alias("views"))
        counts.write(counts.before(bid).unionByName(new).groupBy("video_id")
                     .agg(F.sum("views").alias("views")), bid)
        reports.write(course_ops.course_report(courses, profs, videos, counts.before(bid + 1)), bid)

    _foreach(views, step, root)
    done = reports.batches()
    if not done:
        return course_ops.course_report(courses, profs, videos, counts.latest())
    return reports.read_batch(done[-1])


# ---------------------------------------------------------------- keyed log


def _decoded(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp", "key", "value",
                     codec.key_text("key").alias("key_text"),
                     codec.int32_value("value").alias("num_value"))


def ingest_keyed_log(spark: SparkSession, data_dir: str, root: str | None = None,
                     source: DataFrame | None = None) -> DataFrame:
    """Decode the log from its earliest offsets; undecodable rows go to a quarantine.

    Each batch replaces only its own output folders, so a restarted batch
    writes each offset exactly once.
    """
    root = _root(spark, "ingest-keyed-log", root)
    good = BatchTable(spark, f"{root}/records")
    bad = BatchTable(spark, f"{root}/quarantine")

    def write(df: DataFrame, bid: int) -> None:
        tagged = df.withColumn("reason", codec.undecodable_reason("key", "value"))
        good.write(_decoded(tagged.filter(F.col("reason").isNull())).select(
            "topic", "partition", "offset", F.col("timestamp").alias("ts"), "key_text", "num_value"), bid)
        bad.write(tagged.filter(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "timestamp", "key", "value", "reason"), bid)

    _foreach(_stream_arg(spark, data_dir, "keyed_log", source), write, root)
    schema = T.StructType([T.StructField("topic", T.StringType()),
                           T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField("ts", T.TimestampType()),
                           T.StructField("key_text", T.StringType()),
                           T.StructField("num_value", T.IntegerType())])
    return good.read(schema).drop("batch")


def at_most_once_writer(out: BatchTable, ledger: Ledger,
                        fail_after_claim: Callable[[int], bool] | None = None):
    """``foreachBatch`` function that claims a batch id before writing it.

    A batch whose id is already claimed is skipped, so output is never
    repeated after a restart; a batch cut between claim and write is lost.
    ``fail_after_claim`` lets a test stop the job at that point.
    """
    def write(df: DataFrame, bid: int) -> None:
        if not ledger.claim(bid):
            return
        if fail_after_claim is not None and fail_after_claim(bid):
            raise RuntimeError(f"stopped after claiming batch {bid}")
        out.write(df, bid)
    return write


THRESHOLD_SCHEMA = T.StructType([T.StructField("topic", T.StringType()),
                                 T.StructField("partition", T.IntegerType()),
                                 T.StructField("offset", T.LongType()),
                                 T.StructField("key_text", T.StringType()),
                                 T.StructField("num_value", T.IntegerType()),
                                 T.StructField("line", T.StringType())])


def threshold_printer(spark: SparkSession, data_dir: str, root: str | None = None,
                      threshold: int = 500, source: DataFrame | None = None,
                      fail_after_claim: Callable[[int], bool] | None = None) -> DataFrame:
    """Records with a value above ``threshold`` from the earliest offsets, at most once."""
    root = _root(spark, "threshold-printer", root)
    out = BatchTable(spark, f"{root}/out")
    stream = keyed_ops.threshold_filter(_decoded(_stream_arg(spark, data_dir, "keyed_log", source)),
                                        "num_value", threshold)
    _foreach(stream, at_most_once_writer(out, Ledger(spark, f"{root}/ledger"), fail_after_claim), root,
             persist=False)
    return out.read(THRESHOLD_SCHEMA).drop("batch")


KEY_COUNTS = T.StructType([T.StructField("key_text", T.StringType()),
                           T.StructField("records", T.LongType())])


def _count_keys(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None,
                write: Callable[[DataFrame, int], None]) -> None:
    """Count records per key in Spark's state store; ``write`` gets the counts that a batch changed."""
    counts = keyed_ops.key_counts(_decoded(_stream_arg(spark, data_dir, "keyed_log", source)))
    with _settings(spark, ROCKSDB):
        _foreach(counts, write, root, mode="update")


def key_counts(spark: SparkSession, data_dir: str, root: str | None = None,
               source: DataFrame | None = None) -> DataFrame:
    """Records per key text over the log so far, read from the state that the stream keeps."""
    root = _root(spark, "key-counts", root)
    _count_keys(spark, data_dir, root, source,
                lambda df, bid: df.write.format("noop").mode("append").save())
    counts = spark.read.format("statestore").load(f"{root}/checkpoint").select("key.*", "value.*")
    return counts.toDF(*KEY_COUNTS.names)


def popular_keys(spark: SparkSession, data_dir: str, root: str | None = None,
                 source: DataFrame | None = None) -> DataFrame:
    """After every micro-batch, the keys tied at the highest count so far.

    Counts only grow, so the new leaders are among the last ones and the keys of the batch.
    """
    root = _root(spark, "popular-keys", root)
    leaders = BatchTable(spark, f"{root}/leaders")

    def step(df: DataFrame, bid: int) -> None:
        for last in [b for b in leaders.batches() if b < bid][-1:]:
            df = df.unionByName(leaders.read_batch(last)).groupBy("key_text").agg(
                F.max("records").alias("records"))
        leaders.write(keyed_ops.top_keys(df), bid)

    _count_keys(spark, data_dir, root, source, step)
    done = leaders.batches()
    return leaders.read_batch(done[-1]) if done else spark.createDataFrame([], KEY_COUNTS)


LOG_END = T.StructType([T.StructField("topic", T.StringType()),
                        T.StructField("partition", T.IntegerType()),
                        T.StructField("end", T.LongType())])


def popular_keys_from_latest(spark: SparkSession, log_dir: str, root: str) -> DataFrame:
    """The most frequent keys among records that arrive after the job's first start.

    ``log_dir`` holds the log's Parquet files. The first start saves the last
    offset of every partition under ``root``; records up to it are never
    counted. A restart goes on from the saved offsets and counts.
    """
    ends = VersionedTable(spark, f"{root}/start", LOG_END)
    if not ends.versions():
        log = spark.read.schema(SCHEMAS["keyed_log"]).parquet(log_dir)
        ends.write(log.groupBy("topic", "partition").agg(F.max("offset").alias("end")), 0)
    stream = table_stream(spark, log_dir, "keyed_log", glob="*.parquet")
    later = (stream.join(ends.latest(), ["topic", "partition"], "left")
             .filter(F.col("end").isNull() | (F.col("offset") > F.col("end"))).drop("end"))
    return popular_keys(spark, log_dir, root, source=later)


def compact_keyed_log(spark: SparkSession, data_dir: str, root: str | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """A compacted copy of the log: the latest record of every key that was not deleted."""
    root = _root(spark, "compact-keyed-log", root)
    table = VersionedTable(spark, f"{root}/records", SCHEMAS["keyed_log"])
    _foreach(_stream_arg(spark, data_dir, "keyed_log", source),
             lambda df, bid: table.write(
                 keyed_ops.latest_records(table.before(bid).unionByName(df)), bid), root)
    return table.latest().filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- keyed state

MARKS = T.StructType([T.StructField("seq", T.LongType())])
#: Greater than any sequence number: a mark that tells that the input is complete.
END = 1 << 52


def _keyed_run(spark: SparkSession, source: DataFrame, step: Callable[[DataFrame], DataFrame],
               write: Callable[[DataFrame, int], None], root: str, delay: int, finish: bool) -> None:
    """Run ``step`` on the rows of ``source`` in ``seq`` order, with its state per key.

    Rows may arrive up to ``delay`` numbers out of order, so the last ones wait for the next
    run. ``finish`` lets them go: the input is complete, and rows of later runs are late.
    """
    marks = f"{root}/marks"
    if not hadoop_fs(spark, marks)[0].exists(hadoop_fs(spark, marks)[1]):
        spark.createDataFrame([], MARKS).write.parquet(marks)
    ordered = keyed.in_order(source, spark.readStream.schema(MARKS).parquet(marks), delay)
    with _settings(spark, ROCKSDB):
        _foreach(step(ordered), write, root)
        if finish and delay:
            spark.createDataFrame([(END,)], MARKS).write.mode("append").parquet(marks)
            _foreach(step(ordered), write, root)


def _state(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What a live step keeps under ``name`` for each key, as Spark's state reader returns it."""
    checkpoint = f"{root}/checkpoint"
    found = (spark.read.format("state-metadata").load(checkpoint)
             .filter(F.col("operatorProperties").contains(f'"{name}"')).select("operatorId").first())
    return (spark.read.format("statestore").option("operatorId", found["operatorId"])
            .option("stateVarName", name).load(checkpoint))


def _state_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The entries of a map that a live step keeps for each key, with ``schema``'s columns.

    Key columns come first, in the order of grouping key, map key and value.
    """
    flat = _state(spark, root, name).select("key.*", "user_map_key.*", "user_map_value.*")
    return flat.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(flat.columns, schema.fields)])


# ---------------------------------------------------------------- dispatch


REGISTRATIONS = T.StructType([T.StructField("dispatcher_id", T.LongType()),
                              T.StructField("sensor_id", T.LongType()),
                              T.StructField("bucket", T.IntegerType()),
                              T.StructField("first_seq", T.LongType()),
                              T.StructField("balanced_readings", T.LongType())])
BUCKET_MEANS = T.StructType([T.StructField("seq", T.LongType()),
                             T.StructField("dispatcher_id", T.LongType()),
                             T.StructField("sensor_id", T.LongType()),
                             T.StructField("bucket", T.IntegerType()),
                             T.StructField("temperature", T.IntegerType()),
                             T.StructField("running_mean", T.DoubleType()),
                             T.StructField("running_count", T.LongType())])


def _dispatch_run(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None,
                  delay: int, finish: bool) -> BatchTable:
    out, rejected, late = (BatchTable(spark, f"{root}/{name}") for name in ("means", "rejected", "late"))

    def write(df: DataFrame, bid: int) -> None:
        reason = F.col("reason")
        out.write(df.filter(reason.isNull()).select(*BUCKET_MEANS.names), bid)
        rejected.write(df.filter(reason.isNotNull() & (reason != keyed.LATE)).select(
            "seq", "dispatcher_id", "sensor_id", "temperature", "policy", "bucket", "reason"), bid)
        late.write(df.filter(reason == keyed.LATE).select(*SCHEMAS["dispatch_inbox"].names, "reason"), bid)

    _keyed_run(spark, _stream_arg(spark, data_dir, "dispatch_inbox", source), keyed.dispatcher_stream,
               write, root, delay, finish)
    return out


def sensor_means_live(spark: SparkSession, data_dir: str, root: str | None = None,
                      source: DataFrame | None = None, delay: int = 0, finish: bool = False) -> DataFrame:
    """Bucketed running means from the mailbox stream, with carried cursor,
    registrations and bucket sums.

    Rejected readings go to the ``rejected`` table under ``root``, with the reason, and
    rows that arrive more than ``delay`` numbers late to the table ``late``. With a
    ``delay`` the last rows wait for the next run, unless ``finish`` tells that none will come.
    """
    root = _root(spark, "sensor-means-live", root)
    return _dispatch_run(spark, data_dir, root, source, delay, finish).read(BUCKET_MEANS).drop("batch")


def sensor_bucket_table(spark: SparkSession, data_dir: str, root: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Sensors registered under the balanced policy, as the live dispatchers keep them."""
    root = _root(spark, "sensor-bucket-table", root)
    _dispatch_run(spark, data_dir, root, source, 0, False)
    return _state_table(spark, root, "sensors", REGISTRATIONS)


# ---------------------------------------------------------------- collectors


ADMITTED = T.StructType([T.StructField("collector_id", T.LongType()),
                         T.StructField("sensor_addr", T.StringType()),
                         T.StructField("admit_rank", T.LongType()),
                         T.StructField("first_seq", T.LongType()),
                         T.StructField("received", T.LongType())])
COLLECTOR_MEANS = T.StructType([T.StructField("collector_id", T.LongType()),
                                T.StructField("seq", T.LongType()),
                                T.StructField("part", T.IntegerType()),
                                T.StructField("sensor_addr", T.StringType()),
                                T.StructField("value", T.DoubleType()),
                                T.StructField("mean", T.DoubleType())])


def _collector_run(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None,
                   delay: int, finish: bool) -> BatchTable:
    out, late = BatchTable(spark, f"{root}/means"), BatchTable(spark, f"{root}/late")

    def write(df: DataFrame, bid: int) -> None:
        out.write(df.filter(F.col("reason").isNull()).select(*COLLECTOR_MEANS.names), bid)
        late.write(df.filter(F.col("reason").isNotNull()).select(
            *SCHEMAS["field_readings"].names, "reason"), bid)

    _keyed_run(spark, _stream_arg(spark, data_dir, "field_readings", source), keyed.collector_stream,
               write, root, delay, finish)
    return out


def collector_means_live(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: DataFrame | None = None, delay: int = 0, finish: bool = False) -> DataFrame:
    """Collector means from the readings stream, with carried outage buffers,
    admitted senders and last-ten windows.

    ``delay``, ``finish`` and the table ``late`` are those of ``sensor_means_live``.
    """
    root = _root(spark, "collector-means-live", root)
    return _collector_run(spark, data_dir, root, source, delay, finish).read(COLLECTOR_MEANS).drop("batch")


def admitted_senders_table(spark: SparkSession, data_dir: str, root: str | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """The up to ten admitted senders per collector, as the live collectors keep them."""
    root = _root(spark, "admitted-senders", root)
    _collector_run(spark, data_dir, root, source, 0, False)
    return _state_table(spark, root, "senders", ADMITTED)


# ---------------------------------------------------------------- requests


def _distinct_request_stream(spark: SparkSession, data_dir: str, source: DataFrame | None):
    return _stream_arg(spark, data_dir, "requests", source).dropDuplicates(["seq"])


def ingest_requests(spark: SparkSession, data_dir: str, root: str | None = None,
                    source: DataFrame | None = None) -> DataFrame:
    """Land the request stream once per seq; seen ids are kept in the state store."""
    root = _root(spark, "ingest-requests", root)
    stream = _distinct_request_stream(spark, data_dir, source)
    _run(stream.writeStream.format("parquet").option("path", f"{root}/requests"),
         f"{root}/checkpoint")
    return spark.read.schema(SCHEMAS["requests"]).parquet(f"{root}/requests")


def _answer_run(spark: SparkSession, data_dir: str, root: str, source: DataFrame | None,
                on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None):
    last = VersionedTable(spark, f"{root}/last-answers", requests_live.LAST_ANSWERS)
    out = BatchTable(spark, f"{root}/replies")
    routes = load_table(spark, data_dir, "routes")
    arrived = BatchTable(spark, f"{root}/forecasts")

    def snapshots_until(bid: int) -> DataFrame:
        """Every snapshot that had arrived when the batch ran; new ones are noted with its number."""
        known = arrived.read(SCHEMAS["forecasts"]).filter(F.col("batch") < bid)
        now = request_ops.snapshots(load_table(spark, data_dir, "forecasts"))
        arrived.write(now.join(known, ["city", "issued_at"], "left_anti"), bid)
        return arrived.read().filter(F.col("batch") <= bid).drop("batch")

    def step(df: DataFrame, bid: int) -> None:
        replies, l2 = requests_live.step(df, routes, snapshots_until(bid), last.before(bid))
        out.write(replies, bid)
        last.write(l2, bid)
        if on_batch is not None:
            on_batch(df, out.read_batch(bid), bid)

    _foreach(_distinct_request_stream(spark, data_dir, source), step, root,
             in_order_of="seq")
    return out, last


REPLY_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                             T.StructField("chat_id", T.LongType()),
                             T.StructField("kind", T.StringType()),
                             T.StructField("status", T.StringType()),
                             T.StructField("city", T.StringType()),
                             T.StructField("metric", T.StringType()),
                             T.StructField("horizon_days", T.IntegerType()),
                             T.StructField("value", T.StringType()),
                             T.StructField("change", T.StringType()),
                             T.StructField("reply", T.StringType())])


def answer_requests_live(spark: SparkSession, data_dir: str, root: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """One reply per distinct request from the request stream.

    Forecasts may arrive while the job runs: each micro-batch takes in the new ones,
    and answers already given stay as they are.
    """
    root = _root(spark, "answer-requests-live", root)
    out, _ = _answer_run(spark, data_dir, root, source)
    return out.read(REPLY_SCHEMA).drop("batch")


def last_answer_table(spark: SparkSession, data_dir: str, root: str | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Per question: last answer and change counts, merged after every micro-batch."""
    root = _root(spark, "last-answers", root)
    _, last = _answer_run(spark, data_dir, root, source)
    return last.latest()


MINUTES = T.StructType([T.StructField("m", T.LongType()),
                        T.StructField("forecast", T.LongType()),
                        T.StructField("wind", T.LongType())])
LATEST = T.StructType([T.StructField("m", T.LongType())])


def _minute() -> Column:
    return F.floor(F.unix_micros("ts") / F.lit(60_000_000))


def _answered_per_minute(batch: DataFrame, replies: DataFrame) -> DataFrame:
    """Answered questions of one micro-batch as ``(m, forecast, wind)``."""
    answered = replies.filter(F.col("status") == "answered").join(batch.select("seq", "ts"), "seq")
    return answered.groupBy(_minute().alias("m")).agg(
        F.count(F.when(F.col("metric") == "forecast", F.lit(1))).alias("forecast"),
        F.count(F.when(F.col("metric") == "wind", F.lit(1))).alias("wind"))


def usage_counter_file(spark: SparkSession, data_dir: str, root: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Keep one file holding the latest minute's answered counts as one JSON line.

    After every micro-batch the per-minute counts are merged and the file's
    whole content is replaced by the counters of the minute of the greatest
    request time seen so far.
    """
    from kestrel.functions.text import counters_to_json
    from kestrel.sources.sinks import write_single_line

    root = _root(spark, "usage-counter", root)
    minutes = VersionedTable(spark, f"{root}/minutes", MINUTES)
    latest = VersionedTable(spark, f"{root}/latest", LATEST)
    target = f"{root}/counter"

    def on_batch(batch: DataFrame, replies: DataFrame, bid: int) -> None:
        minute = _minute()
        counts = _answered_per_minute(batch, replies).toDF("m", "__f", "__w")
        merged = minutes.before(bid).join(counts, "m", "full").select(
            "m", (F.coalesce("forecast", F.lit(0)) + F.coalesce("__f", F.lit(0))).alias("forecast"),
            (F.coalesce("wind", F.lit(0)) + F.coalesce("__w", F.lit(0))).alias("wind"))
        minutes.write(merged, bid)
        top = latest.before(bid).unionByName(batch.select(minute.alias("m"))).agg(F.max("m").alias("m"))
        latest.write(top, bid)
        current = top.join(minutes.before(bid + 1), "m", "left")
        line = counters_to_json(forecast=F.coalesce("forecast", F.lit(0)),
                                wind=F.coalesce("wind", F.lit(0)))
        write_single_line(current.select(line.alias("line")), target)

    _answer_run(spark, data_dir, f"{root}/answers", source, on_batch)
    return spark.read.text(target).withColumnRenamed("value", "line")
