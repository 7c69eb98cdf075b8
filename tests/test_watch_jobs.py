"""Alerts, sessions, usage and frequent keys: streams over split input with a restart equal the batch results."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck, spark_rows
from kestrel.operators import sketches
from kestrel.plans import chat, collectors, keyed_log
from kestrel.streaming import jobs, watch_jobs
from kestrel.streaming.state import BatchTable


def _deliver(rows: pa.Table, feed: str, number: int) -> None:
    path = f"{feed}/part-{number:03d}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (1_700_000_000 + number,) * 2)  # a file stream reads the oldest file first


def _run_in_parts(spark, live, folder, table, order, parts=(0, 1, 2, 3), **options):
    """Cut the table in ``order`` and deliver the parts as listed, with a restart half-way."""
    src = data_dir(folder)
    rows = pq.read_table(f"{src}/{table}.parquet").sort_by(order)
    step = rows.num_rows // len(set(parts)) + 1
    feed, root = (tempfile.mkdtemp(prefix="kestrel-") for _ in range(2))
    for number, part in enumerate(parts):
        _deliver(rows.slice(part * step, step), feed, number)
        if number in (len(parts) // 2, len(parts) - 1):
            got = live(spark, src, root, source=jobs.table_stream(
                spark, feed, table, glob="part-*.parquet", max_files=1), **options)
    return src, root, got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_stay_open_over_a_restart(spark, folder):
    src, _, got = _run_in_parts(spark, watch_jobs.collector_alerts, folder, "field_readings", "seq")
    assert_same(got, duck(src), collectors.COLLECTOR_ALERTS_SQL)
    assert got.count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_do_not_depend_on_the_order_of_arrival(spark, folder):
    src, _, got = _run_in_parts(spark, watch_jobs.chat_sessions, folder, "requests", "seq", (2, 0, 3, 1, 0))
    assert_same(got, duck(src), chat.CHAT_SESSIONS_SQL)


def test_a_late_request_joins_two_sessions(spark):
    """Requests invented for this test: 0 and 40 minutes, then 20; a pause of exactly 30 minutes parts."""
    data, feed, root = (tempfile.mkdtemp(prefix="kestrel-") for _ in range(3))
    shutil.copyfile(f"{data_dir('sf0.001')}/routes.parquet", f"{data}/routes.parquet")
    schema = pq.read_schema(f"{data_dir('sf0.001')}/requests.parquet")
    seen = []
    for number, minutes in enumerate([[0, 40, 70], [20]]):
        rows = [{"seq": m, "ts": m * 60_000_000, "chat_id": 1, "content": None} for m in minutes]
        columns = {f.name: pa.array([r[f.name] for r in rows], pa.int64() if f.name == "ts" else f.type).cast(f.type)
                   for f in schema}
        _deliver(pa.table(columns, schema=schema), feed, number)
        got = watch_jobs.chat_sessions(spark, data, root, source=jobs.table_stream(
            spark, feed, "requests", glob="part-*.parquet"))
        seen.append(sorted(r.requests for r in got.collect()))
    assert seen == [[1, 1, 1], [1, 3]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_forecasts_move_the_periods_of_answers(spark, folder):
    """The newer half of the forecasts arrives first, and one part of the requests twice."""
    src = data_dir(folder)
    asked, told, root = (tempfile.mkdtemp(prefix="kestrel-") for _ in range(3))
    requests = pq.read_table(f"{src}/requests.parquet").sort_by("seq")
    forecasts = pq.read_table(f"{src}/forecasts.parquet").sort_by("issued_at")
    half, middle = requests.num_rows // 2, forecasts.num_rows // 2
    periods = []
    for number, (some, snaps) in enumerate([(requests.slice(half), forecasts.slice(middle)),
                                            (requests, forecasts.slice(0, middle))]):
        _deliver(some, asked, number)
        _deliver(snaps, told, number)
        got = watch_jobs.answer_history(
            spark, src, root, source=jobs.table_stream(spark, asked, "requests", glob="part-*.parquet"),
            forecasts=jobs.table_stream(spark, told, "forecasts", glob="part-*.parquet"))
        periods.append(got.count())
    assert_same(got, duck(src), chat.ANSWER_HISTORY_SQL)
    assert 0 < periods[0] < periods[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_idle_minutes_are_reported_while_running(spark, folder):
    src, root, got = _run_in_parts(spark, watch_jobs.usage_counts_live, folder, "requests", "seq")
    assert spark_rows(got) == spark_rows(chat.usage_counts_per_minute(spark, src))
    first = BatchTable(spark, f"{root}/minutes").read_batch(0)
    span = first.agg(F.max("m") - F.min("m") + 1).first()[0]
    assert first.count() == span


@pytest.mark.parametrize("live,table,order,key,error,support", [
    (watch_jobs.approx_top_keys_live, "keyed_log", "offset", "key_text", 0.001, 0.01),
    (watch_jobs.approx_views_per_video_live, "video_views", "timestamp", "value", 0.0001, 0.001)])
def test_frequent_keys_keep_their_bounds(spark, live, table, order, key, error, support):
    src, _, got = _run_in_parts(spark, live, "sf0.01", table, order)
    if table == "keyed_log":
        exact = {r.key_text: r.records for r in keyed_log.key_counts(spark, src).collect()}
    else:
        exact = {r.value: r["count"] for r in spark.read.parquet(f"{src}/video_views.parquet")
                 .filter("value IS NOT NULL").groupBy("value").count().collect()}
    n, found = sum(exact.values()), {r[0]: r[1] for r in got.collect()}
    assert {k for k, c in exact.items() if c >= support * n} <= set(found)
    assert all(exact[k] >= support * n / 2 and abs(exact[k] - est) <= error * n for k, est in found.items())


def test_merged_summaries_stay_small_and_near(spark):
    """Twelve merges of a summary with 20 counters over keys invented for this test."""
    counts, total = {}, spark.createDataFrame([], sketches.SUMMARY)
    for i in range(12):
        keys = ["a"] * 60 + ["b"] * 40 + [f"k{i}-{j}" for j in range(100)]
        for k in keys:
            counts[k] = counts.get(k, 0) + 1
        new = sketches.summarize(spark.createDataFrame([(k,) for k in keys], "k string"), "k", 1 / 20)
        total = sketches.cut(sketches.merge(total.unionByName(new)), 1 / 20)
    rows = {r.k: r.c for r in total.collect()}
    n = rows.pop(None)
    assert n == 2400 and len(rows) <= 20
    assert all(counts[k] - n / 21 <= rows.get("v" + k, 0) <= counts[k] for k in counts)
