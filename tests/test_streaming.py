"""Streams over split input, stopped part-way and restarted, equal their batch results."""

import glob
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from helpers import assert_same, data_dir, duck, spark_rows
from kestrel.plans import chat, collectors, dispatch, keyed_log
from kestrel.session import checkpoint_root
from kestrel.streaming import jobs
from kestrel.streaming.state import BatchTable, Ledger


def _split(src: str, table: str, order: str, pieces: int, folder: str) -> list[str]:
    rows = pq.read_table(f"{src}/{table}.parquet").sort_by(order)
    step = (rows.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # a file stream reads the oldest file first
        paths.append(path)
    return paths


def test_at_most_once_loses_the_cut_batch_and_repeats_nothing(spark):
    src = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="kestrel-feed-")
    _split(src, "keyed_log", "offset", 3, feed)
    root = tempfile.mkdtemp(prefix="kestrel-root-")

    def stream():
        return jobs.table_stream(spark, feed, "keyed_log", glob="part-*.parquet", max_files=1)

    with pytest.raises(Exception, match="stopped after claiming batch 1"):
        jobs.threshold_printer(spark, src, root, source=stream(),
                               fail_after_claim=lambda bid: bid == 1)
    jobs.threshold_printer(spark, src, root, source=stream())
    out = BatchTable(spark, f"{root}/out")
    assert out.batches() == [0, 2]
    rows = out.read(jobs.THRESHOLD_SCHEMA).collect()
    keys = [(r.topic, r.partition, r.offset) for r in rows]
    assert len(keys) == len(set(keys))
    every = {(r.topic, r.partition, r.offset) for r in keyed_log.threshold_records(spark, src).collect()}
    assert set(keys) < every


def test_threshold_printer_keeps_no_batch_in_memory(spark, monkeypatch):
    kept, write = [], BatchTable.write

    def spy(table, df, batch_id):
        kept.append(df.is_cached)
        write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", spy)
    jobs.threshold_printer(spark, data_dir("sf0.001"))
    assert kept == [False]


def test_ledger_claims_once(spark):
    ledger = Ledger(spark, tempfile.mkdtemp(prefix="kestrel-ledger-"))
    assert ledger.claim(3) and not ledger.claim(3) and ledger.claim(4)


def test_out_of_order_delivery_stops_the_job(spark):
    src = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="kestrel-feed-")
    first, second = _split(src, "requests", "seq", 2, feed)
    os.utime(first, (1_800_000_000,) * 2)
    root = tempfile.mkdtemp(prefix="kestrel-root-")
    with pytest.raises(Exception, match="was already processed"):
        jobs.answer_requests_live(spark, src, root, source=jobs.table_stream(
            spark, feed, "requests", glob="part-*.parquet", max_files=1))
    assert BatchTable(spark, f"{root}/replies").batches() == [0]


def test_rejected_readings_are_set_aside(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="kestrel-root-")
    jobs.sensor_means_live(spark, src, root)
    want = dispatch.quarantine_invalid_readings(spark, src)
    got = BatchTable(spark, f"{root}/rejected").read().select(*want.columns)
    assert spark_rows(got) == spark_rows(want)


def test_old_state_versions_and_stage_tables_are_deleted(spark):
    src = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="kestrel-feed-")
    _split(src, "requests", "seq", 5, feed)
    root = tempfile.mkdtemp(prefix="kestrel-root-")
    stages = glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/stage-*")
    jobs.answer_requests_live(spark, src, root, source=jobs.table_stream(
        spark, feed, "requests", glob="part-*.parquet", max_files=1))
    assert sorted(os.listdir(f"{root}/last-answers")) == ["v=3", "v=4"]
    assert glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/stage-*") == stages


def test_counter_file_is_right_over_batches_and_a_restart(spark):
    src = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="kestrel-feed-")
    pieces = _split(src, "requests", "seq", 3, tempfile.mkdtemp(prefix="kestrel-split-"))
    root = tempfile.mkdtemp(prefix="kestrel-root-")
    for batch in (pieces[:2], pieces[2:]):
        for path in batch:
            os.link(path, f"{feed}/{os.path.basename(path)}")
        got = jobs.usage_counter_file(spark, src, root, source=jobs.table_stream(
            spark, feed, "requests", glob="part-*.parquet", max_files=1))
    assert spark_rows(got) == spark_rows(chat.usage_counter_file(spark, src))
    assert os.path.isfile(f"{root}/counter")


def _deliver(src: str, table: str, rows, feed: str, number: int) -> None:
    path = f"{feed}/part-{number:03d}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (1_700_000_000 + number,) * 2)


SHUFFLED = [("dispatch_inbox", jobs.sensor_means_live, dispatch.bucketed_sensor_means),
            ("field_readings", jobs.collector_means_live, collectors.collector_means)]


@pytest.mark.parametrize("table,live,batch", SHUFFLED, ids=[c[0] for c in SHUFFLED])
def test_rows_out_of_order_wait_for_their_turn(spark, table, live, batch):
    """Neighbouring files are swapped; a row that comes far too late is set aside with a reason."""
    src = data_dir("sf0.001")
    rows = pq.read_table(f"{src}/{table}.parquet").sort_by("seq")
    step = rows.num_rows // 6 + 1
    parts = [rows.slice(i * step, step) for i in range(6)]
    delay = max(parts[i + 1]["seq"][-1].as_py() - parts[i]["seq"][0].as_py() for i in range(5)) + 1
    feed, root = (tempfile.mkdtemp(prefix="kestrel-") for _ in range(2))

    def run(finish=False):
        return live(spark, src, root, delay=delay, finish=finish, source=jobs.table_stream(
            spark, feed, table, glob="part-*.parquet", max_files=1))

    for number, part in enumerate([1, 0, 3]):
        _deliver(src, table, parts[part], feed, number)
    run()
    for number, part in enumerate([2, 5, 4], 3):
        _deliver(src, table, parts[part], feed, number)
    _deliver(src, table, parts[0].slice(0, 3), feed, 6)
    got, want = run(finish=True), batch(spark, src)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    late = BatchTable(spark, f"{root}/late").read().collect()
    assert sorted(r.seq for r in late) == parts[0]["seq"].to_pylist()[:3]
    assert {r.reason for r in late} == {"late"}


def test_a_batch_writes_the_state_of_its_own_keys_only(spark):
    src = data_dir("sf0.001")
    rows = pq.read_table(f"{src}/dispatch_inbox.parquet").sort_by("seq")
    own = rows["dispatcher_id"][-1].as_py()
    feed, root = (tempfile.mkdtemp(prefix="kestrel-") for _ in range(2))
    mask = [i >= rows.num_rows - 300 for i in range(rows.num_rows)]
    last = rows.filter(mask).to_pandas().query("dispatcher_id == @own")
    _deliver(src, "dispatch_inbox", rows.slice(0, rows.num_rows - 300), feed, 0)
    for number in (1, 2):
        jobs.sensor_means_live(spark, src, root, source=jobs.table_stream(
            spark, feed, "dispatch_inbox", glob="part-*.parquet"))
        if number == 1:
            done = max(BatchTable(spark, f"{root}/means").batches())
            _deliver(src, "dispatch_inbox", pa.Table.from_pandas(last, rows.schema, preserve_index=False), feed, 1)
    changes = (spark.read.format("statestore").option("stateVarName", "sums").option("readChangeFeed", True)
               .option("changeStartBatchId", done + 1).load(f"{root}/checkpoint"))
    assert {r.dispatcher_id for r in changes.select("key.dispatcher_id").collect()} == {own}


def test_a_forecast_that_arrives_between_batches_changes_later_answers_only(spark):
    """Half of the snapshots are delivered after the first half of the requests."""
    src, data = data_dir("sf0.001"), tempfile.mkdtemp(prefix="kestrel-")
    shutil.copyfile(f"{src}/routes.parquet", f"{data}/routes.parquet")
    forecasts = pq.read_table(f"{src}/forecasts.parquet").sort_by("issued_at")
    requests = pq.read_table(f"{src}/requests.parquet").sort_by("seq")
    os.mkdir(f"{data}/forecasts.parquet")
    feed, root = (tempfile.mkdtemp(prefix="kestrel-") for _ in range(2))
    half, limit = requests.num_rows // 2, forecasts["issued_at"][forecasts.num_rows // 4]
    old = pc.less(forecasts["issued_at"], limit)
    for number, (rows, snaps) in enumerate([(requests.slice(0, half), forecasts.filter(old)),
                                            (requests.slice(half), forecasts.filter(pc.invert(old)))]):
        pq.write_table(snaps, f"{data}/forecasts.parquet/part-{number}.parquet")
        _deliver(src, "requests", rows, feed, number)
        jobs.answer_requests_live(spark, data, root, source=jobs.table_stream(
            spark, feed, "requests", glob="part-*.parquet"))
    replies = {r.seq: r.value for r in BatchTable(spark, f"{root}/replies").read().collect()}
    con, first = duck(src), set(requests["seq"].to_pylist()[:half])
    whole = {r[0]: r[6 + 1] for r in con.execute(chat.ANSWER_REQUESTS_SQL).fetchall()}
    con.execute(f"CREATE VIEW early AS SELECT * FROM forecasts WHERE issued_at < '{limit.as_py()}'")
    early = {r[0]: r[6 + 1] for r in con.execute(
        chat.ANSWER_REQUESTS_SQL.replace("FROM forecasts", "FROM early")).fetchall()}
    assert replies == {seq: (early if seq in first else whole)[seq] for seq in whole}
    assert any(early[seq] != whole[seq] for seq in first)
