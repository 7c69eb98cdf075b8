"""Small hand-built inputs for each edge case of the operators."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.text import format_percent, number_text
from kestrel.operators import  keyed, numeric, requests, series
from kestrel.sources.tables import DISPATCH_INBOX, FIELD_READINGS, FORECASTS, REQUESTS, ROUTES

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_percent_text_rounds_half_even(spark):
    df = spark.createDataFrame([(5, 4), (50, 4), (1, 64), (1, 0), (1, None)], "n long, d int")
    got = [r[0] for r in df.select(format_percent("n", "d")).collect()]
    assert got == ["125.000", "1,250.000", "1.562", None, None]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([("t", 0, i, "k", v) for i, v in enumerate([499, 500, 501, None])],
                               "topic string, partition int, offset long, key_text string, num_value int")
    rows = keyed.threshold_filter(df).collect()
    assert [r.num_value for r in rows] == [501]
    assert rows[0].line == "Partition: 0\tOffset: 2\tKey: k\tValue: 501"


def test_leader_history_and_top_keys(spark):
    keys = ["a", "b", "b", "a", "c"]
    df = spark.createDataFrame([(ts(i), "t", 0, i, k) for i, k in enumerate(keys)],
                               "timestamp timestamp, topic string, partition int, offset long, key_text string")
    hist = keyed.leader_history(df, chunk=2).collect()
    by_step = {}
    for r in hist:
        by_step.setdefault(r.step, {})[r.key_text] = r.records
    assert by_step == {1: {"a": 1}, 2: {"a": 1, "b": 1}, 3: {"b": 2}, 4: {"a": 2, "b": 2},
                       5: {"a": 2, "b": 2}}
    top = dict(keyed.top_keys(keyed.key_counts(df)).collect())
    assert top == {"a": 2, "b": 2}


def _inbox(spark, rows):
    return spark.createDataFrame(rows, DISPATCH_INBOX)


def _field(spark, rows):
    return spark.createDataFrame(
        [(seq, 1, addr, ts(seq), reach, None if v is None else float(v)) for seq, addr, reach, v in rows],
        FIELD_READINGS)


def test_last_ten_mean_skips_zeros(spark):
    df = _field(spark, [(i, "a", True, v) for i, v in enumerate(range(1, 13))])
    got = [r.mean for r in series.last_n_mean(df, 3.0).orderBy("seq").collect()]
    assert got[9] == 5.5 and got[11] == 7.5
    df = _field(spark, [(i, "a", True, v) for i, v in enumerate([0, 10, 0, 20])])
    assert [r.mean for r in series.last_n_mean(df, 3.0).orderBy("seq").collect()] == [None, 10.0, 10.0, 15.0]


def test_outage_summary_uses_last_ten_and_drops_open_outage(spark):
    rows = [(i, "a", False, v) for i, v in enumerate(range(1, 13))] + [(12, "a", True, 30), (13, "a", False, 5)]
    got = series.summarize_outages(_field(spark, rows), 4.0).orderBy("seq", "part").collect()
    assert [(r.part, r.value, r.outage_len) for r in got] == [(0, 7.5, 12), (1, 30.0, 0)]


def test_first_senders_are_admitted(spark):
    df = _field(spark, [(i, a, True, 1) for i, a in enumerate(["a", "a", "b", "c", "a"])])
    ranks = series.rank_senders(df, 2.0)
    kept = series.admit_first_keys(df, ranks, 2).orderBy("seq").collect()
    assert [r.sensor_addr for r in kept] == ["a", "a", "b", "a"]
    refused = series.refused_rows(df, ranks, 2).collect()
    assert [(r.sensor_addr, r.sender_rank) for r in refused] == [("c", 3)]


def test_change_labels_span_users(spark):
    df = spark.createDataFrame([(1, "X", "forecast", 1, "rain"), (2, "X", "forecast", 1, "rain"),
                                (3, "X", "forecast", 1, "sun")],
                               "seq long, city string, metric string, horizon_days int, value string")
    got = [r.change for r in requests.label_changes(df, 1.0).orderBy("seq").collect()]
    assert got == ["first", "same", "changed"]


def test_slot_values_and_wind_text(spark):
    def slot(description, speed):
        return {"weather": [{"description": description}], "wind": {"speed": speed}}

    snaps = spark.createDataFrame([("X", T0, [slot("a", 1.0)] * 8 + [slot("rain", 3.0)]),
                                   ("Y", T0, [slot("a", 1.0)] * 8)], FORECASTS)
    got = {(r.city, r.metric, r.horizon_days): r.value for r in requests.slot_values(snaps).collect()}
    assert got[("X", "wind", 1)] == "3" and got[("X", "forecast", 1)] == "rain"
    assert got[("Y", "wind", 1)] is None and got[("X", "wind", 2)] is None
    nums = spark.createDataFrame([(4.25,), (3.0,), (None,)], "s double")
    assert [r[0] for r in nums.select(number_text("s")).collect()] == ["4.25", "3", None]


def test_snapshot_as_of(spark):
    snaps = spark.createDataFrame([("M", ts(6 * 3600)), ("M", ts(12 * 3600))], "city string, issued_at timestamp")
    q = spark.createDataFrame([(1, ts(5 * 3600), "M"), (2, ts(12 * 3600 - 60), "M"), (3, ts(12 * 3600), "M")],
                              "seq long, ts timestamp, lookup_city string")
    got = {r.seq: r.issued_at for r in requests.snapshot_as_of(q, snaps).collect()}
    assert got == {1: None, 2: ts(6 * 3600), 3: ts(12 * 3600)}


def test_usage_per_minute_fills_idle_minutes(spark):
    answered = spark.createDataFrame([(ts(10), "forecast"), (ts(50), "forecast"), (ts(120), "wind")],
                                     "ts timestamp, metric string")
    every = spark.createDataFrame([(ts(10),), (ts(70),), (ts(120),)], "ts timestamp")
    got = [r.counters_json for r in requests.usage_per_minute(answered, every).orderBy("window_start").collect()]
    assert got == ['{"forecast":2,"wind":0}', '{"forecast":0,"wind":0}', '{"forecast":0,"wind":1}']


def test_routing_is_exact(spark):
    routes = spark.createDataFrame([("Wind in X?", "question", "X", "X", "wind", 1),
                                    ("/help", "help", None, None, None, None)], ROUTES)
    reqs = spark.createDataFrame([(1, T0, 1, "Wind in X?"), (2, T0, 1, "wind in X?"), (3, T0, 1, None),
                                  (4, T0, 1, "/help"), (5, T0, 1, "")], REQUESTS)
    got = {r.seq: r.kind for r in requests.route_requests(reqs, routes).collect()}
    assert got == {1: "question", 2: "unknown", 3: "unknown", 4: "help", 5: "unknown"}


def test_nearest_anchor_ties_go_to_lowest_id(spark):
    pts = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0)], "id long, x float")
    anc = spark.createDataFrame([(0, 10.0), (1, 0.0)], "anchor_id long, pos float")
    got = {r.id: r.anchor_id for r in numeric.nearest_anchor(pts, anc).collect()}
    assert got == {1: 0, 2: None, 3: 0}
    scan = numeric.nearest_by_scan(pts, anc).select("id", F.col("__near.anchor_id").alias("a"))
    scanned = {r.id: r.a for r in scan.collect()}
    assert scanned == got


def test_nearest_sql_case_agrees_with_distances(spark):
    anchors = [(3, 10.0), (1, 0.0), (2, 4.0), (0, 4.0)]
    xs = [-1.0, 0.0, 2.0, 2.5, 4.0, 7.0, 8.0, 11.0, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(F.expr(numeric.nearest_pos_sql("x", anchors))).collect()]
    best = []
    for x in xs:
        if x is None:
            best.append(None)
            continue
        best.append(min(anchors, key=lambda a: (abs(a[1] - x), a[0]))[1])
    assert got == best


def test_shrink_step_example(spark):
    pts = spark.createDataFrame([(1, 0.0), (2, 100.0)], "id long, x float")
    anc = spark.createDataFrame([(0, 10.0)], "anchor_id long, pos float")
    got = {r.id: round(r.x_new, 9) for r in numeric.shrink_step(pts, anc).collect()}
    assert got == {1: 0.7, 2: 98.5}
    _, trace = numeric.shrink_iterate(pts, anc, 1)
    assert [round(r.mean, 9) for r in trace.collect()] == [49.6]
