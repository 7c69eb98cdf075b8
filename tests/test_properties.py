"""Random small inputs against sequential models written from the job descriptions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import series
from kestrel.sources.tables import FIELD_READINGS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

inbox_rows = st.lists(
    st.one_of(
        st.tuples(st.sampled_from([1, 2]), st.sampled_from([None, 10, 11, 12, 13]),
                  st.sampled_from([None, -50, -1, 0, 5, 20]), st.none()),
        st.tuples(st.sampled_from([1, 2]), st.none(), st.none(), st.sampled_from([0, 1, 2]))),
    min_size=1, max_size=40)


def dispatch_model(rows):
    """Per dispatcher in seq order: policy, round-robin cursor, registrations, bucket means."""
    out, state = {}, {}
    for seq, disp, sensor, temp, logic in rows:
        s = state.setdefault(disp, {"logic": None, "rr": 0, "regs": {}, "sums": {}})
        if logic is not None:
            s["logic"] = logic
            continue
        balanced = s["logic"] is None or s["logic"] == 1
        if balanced:
            if sensor not in s["regs"]:
                s["regs"][sensor] = len(s["regs"]) % 3
            bucket = s["regs"][sensor]
        else:
            bucket = s["rr"] % 3
            s["rr"] += 1
        if temp is not None and temp >= 0:
            total, count = s["sums"].get(bucket, (0, 0))
            s["sums"][bucket] = (total + temp, count + 1)
            total, count = s["sums"][bucket]
            out[seq] = (bucket, total / count, count)
    return out


field_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.booleans(),
              st.sampled_from([None, 0.0, 1.0, 2.5, 4.0])),
    min_size=1, max_size=40)


def collector_model(rows, keep=10, limit=2, n=3):
    """Outage summaries per sensor, first `limit` senders, mean of the last `n` admitted values."""
    sent, buffers = [], {}
    for seq, addr, reach, value in rows:
        buf = buffers.setdefault(addr, [])
        if not reach:
            buf.append(value)
            continue
        if buf:
            kept = [v for v in buf[-keep:] if v is not None]
            sent.append((seq, 0, addr, sum(kept) / len(kept) if kept else None))
            buf.clear()
        sent.append((seq, 1, addr, value))
    admitted, out, window = [], {}, []
    for seq, part, addr, value in sorted(sent):
        if addr not in admitted:
            if len(admitted) >= limit:
                continue
            admitted.append(addr)
        window = (window + [value])[-n:]
        vals = [v for v in window if v not in (None, 0.0)]
        out[(seq, part)] = (value, sum(vals) / len(vals) if vals else None)
    return out


@SETTINGS
@given(field_rows, st.sampled_from([1.0, 4.0, 1000.0]))
def test_collector_means_match_model(spark, raw, span):
    t0 = dt.datetime(2026, 3, 2)
    rows = [(i * 3, a, r, v) for i, (a, r, v) in enumerate(raw)]
    df = spark.createDataFrame([(seq, 1, a, t0, r, v) for seq, a, r, v in rows], FIELD_READINGS)
    got = {(r.seq, r.part): (r.value, r.mean)
           for r in series.collector_means(df.repartition(2), span, keep=10, limit=2, n=3).collect()}
    want = collector_model(rows)
    assert set(got) == set(want)
    for k, (v, m) in want.items():
        gv, gm = got[k]
        assert (gv is None and v is None) or abs(gv - v) < 1e-9
        assert (gm is None and m is None) or abs(gm - m) < 1e-9
