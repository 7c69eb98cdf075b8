"""Interval sweeps against models that follow every sensor or view minute by minute."""

import datetime as dt

import numpy as np

from kestrel.operators import sweep
from kestrel.sources.tables import FIELD_READINGS


def _at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=float(seconds))


def _outage_model(rows):
    """Replays each sensor, then looks at every minute that has readings."""
    held, run = {}, {}
    for seq, collector, sensor, ts, reachable, _ in sorted(rows):
        run[sensor] = 0 if reachable else run.get(sensor, 0) + 1
        held[seq] = min(run[sensor], 10)
    out = set()
    for collector, minute in {(r[1], r[3].replace(second=0, microsecond=0)) for r in rows}:
        current = {}
        for r in sorted(rows, key=lambda r: (r[3], r[0])):
            if r[3] < minute + dt.timedelta(minutes=1):
                current[r[2]] = r
        offline = [r for r in current.values() if r[1] == collector and not r[4]]
        out.add((collector, minute, len(offline), sum(held[r[0]] for r in offline)))
    return out


def test_outages_span_minutes_without_readings(spark, small_blocks):
    """Invented readings: long gaps, clocks that jump back, a sensor that changes its collector."""
    rnd = np.random.default_rng(6)
    rows, clock = [], 0.0
    for seq in range(400):
        clock += float(rnd.choice([1, 5, 20, 400], p=[0.5, 0.3, 0.17, 0.03]))
        sensor = int(rnd.integers(0, 5))
        collector = 1 if sensor < 3 else 2 if sensor == 3 or seq < 200 else 1
        jump = 900 if rnd.random() < 0.05 else 0
        rows.append((seq * 3, collector, f"s{sensor}", _at(clock - jump), bool(rnd.random() < 0.3), None))
    df = spark.createDataFrame(rows, FIELD_READINGS)
    got = {(r.collector_id, r.minute_start.replace(tzinfo=dt.timezone.utc), r.open_outages, r.buffered_readings)
           for r in sweep.outage_minutes(df, (300.0, 600.0)).collect()}
    assert got == _outage_model(rows)
    minutes = {r[1] for r in got}
    assert any(m + dt.timedelta(minutes=1) not in minutes for m in minutes if m != max(minutes))


def test_peak_of_touching_views(spark):
    """Views of 60 s at 0, 30 and 60 s: two run from 30 to 90 s; the third replaces the first."""
    rows = [("a", 0, 60), ("a", 30, 90), ("a", 60, 120), (None, 5, 6), (None, 5, 6)]
    df = spark.createDataFrame(rows, "course string, s long, e long")
    got = {tuple(r) for r in sweep.peak_levels(df, "course", "s", "e").collect()}
    assert got == {("a", 3, 2, 30, 90), (None, 2, 2, 5, 6)}
