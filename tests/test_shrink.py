"""The iterative shrinking job against a sequential NumPy model, and its resume."""

import tempfile

import numpy as np
import pyarrow.parquet as pq

from helpers import data_dir
from kestrel.operators import numeric
from kestrel.sources.tables import load_table


def _model(path, steps, alpha=0.01, beta=0.012):
    pts = pq.read_table(f"{path}/points.parquet").to_pandas()
    anc = pq.read_table(f"{path}/anchors.parquet").to_pandas().sort_values("anchor_id")
    x = pts.x.astype("float64").to_numpy()
    keep = ~np.isnan(x)
    pos = anc.pos.astype("float64").to_numpy()
    y = x[keep].copy()
    trace = []
    for _ in range(steps):
        m = y.mean()
        p = pos[np.argmin(np.abs(y[:, None] - pos[None, :]), axis=1)]
        y = y + alpha * (p - y) + beta * (m - y)
        trace.append(y.mean())
    return dict(zip(pts.id.to_numpy()[keep], y)), trace, pos


def test_iterations_match_model_and_resume(spark):
    path = data_dir("sf0.001")
    points, anchors = load_table(spark, path, "points"), load_table(spark, path, "anchors")
    final, trace, pos = _model(path, 12)
    save = tempfile.mkdtemp(prefix="kestrel-shrink-")
    numeric.shrink_iterate(points, anchors, 12, save_dir=save, save_every=4, stop_after=6)
    got, got_trace = numeric.shrink_iterate(points, anchors, 12, save_dir=save, save_every=4)
    trace_rows = sorted(got_trace.collect())
    assert [r.iteration for r in trace_rows] == list(range(12))
    assert np.allclose([r.mean for r in trace_rows], trace, rtol=0, atol=1e-9)
    mids = np.sort(pos)
    mids = (mids[1:] + mids[:-1]) / 2
    for row in got.collect():
        if row.x is None:
            continue
        want = final[row.id]
        if np.min(np.abs(mids - want)) > 0.5:
            assert abs(row.x - want) < 1e-9
    fresh, _ = numeric.shrink_iterate(points, anchors, 12, save_every=4)
    assert sorted(map(tuple, fresh.collect())) == sorted(map(tuple, got.collect()))


def test_thousands_of_anchors_match_model(spark):
    y = np.linspace(0.2, 900.0, 50)
    pos = np.arange(5000) * 0.37
    points = spark.createDataFrame([(i, float(v)) for i, v in enumerate(y)], "id long, x double")
    anchors = spark.createDataFrame([(i, float(p)) for i, p in enumerate(pos)],
                                    "anchor_id long, pos double")
    trace = []
    for _ in range(3):
        near = pos[np.argmin(np.abs(y[:, None] - pos), axis=1)]
        y = y + 0.01 * (near - y) + 0.012 * (y.mean() - y)
        trace.append(y.mean())
    _, got = numeric.shrink_iterate(points, anchors, 3)
    assert np.allclose([r.mean for r in sorted(got.collect())], trace, rtol=0, atol=1e-9)
