"""Points pulled toward their nearest anchor and toward the mean of all points.

``points(id, x)`` is a numeric column of any size; ``anchors(anchor_id,
pos)`` a set of fixed positions. One step moves every position ``y`` to
``y + alpha * (p - y) + beta * (m - y)``, with ``p`` the nearest anchor's
position (ties to the lowest ``anchor_id``) and ``m`` the mean of all
positions, both taken before the step. NULL positions stay NULL and never
enter the mean.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.ordering import order_span, running

_log = logging.getLogger(__name__)

#: Anchor sets up to this size are inlined into the expression as a literal array.
INLINE_ANCHORS = 4096
#: The iteration keeps all anchors as arrays in every task; so many take 256 MB.
TASK_ANCHORS = 1 << 24


def collect_anchors(anchors: DataFrame, limit: int = INLINE_ANCHORS) -> list[tuple[int, float]] | None:
    """The anchors as a sorted list, or None when there are more than ``limit``."""
    rows = anchors.select("anchor_id", F.col("pos").cast("double").alias("pos")).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted((r["anchor_id"], r["pos"]) for r in rows)


def nearest_expr(x: Column, anchors: list[tuple[int, float]]) -> Column:
    """``struct(dist, anchor_id, pos)`` of the nearest anchor to ``x``; NULL for NULL ``x``.

    The anchors are a literal array, so this is a plain expression inside
    whole-stage code generation: no join and no shuffle.
    """
    if not anchors:
        return F.lit(None).cast("struct<dist:double,anchor_id:bigint,pos:double>")
    arr = F.array(*[F.struct(F.lit(float(p)).alias("pos"), F.lit(int(a)).cast("bigint").alias("anchor_id"))
                    for a, p in anchors])
    best = F.array_min(F.transform(arr, lambda a: F.struct(
        F.abs(a["pos"] - x).alias("dist"), a["anchor_id"].alias("anchor_id"), a["pos"].alias("pos"))))
    return F.when(x.isNotNull(), best)


def nearest_by_scan(points: DataFrame, anchors: DataFrame, x: str = "x") -> DataFrame:
    """Nearest anchor for anchor sets too large to inline.

    Points and anchors are sorted together by position; a running maximum
    gives each point the anchor at or below it and a running minimum in the
    opposite direction the anchor at or above it. Both are skew-safe prefix
    scans, so neither side is broadcast or gathered. Adds ``__near`` as
    ``struct(dist, anchor_id, pos)``.
    """
    marks = (anchors.groupBy(F.col("pos").cast("double").alias("__x"))
             .agg(F.min("anchor_id").alias("__aid")))
    marks = marks.select("__x", F.lit(0).alias("__kind"),
                         F.struct(F.col("__x").alias("pos"), F.col("__aid").alias("anchor_id")).alias("__a"))
    rows = points.select("*", F.col(x).cast("double").alias("__x"), F.lit(1).alias("__kind"))
    both = (rows.filter(F.col("__x").isNotNull())
            .unionByName(marks, allowMissingColumns=True)
            .withColumn("__negx", -F.col("__x"))
            .withColumn("__tie", F.coalesce(F.col("id"), F.lit(-1))))
    span = order_span(both, "__x")
    below = running(both, [], ["__x", "__kind", "__tie"], {"__lo": ("max", F.col("__a"))}, span)
    above = running(below, [], ["__negx", "__kind", "__tie"],
                    {"__hi": ("min", F.col("__a"))}, span)
    hits = above.filter(F.col("__kind") == 1)
    lo_d = F.col("__x") - F.col("__lo.pos")
    hi_d = F.col("__hi.pos") - F.col("__x")
    lo = F.struct(lo_d.alias("dist"), F.col("__lo.anchor_id").alias("anchor_id"), F.col("__lo.pos").alias("pos"))
    hi = F.struct(hi_d.alias("dist"), F.col("__hi.anchor_id").alias("anchor_id"), F.col("__hi.pos").alias("pos"))
    near = F.least(F.when(F.col("__lo").isNotNull(), lo), F.when(F.col("__hi").isNotNull(), hi))
    found = hits.select(*points.columns, near.alias("__near"))
    missing = points.filter(F.col(x).isNull()).withColumn(
        "__near", F.lit(None).cast("struct<dist:double,anchor_id:bigint,pos:double>"))
    return found.unionByName(missing)


def with_nearest(points: DataFrame, anchors: DataFrame, x: str = "x") -> DataFrame:
    """Adds ``__near``: ``struct(dist, anchor_id, pos)`` of the nearest anchor."""
    inline = collect_anchors(anchors)
    if inline is not None:
        return points.withColumn("__near", nearest_expr(F.col(x).cast("double"), inline))
    return nearest_by_scan(points, anchors, x)


def nearest_anchor(points: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each point with its nearest anchor and the signed offset ``nearest_pos - x``."""
    near = with_nearest(points, anchors)
    return near.select("id", F.col("x").cast("double").alias("x"),
                       F.col("__near.anchor_id").alias("anchor_id"),
                       F.col("__near.pos").alias("nearest_pos"),
                       (F.col("__near.pos") - F.col("x").cast("double")).alias("offset"))


def global_mean(points: DataFrame, x: str = "x") -> float | None:
    """Mean of the non-NULL positions: one partial-and-final aggregate, one scalar back."""
    return points.agg(F.avg(F.col(x).cast("double")).alias("m")).first()["m"]


def center_on_mean(points: DataFrame, x: str = "x") -> DataFrame:
    """Each point with the global mean and the offset ``mean - x``."""
    m = global_mean(points, x)
    mean = F.lit(m).cast("double")
    return points.select("id", F.col(x).cast("double").alias("x"), mean.alias("mean"),
                         (mean - F.col(x).cast("double")).alias("offset"))


def anchor_cluster_sizes(points: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per anchor: how many points it is nearest to and their mean position."""
    near = with_nearest(points, anchors)
    sizes = (near.filter(F.col("x").isNotNull())
             .groupBy(F.col("__near.anchor_id").alias("anchor_id"))
             .agg(F.count(F.lit(1)).alias("points"), F.avg(F.col("x").cast("double")).alias("mean_x")))
    return (anchors.select("anchor_id", F.col("pos").cast("double").alias("pos"))
            .join(sizes, "anchor_id", "left")
            .select("anchor_id", "pos", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    "mean_x"))


def nearest_pos_sql(x: str, anchors: list[tuple[int, float]]) -> str:
    """SQL for the nearest anchor position of column ``x``.

    Between two neighbouring anchor positions only those two can be nearest
    (distances are monotone even after rounding), so a ``CASE`` over the
    sorted positions compares just the enclosing pair; equal distances go
    to the lower ``anchor_id``. Anchors sharing a position keep the lowest
    id. NULL ``x`` gives NULL.
    """
    best: dict[float, int] = {}
    for aid, pos in anchors:
        if pos not in best or aid < best[pos]:
            best[pos] = aid
    ordered = sorted(best.items())
    if not ordered:
        return "CAST(NULL AS DOUBLE)"
    lit = repr
    parts = [f"WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE)",
             f"WHEN {x} <= {lit(ordered[0][0])} THEN {lit(ordered[0][0])}"]
    for (a, ida), (b, idb) in zip(ordered, ordered[1:]):
        tie = lit(a) if ida < idb else lit(b)
        parts.append(
            f"WHEN {x} <= {lit(b)} THEN CASE WHEN {x} - {lit(a)} < {lit(b)} - {x} THEN {lit(a)} "
            f"WHEN {lit(b)} - {x} < {x} - {lit(a)} THEN {lit(b)} ELSE {tie} END")
    parts.append(f"ELSE {lit(ordered[-1][0])}")
    return "CASE " + " ".join(parts) + " END"


def step_sql(x: str, anchors: list[tuple[int, float]], mean: float | None,
             alpha: float, beta: float) -> str:
    """SQL for ``x + alpha * (p - x) + beta * (m - x)``."""
    m = "CAST(NULL AS DOUBLE)" if mean is None else repr(float(mean))
    p = nearest_pos_sql(x, anchors)
    return (f"{x} + CAST({alpha!r} AS DOUBLE) * (({p}) - {x}) "
            f"+ CAST({beta!r} AS DOUBLE) * ({m} - {x})")


def step_expr(y: Column, anchors: list[tuple[int, float]], mean: float | None,
              alpha: float, beta: float) -> Column:
    """``y + alpha * (p - y) + beta * (m - y)`` as a column expression."""
    p = nearest_expr(y, anchors).getField("pos")
    m = F.lit(mean).cast("double")
    return y + F.lit(alpha) * (p - y) + F.lit(beta) * (m - y)


def shrink_step(points: DataFrame, anchors: DataFrame, alpha: float = 0.01,
                beta: float = 0.012) -> DataFrame:
    """One step of the process: ``(id, x_new)``."""
    y = F.col("x").cast("double")
    m = global_mean(points)
    inline = collect_anchors(anchors)
    if inline is not None:
        return points.select("id", step_expr(y, inline, m, alpha, beta).alias("x_new"))
    near = nearest_by_scan(points, anchors)
    p = F.col("__near.pos")
    return near.select("id", (y + F.lit(alpha) * (p - y) + F.lit(beta) * (F.lit(m) - y)).alias("x_new"))


_TRACE = T.StructType([T.StructField("iteration", T.IntegerType()),
                       T.StructField("mean", T.DoubleType())])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _saved_steps(spark: SparkSession, save_dir: str) -> list[int]:
    """Steps whose positions and trace were completely written under ``save_dir``."""
    fs, root = _hadoop_fs(spark, save_dir)
    if not fs.exists(root):
        return []
    steps = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("step=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_COMPLETE")):
            steps.append(int(name.split("=", 1)[1]))
    return sorted(steps)


def _mark_complete(spark: SparkSession, folder: str, note: str = "") -> None:
    fs, path = _hadoop_fs(spark, os.path.join(folder, "_COMPLETE"))
    stream = fs.create(path, True)
    stream.write(bytearray(note.encode()))
    stream.close()


def _read_marker(spark: SparkSession, folder: str) -> str:
    fs, path = _hadoop_fs(spark, os.path.join(folder, "_COMPLETE"))
    stream = fs.open(path)
    data = []
    while True:
        b = stream.read()
        if b < 0:
            break
        data.append(b)
    stream.close()
    return bytes(data).decode()


def _anchor_arrays(anchors: list[tuple[int, float]]):
    """Sorted distinct positions, the lowest id at each, and the midpoints."""
    import numpy as np

    best: dict[float, int] = {}
    for aid, pos in anchors:
        if pos not in best or aid < best[pos]:
            best[pos] = aid
    pos = np.array(sorted(best), dtype="float64")
    ids = np.array([best[p] for p in pos], dtype="int64")
    return pos, ids, (pos[1:] + pos[:-1]) / 2.0


_PASS = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("id", T.LongType()),
                      T.StructField("x", T.DoubleType()), T.StructField("j", T.IntegerType()),
                      T.StructField("s", T.DoubleType()), T.StructField("n", T.LongType()),
                      T.StructField("gap", T.DoubleType())])


def _pass_fn(pos, ids, mids, guesses, shift, alpha, beta):
    """Per partition: run len(guesses) steps with the guessed means and report,
    per step, the sum of positions, their count and the smallest midpoint gap."""
    k = len(guesses)

    def fn(batches):
        # Helpers live inside the task function so that it ships as one closure.
        import numpy as np
        import pandas as pd

        def nearest(y):
            hi = np.clip(np.searchsorted(pos, y, side="left"), 0, len(pos) - 1)
            lo = np.clip(hi - 1, 0, len(pos) - 1)
            d_lo = np.abs(y - pos[lo])
            d_hi = np.abs(pos[hi] - y)
            take_lo = (d_lo < d_hi) | ((d_lo == d_hi) & (ids[lo] < ids[hi]))
            return np.where(take_lo, pos[lo], pos[hi])

        def midpoint_gap(y):
            if len(mids) == 0 or len(y) == 0:
                return np.inf
            i = np.searchsorted(mids, y)
            left = mids[np.clip(i - 1, 0, len(mids) - 1)]
            right = mids[np.clip(i, 0, len(mids) - 1)]
            return float(np.minimum(np.abs(y - left), np.abs(y - right)).min())

        sums = np.zeros(k + 1)
        gaps = np.full(k + 1, np.inf)
        count = 0
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype="float64", na_value=np.nan)
            valid = ~np.isnan(x)
            y = x[valid] + shift
            count += len(y)
            for j in range(k):
                sums[j] += y.sum()
                gaps[j] = min(gaps[j], midpoint_gap(y))
                p = nearest(y)
                y = y + alpha * (p - y) + beta * (guesses[j] - y)
            sums[k] += y.sum()
            out = np.full(len(x), np.nan)
            out[valid] = y
            yield pd.DataFrame({"kind": 0, "id": pdf["id"].to_numpy(), "x": out, "j": None,
                                "s": None, "n": None, "gap": None})
        yield pd.DataFrame({"kind": 1, "id": None, "x": None, "j": np.arange(k + 1),
                            "s": sums, "n": count, "gap": gaps})
    return fn


def shrink_iterate(points: DataFrame, anchors: DataFrame, iterations: int = 500,
                   alpha: float = 0.01, beta: float = 0.012, save_dir: str | None = None,
                   save_every: int = 100, stop_after: int | None = None,
                   max_pass: int = 100) -> tuple[DataFrame, DataFrame]:
    """Repeat the step ``iterations`` times; return ``(positions, trace)``.

    ``positions`` is ``(id, x)`` after the last step and ``trace`` the mean
    after each step, numbered from 0.

    Points interact only through the mean, so one pass over the data runs
    up to ``max_pass`` steps inside the tasks with guessed means. As long as
    no point changes its nearest anchor, the true positions differ from the
    guessed ones by one uniform shift ``D`` that Spark's driver computes from
    the per-step position sums (``D' = (1 - alpha - beta) D + beta (m - g)``).
    A step is accepted while ``|D|`` is below the smallest distance of any
    point to an anchor midpoint; at the first step where it is not, the pass
    is repeated with the means now known, so every accepted step is exact up
    to rounding. Only per-step scalars reach Spark's driver.

    Every ``save_every`` steps the positions and the trace are written under
    ``save_dir`` (a new folder under the shared checkpoint root by default);
    a run started again with the same ``save_dir`` resumes from the last
    complete save. ``stop_after`` ends this run after about that many steps.
    """
    spark = points.sparkSession
    from kestrel.session import scratch_path

    save_dir = save_dir or scratch_path(spark, "shrink")
    inline = collect_anchors(anchors, TASK_ANCHORS)
    if inline is None:
        raise ValueError(f"shrink_iterate holds the anchors in every task, at most {TASK_ANCHORS}")
    pos, ids, mids = _anchor_arrays(inline)
    c = 1.0 - alpha - beta
    tol = 1e-9

    k = 2
    done = [s for s in _saved_steps(spark, save_dir) if s <= iterations]
    if done:
        t = done[-1]
        folder = f"{save_dir}/step={t}"
        cur = spark.read.parquet(f"{folder}/positions")
        trace = [(r["iteration"], r["mean"]) for r in
                 spark.read.parquet(f"{folder}/trace").orderBy("iteration").collect()]
        k = int(_read_marker(spark, folder) or 2)
    else:
        t = 0
        cur = points.select("id", F.col("x").cast("double").alias("x"))
        trace = []
    # A small input may sit in one file; spread it so every core takes part in the passes.
    slots = spark.sparkContext.defaultParallelism
    if cur.rdd.getNumPartitions() < slots:
        cur = cur.repartition(slots)
    shift = 0.0
    known: dict[int, float] = {}
    hints: dict[int, float] = {}
    steps_this_run = 0
    held = None
    last_fail: tuple[int, int] | None = None
    while t < iterations and (stop_after is None or steps_this_run < stop_after):
        next_save = min(iterations, (t // save_every + 1) * save_every)
        k = min(k, max_pass, next_save - t)
        m_now = trace[-1][1] if trace else None
        guesses = []
        for j in range(k):
            step = t + j
            if step in known:
                guesses.append(known[step])
            elif step in hints:
                guesses.append(hints[step])
            elif len(guesses) >= 2:
                guesses.append(guesses[-1] + (1 - alpha) * (guesses[-1] - guesses[-2]))
            elif guesses:
                guesses.append(guesses[-1])
            else:
                guesses.append(m_now if m_now is not None else 0.0)
        out = cur.mapInPandas(_pass_fn(pos, ids, mids, guesses, shift, alpha, beta), _PASS).cache()
        stats = {r["j"]: r for r in out.filter(F.col("kind") == 1).groupBy("j")
                 .agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.min("gap").alias("gap"))
                 .collect()}
        n = stats[0]["n"]
        new_trace = []
        accepted = 0
        d = 0.0
        if not n:
            accepted, new_trace = k, [(t + j, None) for j in range(k)]
        else:
            robust = True
            for j in range(k):
                robust = robust and (abs(d) <= tol or abs(d) + tol < stats[j]["gap"])
                m_j = stats[j]["s"] / n + d
                if robust:
                    known[t + j] = m_j
                    accepted += 1
                else:
                    hints[t + j] = m_j
                d = c * d + beta * (m_j - guesses[j])
                if robust:
                    new_trace.append((t + j, stats[j + 1]["s"] / n + d))
                    kept_d = d
            d = kept_d if accepted else 0.0
        _log.debug("pass at step %d: %d of %d steps accepted", t, accepted, k)
        if accepted < k:
            # Every step before the first rejected one kept its anchors, so the
            # means up to it are exact; the rest become better guesses. The
            # pass is repeated from the same positions.
            out.unpersist()
            if last_fail == (t, accepted):
                k = max(2, accepted + 2)
            last_fail = (t, accepted)
            continue
        last_fail = None
        if held is not None:
            held.unpersist()
        held = out
        cur, shift = out.filter(F.col("kind") == 0).select("id", "x"), d
        trace.extend(new_trace)
        t += k
        steps_this_run += k
        k = min(max_pass, k * 2)
        if t == next_save:
            folder = f"{save_dir}/step={t}"
            cur.select("id", (F.col("x") + F.lit(shift)).alias("x")).write.mode("overwrite") \
                .parquet(f"{folder}/positions")
            spark.createDataFrame(trace, _TRACE).coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/trace")
            _mark_complete(spark, folder, str(k))
            held.unpersist()
            held = None
            cur, shift = spark.read.parquet(f"{folder}/positions"), 0.0
    final = cur.select("id", (F.col("x") + F.lit(shift)).alias("x"))
    return final, spark.createDataFrame(trace, _TRACE)
