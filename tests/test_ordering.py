"""The prefix scan and trailing window against sequential models."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import ordering
from kestrel.operators.keyed import leader_history
from kestrel.operators.ordering import dense_rank, number_rows, running, trailing


def _rows(seed, n=300):
    rnd = random.Random(seed)
    return [(i * 3 + rnd.randint(0, 2), rnd.choice([None, 1, 2, 2, 2, 7]),
             rnd.choice([None, *range(-5, 10)])) for i in range(n)]


@pytest.mark.parametrize("span", [1.0, 5.0, 64.0, 1e9])
def test_running_matches_sequential(spark, span):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "seq long, g long, v long")
    out = running(df, ["g"], ["seq"], {"s": ("sum", F.col("v")), "c": ("count", F.col("v")),
                                       "mx": ("max", F.struct("seq", "v")),
                                       "mn": ("min", F.col("v"))}, span)
    excl = running(df, ["g"], ["seq"], {"k": ("count", F.lit(1))}, span, exclusive=True)
    got = {r.seq: (r.s, r.c, tuple(r.mx), r.mn) for r in out.collect()}
    got_k = {r.seq: r.k for r in excl.collect()}
    for g in {r[1] for r in rows}:
        s, c, mx, mn, k = None, 0, None, None, 0
        for seq, _, v in sorted(r for r in rows if r[1] == g):
            assert got_k[seq] == k
            k += 1
            if v is not None:
                s = (s or 0) + v
                c += 1
                mn = v if mn is None else min(mn, v)
            mx = (seq, v) if mx is None or (seq, v) > mx else mx
            assert got[seq] == (s, c, mx, mn)


@pytest.mark.parametrize("block_rows,n", [(4, 3), (5, 10), (1000, 10)])
def test_trailing_matches_sequential(spark, block_rows, n):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "seq long, g long, v long")
    ranked = dense_rank(df, ["g"], ["seq"], 9.0)
    out = trailing(ranked, ["g"], "rank", n, {"ts": F.sum("v"), "tc": F.count("v")}, block_rows)
    got = {r.seq: (r.ts, r.tc) for r in out.collect()}
    for g in {r[1] for r in rows}:
        grp = sorted(r for r in rows if r[1] == g)
        for i, (seq, _, _) in enumerate(grp):
            window = [x[2] for x in grp[max(0, i - n + 1): i + 1] if x[2] is not None]
            assert got[seq] == ((sum(window) if window else None), len(window))


def test_global_scan_spreads_rows_over_blocks(spark):
    df = spark.range(1000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("v"))
    out = running(df, [], ["seq"], {"c": ("count", F.lit(1))}, 50.0)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Rows are hash-partitioned by block; only the small block table is scanned in one task.
    assert "hashpartitioning(__blk" in plan
    assert plan.count("SinglePartition") <= 1
    assert out.agg(F.max("c")).first()[0] == 1000


def test_explode_range_in_levels(spark):
    from kestrel.operators.keyed import explode_range

    df = spark.createDataFrame([(1, 0, 40), (2, 5, 5), (3, 7, 6)], "k long, lo long, hi long")
    got = sorted((r.k, r.v) for r in explode_range(df, "lo", "hi", "v", chunk=3).collect())
    assert got == [(1, v) for v in range(41)] + [(2, 5)]


def _one_moment(spark):
    """A bulk-loaded log: every record has the same timestamp."""
    rnd = random.Random(5)
    rows = [(0, i % 3, i * 7 % 1000, rnd.choice("aab")) for i in range(1000)]
    return rows, spark.createDataFrame(rows, "timestamp long, partition int, offset long, key_text string")


def test_rows_of_one_moment_are_spread_over_blocks(spark, small_blocks):
    rows, df = _one_moment(spark)
    order = ["timestamp", "partition", "offset"]
    sizes = [r["count"] for r in ordering._cut_by_all(df, order).groupBy("__blk").count().collect()]
    assert len(sizes) > 50 and max(sizes) < 100
    got = {(r.partition, r.offset): r.c
           for r in running(df, ["key_text"], order, {"c": ("count", F.lit(1))}, None).collect()}
    seen = dict.fromkeys("ab", 0)
    for _, partition, offset, key in sorted(rows):
        seen[key] += 1
        assert got[partition, offset] == seen[key]


def test_numbers_follow_the_whole_order(spark, small_blocks):
    rows, df = _one_moment(spark)
    got = number_rows(df, ["timestamp", "partition", "offset"]).collect()
    assert [(r.timestamp, r.partition, r.offset, r.key_text) for r in sorted(got, key=lambda r: r.step)] == sorted(rows)
    assert sorted(r.step for r in got) == list(range(1, 1001))


def test_leaders_of_one_moment(spark, small_blocks):
    rows, df = _one_moment(spark)
    got = {(r.step, r.key_text, r.records) for r in leader_history(
        df.withColumn("topic", F.lit("t")), order=("timestamp", "topic", "partition", "offset")).collect()}
    seen, want = {}, set()
    for step, row in enumerate(sorted(rows), 1):
        seen[row[3]] = seen.get(row[3], 0) + 1
        want |= {(step, k, n) for k, n in seen.items() if n == max(seen.values())}
    assert got == want
