"""Heavy hitters and distinct estimates stay within their stated bounds."""

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from kestrel.operators import sketches
from kestrel.plans import keyed_log
from kestrel.sources.tables import load_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_keys_bounds(spark, folder):
    path = data_dir(folder)
    exact = {r.key_text: r.records for r in keyed_log.key_counts(spark, path).collect()}
    n = sum(exact.values())
    got = {r.key_text: r.est_records for r in keyed_log.approx_top_keys(spark, path).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_misra_gries_with_tiny_summary(spark):
    # Heavy keys 'a' and 'b' among many light ones; 20 counters keep the error under N/21.
    rows = [("a",)] * 300 + [("b",)] * 200 + [(f"k{i}",) for i in range(500)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string").repartition(4)
    got = {r.k: r.est for r in sketches.heavy_hitters(df, "k", error=1 / 20, support=0.1,
                                                        null_as_key=True).collect()}
    n = len(rows)
    assert set(got) == {"a", "b"}
    assert 300 - n / 21 <= got["a"] <= 300 and 200 - n / 21 <= got["b"] <= 200


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_within_five_percent(spark, folder):
    path = data_dir(folder)
    log = load_table(spark, path, "keyed_log")
    exact = {r.partition: r.n for r in log.groupBy("partition").agg(F.countDistinct("key").alias("n")).collect()}
    got = {r.partition: r.est_keys for r in keyed_log.approx_distinct_keys(spark, path).collect()}
    assert set(got) == set(exact)
    for part, n in exact.items():
        assert (got[part] == 0) if n == 0 else abs(got[part] - n) <= 0.05 * n
