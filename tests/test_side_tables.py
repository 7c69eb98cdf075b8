"""Jobs that write more than they return: both sides of a split, and counts on the side."""

import tempfile

from helpers import data_dir, spark_rows
from kestrel.plans import chat, dispatch


def _root():
    return tempfile.mkdtemp(prefix="kestrel-root-") + "/out"


def test_valid_and_invalid_readings_are_both_written(spark):
    src, root = data_dir("odd"), _root()
    got = dispatch.quarantine_invalid_readings(spark, src, root)
    assert spark_rows(got) == spark_rows(spark.read.parquet(f"{root}/quarantine"))
    valid = dispatch.valid_readings(spark, src)
    assert spark_rows(spark.read.parquet(f"{root}/valid").select(*valid.columns)) == spark_rows(valid)


def test_bucketed_means_set_rejected_readings_aside(spark):
    src, root = data_dir("odd"), _root()
    dispatch.bucketed_sensor_means(spark, src, root)
    want = dispatch.quarantine_invalid_readings(spark, src)
    assert spark_rows(spark.read.parquet(f"{root}/rejected").select(*want.columns)) == spark_rows(want)


def test_answers_are_counted_per_minute(spark):
    src, root = data_dir("sf0.001"), _root()
    chat.answer_requests(spark, src, root)
    want = chat.usage_counts_per_minute(spark, src)
    assert spark_rows(spark.read.parquet(f"{root}/usage").select(*want.columns)) == spark_rows(want)
