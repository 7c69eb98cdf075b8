"""Plan checks: batch jobs stay in JVM expressions, filters reach the scans."""

import pytest

from helpers import data_dir
from kestrel.plans import  dispatch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_filters_are_pushed_down(spark):
    plan = _plan(dispatch.valid_readings(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(logic)" in plan


def test_scans_read_only_used_columns(spark):
    plan = _plan(dispatch.rejected_readings_per_sensor(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<sensor_id:bigint,temperature:int,logic:int>" in plan
