"""Declared schemas of the input tables and a loader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COURSES = T.StructType([
    T.StructField("course_name", T.StringType()),
    T.StructField("course_hours", T.IntegerType()),
    T.StructField("course_students", T.IntegerType()),
])

PROFS = T.StructType([
    T.StructField("prof_name", T.StringType()),
    T.StructField("course_name", T.StringType()),
])

VIDEOS = T.StructType([
    T.StructField("video_id", T.LongType()),
    T.StructField("video_duration", T.IntegerType()),
    T.StructField("course_name", T.StringType()),
])

VIDEO_VIEWS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

KEYED_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

DISPATCH_INBOX = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("dispatcher_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("logic", T.IntegerType()),
])

FIELD_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("collector_id", T.LongType()),
    T.StructField("sensor_addr", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("reachable", T.BooleanType()),
    T.StructField("value", T.FloatType()),
])

REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("content", T.StringType()),
])

ROUTES = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lookup_city", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("horizon_days", T.IntegerType()),
])

SLOT = T.StructType([
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType())]))),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
])

FORECASTS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("slots", T.ArrayType(SLOT)),
])

POINTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("x", T.FloatType()),
])

ANCHORS = T.StructType([
    T.StructField("anchor_id", T.LongType()),
    T.StructField("pos", T.FloatType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "courses": COURSES,
    "profs": PROFS,
    "videos": VIDEOS,
    "video_views": VIDEO_VIEWS,
    "keyed_log": KEYED_LOG,
    "dispatch_inbox": DISPATCH_INBOX,
    "field_readings": FIELD_READINGS,
    "requests": REQUESTS,
    "routes": ROUTES,
    "forecasts": FORECASTS,
    "points": POINTS,
    "anchors": ANCHORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after counting the rows; otherwise leave it to AQE."""
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
