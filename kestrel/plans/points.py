"""Jobs over points and anchors: nearest anchors, the global mean, shrinking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import numeric as ops
from kestrel.sources.tables import load_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "points"), load_table(spark, data_dir, "anchors")


def nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's nearest anchor and signed offset to it."""
    return ops.nearest_anchor(*_inputs(spark, data_dir))


# The nearest anchor of each point in DuckDB: smallest distance, then lowest id.
_NEAREST_SQL = """
near AS (
  SELECT p.id, CAST(p.x AS DOUBLE) AS x,
         arg_min(a.anchor_id, (abs(CAST(a.pos AS DOUBLE) - CAST(p.x AS DOUBLE)), a.anchor_id)) AS anchor_id,
         arg_min(CAST(a.pos AS DOUBLE), (abs(CAST(a.pos AS DOUBLE) - CAST(p.x AS DOUBLE)), a.anchor_id))
           AS nearest_pos
  FROM points p, anchors a WHERE p.x IS NOT NULL GROUP BY p.id, p.x)
"""

NEAREST_ANCHOR_SQL = "WITH " + _NEAREST_SQL + """
SELECT id, x, anchor_id, nearest_pos, nearest_pos - x AS "offset" FROM near
UNION ALL
SELECT id, NULL, NULL, NULL, NULL FROM points WHERE x IS NULL
"""


def center_on_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with the global mean and its offset to it."""
    points, _ = _inputs(spark, data_dir)
    return ops.center_on_mean(points)


CENTER_ON_MEAN_SQL = """
SELECT id, CAST(x AS DOUBLE) AS x, (SELECT avg(CAST(x AS DOUBLE)) FROM points) AS mean,
       (SELECT avg(CAST(x AS DOUBLE)) FROM points) - CAST(x AS DOUBLE) AS "offset"
FROM points
"""


def anchor_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor: the points nearest to it and their mean position."""
    return ops.anchor_cluster_sizes(*_inputs(spark, data_dir))


ANCHOR_CLUSTER_SIZES_SQL = "WITH " + _NEAREST_SQL + """
SELECT a.anchor_id, CAST(a.pos AS DOUBLE) AS pos, count(near.id) AS points, avg(near.x) AS mean_x
FROM anchors a LEFT JOIN near ON a.anchor_id = near.anchor_id
GROUP BY a.anchor_id, a.pos
"""


def shrink_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step toward the nearest anchor and the mean."""
    return ops.shrink_step(*_inputs(spark, data_dir))


SHRINK_STEP_SQL = "WITH " + _NEAREST_SQL + """
SELECT p.id, CAST(p.x AS DOUBLE) + 0.01 * (near.nearest_pos - CAST(p.x AS DOUBLE))
       + 0.012 * ((SELECT avg(CAST(x AS DOUBLE)) FROM points) - CAST(p.x AS DOUBLE)) AS x_new
FROM points p LEFT JOIN near ON p.id = near.id
"""


def shrink_final_positions(spark: SparkSession, data_dir: str, save_dir: str | None = None,
                           iterations: int = 500) -> DataFrame:
    """Positions after 500 steps; resumable from the saves under ``save_dir``."""
    points, anchors = _inputs(spark, data_dir)
    positions, _ = ops.shrink_iterate(points, anchors, iterations, save_dir=save_dir)
    return positions.select("id", F.col("x").alias("x_final"))


def shrink_trace(spark: SparkSession, data_dir: str, save_dir: str | None = None,
                 iterations: int = 500) -> DataFrame:
    """The mean after each of the 500 steps; resumable from the saves under ``save_dir``."""
    points, anchors = _inputs(spark, data_dir)
    _, trace = ops.shrink_iterate(points, anchors, iterations, save_dir=save_dir)
    return trace
