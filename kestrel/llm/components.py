"""Connected components of a link table, as a loop of joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every linked id.

    ``links`` has the long columns ``a`` and ``b``. Each pass gives every
    component the smallest label next to any of its members and then follows
    the labels one step further, so long chains halve with every pass. Links and
    labels stay in Spark; only the number of changes reaches the driver.
    """
    both = materialize(links.filter("a <> b").select("a", "b").union(
        links.filter("a <> b").select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(
        F.least("id", F.min("b")).alias("label")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(
            F.min("label").alias("near"))
        roots = labels.join(near, "id").groupBy(F.col("label").alias("root")).agg(
            F.least("root", F.min("near")).alias("next"))
        further = roots.select(F.col("root").alias("next"), F.col("next").alias("last"))
        roots = roots.join(further, "next", "left").select(
            "root", F.coalesce("last", "next").alias("next"))
        moved = materialize(labels.join(roots, labels["label"] == roots["root"]).select(
            "id", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("moved")))
        labels = moved.select("id", "label")
        if not moved.filter("moved").limit(1).count():
            return labels.withColumnRenamed("label", "component")
