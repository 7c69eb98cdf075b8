"""One micro-batch of request answering, continuing from the stored last answers.

Repeated deliveries are removed by the stream itself (``dropDuplicates`` on
``seq`` keeps the seen ids in the state store). The carried table holds,
per (city, metric, horizon), the last answered value with its seq and the
answer and change counts, so the first answer of a batch is compared with
the last answer of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import requests as ops
from kestrel.operators.ordering import order_span, running
from kestrel.session import materialize

LAST_ANSWERS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("horizon_days", T.IntegerType()),
    T.StructField("last_value", T.StringType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("answers", T.LongType()),
    T.StructField("changes", T.LongType()),
])

QUESTION = ["city", "metric", "horizon_days"]


def label_with_prior(answered: DataFrame, last: DataFrame) -> DataFrame:
    """Change labels where the previous answer may come from an earlier batch."""
    span = order_span(answered, "seq")
    prev = running(answered, QUESTION, ["seq"],
                   {"__prev": ("max", F.struct("seq", "value"))}, span, exclusive=True)
    prior = last.select(*QUESTION, F.struct(F.col("last_seq").alias("seq"),
                                            F.col("last_value").alias("value")).alias("__p"))
    joined = prev.join(prior, QUESTION, "left")
    before = F.greatest("__prev", "__p")
    change = (F.when(before.isNull(), F.lit("first"))
              .when(before.getField("value") == F.col("value"), F.lit("same"))
              .otherwise(F.lit("changed")))
    return joined.withColumn("change", change).drop("__prev", "__p")


def step(batch: DataFrame, routes: DataFrame, snaps: DataFrame,
         last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(replies, last_answers')`` for one batch of distinct requests."""
    routed = ops.route_requests(batch, routes)
    valued = ops.answer_values(routed.filter(F.col("kind") == "question"), snaps)
    answered = materialize(label_with_prior(valued.filter(F.col("value").isNotNull()), last))
    unavailable = valued.filter(F.col("value").isNull()).withColumn(
        "change", F.lit(None).cast("string"))
    others = (routed.filter(F.col("kind") != "question")
              .withColumn("value", F.lit(None).cast("string"))
              .withColumn("change", F.lit(None).cast("string")))
    cols = ["seq", "chat_id", "kind", "city", "metric", "horizon_days", "value", "change"]
    rows = ops.merge_replies(answered.select(*cols), unavailable.select(*cols), others.select(*cols))
    replies = ops.with_status_and_reply(rows)

    batch_last = ops.last_answers(answered)
    merged = last.join(batch_last.select(*QUESTION, F.col("last_value").alias("__v"),
                                         F.col("last_seq").alias("__s"),
                                         F.col("answers").alias("__a"),
                                         F.col("changes").alias("__c")), QUESTION, "full")
    newer = F.col("__s").isNotNull() & (F.col("last_seq").isNull()
                                        | (F.col("__s") > F.col("last_seq")))
    last_next = merged.select(
        *QUESTION,
        F.when(newer, F.col("__v")).otherwise(F.col("last_value")).alias("last_value"),
        F.when(newer, F.col("__s")).otherwise(F.col("last_seq")).alias("last_seq"),
        (F.coalesce("answers", F.lit(0)) + F.coalesce("__a", F.lit(0))).alias("answers"),
        (F.coalesce("changes", F.lit(0)) + F.coalesce("__c", F.lit(0))).alias("changes"))
    return replies, last_next
