"""Answers for horizons beyond those of the usual questions."""

from pyspark.sql import functions as F

from kestrel.operators.requests import answer_values


def test_three_day_question_reads_slot_24(spark):
    snaps = spark.sql("""SELECT 'Rome' AS city, timestamp '2026-03-02 06:00:00' AS issued_at,
        transform(sequence(0, 30), i -> named_struct(
            'weather', array(named_struct('description', concat('slot ', i))),
            'wind', named_struct('speed', double(i)))) AS slots""")
    asked = spark.sql("""SELECT 1L AS seq, timestamp '2026-03-02 07:00:00' AS ts,
        'Rome' AS lookup_city, 'forecast' AS metric, explode(array(1, 3, 4)) AS horizon_days""")
    got = answer_values(asked.withColumn("seq", F.col("horizon_days").cast("long")), snaps)
    assert {r.horizon_days: r.value for r in got.collect()} == {1: "slot 8", 3: "slot 24", 4: None}
