"""Sources: the rate stream, the CSV round trip and the keyed-log partitioner."""

import tempfile
from kestrel.sources.csv import read_csv_table, write_csv_table
from kestrel.sources.streams import rate_stream
from kestrel.sources.tables import COURSES


def test_rate_stream_folds_values(spark):
    query = (rate_stream(spark, rows_per_second=50, modulus=7).writeStream
             .format("memory").queryName("rate_rows").start())
    try:
        query.processAllAvailable()
        import time

        time.sleep(2)
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.sql("SELECT * FROM rate_rows").collect()
    assert rows and all(0 <= r.value < 7 for r in rows)


def test_csv_round_trip_keeps_text_and_nulls_bad_cells(spark):
    # Made-up course lines for the test, with a comma, quotes, inner spaces and accents.
    rows = [("Théorie, avancée", "12", "30"), ('Say "hi"  twice', "n/a", "0"),
            ("  padded ", None, None), ("", "7", "1")]
    df = spark.createDataFrame(rows, "course_name string, course_hours string, course_students string")
    path = tempfile.mkdtemp(prefix="kestrel-csv-") + "/courses"
    write_csv_table(df, path)
    back = sorted(read_csv_table(spark, path, COURSES).collect(), key=lambda r: r.course_name)
    assert [tuple(r) for r in back] == sorted(
        [("Théorie, avancée", 12, 30), ('Say "hi"  twice', None, 0), ("  padded ", None, None),
         ("", 7, 1)], key=lambda r: r[0])
