"""The pipeline's stages on small invented documents, with columns of clashing names."""

import corpus_pipeline
from pyspark.sql import functions as F

EXTRA = ["row", "size", "copies", "score", "mark", "document"]


def _tables(spark, tmp_path, toxic):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(30)), "en", "ab"[i % 2], 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for at, name in enumerate(EXTRA):
        docs = docs.withColumn(name, F.col("doc_id") * 10 + at)
    labels = [(i, 1, toxic(i)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return docs


def test_documents_without_evidence_stay(spark, tmp_path):
    """Two thirds are labelled toxic, but no token tells why."""
    docs = _tables(spark, tmp_path, lambda i: int(i % 3 > 0))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 40


def test_other_columns_pass_unchanged(spark, tmp_path):
    docs = _tables(spark, tmp_path, lambda i: 0)
    for _, stage in corpus_pipeline.STAGES[:3]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        assert got.count() > 0
        for r in got.collect():
            assert [r[c] for c in EXTRA] == [r.doc_id * 10 + at for at in range(len(EXTRA))]
