"""Training-corpus pipeline: from raw documents to encoded, mixed text.

``STAGES`` names its steps in order. Each takes the session, the rows that the
step before it kept, and the folder of the tables, and returns a DataFrame. All
but the last return the columns of ``documents``. ``run`` writes the result of
every step as Parquet and reads it again, so a lost executor never repeats
earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import mixing, neardup, pieces, tables, toxicity
from kestrel.session import materialize

#: Weights that the sources take in turn, in code-point order.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below one half; the labels teach the model.

    Texts without any toxic token stay, however high the share of toxic labels is.
    """
    model = toxicity.train(docs, tables.read(spark, sf_dir, "labels"))
    rated = docs.select("text", F.struct(*docs.columns).alias("document"))  # keeps columns of any name
    clean = (F.col("score") < 0.5) | (F.col("score") <= model.probability(0.0))
    return toxicity.score(rated, model).filter(clean).select("document.*")


def number_documents(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a number in the order of ids that differs where id or text differ.

    It is the id itself unless different texts share one.
    """
    marked = docs.withColumn("__mark", F.xxhash64("text"))
    texts = marked.select("doc_id", "__mark").distinct()
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.withColumn("__row", F.col("doc_id"))
    numbers = materialize(texts.orderBy("doc_id", "__mark").withColumn(
        "__row", F.monotonically_increasing_id()))
    return materialize(marked.join(numbers, ["doc_id", "__mark"]).select(*docs.columns, "__row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat both id and text are one document. Rows without an id cannot be
    grouped and are kept.
    """
    known = number_documents(docs.filter(F.col("doc_id").isNotNull()))
    rows = known.select(F.col("__row").alias("doc_id"), "text")
    kept = neardup.near_duplicates(rows, width=5, percent=80).filter("kept").select(
        F.col("doc_id").alias("__row"))
    return (known.join(kept, "__row", "left_semi").dropDuplicates(["__row"])
            .select(*docs.columns).unionByName(docs.filter(F.col("doc_id").isNull())))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    sized = materialize(docs.select("doc_id", "source", mixing.word_count("text").alias("size"),
                                    F.struct(*docs.columns).alias("document")))
    taken = mixing.mix(sized, SOURCE_WEIGHTS).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its pieces, with its four best segmentations."""
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    return pieces.encode(docs, vocabulary).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
