"""Removal of lines that many documents share, such as menus, notices and licence texts.

Every line is reduced to a key (white space at both ends stripped, A to Z in lower
case) and the key to a 128-bit hash. Documents are counted per hash; a line whose
key occurs in too many documents goes from all of them but one. Only hashes and
positions are shuffled for this. The texts move once, to meet the positions of
their dropped lines, and are put together again from the stretches between these.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import tables
from kestrel.session import materialize

#: White space that does not count at the ends of a line.
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A to Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is fast on plain ASCII, but changes other letters too.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the elements at the positions (from 0) in ``dropped``."""
    gone = F.array_sort(dropped)
    before = F.concat(F.array(F.lit(-1)), gone)
    after = F.concat(gone, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines that ``min_docs`` or more documents share from all but one of these.

    Keys shorter than ``min_length`` code points are left alone. Of the documents
    that hold a key, the one with the largest id keeps its lines, repeated ones
    included. The rows come back with ``text`` replaced by the remaining lines and
    with ``n_lines``, the lines before, and ``n_dropped``. Other columns stay as they
    are, except for columns of these two names, which are replaced.

    A NULL text counts as empty, and an empty text is one empty line. Rows that
    share an id are one document: their lines count once and are kept together.
    Rows without an id are one document as well, which ranks below all others.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    # Rows with one id and one text lose the same lines, so they need no number.
    row = [F.col(doc_id).alias("__id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("__row")]
    key = line_key(F.col("__line"))
    # Texts shorter than a key hold none; the filter spares them the explosion.
    long = docs.filter(F.length(text) >= min_length).select(*row, F.posexplode(lines).alias("__at", "__line"))
    keyed = (long.filter(F.length("__line") >= min_length)
             .select("__id", "__row", "__at", key.alias("__key"))
             .filter(F.length("__key") >= min_length)
             .select("__id", "__row", "__at", F.xxhash64("__key").alias("__h"),
                     F.xxhash64(F.lit(1), "__key").alias("__i")))
    # A written table has an exchange of its own in the join, so Spark can split a very common line.
    shared = materialize(
        keyed.select("__h", "__i", "__id").distinct()
        .groupBy("__h", "__i").agg(F.count(F.lit(1)).alias("__docs"), F.max("__id").alias("__keeper"))
        .filter(F.col("__docs") >= min_docs).drop("__docs"))
    dropped = (keyed.join(shared, ["__h", "__i"])
               .filter(~F.col("__id").eqNullSafe(F.col("__keeper")))
               .groupBy("__id", "__row").agg(F.collect_set("__at").alias("__dropped")))
    marked = docs.withColumn("__hash", row[1]).join(
        dropped, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__row")), "left")
    gone = F.coalesce("__dropped", F.array().cast("array<int>"))
    rest = F.when(F.col("__dropped").isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
        F.array_join(without(lines, gone), "\n"))
    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return marked.select(*others, rest.alias(text), F.size(lines).cast("long").alias("n_lines"),
                         F.size(gone).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the SHA-256 of what is left of its text."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


#: The same result in SQL for DuckDB.
DEDUPLICATED_LINES_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
           FROM documents),
keyed AS (SELECT doc_id, pos, line, translate(regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
      FROM l),
s AS (SELECT k, max(doc_id) AS keeper FROM keyed WHERE length(k) >= 20
      GROUP BY k HAVING count(DISTINCT doc_id) >= 3),
m AS (SELECT doc_id, pos, line, keeper IS NOT NULL AND keeper <> doc_id AS gone FROM keyed LEFT JOIN s USING (k))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
