"""Headerless CSV tables read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, multiline: bool = False) -> DataFrame:
    """Read CSV with ``schema`` and no inference; an unparsable cell becomes NULL.

    Fields may be quoted with ``"`` and a quote inside a field is doubled.
    Spaces are kept as they are. A bare empty field is NULL while a quoted
    ``""`` is the empty string. ``multiline`` allows quoted line breaks but
    makes each file a single split.
    """
    # The parser turns a bare empty field into the null marker and a quoted one
    # into the empty value, then maps the marker to NULL; a marker that cannot
    # occur in text keeps the two apart.
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .option("multiLine", multiline)
            .option("encoding", "UTF-8")
            .csv(path))


def write_csv_table(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write headerless CSV: quote only fields holding the separator or a quote
    (doubling inner quotes), NULL as an empty field, spaces untouched."""
    (df.write.mode("errorifexists")
     .option("header", False).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))
