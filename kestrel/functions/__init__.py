"""Scalar column helpers; all are built-in Spark expressions."""

from kestrel.functions.text import (
    counters_to_json,
    format_percent,
    format_record,
    number_text,
)

__all__ = ["counters_to_json", "format_percent", "format_record", "number_text"]
