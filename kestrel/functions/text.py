"""Text formatting of numbers and records, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One white-space character, no-break and other Unicode spaces included.
WHITE_SPACE = r"\s\pZ\x0B\x85"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(num, den) -> Column:
    """``num / den * 100`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def format_percent(num, den, digits: int = 3) -> Column:
    """The percentage as text, rounded half-even, with thousands separators.

    Examples: 1250 -> ``1,250.000``; 1.5625 -> ``1.562``. NULL stays NULL.
    """
    return F.format_number(percent(num, den), digits)


def number_text(x) -> Column:
    """A double as text: whole numbers without ``.0`` (``3``), others as the
    shortest decimal that reads back as the same double (``4.25``)."""
    c = _col(x).cast("double")
    integral = c == F.round(c, 0)
    whole = integral & (F.abs(c) < F.lit(1e15))
    # Between 1e-3 and 1e7 the shortest form is already plain; outside it the
    # shortest digits go through a decimal so that no exponent is printed.
    plain = (F.abs(c) >= F.lit(1e-3)) & (F.abs(c) < F.lit(1e7))
    as_decimal = F.regexp_replace(F.regexp_replace(
        c.try_cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", "")
    big_whole = c.try_cast("decimal(38,0)").cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(whole, c.cast("bigint").cast("string")) \
        .when(integral, F.coalesce(big_whole, c.cast("string"))) \
        .when(plain, c.cast("string")) \
        .otherwise(F.coalesce(as_decimal, c.cast("string")))


def counters_to_json(**counters) -> Column:
    """A compact JSON object of integer members in the given order,
    for example ``{"forecast":2,"wind":0}``."""
    return F.to_json(F.struct(*[_col(v).cast("bigint").alias(k) for k, v in counters.items()]))


def format_record(*labelled) -> Column:
    """Labelled fields joined by tabs, e.g. ``Partition: 3\\tOffset: 17``.

    Takes ``(label, column)`` pairs; a NULL value prints as ``null``.
    """
    parts = [F.concat(F.lit(f"{label}: "), F.coalesce(_col(c).cast("string"), F.lit("null")))
             for label, c in labelled]
    return F.concat_ws("\t", *parts)


def tidy(text: Column | str) -> Column:
    """Text without white space at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))
