"""Strict parsing of decimal integers out of raw text lines.

A field is an integer when, trimmed of space, tab, CR and LF, it is an
optional ``+`` or ``-`` followed by decimal digits and the value fits in a
signed 64-bit integer.  Leading zeros are allowed.  Spark's own cast accepts
more (other control characters as padding), so the shape is checked with a
regular expression first and the cast only settles the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters trimmed from both ends of a field: space, tab, CR, LF.
WHITESPACE = " \t\r\n"

_INTEGER_SHAPE = r"^[+-]?[0-9]+$"


def trim_ws(text: Column) -> Column:
    """``text`` without leading or trailing space, tab, CR or LF."""
    return F.btrim(text, F.lit(WHITESPACE))


def strict_long(text: Column) -> Column:
    """``text`` as a BIGINT, or NULL when it is not a 64-bit decimal integer."""
    trimmed = trim_ws(text)
    return F.when(trimmed.rlike(_INTEGER_SHAPE), trimmed.try_cast("bigint"))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The values enter the plan through a one-element generator, so filters and
    projections written on them refer to the computed values; otherwise the
    optimizer may substitute the whole parse expression into every predicate
    that mentions it and evaluate it many times per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
