"""The feed's record line format: ``key,CATEGORY,value``.

A line is valid when, after removing trailing commas, it splits on commas into exactly three fields:
a key kept exactly as written (it may be empty), one of the four category names in upper case, and a
value of an optional sign and ASCII digits that fits a signed 32-bit integer. There is no quoting and no
trimming. Everything here is a Column expression, so parsing runs inside whole-stage code generation on
tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The record categories, in the order the feed defines them.
CATEGORIES = ("SMALL", "MEDIUM", "LARGE", "HUGE")

# Reasons a strict parser gives for refusing a line, checked in this order.
REASON_ARITY = "arity"
REASON_CATEGORY = "category"
REASON_VALUE = "value"

# \z anchors at the very end of the text; a plain $ would also match before a final carriage return.
_TRAILING_COMMAS = r",+\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(line: Column | str) -> Column:
    """The fields of a line once trailing commas are gone; a null line counts as an empty one."""
    stripped = F.regexp_replace(F.coalesce(_col(line), F.lit("")), _TRAILING_COMMAS, "")
    return F.split(stripped, ",", -1)


def _reason_of(fields: Column) -> Column:
    """The refusal reason for split fields, checked in order: arity, category, value; null when valid."""
    category = F.get(fields, 1)
    value_text = F.get(fields, 2)
    value_ok = value_text.rlike(_INTEGER_TEXT) & value_text.try_cast("int").isNotNull()
    return (
        F.when(F.size(fields) != 3, F.lit(REASON_ARITY))
        .when(~category.isin(*CATEGORIES), F.lit(REASON_CATEGORY))
        .when(~value_ok, F.lit(REASON_VALUE))
    )


def reject_reason(line: Column | str) -> Column:
    """'arity', 'category' or 'value' for a line a strict parser refuses; null for a valid line."""
    return _reason_of(line_fields(line))


def parsed_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """(key, category, value) of a line; meaningful only where ``reject_reason`` is null."""
    fields = line_fields(line)
    return F.get(fields, 0), F.get(fields, 1), F.get(fields, 2).try_cast("int")


def with_parsed(df, line: str = "line"):
    """Add ``reason``, ``key``, ``category`` and ``value`` columns parsed from ``line``.

    The line is split once into a helper column, so the parse is a single projection.
    """
    fields = F.col("__fields")
    return (
        df.withColumn("__fields", line_fields(line))
        .withColumn("reason", _reason_of(fields))
        .withColumn("key", F.get(fields, 0))
        .withColumn("category", F.get(fields, 1))
        .withColumn("value", F.get(fields, 2).try_cast("int"))
        .drop("__fields")
    )


def format_line(key: Column | str, category: Column | str, value: Column | str) -> Column:
    """Write a record as ``key,CATEGORY,value`` in canonical form (plain decimal, no plus, no trailing commas).

    A record that cannot round-trip (a null field, a comma or line break in the key, an unknown category)
    raises instead of producing a line that would parse differently.
    """
    k, c, v = _col(key), _col(category), _col(value)
    bad = k.isNull() | c.isNull() | v.isNull() | k.contains(",") | k.contains("\n") | ~c.isin(*CATEGORIES)
    text = F.concat_ws(",", k, c, v.cast("int").cast("string"))
    return F.when(bad, F.raise_error(F.lit("record cannot be written as a feed line"))).otherwise(text)
