"""Typed records on untyped DataFrames: record schemas from dataclasses, positional tuples, one-column
tables and strict retyping to a narrower record."""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PY_TYPES = {int: T.IntegerType(), float: T.DoubleType(), str: T.StringType(), bool: T.BooleanType()}

# Numeric types in widening order; a value may move right without loss of range.
_NUMERIC_ORDER = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]


class RetypeError(TypeError):
    """A table cannot be read as the requested record type."""


def record_schema(cls) -> T.StructType:
    """StructType of a dataclass, fields sorted by name as bean properties are.

    A field annotated with a Spark DataType keeps that type; ``int`` is a 32-bit integer, ``float`` a double.
    """
    hints = typing.get_type_hints(cls)
    fields = []
    for f in sorted(dataclasses.fields(cls), key=lambda f: f.name):
        hint = hints[f.name]
        dtype = hint if isinstance(hint, T.DataType) else _PY_TYPES.get(hint)
        if dtype is None:
            raise RetypeError(f"no Spark type for field {f.name}: {hint!r}")
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def value_view(df: DataFrame, column: str, dtype: str = "int") -> DataFrame:
    """A one-column table named ``value``."""
    return df.select(F.col(column).cast(dtype).alias("value"))


def tuple_view(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns renamed by position, ``_1`` to ``_n``."""
    return df.select(*[F.col(c).alias(f"_{i + 1}") for i, c in enumerate(columns)])


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    if src in _NUMERIC_ORDER and dst in _NUMERIC_ORDER:
        return _NUMERIC_ORDER.index(src) <= _NUMERIC_ORDER.index(dst)
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Retype ``df`` as a record with ``schema``, matching fields by name.

    Fails on a missing field and on any narrowing type change, instead of filling nulls or truncating.
    Widening numeric changes are cast; columns the record does not name are left out.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for f in schema.fields:
        if f.name not in have:
            raise RetypeError(f"field {f.name} is missing; the table has {sorted(have)}")
        if not _widens(have[f.name], f.dataType):
            raise RetypeError(f"field {f.name} would narrow from {have[f.name].simpleString()} to {f.dataType.simpleString()}")
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)
