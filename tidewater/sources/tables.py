"""Parquet tables, read with column pruning and, where a job asks for it, under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Stored columns or types differ from the schema a job declared."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan read only those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def read_declared(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read ``path`` under a declared schema, refusing input whose columns or types differ.

    Only the file footers are consulted for the check; the data is then read with the declared schema,
    so a mismatch fails before any task runs instead of producing silently nulled columns.
    """
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    stored = spark.read.parquet(path).schema
    want = [(f.name, _strip_nullability(f.dataType)) for f in declared.fields]
    have = [(f.name, _strip_nullability(f.dataType)) for f in stored.fields]
    if sorted(want, key=lambda p: p[0]) != sorted(have, key=lambda p: p[0]):
        raise SchemaMismatch(f"declared {want} but {path} holds {have}")
    return spark.read.schema(declared).parquet(path).select(*[f.name for f in declared.fields])
