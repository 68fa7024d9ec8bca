"""Struct, array and map access that never fails on a short array, an absent map key or a null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field(struct_col: str, name: str) -> Column:
    """A struct field; null when the struct is null."""
    return F.col(struct_col).getField(name)


def element(array_col: str, index: int) -> Column:
    """The element at a 0-based index; null when the array is null or too short (no ANSI error)."""
    return F.get(F.col(array_col), index)


def lookup(map_col: str, key: str) -> Column:
    """The value under an exact key; null when the map is null or lacks the key."""
    return F.try_element_at(F.col(map_col), F.lit(key))


def flatten_array(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """One row per array element with its 0-based ``idx``; null or empty arrays give no rows."""
    return df.select(id_col, F.posexplode(array_col).alias("idx", "__elem")).select(
        id_col, F.col("idx").cast("int").alias("idx"), F.col("__elem.x").alias("x"), F.col("__elem.y").alias("y")
    )


def flatten_map(df: DataFrame, id_col: str, map_col: str) -> DataFrame:
    """One row per map entry with its label as stored; null or empty maps give no rows."""
    return df.select(id_col, F.explode(map_col).alias("label", "__point")).select(
        id_col, "label", F.col("__point.x").alias("x"), F.col("__point.y").alias("y")
    )


def nest_array(df: DataFrame, id_col: str, idx_col: str, value_cols: list[str], alias: str = "points") -> DataFrame:
    """Rebuild one array of structs per ``id_col`` from flat rows, in ``idx_col`` order.

    Rows are grouped by id, so each collected list holds one id's elements only.
    """
    items = F.sort_array(F.collect_list(F.struct(F.col(idx_col).alias("__i"), *[F.col(c) for c in value_cols])))
    return df.groupBy(id_col).agg(
        F.transform(items, lambda e: F.struct(*[e[c].alias(c) for c in value_cols])).alias(alias)
    )


def nest_map(df: DataFrame, id_col: str, label_col: str, value_cols: list[str], alias: str = "points") -> DataFrame:
    """Rebuild one map from label to struct per ``id_col`` from flat rows (labels unique per id)."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(label_col), F.struct(*[F.col(c) for c in value_cols]))))
    return df.groupBy(id_col).agg(F.map_from_entries(entries).alias(alias))
