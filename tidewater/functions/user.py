"""User-supplied Python functions, run in Arrow batches.

Column expressions are preferred everywhere because Catalyst can see through them; these helpers are for
logic a user can only give as Python. Scalar maps and predicates run as pandas UDFs. Per-key reduce and
combine run in two steps, like Spark's own partial aggregation: every input partition folds its rows into
one combiner per key (``mapInPandas``), and only those combiners are shuffled, by key, and merged. A
key's merge therefore sees at most one combiner per input partition, however many rows the key has.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

# Python workers receive these functions by value, so they need not import this package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


# Keys whose combiners a task holds before it sends them on.
KEYS_HELD = 100_000


def _exact(column: pa.Array) -> list:
    """Arrow values as Python objects, with integers of any size intact and NaN as None."""
    return [None if x != x else x for x in column.to_pylist()]


def map_values(
    df: DataFrame,
    column: str,
    fn: Callable[[Any], Any],
    return_type: str | T.DataType,
    alias: str,
    vectorized: bool = False,
) -> DataFrame:
    """Apply ``fn`` to each non-null value of ``column`` (null stays null), adding column ``alias``.

    With ``vectorized=True``, ``fn`` takes and returns a whole pandas Series (nulls as missing values) and
    runs once per Arrow batch instead of once per value.
    """
    if vectorized:

        @F.pandas_udf(return_type)
        def whole(values: pd.Series) -> pd.Series:
            return fn(values)

        return df.withColumn(alias, whole(F.col(column)))
    arrow_type = to_arrow_type(T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type)

    @F.arrow_udf(return_type)
    def each(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in _exact(values)], arrow_type)

    return df.withColumn(alias, each(F.col(column)))


def filter_values(df: DataFrame, column: str, predicate: Callable[[Any], bool], vectorized: bool = False) -> DataFrame:
    """Keep rows whose ``column`` satisfies ``predicate``; a null value never passes.

    With ``vectorized=True``, ``predicate`` maps a pandas Series to a boolean Series.
    """
    if vectorized:

        @F.pandas_udf(T.BooleanType())
        def whole(values: pd.Series) -> pd.Series:
            return (predicate(values) & values.notna()).fillna(False).astype(bool)

        return df.where(whole(F.col(column)))

    @F.arrow_udf(T.BooleanType())
    def each(values: pa.Array) -> pa.Array:
        return pa.array([v is not None and bool(predicate(v)) for v in _exact(values)], pa.bool_())

    return df.where(each(F.col(column)))


def combine_by_key(
    df: DataFrame,
    key: str,
    value: str,
    create: Callable[[Any], tuple],
    merge_value: Callable[[tuple, Any], tuple],
    merge_combiners: Callable[[tuple, tuple], tuple],
    combiner_schema: str | T.StructType,
) -> DataFrame:
    """Aggregate each key's non-null values with three user functions.

    ``create(v)`` starts a combiner, ``merge_value(c, v)`` adds a value and ``merge_combiners(c1, c2)``
    joins two combiners; a combiner is a tuple matching ``combiner_schema``. Returns one row per key
    (null key included) with the combiner fields, which are null for a key that has no non-null value.
    """
    cschema = T._parse_datatype_string(combiner_schema) if isinstance(combiner_schema, str) else combiner_schema
    out_schema = T.StructType([T.StructField(key, df.schema[key].dataType, True), *[T.StructField(f.name, f.dataType, True) for f in cschema.fields]])
    arrow_schema = to_arrow_schema(out_schema)
    nothing = (None,) * len(cschema.fields)

    def rows_of(combiners: list[tuple]) -> pa.RecordBatch:
        columns = zip(*[(k, *(c or nothing)) for k, c in combiners])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiners: dict = {}
        for batch in batches:
            for k, v in zip(_exact(batch.column(0)), _exact(batch.column(1))):
                c = combiners.get(k)
                if v is None:
                    combiners.setdefault(k, None)
                elif c is None:
                    combiners[k] = tuple(create(v))
                else:
                    combiners[k] = tuple(merge_value(c, v))
            if len(combiners) >= KEYS_HELD:  # combiners of one key may be sent more than once
                yield rows_of(list(combiners.items()))
                combiners = {}
        if combiners:
            yield rows_of(list(combiners.items()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []  # the last entry is the key being merged
        for batch in batches:
            for k, *row in zip(*map(_exact, batch.columns)):
                c = None if all(x is None for x in row) else tuple(row)
                if not done or done[-1][0] != k:
                    done.append((k, c))
                elif c is not None:
                    before = done[-1][1]
                    done[-1] = (k, c if before is None else tuple(merge_combiners(before, c)))
            if len(done) > 1:
                yield rows_of(done[:-1])
                done = done[-1:]
        if done:
            yield rows_of(done)

    partials = df.select(key, value).mapInArrow(partial, out_schema)
    # Combiners meet by key, and in key order a task holds one key at a time.
    return partials.repartition(key).sortWithinPartitions(key).mapInArrow(merge, out_schema)


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable[[Any, Any], Any], value_type: str, alias: str = "value") -> DataFrame:
    """Reduce each key's non-null values with an associative, commutative ``fn``; null when none."""
    combined = combine_by_key(
        df,
        key,
        value,
        create=lambda v: (v,),
        merge_value=lambda c, v: (fn(c[0], v),),
        merge_combiners=lambda a, b: (fn(a[0], b[0]),),
        combiner_schema=f"{alias} {value_type}",
    )
    return combined.select(key, alias)
