"""Ordered sequences: dense positions, contiguous slices, per-slice reports and ordered output.

A position is the 0-based rank of a row by a unique integral ordering column. It is computed without a
single-partition window over all rows: a quantile sketch cuts the ordering column into ranges of about equal numbers of
rows, however its values are spread; the per-range counts are turned into running offsets on that much smaller table,
and each row's rank within its own range is added.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a range should hold, and the most ranges to cut.
RANGE_ROWS = 1 << 17
MOST_RANGES = 10_000


def range_bounds(df: DataFrame, order: str, range_rows: int = RANGE_ROWS) -> list[float]:
    """Values of ``order`` that cut the rows into ranges of about ``range_rows`` rows, more only beyond MOST_RANGES ranges."""
    n = min(MOST_RANGES, math.ceil(df.count() / range_rows))
    if n <= 1:
        return []
    shares = [i / n for i in range(1, n)]
    return sorted({float(b) for b in df.agg(F.percentile_approx(order, shares, 20 * n)).first()[0] or []})


def with_range(df: DataFrame, order: str, bounds: list[float]) -> DataFrame:
    """Add ``__range``, the number of the range that a row falls in. Ranges ascend with ``order``."""
    if not bounds:
        return df.withColumn("__range", F.lit(0))
    cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="__double", outputCol="__cut", handleInvalid="keep")
    cut_up = cut.transform(df.withColumn("__double", F.col(order).cast("double")))
    return cut_up.withColumn("__range", F.col("__cut").cast("int")).drop("__double", "__cut")


def with_positions(df: DataFrame, order: str, bounds: list[float] | None = None) -> DataFrame:
    """Add ``pos`` (0-based rank by the unique column ``order``) and ``n_total`` (row count)."""
    ranged = with_range(df, order, range_bounds(df, order) if bounds is None else bounds)
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__cnt"))
    everything = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__range",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"),
        F.sum("__cnt").over(everything).alias("n_total"),
    )
    within = Window.partitionBy("__range").orderBy(order)
    ranked = ranged.withColumn("__rank", F.row_number().over(within))
    return (
        ranked.join(offsets, "__range")
        .withColumn("pos", F.col("__offset") + F.col("__rank") - 1)
        .drop("__range", "__rank", "__offset")
    )


def slice_of(pos: Column | str, n_total: Column | str, n_slices: int) -> Column:
    """Contiguous slice of a position: floor(((pos + 1) * n - 1) / N); sizes differ by at most one."""
    p = F.col(pos) if isinstance(pos, str) else pos
    n = F.col(n_total) if isinstance(n_total, str) else n_total
    return F.floor(((p + 1) * n_slices - 1) / n).cast("int")


def with_slices(df: DataFrame, order: str, n_slices: int, bounds: list[float] | None = None) -> DataFrame:
    """Add ``slice``: which of ``n_slices`` contiguous runs of the ``order`` sequence each row falls in."""
    pos = with_positions(df, order, bounds)
    return pos.withColumn("slice", slice_of("pos", "n_total", n_slices)).drop("pos", "n_total")


def all_slices(spark, n_slices: int) -> DataFrame:
    return spark.range(n_slices).select(F.col("id").cast("int").alias("slice"))


def slice_report(df: DataFrame, order: str, value: str, n_slices: int, bounds: list[float] | None = None) -> DataFrame:
    """One row per slice, empty slices included: its row count and its non-null values as text.

    ``joined`` writes each value in plain decimal followed by one space, in ``order``. The text is built in
    two steps: each (slice, range) piece is joined in parallel, then a slice concatenates its pieces in
    range order, so no task sorts a whole slice row by row.
    """
    spark = df.sparkSession
    if bounds is None:
        bounds = range_bounds(df, order)
    sliced = with_range(with_slices(df, order, n_slices, bounds), order, bounds)
    piece_items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    pieces = sliced.groupBy("slice", "__range").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.array_join(F.transform(piece_items, lambda x: F.concat(x["v"].cast("string"), F.lit(" "))), "").alias("__text"),
    )
    per_slice = pieces.groupBy("slice").agg(
        F.sum("__rows").alias("n_rows"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("__range", "__text"))), lambda x: x["__text"]), "").alias("joined"),
    )
    return (
        all_slices(spark, n_slices)
        .join(per_slice, "slice", "left")
        .select("slice", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.coalesce("joined", F.lit("")).alias("joined"))
    )


def slice_sizes(df: DataFrame, order: str, n_slices: int, bounds: list[float] | None = None) -> DataFrame:
    """Rows per slice, empty slices included."""
    spark = df.sparkSession
    counts = with_slices(df.select(order), order, n_slices, bounds).groupBy("slice").count()
    return all_slices(spark, n_slices).join(counts, "slice", "left").select(
        "slice", F.coalesce("count", F.lit(0)).cast("long").alias("n_rows")
    )


def ordered_rows(df: DataFrame, order: str) -> DataFrame:
    """The rows sorted by ``order``; Spark range-partitions the sort, so it stays distributed."""
    return df.orderBy(order)


def leading_rows(df: DataFrame, order: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``order``, sorted (a top-k: each partition keeps only n rows)."""
    return df.orderBy(order).limit(n)


def scale(value: Column | str, divisor: float) -> Column:
    """Widen to double and divide."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("double") / F.lit(float(divisor))
