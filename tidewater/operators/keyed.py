"""Per-key reduce, fold and combine, written as built-in aggregates so Spark aggregates partially on the
map side before it shuffles. Keys are compared as exact values and a null key forms a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1
# A product of more than 63 factors of magnitude 2 or more always leaves the signed 64-bit range.
_MAX_RANGED_FACTORS = 63


def _nonnull_order(value: str, order: str) -> Column:
    # max_by skips rows whose ordering value is null, so a null value can never be chosen as "last".
    return F.when(F.col(value).isNotNull(), F.col(order))


def key_min(df: DataFrame, key: str, value: str, alias: str = "value") -> DataFrame:
    """Smallest non-null value per key (a reduce with ``min``)."""
    return df.groupBy(key).agg(F.min(value).alias(alias))


def key_sum_count(df: DataFrame, key: str, value: str) -> DataFrame:
    """(total, n) per key over non-null values: the combiner of a per-key average."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("total"), F.count(value).alias("n"))


def average_of(total: Column | str, n: Column | str) -> Column:
    """total / n as a double; null when n is 0."""
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c > 0, t.cast("double") / c.cast("double"))


def key_average(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of non-null values per key, as sum over count in double."""
    return key_sum_count(df, key, value).select(key, average_of("total", "n").alias("average"))


def map_pairs_average(df: DataFrame, key: str, value: str) -> DataFrame:
    """The per-key average computed by mapping whole (key, (sum, count)) pairs in one projection; it must
    equal ``key_average``, which maps only the values."""
    pairs = df.groupBy(key).agg(F.struct(F.sum(F.col(value).cast("long")).alias("s"), F.count(value).alias("c")).alias("sc"))
    return pairs.select(key, average_of(F.col("sc.s"), F.col("sc.c")).alias("average"))


def key_last(df: DataFrame, key: str, value: str, order: str, alias: str = "value") -> DataFrame:
    """For each key, the non-null value with the highest ``order``: the survivor when pairs become a map."""
    return df.groupBy(key).agg(F.max_by(value, _nonnull_order(value, order)).alias(alias))


def value_counts(df: DataFrame, key: str, value: str, order: str | None = None) -> DataFrame:
    """One row per key and distinct value: ``__times`` it occurs, and its highest ``order`` as ``__order`` if given.

    Spark counts before it shuffles, so a busy key sends a row per distinct value from each task.
    """
    last = [] if order is None else [F.max(order).alias("__order")]
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__times"), *last)


def _times(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("__times"))), F.lit(0))


def _product_parts(value: str) -> list[Column]:
    v = F.col(value).cast("long")
    return [
        _times(v.isNotNull()).alias("__n"),
        _times(v == 0).alias("__zeros"),
        _times(v == -1).alias("__minus_ones"),
        _times(F.abs(v) >= 2).alias("__factors"),
    ]


def _finish_product(big_product: Column) -> Column:
    """Combine the counts of ``_product_parts`` and the exact product of the big factors."""
    sign_of_ones = F.when(F.col("__minus_ones") % 2 == 1, F.lit(-1)).otherwise(F.lit(1))
    lo, hi = F.lit(_INT64_MIN).cast("decimal(38,0)"), F.lit(_INT64_MAX).cast("decimal(38,0)")
    signed = big_product * sign_of_ones.cast("decimal(38,0)")
    return (
        F.when(F.col("__n") == 0, F.lit(None).cast("long"))
        .when(F.col("__zeros") > 0, F.lit(0).cast("long"))
        .when(F.col("__factors") > _MAX_RANGED_FACTORS, F.lit(None).cast("long"))
        .when(F.col("__factors") == 0, sign_of_ones.cast("long"))
        .when(signed.between(lo, hi), signed.cast("long"))
    )


def with_exact_product(stats: DataFrame, counts: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Attach ``alias`` = exact product of non-null values per key, null outside signed 64 bits.

    ``stats`` must hold one row per key with the columns of ``_product_parts``, computed from the same ``value_counts``.
    The product is 0 once any factor is 0; otherwise only factors of magnitude >= 2 move it, and more than
    63 of them overflow for certain. Only the remaining keys ("eligible") need their factors: an inner
    join brings at most 63 values per such key, multiplied exactly in decimal(38,0), where an intermediate
    overflow also means the product is out of range. A key with a huge number of rows is never eligible.
    Both branches keep every column of ``stats``, so Spark computes the per-key aggregation once and reuses its exchange.
    """
    eligible_if = (F.col("__zeros") == 0) & F.col("__factors").between(1, _MAX_RANGED_FACTORS)
    v = F.col(value).cast("long")
    factors = counts.where((F.abs(v) >= 2) & (F.col("__times") <= _MAX_RANGED_FACTORS))
    factors = factors.select(F.col(key).alias("__k"), F.array_repeat(v.cast("decimal(38,0)"), F.col("__times").cast("int")).alias("__v"))
    eligible = stats.where(eligible_if)
    joined = eligible.join(factors, eligible[key].eqNullSafe(factors["__k"]), "inner")
    one = F.lit(1).cast("decimal(38,0)")
    multiplied = joined.groupBy(*stats.columns).agg(
        F.aggregate(F.flatten(F.collect_list("__v")), one, lambda acc, x: F.try_multiply(acc, x)).alias("__big")
    )
    others = stats.where(~eligible_if).withColumn("__big", F.lit(None).cast("decimal(38,0)"))
    out = multiplied.unionByName(others)
    return out.withColumn(alias, _finish_product(F.col("__big"))).drop("__big")


def key_product(df: DataFrame, key: str, value: str, alias: str = "value") -> DataFrame:
    """Exact product of non-null values per key as a bigint; null when it leaves the signed 64-bit range."""
    counts = value_counts(df, key, value)
    stats = counts.groupBy(key).agg(*_product_parts(value))
    return with_exact_product(stats, counts, key, value, alias).select(key, alias)


def key_summary(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """last, min, exact product, sum, count and average of non-null values per key, all from the counts of its values."""
    counts = value_counts(df, key, value, order)
    stats = counts.groupBy(key).agg(
        F.max_by(value, _nonnull_order(value, "__order")).alias("last_value"),
        F.min(value).alias("min_value"),
        F.sum(F.col(value).cast("long") * F.col("__times")).alias("total"),
        *_product_parts(value),
    )
    out = with_exact_product(stats, counts, key, value, "value_product")
    return out.select(
        key,
        "last_value",
        "min_value",
        "value_product",
        "total",
        F.col("__n").alias("n"),
        average_of("total", "__n").alias("average"),
    )


def key_maps(df: DataFrame, key: str, value: str, bucket: Column, map_alias: str = "lookup") -> DataFrame:
    """Per-key minimum turned into lookup maps, one map per bucket of keys.

    The minimum is computed first (a partial aggregate per key), so each bucket gathers one entry per key
    rather than one per row. Null keys are dropped: a map key cannot be null.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias("__min"))
    return per_key.groupBy(bucket.alias("bucket")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col("__min")))).alias(map_alias)
    )


def key_by(df: DataFrame, key: Column | str, alias: str = "group_key") -> DataFrame:
    """Pair each record with a key, keeping the whole record as the value."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias(alias), F.struct(*[F.col(c) for c in df.columns]).alias("record"))
