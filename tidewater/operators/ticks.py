"""Arrival ticks: fixed-length time slots counted from a start instant.

Tick k covers [start + k * interval, start + (k + 1) * interval), and its batch time is the end of that
slot. Grouping by tick instead of by physical micro-batch makes every "per batch" result independent of
how Spark happens to split the input. The helpers use epoch microseconds, so no session time zone matters.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(instant: str | datetime) -> int:
    """Epoch microseconds of an ISO instant; a naive value is taken as UTC."""
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * MICROS + dt.microsecond


def tick_of(ts: Column | str, start_us: int, interval_us: int = MICROS) -> Column:
    """Whole intervals from the start instant to ``ts`` (floor)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((F.unix_micros(t) - F.lit(start_us)) / F.lit(interval_us)).cast("int")


def batch_time(tick: Column | str, start_us: int, interval_us: int = MICROS) -> Column:
    """The end of a tick's slot, as a timestamp."""
    k = F.col(tick) if isinstance(tick, str) else tick
    return F.timestamp_micros(F.lit(start_us) + (k.cast("long") + 1) * F.lit(interval_us))


def tick_range(spark: SparkSession, n_ticks: int) -> DataFrame:
    """Every tick 0 .. n_ticks - 1, one row each."""
    return spark.range(n_ticks).select(F.col("id").cast("int").alias("tick"))


def fill_ticks(spark: SparkSession, per_tick: DataFrame, n_ticks: int, zero_cols: list[str]) -> DataFrame:
    """Report every tick, with 0 in ``zero_cols`` for ticks that had no rows.

    ``per_tick`` holds one row per tick (at most ``n_ticks`` rows), so this join is tiny; ticks outside
    the range are kept as they are.
    """
    joined = tick_range(spark, n_ticks).join(per_tick, "tick", "full")
    return joined.select(
        "tick",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in zero_cols else F.col(c) for c in per_tick.columns if c != "tick"],
    )


def window_ends(tick: Column | str, length: int, slide: int, last_tick: int) -> Column:
    """Ends of the sliding windows (``length`` ticks, one every ``slide`` ticks) that contain ``tick``.

    A window ending at t covers ticks t - length + 1 .. t and exists when (t + 1) is a multiple of
    ``slide``; windows end no later than ``last_tick``, so later ticks belong to none. Early windows are partial.
    """
    k = F.col(tick) if isinstance(tick, str) else tick
    ends = F.sequence(k, F.least(k + (length - 1), F.lit(last_tick)))
    return F.when(k <= last_tick, F.filter(ends, lambda t: (t + 1) % slide == 0)).otherwise(F.array().cast("array<int>"))


def window_totals(per_tick: DataFrame, value_cols: list[str], length: int, slide: int, last_tick: int, group_cols: list[str] | None = None) -> DataFrame:
    """Sum per-tick values over sliding windows, labelled by the window's last tick as ``tick``.

    Each (group, tick) row is sent to the few windows it belongs to and summed there, so the work is
    proportional to the per-tick table and a heavy group is never held by a single task.
    """
    group_cols = group_cols or []
    exploded = per_tick.select(
        *group_cols, F.explode(window_ends("tick", length, slide, last_tick)).alias("__end"), *value_cols
    )
    return exploded.groupBy(F.col("__end").alias("tick"), *group_cols).agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )


def running_sum(per_tick: DataFrame, value: str, alias: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Add a running total of ``value`` in tick order (per ``partition_cols`` when given).

    Meant for per-tick tables, whose size is bounded by the number of ticks per group.
    """
    w = Window.orderBy("tick") if not partition_cols else Window.partitionBy(*partition_cols).orderBy("tick")
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tick.withColumn(alias, F.sum(value).over(w).cast("long"))
