"""The history of a value per key: which value held from when until when."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.spread import dealt
from tidewater.operators.ticks import MICROS


def _beside(rows: DataFrame, value: str, step: Callable[[str], Column], edge: Callable[[str, str], Column], n_rows: int) -> DataFrame:
    """Add ``beside``: ``value`` of the key's row before (``F.lag``) or after (``F.lead``) each row in time.

    Rows are compared within a key's time slot. Only a slot's outermost row looks beyond it, to a table of one row per
    key and slot, so a key with a large share of all rows is spread over as many tasks as it has slots.
    """
    slots = rows.groupBy("key", "slot").agg(edge(value, "valid_from").alias("edge"))
    slots = dealt(slots, n_rows, "key").select("key", "slot", step("edge").over(Window.partitionBy("key").orderBy("slot")).alias("edge"))
    within = rows.withColumn("beside", step(value).over(Window.partitionBy("key", "slot").orderBy("valid_from")))
    return within.join(slots, ["key", "slot"]).withColumn("beside", F.coalesce("beside", "edge")).drop("edge")


def value_history(settings: DataFrame, value: str, slot_s: int = 60, n_rows: int = 0) -> DataFrame:
    """One row per key and unbroken stretch of one value: key, ``value``, valid_from, valid_to (null for the last).

    ``settings`` says what each key was set to: key, valid_from and ``value``, one row per key and instant, none null.
    Setting a key to the value it has already changes nothing. ``n_rows`` is about how many rows there are; large tables
    are dealt out by it.
    """
    rows = settings.select("key", "valid_from", value, F.floor(F.unix_micros("valid_from") / (slot_s * MICROS)).alias("slot"))
    rows = dealt(rows, n_rows, "key", "slot")
    changes = _beside(rows, value, F.lag, F.max_by, n_rows).where(~F.col("beside").eqNullSafe(F.col(value))).drop("beside")
    return _beside(changes, "valid_from", F.lead, F.min_by, n_rows).select("key", value, "valid_from", F.col("beside").alias("valid_to"))
