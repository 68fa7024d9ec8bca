"""Number records within their key in record order, from counts per key and slot of arrival time.

No task holds a whole key, however busy: records are numbered within their key and slot, and slots are offset within
their key. A slot is a run of ticks, which follow the arrival time, so this is record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.feed import RECORD_ORDER
from tidewater.operators.spread import dealt

# Longer slots leave fewer counts to keep, shorter ones fewer records of a busy key to sort at once.
SLOT_TICKS = 20


def _slot() -> Column:
    return F.floor(F.col("tick") / SLOT_TICKS).cast("int").alias("slot")


def per_slot(records: DataFrame, key: str) -> DataFrame:
    """How many records of each key a slot has."""
    return records.groupBy(key, _slot()).agg(F.count("*").alias("n"))


def numbered(records: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``records`` with ``n`` in place of ``modified_at``: a record's number within its key.

    ``counts`` are those of ``per_slot``; a key and slot may have several, which add up.
    """
    slots = dealt(counts, counts.count(), key).groupBy(key, "slot").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.select(key, "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__offset"))
    in_slot = Window.partitionBy(key, "slot").orderBy(*RECORD_ORDER)
    ranked = dealt(records.select("*", _slot()), records.count(), key, "slot").withColumn("__rank", F.row_number().over(in_slot))
    number = (F.col("__rank") + F.col("__offset")).cast("long").alias("n")
    return ranked.join(offsets, [key, "slot"]).select(*[c for c in records.columns if c != "modified_at"], number)
