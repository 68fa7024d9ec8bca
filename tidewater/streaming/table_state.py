"""Per-key state kept as tables beside a stream's checkpoint, updated by ``foreachBatch``.

For many keys this keeps all per-record work in the JVM. A micro-batch writes only the keys it changed, to a
folder of its own; the state is the merge of those folders. A replayed batch replaces its own changes, which
derive from the batches before it alone, so nothing is counted twice and a crash harms no other batch. Every
so many batches the merged state is stored whole, which bounds how much a reader has to merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import folder_names, path_exists


class StateLost(RuntimeError):
    """Changes that a micro-batch builds on are missing."""


class KeyedState:
    """Rows of a key and a value. ``merge`` is the aggregate that joins several values of one key, such as
    ``F.sum`` or ``F.max``; merging must not depend on how the values are grouped."""

    def __init__(self, folder: str, schema: str, merge: Callable[[str], Column], whole_every: int = 16):
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        self.whole_every = whole_every

    def _changes(self, batch_id: int) -> str:
        return f"{self.folder}/changes/{int(batch_id)}"

    def _whole(self, batch_id: int) -> str:
        """Where the state before ``batch_id`` is stored whole."""
        return f"{self.folder}/whole/{int(batch_id)}"

    def _merged(self, spark: SparkSession, whole: int, batch_id: int) -> DataFrame:
        """The whole state stored before batch ``whole``, with the changes up to ``batch_id`` (exclusive)."""
        paths = [self._whole(whole)] if whole else []
        paths += [self._changes(b) for b in range(whole, batch_id)]
        lost = [p for p in paths if not path_exists(spark, f"{p}/_SUCCESS")]
        if lost:
            raise StateLost(f"state before batch {batch_id} is missing at {lost[0]}")
        if not paths:
            return spark.createDataFrame([], self.schema)
        key, value = self.schema.names
        return spark.read.schema(self.schema).parquet(*paths).groupBy(key).agg(self.merge(value).alias(value))

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state as the batches before ``batch_id`` left it, one row per key."""
        whole = batch_id - batch_id % self.whole_every
        if whole and not path_exists(spark, f"{self._whole(whole)}/_SUCCESS"):
            whole -= self.whole_every  # the run ended before it was stored
        return self._merged(spark, whole, batch_id)

    def commit(self, changes: DataFrame, batch_id: int) -> None:
        """Store what ``batch_id`` adds: at most one row per key, and only keys that occur in the batch."""
        changes.write.mode("overwrite").parquet(self._changes(batch_id))
        after = batch_id + 1
        if after % self.whole_every == 0:
            merged = self._merged(changes.sparkSession, after - self.whole_every, after)
            merged.write.mode("overwrite").parquet(self._whole(after))

    def current(self, spark: SparkSession) -> DataFrame:
        """The state after the latest committed batch."""
        done = [int(b) for b in folder_names(spark, f"{self.folder}/changes") if path_exists(spark, f"{self._changes(b)}/_SUCCESS")]
        return self.before(spark, max(done, default=-1) + 1)


def running_peaks(batch: DataFrame, key: str, state: KeyedState, batch_id: int):
    """Per (tick, key) of the batch: the highest value the key has reached up to that tick.

    Values are reduced to one maximum per (tick, key) before the running maximum, so a key's window
    covers at most one row per tick. Returns (reports, the batch's peak per key).
    """
    prior = state.before(batch.sparkSession, batch_id)
    per_tick = batch.groupBy("tick", key).agg(F.max("value").alias("__max"))
    w = Window.partitionBy(key).orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = (
        per_tick.withColumn("__run", F.max("__max").over(w))
        .join(prior.withColumnRenamed("peak", "__before"), key, "left")
        .select("tick", key, F.greatest("__run", "__before").cast("int").alias("peak"))
    ).persist()
    return reports, reports.groupBy(key).agg(F.max("peak").alias("peak"))
