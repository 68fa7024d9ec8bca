"""Starting, draining and resuming streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.session import path_exists


class NoCheckpoint(RuntimeError):
    """Recovery was requested but the checkpoint folder holds no progress to resume from."""


class StreamFailed(RuntimeError):
    """A streaming query stopped with an error; its checkpoint keeps the last committed batch."""


def checkpoint_exists(spark: SparkSession, checkpoint: str) -> bool:
    """Whether ``checkpoint`` already records committed progress (an ``offsets`` folder)."""
    return path_exists(spark, checkpoint.rstrip("/") + "/offsets")


def _start(writer: DataStreamWriter, spark: SparkSession | None, state_partitions: int | None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions``, the query keeps its state in that many partitions.

    A stream copies the session's settings when it starts and its checkpoint then fixes those of its state, so
    ``settings`` are changed only around the start and restored right after.
    """
    settings = dict(settings or {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    if not settings or spark is None:
        return writer.start()
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def drain(
    writer: DataStreamWriter,
    checkpoint: str,
    name: str | None = None,
    timeout_s: float | None = None,
    recover: bool = False,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> None:
    """Run a query until every file available now is processed, then stop.

    Progress and state go to ``checkpoint``; starting again on the same checkpoint resumes after the last
    committed batch. With ``recover=True`` the run fails when there is nothing to resume from instead of
    starting fresh. ``timeout_s`` stops a run that takes longer; by default none does. ``settings`` apply to this query alone.
    """
    if recover:
        if spark is None or not checkpoint_exists(spark, checkpoint):
            raise NoCheckpoint(f"no checkpoint to resume from at {checkpoint}")
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = _start(w, spark, state_partitions, settings)
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    except Exception as err:
        raise StreamFailed(f"stream {name or query.id} failed: {err}") from err
    finally:
        if query.isActive:
            query.stop()
    if not finished:
        raise TimeoutError(f"stream {name or query.id} did not finish within {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise StreamFailed(f"stream {name or query.id} failed: {err}")


def for_each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> DataStreamWriter:
    """A writer that hands every micro-batch and its id to ``handle``."""
    return stream.writeStream.outputMode(output_mode).foreachBatch(handle)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str = "1 second",
    name: str | None = None,
    recover: bool = False,
    spark: SparkSession | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that runs one micro-batch every ``interval`` until stopped.

    Stop it at once with ``query.stop()``, or first let it finish everything that has landed with
    ``query.processAllAvailable()``. Progress and state go to ``checkpoint`` as with ``drain``.
    """
    if recover and (spark is None or not checkpoint_exists(spark, checkpoint)):
        raise NoCheckpoint(f"no checkpoint to resume from at {checkpoint}")
    w = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    if name:
        w = w.queryName(name)
    return _start(w, spark, state_partitions)
