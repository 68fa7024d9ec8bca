"""Replay-safe outputs for micro-batches.

A micro-batch may run again after a failure, with the same input. Every writer here puts a batch's
rows in a folder of its own, ``batch_id=<id>``, and replaces that folder, so a replay replaces its own
earlier output and never touches another batch's. Spark's commit protocol moves finished files into
place, so readers never see a partial file. Reading the parent folder discovers ``batch_id`` (and any
inner partition columns) as columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, out: str, batch_id: int, partition_cols: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``out/batch_id=<id>``, partitioned inside by ``partition_cols``.

    The batch's folder is replaced as a whole, so a replay rewrites exactly its own output. With
    partition columns, rows are rebalanced by them first (the REBALANCE hint): each output partition is
    written by one task, so it gets one file, and adaptive execution splits a partition that is too large
    over several tasks and merges small ones.
    """
    target = f"{out.rstrip('/')}/batch_id={int(batch_id)}"
    writer_df = df.hint("rebalance", *partition_cols) if partition_cols else df
    writer = writer_df.write.mode("overwrite").format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(target)


def read_batches(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """Everything the batches wrote under ``out`` (an empty result if no batch wrote anything yet)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(out)
    except Exception as err:
        if schema and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
