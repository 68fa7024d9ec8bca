"""Helpers the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps neither repeat the work that
    made it nor depend on the executors that did."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for steps that deal rows out by their own rule."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def batches_of_long_texts(spark: SparkSession, rows: int = 500) -> None:
    """Let Python tasks of this session exchange ``rows`` rows at a time. Spark's default of 10,000 suits narrow
    rows; with whole texts, both sides would hold far more memory than a task needs."""
    spark.conf.set(BATCH_ROWS, rows)
