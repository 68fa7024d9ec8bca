"""Rows dealt out over as many partitions as their number asks for.

The session's number of shuffle partitions is fixed, so the rows of a partition, and with them the memory of a task,
grow with the input. Jobs over whole tables deal their rows out by the columns they group or join by before they do so.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# A partition holds about so many rows, unless one group alone has more.
PARTITION_ROWS = 500_000


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, of about ``rows`` rows, with rows of equal ``columns`` in one partition.

    Grouping or removing repeats by these columns and more then needs no further exchange, and no table of what is
    grouped is built where the rows are read. The number of partitions is fixed here: left to Spark, small ones are
    joined by their compressed bytes, and well-compressed rows then make tasks of many times ``PARTITION_ROWS``.
    """
    return df.repartition(max(math.ceil(rows / PARTITION_ROWS), df.sparkSession.sparkContext.defaultParallelism), *columns)
