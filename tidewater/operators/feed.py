"""Operators over feed lines: rows of (file_name, modified_at, line_no, line), one per line of a landed
text file, where modified_at is the file's arrival time.

They take a DataFrame of that shape, whether it was read from a table or arrives as a micro-batch, and
return plain DataFrames. A line is identified by (file_name, line_no); repeated listings of the same line
count once. Record order is (modified_at, file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.lines import with_parsed
from tidewater.operators.spread import dealt
from tidewater.operators.ticks import tick_of

LINE_ID = ["file_name", "line_no"]
RECORD_ORDER = ["modified_at", "file_name", "line_no"]
# The watched item key of the feed.
WATCHED_KEY = "Key_40"


def record_order() -> Column:
    """A struct that sorts lines in record order."""
    return F.struct(*[F.col(c) for c in RECORD_ORDER])


def distinct_lines(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Each (file_name, line_no) once.

    Repeated listings of a line are exact copies of the whole row, so a DISTINCT over the selected
    columns removes them. It plans as a hash aggregate with nothing but grouping keys, where keeping the
    first of each group (``dropDuplicates``) would buffer the line text and fall back to sorting the whole
    feed. The selection must include file_name and line_no.

    Listings of a line meet before any is removed, so each task looks through a bounded number of lines. ``rows`` is
    about how many there are; by default they are counted, which is cheap for a stored table alone.
    """
    missing = set(LINE_ID) - set(df.columns)
    if missing:
        raise ValueError(f"distinct lines need {sorted(missing)}")
    return dealt(df, df.count() if rows is None else rows, *LINE_ID).distinct()


def arrived_since(df: DataFrame, start_us: int) -> DataFrame:
    """Lines of files modified at or after the start instant; older files pre-existed the stream.

    The comparison is against a timestamp literal, so the Parquet scan skips row groups by it.
    """
    return df.where(F.col("modified_at") >= F.timestamp_micros(F.lit(start_us)))


def new_lines(df: DataFrame, start_us: int) -> DataFrame:
    """Distinct lines of files that arrived since the start, with their ``tick``."""
    return distinct_lines(arrived_since(df, start_us)).withColumn("tick", tick_of("modified_at", start_us))


def new_line_ids(df: DataFrame, start_us: int) -> DataFrame:
    """Like ``new_lines`` but without the line text, for jobs that only count lines."""
    return new_lines(df.select(*LINE_ID, "modified_at"), start_us)


def parsed(lines: DataFrame) -> DataFrame:
    """Lines with ``reason`` (null when valid), ``key``, ``category`` and ``value``."""
    return with_parsed(lines, "line")


def valid(lines: DataFrame) -> DataFrame:
    """Only the valid records of ``lines``."""
    return parsed(lines).where(F.col("reason").isNull()).drop("reason")


def rejected(lines: DataFrame) -> DataFrame:
    """Only the invalid lines, with the reason a strict parser refuses them."""
    return parsed(lines).where(F.col("reason").isNotNull()).drop("key", "category", "value")


def value_stats(value: str = "value") -> list[Column]:
    """n, min, max, sum and average of an int column, with the average as total / n in double."""
    return [
        F.count(value).alias("n"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(F.col(value).cast("long")).alias("total"),
        (F.sum(F.col(value).cast("long")).cast("double") / F.count(value)).alias("average"),
    ]


def last_in_record_order(value: Column | str) -> Column:
    """The value of the latest line in record order."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, record_order())
